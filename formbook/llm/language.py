"""Language identification for texts that may mix several languages.

Each word's candidate languages are restricted to those that use its script, then scored with
naive Bayes over character n-grams. Viterbi decoding labels all words in a text, with a penalty
for each language switch. The language covering the most letters is the predicted language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.errors import TrainingError
from formbook.llm.batches import (
    to_object_array,
    split_batch_by_size,
    sizes_to_offsets,
    use_small_batches,
)
from formbook.llm.columns import utf8_bytes
from formbook.llm.frames import ORIGINAL, original, restore_columns
from formbook.llm.scripts import (
    NUM_BUCKETS,
    NUM_NGRAM_ORDERS,
    NUM_SCRIPTS,
    Alphabet,
    WordWindow,
    to_code_points,
    iter_word_windows,
    unicode_alphabet,
)
from formbook.llm.viterbi import decode_spans
from formbook.sources.scratch import staged

UNDETERMINED = "und"

# Fixed-point units per nat. Integer scores keep Viterbi decoding exact.
_SCORE_SCALE = 32
_NUM_NGRAM_FEATURES = NUM_NGRAM_ORDERS * NUM_BUCKETS
_SMOOTHING = 0.02
# Maximum penalty, in nats, that a single word (such as a name) can contribute to a language.
_WORD_LIMIT = 8
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -16_000
_SLICE_BYTES = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency, with their n-gram weights and script mask (``writes``)."""

    languages: Sequence[str]
    weights: np.ndarray
    writes: np.ndarray


def train_language_model(docs: DataFrame, *, max_languages: int = 256) -> LanguageModel:
    """Train a model from the ``text`` n-gram counts of all rows with a non-null ``lang``.

    The model uses 256 kB per language regardless of corpus size. More than ``max_languages``
    distinct labels raises an error. Labels whose texts contain no letters are skipped; if no
    labels remain, the model is empty.
    """
    use_small_batches(docs.sparkSession)
    alphabet = unicode_alphabet()
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        "lang", utf8_bytes("text").alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_features(batches, alphabet, max_languages),
        "lang string, feature int, count long",
    )
    with staged(
        partial_counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    ) as totals_df:
        sizes_df = totals_df.groupBy("lang").agg(F.sum("count").alias("size"))
        top_languages = (
            sizes_df.orderBy(F.desc("size"), "lang").limit(max_languages + 1).collect()
        )
        languages = [row.lang for row in top_languages]
        if len(languages) > max_languages:
            raise TrainingError(
                f"The texts have more than {max_languages} different labels"
            )
        table = totals_df.toArrow()
    counts = np.zeros((len(languages), _NUM_NGRAM_FEATURES + NUM_SCRIPTS), np.float32)
    language_idx = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_idx, table["feature"].to_numpy()] = table["count"].to_numpy()
    return _fit_from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed only from the full ``text``.

    ``spans`` lists each single-language span as a half-open range of code points. ``score`` is
    the fraction of letters in the predicted language, multiplied by that language's probability
    over those letters. ``switch_penalty`` is in nats.

    Null texts, texts without letters, and all texts under an empty model get ``und``, a score of
    0 and no spans. Letters in a script that no language uses are merged into the surrounding span
    and lower the score. Ties resolve to the more frequent language. Rows are scored independently
    without a shuffle, so duplicate rows get the same result. Empty input returns no rows.
    """
    if not 1 / _SCORE_SCALE <= switch_penalty <= 200:
        raise ValueError(f"switch_penalty must be between {1 / _SCORE_SCALE} and 200")
    alphabet = unicode_alphabet()
    penalty = round(switch_penalty * _SCORE_SCALE)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        chunks = split_batch_by_size(batch, pc.binary_length(texts), _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _predict(_decode_texts(chunk["text"]), model, alphabet, penalty)
                for chunk in chunks
            ]
        )

    use_small_batches(docs.sparkSession)
    predictions_df = docs.select(
        original(docs), predict(utf8_bytes("text")).alias("found")
    )
    return restore_columns(
        predictions_df.select(ORIGINAL, "found.*"), ["lang_pred", "score", "spans"]
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_object_array(texts)]


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, max_languages: int
) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition: n-grams first, then letters per script."""
    counts = defaultdict(lambda: np.zeros(_NUM_NGRAM_FEATURES + NUM_SCRIPTS, np.int64))
    for language, texts in _group_texts_by_language(batches):
        ngram_counts = counts[language][:_NUM_NGRAM_FEATURES].reshape(
            NUM_NGRAM_ORDERS, -1
        )
        script_counts = counts[language][_NUM_NGRAM_FEATURES:]
        if len(counts) > max_languages:
            raise ValueError(
                f"The texts have more than {max_languages} different labels"
            )
        for words in iter_word_windows(to_code_points(texts), alphabet):
            script_counts += np.bincount(
                words.scripts, words.lengths, NUM_SCRIPTS
            ).astype(np.int64)
            for order in range(NUM_NGRAM_ORDERS):
                ngram_counts[order, 1:] += np.bincount(
                    words.grams[order], minlength=NUM_BUCKETS
                )[1:]
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts).astype(np.int32)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {
                "lang": labels,
                "feature": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def _group_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch["text"]), _SLICE_BYTES
        ):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                yield language.as_py(), _decode_texts(texts)


def _fit_from_counts(languages: Sequence[str], counts: np.ndarray) -> LanguageModel:
    ngram_counts = counts[:, :_NUM_NGRAM_FEATURES].reshape(
        -1, NUM_NGRAM_ORDERS, NUM_BUCKETS
    )
    script_counts = counts[:, _NUM_NGRAM_FEATURES:]
    probs = ngram_counts / np.maximum(ngram_counts.sum(axis=2, keepdims=True), 1)
    background_probs = probs.sum(axis=0) / max(len(languages), 1)
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background_probs + 1e-12)
    # N-grams of different orders overlap, so average their log-likelihoods instead of summing.
    weights = (
        (log_probs - log_probs.max(axis=0, initial=-np.inf))
        * _SCORE_SCALE
        / NUM_NGRAM_ORDERS
    )
    uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, weights.round().clip(-127, 0).astype(np.int8), uses_script
    )


def _score_words(words: WordWindow, model: LanguageModel) -> np.ndarray:
    """Return a word-by-language matrix of scores relative to each word's best language.

    The best candidate scores 0, other candidates score lower, and languages ruled out by the
    word's script get ``_EXCLUDED_SCORE``.
    """
    is_candidate = model.writes[:, words.scripts]
    scores = np.full(is_candidate.shape, -(1 << 30), np.int32)
    for language_idx in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = np.zeros(words.grams.shape[1], np.int16)
        for weights, ngrams in zip(
            model.weights[language_idx], words.grams, strict=True
        ):
            letter_scores += weights.take(ngrams)
        word_scores = np.diff(
            sizes_to_offsets(letter_scores)[np.append(words.starts, len(letter_scores))]
        )
        np.copyto(scores[language_idx], word_scores, where=is_candidate[language_idx])
    relative_scores = np.maximum(
        scores - scores.max(axis=0), -_WORD_LIMIT * _SCORE_SCALE
    )
    is_allowed = is_candidate | ~is_candidate.any(axis=0)
    return np.where(is_allowed, relative_scores, _EXCLUDED_SCORE).T.astype(
        np.int16, order="C"
    )


def _predict(
    texts: list[str], model: LanguageModel, alphabet: Alphabet, penalty: int
) -> pa.Array:
    spans = _label_spans(texts, model, alphabet, penalty)
    labels = pa.array([*model.languages, UNDETERMINED])
    shape = len(texts), len(labels)

    letter_counts = np.zeros(shape)
    np.add.at(letter_counts, (spans.text, spans.language), spans.known_letters)
    total_letters = np.bincount(spans.text, spans.letters, len(texts))
    predicted_idx = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )

    log_ratios = np.zeros((len(texts), len(model.languages)))
    is_predicted = spans.language == predicted_idx[spans.text]
    predicted_scores = spans.scores[
        np.flatnonzero(is_predicted), spans.language[is_predicted]
    ]
    np.add.at(
        log_ratios,
        spans.text[is_predicted],
        spans.scores[is_predicted] - predicted_scores[:, None],
    )
    probability = 1 / np.maximum(
        np.exp(np.minimum(log_ratios, 0) / _SCORE_SCALE).sum(axis=1), 1
    )
    score = letter_counts.max(axis=1) / np.maximum(total_letters, 1) * probability

    span_structs = pa.StructArray.from_arrays(
        [spans.start, spans.end, labels.take(spans.language)], ["start", "end", "lang"]
    )
    span_offsets = sizes_to_offsets(np.bincount(spans.text, minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [
            labels.take(predicted_idx),
            score,
            pa.ListArray.from_arrays(span_offsets, span_structs),
        ],
        ["lang_pred", "score", "spans"],
    )


@dataclass(frozen=True)
class _Spans:
    """Parallel arrays with one entry per span. ``scores`` sums its word scores per language."""

    text: np.ndarray
    language: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    known_letters: np.ndarray
    scores: np.ndarray


def _label_spans(
    texts: list[str], model: LanguageModel, alphabet: Alphabet, penalty: int
) -> _Spans:
    windows = [
        (
            words.offset + words.starts,
            words.lengths,
            words.scripts,
            _score_words(words, model),
        )
        for words in iter_word_windows(to_code_points(texts), alphabet)
        if model.languages and len(words.starts)
    ]
    if not windows:
        return _Spans(*np.zeros((6, 0), np.int64), np.zeros((0, len(model.languages))))
    starts, lengths, scripts, scores = map(np.concatenate, zip(*windows, strict=True))

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    is_first_word = np.zeros(len(starts) + 1, bool)
    is_first_word[np.searchsorted(starts, text_starts)] = True
    first_word, language_idx = decode_spans(scores, is_first_word[:-1], penalty)
    last_word = np.append(first_word[1:], len(starts)) - 1
    text_idx = np.searchsorted(text_starts, starts[first_word], "right") - 1
    return _Spans(
        text=text_idx,
        language=language_idx,
        start=starts[first_word] - text_starts[text_idx],
        end=starts[last_word] + lengths[last_word] - text_starts[text_idx],
        letters=np.add.reduceat(lengths, first_word),
        known_letters=np.add.reduceat(
            lengths * model.writes.any(axis=0)[scripts], first_word
        ),
        scores=np.add.reduceat(scores, first_word, dtype=np.int64),
    )
