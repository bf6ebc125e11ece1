from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.errors import TrainingError
from formbook.llm import queries
from formbook.llm.language import identify_languages, train_language_model
from formbook.llm.viterbi import decode_spans
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
)

# Synthetic languages; two of them share the Latin script.
SYLLABLES = {
    "aa": ("the", "ing", "er", "sh", "wo"),
    "bb": ("ción", "ez", "ña", "er", "llo"),
    "cc": ("ста", "но", "ров", "ли"),
    "dd": ("कि", "ता", "बों", "ने"),
}


def generate_language_text(language: str, num_words: int, seed: int = 999) -> str:
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(lang, 80, i), lang, None)
        for lang in SYLLABLES
        for i in range(6)
    ]
    rows += [
        (0, generate_language_text("aa", 900), "aa", None),
        (1, "12", "digits", None),
        (2, None, "bb", None),
    ]
    return train_language_model(
        make_docs_df(spark, [*rows, (3, "unlabelled", None, None)])
    )


@settings(max_examples=150)
@given(
    st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 4), st.integers(1, 40)
)
def test_decoded_spans_match_reference_viterbi_score(
    seed, num_words, num_labels, penalty
):
    rng = np.random.default_rng(seed)
    is_informative = rng.random((num_words, 1)) < rng.choice([0.02, 0.5, 1])
    scores = (rng.integers(-9, 1, (num_words, num_labels)) * is_informative).astype(
        np.int16
    )
    is_first = rng.random(num_words) < rng.choice([0, 0.01, 0.5])
    is_first[0] = True

    best_scores = np.zeros(num_labels)
    for word_scores, is_doc_start in zip(scores, is_first, strict=True):
        best_scores = word_scores + np.maximum(
            best_scores, best_scores.max() - (0 if is_doc_start else penalty)
        )
    starts, span_labels = decode_spans(scores, is_first, penalty)
    path = np.repeat(span_labels, np.diff([*starts, num_words]))
    assert set(np.flatnonzero(is_first)) <= set(starts)
    assert (
        scores[np.arange(num_words), path].sum() - penalty * (~is_first[starts]).sum()
        == best_scores.max()
    )


def test_multilingual_text_is_split_at_language_boundaries(spark, model):
    word_counts = [("aa", 12), ("bb", 60), ("cc", 1), ("dd", 5), ("aa", 15)]
    segments = [
        (lang, generate_language_text(lang, num_words))
        for lang, num_words in word_counts
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments) + "!"
    [result] = identify_languages(make_text_df(spark, [text]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for _, segment in segments]
    assert (result.lang_pred, result.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    docs_df = make_text_df(
        spark,
        [
            f"{generate_language_text('aa', 9)} ciónñaez {generate_language_text('aa', 9)}"
        ],
    )
    assert len(identify_languages(docs_df, model).first().spans) == 1
    assert len(identify_languages(docs_df, model, switch_penalty=1).first().spans) == 3


def test_full_text_is_scored_and_text_without_letters_is_undetermined(spark, model):
    late_majority_text = f"{generate_language_text('aa', 30_000)} {generate_language_text('bb', 40_000).upper()}"
    texts = [None, "", "12 -- \u0301", "Ελληνικά", late_majority_text, "но" * 200_000]
    results = identify_languages(
        make_text_df(spark, texts).coalesce(1), model
    ).collect()
    assert [row.lang_pred for row in results] == ["und", "und", "und", "aa", "bb", "cc"]
    assert [row.score for row in results[:4]] == [0, 0, 0, 0]
    assert set(model.languages) == set(SYLLABLES)


def test_edge_cases_are_classified_without_shuffle(spark, model):
    result_df = identify_languages(
        with_colliding_columns(make_docs_df(spark, make_edge_case_rows())), model
    )
    assert "Exchange" not in physical_plan(result_df)
    results = result_df.collect()
    assert Counter(row[:4] for row in results) == Counter(make_edge_case_rows())
    for row in results:
        assert 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
    assert_colliding_columns_preserved(results, replaced=["score"])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_text_df(spark, []), model).isEmpty()
    empty_model = train_language_model(make_docs_df(spark, []))
    assert identify_languages(make_text_df(spark, ["word"]), empty_model).first()[
        2:
    ] == ("und", 0, [])


def test_too_many_languages_raises_training_error(spark):
    docs_df = make_docs_df(spark, [(i, "word", f"l{i}", None) for i in range(8)])
    with pytest.raises(TrainingError):
        train_language_model(docs_df, max_languages=7)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (
        queries.language_id(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 300
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
