"""Batch tokenization that matches the tokenizer's own output but is several times faster.

A byte-level BPE tokenizer never merges across certain boundaries, such as the end of a word. Texts
are split at those boundaries, and each distinct word is tokenized once per task and cached. Other
tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from formbook.llm.batches import to_object_array, sizes_to_offsets

_WORDS_PER_STEP = 1 << 20
_WORDS_PER_TEXT = 200
_TEXTS_PER_CALL = 64
_MAX_KNOWN_BYTES = 32 << 20
_SPACE_BYTE = 0x20


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if self._token_bytes is None:
            return self._encode_whole(list(to_object_array(texts)))
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        chunk_starts = range(0, max(len(words), 1), _WORDS_PER_STEP)
        ids = pa.concat_arrays(
            [self._look_up(words[i : i + _WORDS_PER_STEP]) for i in chunk_starts]
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        self._known = encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._learn(self._known[n_cached:])]
        )
        return self._known_ids.take(encoded.indices[n_cached:])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Concatenate words where safe, tokenize them, and split the ids by word byte length."""
        data, offsets = _get_bytes_and_offsets(words)
        is_break = ~self._safe_cuts(data)[offsets]
        is_break[::_WORDS_PER_TEXT] = True
        texts = [
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_break])
        ]
        ids, _ = self._encode_whole(texts)
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all byte offsets, including both ends, marking safe split points.

        No token can span the boundary between an ASCII letter and a following ASCII non-letter,
        or the boundary before a space that does not follow whitespace. Multi-byte whitespace
        starts with byte C2, or with E1 to E3.
        """
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        may_end_whitespace = data <= _SPACE_BYTE
        may_end_whitespace[1:] |= data[:-1] == 0xC2
        may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) < 3
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[1:-1] |= ~may_end_whitespace[:-1] & (data[1:] == _SPACE_BYTE)
        for pattern in self._added:
            for match in pattern.finditer(data):
                is_boundary[match.start() + 1 : match.end()] = False
        return is_boundary


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length per token id, or None if the tokenizer is not plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocab = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocab.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocab.values()) + 1, np.int64)
    sizes[list(vocab.values())] = list(map(len, vocab))
    sizes[list(added)] = [len(token.content.encode()) for token in added.values()]
    return sizes
