"""Language-agnostic surface features for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import string

import numpy as np

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"\"'()[]-",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
)
# Smoothing terms added to the byte and word denominators to stabilise ratios for short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 20, 3


def text_statistics(text: bytes) -> list[float]:
    """Compute the feature values for the full text, in ``STATISTIC_NAMES`` order."""
    byte_class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.split()
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    trigram_hashes = word_hashes[:-2] * 961 + word_hashes[1:-1] * 31 + word_hashes[2:]
    counts = (
        np.count_nonzero(word_lengths <= 3),
        np.count_nonzero(word_lengths >= 20),
        _count_adjacent_equal(np.sort(word_hashes)),
        _count_adjacent_equal(word_hashes),
        _count_adjacent_equal(np.sort(trigram_hashes)),
    )
    return [
        *(byte_class_counts / (len(text) + _EXTRA_BYTES)),
        math.log1p(len(words)),
        1 / math.sqrt(1 + len(words)),
        math.log1p(len(text) / (1 + len(words))),
        *(count / (len(words) + _EXTRA_WORDS) for count in counts),
    ]


def _count_adjacent_equal(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
