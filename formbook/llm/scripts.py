"""Vectorised word segmentation, Unicode script detection and character n-gram hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

# Unicode blocks of the common scripts. Letters outside these ranges map to one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFE)],
}
_NON_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = 255
NUM_SCRIPTS = _OTHER_SCRIPT + 1

NUM_NGRAM_ORDERS = 4
NUM_BUCKETS = 1 << 16
# All letters have code points below this value.
_TABLE_SIZE = 0x34000
_WINDOW_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script ID and to lowercase code point."""

    script: np.ndarray
    lower: np.ndarray


@dataclass(frozen=True)
class WordWindow:
    """The words in a window of code points starting at ``offset``.

    ``grams[n - 1, i]`` is the hash bucket of the n-gram ending at position ``i``. N-grams include
    word boundaries, and bucket 0 means no n-gram.
    """

    offset: int
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray


@cache
def unicode_alphabet() -> Alphabet:
    characters = list(map(chr, range(_TABLE_SIZE)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script_ids = np.full(_TABLE_SIZE, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    script_ids[categories != "L"] = _NON_LETTER
    script_ids[categories == "M"] = _COMBINING_MARK
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return Alphabet(script_ids, lowercase)


def to_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate the texts into one array of code points, with a space after each text."""
    return np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)


def iter_word_windows(
    code_points: np.ndarray, alphabet: Alphabet
) -> Iterator[WordWindow]:
    """Yield all words in windows of bounded size. A word is a run of letters in one script.

    Combining marks, such as accents and vowel signs, belong to the preceding letter.
    """
    offset = 0
    while offset < len(code_points):
        window = code_points[offset : offset + _WINDOW_SIZE].astype(np.intp)
        script_ids = _resolve_mark_scripts(alphabet.script.take(window, mode="clip"))
        partial_word_length = int(np.argmax(script_ids[::-1] == _NON_LETTER))
        size = len(window) - partial_word_length
        window = window[:size]
        script_ids = script_ids[:size]

        boundaries = np.flatnonzero(
            np.diff(script_ids, prepend=_COMBINING_MARK, append=_COMBINING_MARK)
        )
        is_word = script_ids[boundaries[:-1]] != _NON_LETTER
        starts = boundaries[:-1][is_word]
        ngrams = _hash_ngrams(
            alphabet.lower.take(window, mode="clip"), script_ids != _NON_LETTER
        )
        yield WordWindow(
            offset, starts, np.diff(boundaries)[is_word], script_ids[starts], ngrams
        )
        offset += size


def _resolve_mark_scripts(script_ids: np.ndarray) -> np.ndarray:
    is_mark = script_ids == _COMBINING_MARK
    if not is_mark.any():
        return script_ids
    inherited = script_ids[
        np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script_ids))))
    ]
    inherited[inherited == _COMBINING_MARK] = _NON_LETTER
    return inherited


def _hash_ngrams(lowercase: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    letters = lowercase * in_word
    ngrams = np.empty((NUM_NGRAM_ORDERS, len(letters)), np.intp)
    prefix_hashes = np.zeros(len(letters), np.uint32)
    for order in range(NUM_NGRAM_ORDERS):
        hashes = (prefix_hashes + letters) * _HASH_MULTIPLIER
        ngrams[order] = hashes >> 16
        prefix_hashes[1:] = (hashes * in_word)[:-1]
    return ngrams
