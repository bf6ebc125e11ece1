"""Batched Viterbi decoding of word sequences with a constant penalty for each label change."""

from __future__ import annotations

import numpy as np

_CHAIN_SPACING = 61


def decode_spans(
    scores: np.ndarray, is_first: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the best paths, sorted by start.

    ``scores[word, label]`` are integers, ``is_first`` marks the first word of each sequence,
    and ``penalty`` must be positive. Ties go to the lower label.
    """
    relative_scores = _forward_pass(scores, is_first, penalty)
    positions = np.arange(len(scores), dtype=np.int32)[:, None]
    backpointers = np.maximum.accumulate(
        positions * ((relative_scores == -penalty) | is_first[:, None])
    )

    starts, labels = [], []
    ends = np.flatnonzero(np.append(is_first[1:], True))
    while len(ends):
        labels.append((relative_scores[ends] + scores[ends]).argmax(axis=1))
        starts.append(backpointers[ends, labels[-1]])
        ends = starts[-1][~is_first[starts[-1]]] - 1
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    order = np.argsort(starts)
    return starts[order], labels[order]


def _forward_pass(scores: np.ndarray, is_first: np.ndarray, penalty: int) -> np.ndarray:
    """Return the best incoming path score per word and label, relative to the overall best.

    The recurrence quickly becomes independent of its initial state, so chains start in parallel
    from evenly spaced words, each with an initial guess. A chain continues into the next segment
    until its values match those already stored. Once all chains have converged, the recurrence
    holds exactly at every word.
    """
    n_words = len(scores)
    is_continuation = np.append(~is_first, False)[:, None]
    # Relative scores are never positive, so 1 is a sentinel for words no chain has visited.
    relative_scores = np.ones((n_words + 1, scores.shape[1]), scores.dtype)
    cursors = np.arange(0, n_words, _CHAIN_SPACING)
    relative_scores[cursors] = 0
    while len(cursors):
        totals = np.asfortranarray(
            relative_scores.take(cursors, axis=0) + scores.take(cursors, axis=0)
        )
        cursors += 1
        updated = (
            np.maximum(totals - totals.max(axis=1, keepdims=True), -penalty)
            * is_continuation[cursors]
        )
        has_changed = np.asfortranarray(
            updated != relative_scores.take(cursors, axis=0)
        ).any(axis=1)
        relative_scores[cursors] = updated
        cursors = cursors[has_changed & (cursors < n_words)]
    return relative_scores[:n_words]
