"""Pack tokenized examples into training sequences using vector bin packing.

A sequence has three capacity dimensions: tokens, segments and loss tokens (those included in the
loss). It is filled greedily: of the pieces that fit, each step picks the one whose demand vector
has the largest dot product with the remaining capacity, with scarcer dimensions weighted higher.
The dot product is discounted by the angle between the vectors. Otherwise large pieces would be
placed first, and the leftover small ones would hit the segment limit.

Each task tokenizes and packs its own rows in bounded pools, so neither text nor tokens are
shuffled. Rows are sorted within each partition first, so task retries produce the same sequences.
Examples from different partitions never share a sequence; repartition first to mix them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import (
    split_batch_by_size,
    sizes_to_offsets,
    use_small_batches,
)
from formbook.llm.columns import null_to_empty
from formbook.llm.tokens import Encoder

_PIECE_SCHEMA = (
    "doc_id long, example long, start long, length long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary, loss_mask binary"
)
_ID_BYTES = 4


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive")


def part(text: Column, include_in_loss: Column | bool = True) -> Column:
    """Build one part of an example, such as a prompt (masked from the loss) or an answer."""
    return F.struct(text.alias("text"), F.lit(include_in_loss).alias("bears_loss"))


def pack_examples(
    df: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits,
    *,
    parts: Column | None = None,
    end_id: int = 0,
    cut_for_gap: int | None = None,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its position in a sequence.

    Each input row is one example, given as an array of ``parts`` (by default, ``text`` as a single
    part). The parts' tokens are concatenated and followed by ``end_id``, which is included in the
    loss. An example that exceeds a limit on its own is split into pieces. If ``cut_for_gap`` is
    set, a piece is also split to fill a gap of at least that many tokens when no whole piece fits,
    which suits plain documents. Examples are packed in pools of at most ``pool_bytes`` of text,
    each from a single Arrow batch.

    Each output row contains the example's ``doc_id``, ID (``example``) and ``doc_tokens``; the
    piece's ``start`` within the example, ``length`` and ``loss_tokens``; its ``sequence_id`` and
    ``offset`` (pieces are contiguous); its token ``ids`` as little-endian uint32 values; and a
    ``loss_mask`` with one byte per token.

    Null texts and null parts are treated as empty, so their example contains only ``end_id``.
    Duplicate rows and rows with a null ``doc_id`` are separate examples. Empty input returns no
    pieces.
    """
    if cut_for_gap is not None and cut_for_gap < 1:
        raise ValueError("cut_for_gap must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = next_sequence_id = None
        for batch in batches:
            if encoder is None:
                encoder = Encoder(tokenizer_json)
                next_sequence_id = batch["example"][0].as_py()
            for examples in split_batch_by_size(batch, batch["bytes"], pool_bytes):
                pool = _tokenize(examples["parts"], encoder, end_id)
                placements = place_pieces(
                    pool.starts, pool.loss_before, limits, cut_for_gap
                )
                yield _build_piece_batch(examples, pool, placements, next_sequence_id)
                next_sequence_id += int(placements[:, 1].max()) + 1

    use_small_batches(df.sparkSession)
    raw_parts = (
        F.array(part(F.col("text"))) if parts is None else F.coalesce(parts, F.array())
    )
    cleaned_parts = F.transform(
        raw_parts,
        lambda x: part(
            F.make_valid_utf8(null_to_empty(x["text"])),
            F.coalesce(x["bears_loss"], F.lit(False)),
        ),
    )
    text_bytes = F.aggregate(
        "parts", F.lit(0), lambda acc, x: acc + F.octet_length(x["text"])
    )
    return (
        df.select(F.col("doc_id").cast("long"), cleaned_parts.alias("parts"))
        .sortWithinPartitions(F.xxhash64("doc_id"), "parts")
        .withColumns({"bytes": text_bytes, "example": F.monotonically_increasing_id()})
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and ``loss_mask`` and segment ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids", "loss_mask")))

    def concat_and_pad(name: str, padding: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("pieces")[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(
            concatenated, F.lit(limits.tokens * len(padding)), F.lit(padding)
        ).alias(name)

    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", pad_id.to_bytes(_ID_BYTES, "little")),
            concat_and_pad("loss_mask", bytes(1)),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def place_pieces(
    example_offsets: np.ndarray,
    loss_prefix_sum: np.ndarray,
    limits: SequenceLimits,
    cut_for_gap: int | None = None,
) -> np.ndarray:
    """Pack one pool and return a (start token, sequence, offset) row per piece, sorted by start.

    ``example_offsets`` holds the examples' token offsets within the pool, and ``loss_prefix_sum``
    holds the number of loss tokens before each position.
    """
    starts, ends = _split_to_limits(example_offsets, loss_prefix_sum, limits)
    is_full = ends - starts == limits.tokens
    placements = [
        (start, sequence_idx, 0) for sequence_idx, start in enumerate(starts[is_full])
    ]
    starts, ends = starts[~is_full], ends[~is_full]

    capacity = np.array(astuple(limits), float)
    demand = np.array(
        [
            ends - starts,
            np.ones(len(ends)),
            loss_prefix_sum[ends] - loss_prefix_sum[starts],
        ]
    )
    scarcity = demand.sum(axis=1) / capacity
    weights = scarcity / capacity**2
    sequence_idx, remaining_capacity = len(placements), capacity.copy()
    while len(starts):
        free_tokens, free_segments, free_loss_tokens = remaining_capacity.tolist()
        alignment = _alignment_scores(demand, remaining_capacity, weights)
        fits = (demand[0] <= free_tokens) & (demand[2] <= free_loss_tokens)
        best = (alignment * fits).argmax()
        if free_segments and fits[best]:
            placements.append((starts[best], sequence_idx, limits.tokens - free_tokens))
            remaining_capacity -= demand[:, best]
            starts[best], demand[:, best] = starts[-1], demand[:, -1]
            starts, demand = starts[:-1], demand[:, :-1]
            continue
        if (
            cut_for_gap
            and free_segments
            and min(free_tokens, free_loss_tokens) >= cut_for_gap
        ):
            best = alignment.argmax()
            start = starts[best]
            split_point = _max_piece_end(
                start, loss_prefix_sum, int(free_tokens), int(free_loss_tokens)
            )
            placements.append((start, sequence_idx, limits.tokens - free_tokens))
            demand[:, best] -= (
                split_point - start,
                0,
                loss_prefix_sum[split_point] - loss_prefix_sum[start],
            )
            starts[best] = split_point
        sequence_idx, remaining_capacity = sequence_idx + 1, capacity.copy()
    return np.array(sorted(placements), np.int64)


def _alignment_scores(
    demand: np.ndarray, remaining_capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score each demand in proportion to its weighted dot product with the capacity times cos^8."""
    dot_product = (weights * remaining_capacity) @ demand
    squared_cosine = np.square(dot_product) / (weights @ np.square(demand))
    return dot_product * np.square(np.square(squared_cosine))


def _split_to_limits(
    example_offsets: np.ndarray, loss_prefix_sum: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    split_points = [example_offsets]
    starts = example_offsets[:-1]
    ends = example_offsets[1:]
    while len(starts):
        max_ends = _max_piece_end(
            starts, loss_prefix_sum, limits.tokens, limits.loss_tokens
        )
        starts = max_ends[max_ends < ends]
        ends = ends[max_ends < ends]
        split_points.append(starts)
    boundaries = np.sort(np.concatenate(split_points))
    return boundaries[:-1], boundaries[1:]


def _max_piece_end(
    start: np.ndarray,
    loss_prefix_sum: np.ndarray,
    max_tokens: int,
    max_loss_tokens: int,
) -> np.ndarray:
    """Return the largest end offset that keeps a piece within the token and loss token limits."""
    loss_limit_end = (
        np.searchsorted(
            loss_prefix_sum, loss_prefix_sum[start] + max_loss_tokens, "right"
        )
        - 1
    )
    return np.minimum(start + max_tokens, loss_limit_end)


@dataclass(frozen=True)
class _TokenPool:
    """The concatenated tokens of a pool of examples."""

    ids: np.ndarray
    bears_loss: np.ndarray
    loss_before: np.ndarray
    starts: np.ndarray


def _tokenize(examples: pa.ListArray, encoder: Encoder, end_id: int) -> _TokenPool:
    texts, loss_flags = examples.flatten().flatten()
    ids, part_starts = encoder.encode(texts)
    loss_mask = np.repeat(
        loss_flags.to_numpy(zero_copy_only=False), np.diff(part_starts)
    )
    starts = part_starts[sizes_to_offsets(examples.value_lengths().to_numpy())]
    ids = np.insert(ids, starts[1:], end_id)
    loss_mask = np.insert(loss_mask, starts[1:], True)
    return _TokenPool(
        ids, loss_mask, sizes_to_offsets(loss_mask), starts + np.arange(len(starts))
    )


def _build_piece_batch(
    examples: pa.RecordBatch,
    pool: _TokenPool,
    placements: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    starts, sequence_idx, offsets = placements.T
    boundaries = np.append(starts, len(pool.ids))
    example_idx = np.searchsorted(pool.starts, starts, "right") - 1

    def split_to_binary(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(boundaries * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].take(example_idx),
            "example": examples["example"].take(example_idx),
            "start": starts - pool.starts[example_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(pool.starts)[example_idx],
            "loss_tokens": np.diff(pool.loss_before[boundaries]),
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offsets,
            "ids": split_to_binary(pool.ids.astype("<u4", copy=False)),
            "loss_mask": split_to_binary(pool.bears_loss.view(np.uint8)),
        }
    )
