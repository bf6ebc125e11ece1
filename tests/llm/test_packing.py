import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formbook.llm import queries, tokens
from formbook.llm.batches import sizes_to_offsets
from formbook.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    part,
    place_pieces,
)
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
)

FRAGMENTS = [
    *"aZsté9.,'<|字🙂\x00\x1c\x85\xa0\u2003\u3000\t\n\r",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += ["<|endoftext", "|>", " the", "’"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.default_tokenizer_file()


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> tokens.Encoder:
    return tokens.Encoder(Path(tokenizer_file).read_text())


def group_pieces(pieces: list, group_col: str, offset_col: str) -> list[list]:
    """Group pieces by example or sequence, sort them by offset, and assert they are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        expected_offsets = accumulate((piece.length for piece in group[:-1]), initial=0)
        assert [piece[offset_col] for piece in group] == list(expected_offsets)
    return list(groups.values())


def decode_token_ids(pieces: list) -> tuple[int, ...]:
    return tuple(np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist())


def assert_within_limits(limits: SequenceLimits, pieces: list) -> None:
    for sequence in group_pieces(pieces, "sequence_id", "offset"):
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    ids, starts = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(starts)] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_other_tokenizers_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 500)
    monkeypatch.setattr(tokens, "_WORDS_PER_STEP", 300)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    text = generate_text(1, 2000)
    ids, _ = tokens.Encoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    # Two long examples with one loss token each, and two shorter ones with only loss tokens.
    loss_mask = [0, 0, 0, 0, 0, 1] * 2 + [1, 1, 1, 1] * 2
    placements = place_pieces(
        sizes_to_offsets([6, 6, 4, 4]),
        sizes_to_offsets(loss_mask),
        SequenceLimits(10, 4, 5),
    )
    sequence_ids = placements[:, 1].tolist()
    assert sorted(sequence_ids[:2]) == sorted(sequence_ids[2:]) == [0, 1]
    assert placements[:, 2].tolist() == [4, 4, 0, 0]


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=30), min_size=1, max_size=20),
    st.builds(
        SequenceLimits, st.integers(1, 16), st.integers(1, 4), st.integers(1, 16)
    ),
    st.none() | st.integers(1, 5),
)
def test_every_token_is_placed_once_within_all_limits(examples, limits, cut_for_gap):
    example_starts = sizes_to_offsets(list(map(len, examples)))
    cumulative_loss = sizes_to_offsets(sum(examples, []))
    piece_starts, sequence_ids, offsets = place_pieces(
        example_starts, cumulative_loss, limits, cut_for_gap
    ).T
    boundaries = np.append(piece_starts, example_starts[-1])
    assert set(example_starts) <= set(boundaries) and (np.diff(boundaries) > 0).all()
    for sequence_id in range(sequence_ids.max() + 1):
        piece_indices = np.flatnonzero(sequence_ids == sequence_id)
        piece_indices = piece_indices[np.argsort(offsets[piece_indices])]
        *expected_offsets, size = sizes_to_offsets(np.diff(boundaries)[piece_indices])
        assert (
            offsets[piece_indices].tolist() == expected_offsets
            and 0 < size <= limits.tokens
        )
        assert len(piece_indices) <= limits.segments
        assert (
            np.diff(cumulative_loss[boundaries])[piece_indices].sum()
            <= limits.loss_tokens
        )


def test_edge_cases_round_trip_without_shuffle(spark, tokenizer_file, encode):
    limits = SequenceLimits(128, 4, 128)
    docs_df = with_colliding_columns(make_docs_df(spark, make_edge_case_rows()))
    packed_df = pack_examples(
        docs_df, tokenizer_file, limits, cut_for_gap=8, pool_bytes=1000
    )
    assert "Exchange" not in physical_plan(packed_df)
    pieces = packed_df.collect()
    assert_within_limits(limits, pieces)
    examples = group_pieces(pieces, "example", "start")
    assert Counter(
        (example[0].doc_id, decode_token_ids(example)) for example in examples
    ) == Counter(
        (doc_id, (*encode(text), 0)) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert all(
        {piece.doc_tokens for piece in example} == {len(decode_token_ids(example))}
        for example in examples
    )


def test_instruction_examples_are_not_split_and_prompts_are_masked_from_loss(
    spark, tokenizer_file, encode
):
    # Synthetic prompts and answers.
    rng = random.Random(0)
    rows = [
        (i, *(generate_text(i, rng.randint(0, max_words)) for max_words in (25, 10)))
        for i in range(200)
    ]
    rows += [(200, None, None)]
    chats_df = make_docs_df(
        spark, rows, "doc_id long, prompt string, answer string"
    ).coalesce(1)
    limits = SequenceLimits(256, 5, 80)
    parts = F.array(part(F.col("prompt"), False), part(F.col("answer")))
    packed_df = pack_examples(chats_df, tokenizer_file, limits, parts=parts, end_id=7)
    pieces = sorted(packed_df.collect())
    assert_within_limits(limits, pieces)
    for piece, (_, prompt, answer) in zip(pieces, rows, strict=True):
        assert decode_token_ids([piece]) == (*encode(prompt), *encode(answer), 7)
        assert list(piece.loss_mask) == [0] * len(encode(prompt)) + [1] * (
            len(encode(answer)) + 1
        )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, limits, 9).collect()
    }
    assert (
        len(sequences)
        < 1.15 * sum(piece.loss_tokens for piece in pieces) / limits.loss_tokens
    )
    for group in group_pieces(pieces, "sequence_id", "offset"):
        sequence = sequences[group[0].sequence_id]
        ids = decode_token_ids(group)
        assert decode_token_ids([sequence]) == (*ids, *[9] * (256 - len(ids)))
        assert sequence.loss_mask == b"".join(piece.loss_mask for piece in group).ljust(
            256, b"\0"
        )

    reordered_df = chats_df.sortWithinPartitions(F.desc("doc_id"))
    repacked_df = pack_examples(
        reordered_df, tokenizer_file, limits, parts=parts, end_id=7
    )
    assert sorted(repacked_df.collect()) == pieces


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack_examples(
        make_text_df(spark, []), tokenizer_file, SequenceLimits()
    ).isEmpty()


def test_query_packs_shared_dataset_with_minimal_padding(spark, data_dir, encode):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    token_ids_by_doc = {
        row.doc_id: np.array([*encode(row.text), 0], "<u4") for row in docs
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    assert_within_limits(queries.SEQUENCE_LIMITS, pieces)
    total_tokens = sum(
        piece.length
        for example in group_pieces(pieces, "doc_id", "start")
        for piece in example
    )
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
