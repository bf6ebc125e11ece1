from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formbook.llm.syncmers import (
    SyncmerConfig,
    characters,
    fingerprint_texts,
    match_passages,
)
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
    words_of,
)


def chained_hash(values: list[bytes]) -> int:
    """Reproduce Spark's multi-column xxhash64, where each column's hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return seed - (seed >> 63 << 64)


def brute_force(tokens: list[str], k: int, s: int) -> list[tuple[int, int]]:
    anchors = []
    for position in range(len(tokens) - k + 1):
        kmer = [token.encode() for token in tokens[position : position + k]]
        smer_hashes = [
            chained_hash(kmer[start : start + s]) for start in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            hash_bytes = [
                h.to_bytes(8, "little", signed=True) for h in smer_hashes[::s]
            ]
            anchors.append((position, chained_hash(hash_bytes)))
    return anchors


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [(SyncmerConfig(), words_of), (SyncmerConfig(12, 4, characters), list)],
)
def test_anchors_match_brute_force_and_have_bounded_gaps(spark, syncmers, split):
    texts = [
        *(generate_text(num_words, num_words) for num_words in (0, 1, 5, 6, 7, 400)),
        "a " * 30,
        "🙂\n" * 20,
    ]
    actual = (
        make_text_df(spark, texts)
        .select("text", syncmers.anchors(F.col("text")))
        .collect()
    )
    for text, anchors in actual:
        assert list(map(tuple, anchors)) == brute_force(
            split(text), syncmers.k, syncmers.s
        )
        positions = [
            -1,
            *(anchor.position for anchor in anchors),
            len(split(text)) - syncmers.k + 1,
        ]
        assert all(
            b - a <= syncmers.k - syncmers.s for a, b in zip(positions, positions[1:])
        )


def test_similarity_reflects_text_overlap_even_without_whitespace(spark):
    first, second, third = (generate_text(seed, 600) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + i * 7) for i in range(1800))
    pairs = [
        (first, first.replace(" ", "\n ")),
        (None, ""),
        (f"{first} {second}", f"{third} {first}"),
        (cjk_text[:1200], cjk_text[600:]),
        (first, second),
        ("short", "brief"),
    ]
    pairs_df = make_docs_df(spark, pairs, "text string, other string")
    similarities = [
        row.near_other
        for row in fingerprint_texts(pairs_df, SyncmerConfig(), ["other"]).collect()
    ]
    assert similarities == pytest.approx([1, 1, 1 / 3, 1 / 3, 0, 0], abs=0.04)


def test_edge_case_rows_share_a_fingerprint_only_when_words_match(spark):
    fingerprinted_df = fingerprint_texts(
        with_colliding_columns(make_docs_df(spark, make_edge_case_rows())),
        SyncmerConfig(),
    )
    assert "Exchange" not in physical_plan(fingerprinted_df)
    actual = fingerprinted_df.collect()
    assert Counter(row[:4] for row in actual) == Counter(make_edge_case_rows())
    pairs = {(tuple(words_of(row.text)), tuple(row.fingerprint)) for row in actual}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert_colliding_columns_preserved(actual, replaced=["fingerprint"])


def test_repeated_passage_is_matched_to_its_first_occurrence(spark):
    passage = generate_text(-1, 60)
    rows = [
        (i, f"{generate_text(i + 2, i % 50)} {passage} {generate_text(i + 900, 9)}")
        for i in range(5, 400)
    ]
    rows += [rows[1], (None, passage), (0, None), (1, generate_text(2000, 80))]
    matches = match_passages(
        make_docs_df(spark, rows, "doc_id long, text string"), SyncmerConfig()
    ).collect()
    assert sorted(row.doc_id for row in matches) == list(range(6, 400))
    for row in matches:
        assert (row.origin_id, row.start - row.origin_start) == (5, row.doc_id % 50 - 5)
        assert row.end - row.start >= 60 - 2 * 3


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(make_text_df(spark, []), SyncmerConfig()).isEmpty()
    assert match_passages(make_text_df(spark, []), SyncmerConfig()).isEmpty()
