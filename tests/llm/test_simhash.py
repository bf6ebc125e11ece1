import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formbook.llm import queries
from formbook.llm.components import connected_components
from formbook.llm.popcount_grid import PopcountGrids, link_near_fingerprints
from formbook.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.helpers import configured
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    find_connected_components,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
    words_of,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = words_of(lower_ascii(text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def cluster_fingerprints(
    fingerprints: list[int], max_distance: int = 3
) -> set[frozenset]:
    values = np.array(
        [fingerprint % (1 << 64) for fingerprint in fingerprints], np.uint64
    )
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return find_connected_components(
        fingerprints, ((fingerprints[a], fingerprints[b]) for a, b in pairs)
    )


def brute_force(rows: list) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    doc_ids, component_ids = defaultdict(list), {}
    for doc_id, fingerprint in doc_fingerprints:
        doc_ids[fingerprint] += [] if doc_id is None else [doc_id]
    for cluster in cluster_fingerprints(list(doc_ids)):
        component_ids |= dict.fromkeys(
            cluster, min((i for f in cluster for i in doc_ids[f]), default=None)
        )
    return Counter(
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    )


def make_rows_with_near_duplicates() -> list[tuple]:
    words = generate_text(500, 700).split()
    edited_texts = [
        " ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(0, 700, 14)
    ]
    return [
        *make_edge_case_rows(),
        *((300 - i, text, None, None) for i, text in enumerate(edited_texts)),
    ]


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_simhash_matches_reference_implementation(width):
    padded_text = f"a{' ' * 200_000}B{' ' * 70_000}"
    for text in [
        "",
        " ",
        "A",
        "a É",
        "a b c",
        "a b c d",
        "a " * 70_000,
        padded_text,
        generate_text(1, 20_000),
    ]:
        assert simhash(text.encode(), width) == reference_simhash(text, width)


@pytest.mark.parametrize("segment_bits", [2, 4])
def test_grid_point_encodes_popcount_of_each_segment(spark, segment_bits):
    df = spark.range(200).select(F.xxhash64("id").alias("value"))
    for value, point in df.select(
        "*", PopcountGrids(3, segment_bits).point(df.value)
    ).collect():
        for offset in range(0, 64, segment_bits):
            popcount = ((value >> offset) % (1 << segment_bits)).bit_count()
            assert (point >> offset) % (1 << segment_bits) == (1 << popcount) - 1


@pytest.mark.parametrize(
    ("grids", "cell_size"),
    [
        (PopcountGrids(3, 4, 1), 40),
        (PopcountGrids(3, 2, 3), 4000),
        (PopcountGrids(1), 300),
    ],
)
def test_grid_join_finds_all_clusters_even_with_oversized_cells(
    spark, grids, cell_size
):
    rng, values = random.Random(1), set()
    for _ in range(400):
        centre = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    values |= {
        centre ^ sum(1 << b for b in rng.sample(range(1, 64, 2), 4)) for _ in range(900)
    }
    values = list(map(signed, values))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        fingerprints_df = make_docs_df(spark, zip(values), "fingerprint long")
        edges = link_near_fingerprints(
            fingerprints_df, grids, max_cell_size=cell_size
        ).collect()
    assert find_connected_components(values, edges) == cluster_fingerprints(
        values, grids.distance
    )


def test_connected_components_of_chains_stars_and_cliques_across_blocks(spark):
    edges = [(i, i + 1) for i in range(600)] + [(-1, -i) for i in range(2, 700)]
    edges += [*combinations(range(1000, 1020), 2), (2001, 2000), (2000, 2001)]
    edges_df = make_docs_df(spark, [*edges, (3000, 3000)], "a long, b long")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = connected_components(edges_df, block_links=200).collect()
    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(nodes, edges)


def test_edge_case_rows_match_brute_force_and_deduplicate_to_one_row_per_group(spark):
    rows = make_rows_with_near_duplicates()
    docs_df = with_colliding_columns(make_docs_df(spark, rows))
    expected = brute_force(rows)
    actual = find_near_duplicates(docs_df).collect()
    assert (
        Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in actual)
        == expected
    )
    representatives = [row for row in actual if row.kept]
    assert len(representatives) < len({row.fingerprint for row in actual})
    assert all(row.doc_id == row.component_id for row in representatives)
    assert sum(row.group_size for row in representatives) == len(rows)

    deduplicated = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row.doc_id for row in representatives
    )
    assert {row[:4] for row in deduplicated} <= set(rows)
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_text_df(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    actual = queries.simhash_groups(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force(docs)
    )
