import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.sharding import assign_shards, write_shards
from tests.helpers import configured, physical_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
)


def shard_sizes(rows: list) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shards[shard]) for shard in sorted(shards)]


def test_edge_case_rows_are_assigned_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    sharded_df = assign_shards(
        with_colliding_columns(make_docs_df(spark, make_edge_case_rows())), 3
    )
    rows = sharded_df.collect()
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len(shard_sizes(rows)) <= 3
    assert_colliding_columns_preserved(rows, replaced=["size", "shard"])

    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {(r.shard, r.slot): r.text for r in stored_rows} == {
        (r.shard, r.slot): r.text for r in rows
    }


def test_duplicate_texts_do_not_skew_shards_or_partitions(spark):
    docs_df = make_text_df(
        spark, (generate_text(i if i % 3 else 0, 10) for i in range(6000))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "24"}):
        sharded_df = assign_shards(docs_df, 8)
        assert physical_plan(sharded_df).count("Exchange") == 1
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.005 * min(sizes)
    assert max(Counter(row.task for row in rows).values()) < 2 * len(rows) / 24


def test_custom_key_splits_only_hot_values_across_shards(spark):
    sources = [f"site{i % 500}" if i % 3 else "site2" for i in range(6000)]
    docs_df = make_docs_df(
        spark,
        [(i, generate_text(i, 10), "en", source) for i, source in enumerate(sources)],
    )
    sharded_df = assign_shards(docs_df, 8, key=F.col("source"))
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    ordered_keys = [
        (row.source, row.doc_id)
        for row in sorted(rows, key=lambda r: (r.shard, r.slot))
    ]
    assert ordered_keys == sorted(zip(sources, range(6000), strict=True))
    assert (
        len({(row.source, row.shard) for row in rows if row.source != "site2"}) == 499
    )
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
    assert max(Counter(row.task for row in rows).values()) < 1.1 * len(rows) / 8


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_split_across_shards(spark, doc_id):
    duplicate_row = (doc_id, generate_text(0, 10), "en", "web")
    input_rows = [
        (i, generate_text(i, 10), "en", "web") if i % 3 else duplicate_row
        for i in range(6000)
    ]
    rows = assign_shards(make_docs_df(spark, input_rows), 8).collect()
    assert Counter(row[:4] for row in rows) == Counter(input_rows)
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.005 * min(sizes)


def test_custom_key_orders_shards_and_slots_despite_long_common_prefixes(spark):
    texts = [None, "", *(f"{'é' * 30}/{i * i}" for i in range(2000))]
    rows = assign_shards(
        make_text_df(spark, texts), 4, key=F.col("text"), tolerance=0
    ).collect()
    ordered_texts = [
        row.text or "" for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_texts == sorted(text or "" for text in texts)
    sizes = shard_sizes(rows)
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in rows)


def test_handles_fewer_rows_than_shards(spark):
    assert assign_shards(make_text_df(spark, []), 8).isEmpty()
    assert [
        row.slot for row in assign_shards(make_text_df(spark, ["x"]), 8).collect()
    ] == [0]


def test_document_shards_query_balances_shards_and_colocates_duplicates(
    spark, data_dir
):
    rows = queries.document_shards(spark, data_dir).collect()
    text_by_id = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in text_by_id.items()
    }
    assert len({(text_by_id[row.doc_id], row.shard) for row in rows}) == len(
        set(text_by_id.values())
    )
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(
        row.size for row in rows
    )
