import pytest
from pyspark.sql import functions as F

from formbook.operators.diff import diff_tables
from formbook.operators.joins import (
    filter_by_keys,
    lookup_join,
    as_of_join,
    skew_safe_inner_join,
    with_validity_range,
)
from formbook.operators.salting import find_heavy_keys
from formbook.sources.literals import create_small_df
from tests.compare import assert_same_rows
from tests.helpers import column, configured, physical_plan

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


def test_null_keys_match_in_filter_by_keys_but_not_in_lookup_join(spark):
    df = create_small_df(
        spark, [(1, "a"), (2, None), (3, "b")], "row_id long, k string"
    )
    lookup_df = create_small_df(spark, [("a", 10), (None, 20)], "k string, v long")
    assert column(lookup_join(df, lookup_df, ["k"]), "v") == [10, None, None]
    assert column(filter_by_keys(df, lookup_df.select("k")), "row_id") == [1, 2]
    assert column(
        filter_by_keys(df, lookup_df.select("k"), present=False), "row_id"
    ) == [3]


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 4 = 0, id, -1) AS k")
    with configured(spark, SMALL_CLUSTER_CONF):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
        aggregated_df = joined_df.groupBy("k").agg(
            F.count("count").alias("n"), F.max("id")
        )
        assert sum(row.n for row in aggregated_df.collect()) == 200_000
    assert "skew=true" in physical_plan(aggregated_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["long", "int"])
def test_salted_join_matches_unsalted_join(spark, how, kind):
    df = spark.range(600).selectExpr(
        "id", "element_at(array(1, 2, NULL, id), int(id % 4) + 1) k"
    )
    lookup_df = spark.range(1, 600, 3).select(
        F.col("id").cast(kind).alias("k"), F.lit("x").alias("v")
    )
    heavy_keys = find_heavy_keys(df, [["k"]], ["id"], min_rows=1)
    assert heavy_keys.found
    salted_df = lookup_join(df, lookup_df, ["k"], how, heavy_keys)
    expected_df = df.join(lookup_df, "k", how).withColumn("k", F.col("k").cast("long"))
    assert_same_rows(salted_df, expected_df.select(*salted_df.columns))


def test_salting_balances_join_partitions_without_aqe(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    lookup_df = spark.range(90_000).selectExpr("id AS k", "-id AS v")
    with configured(
        spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join(
            df, lookup_df, ["k"], heavy=find_heavy_keys(df, [["k"]], ["id"])
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("v"))
            .collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 5


def test_as_of_join_matches_only_strictly_earlier_periods(spark):
    period_cols = ["season", "week"]
    snapshot_rows = [("a", 1, 2, 12), ("a", 1, 9, 19), ("a", 2, 1, 21), (None, 1, 1, 0)]
    snapshots_df = with_validity_range(
        create_small_df(
            spark, snapshot_rows, "k string, season long, week long, v long"
        ),
        ["k"],
        period_cols,
    )
    lookup_keys = [
        ("a", 1, 2),
        ("a", 1, 3),
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 7, 1),
        ("b", 7, 1),
        (None, 7, 1),
    ]
    df = create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(lookup_keys)],
        "row_id long, k string, season long, week long",
    )
    joined_df = as_of_join(df, snapshots_df, ["k"], period_cols)
    assert column(joined_df, "v") == [None, 12, 12, 19, 21, None, None]


def test_diff_tables_detects_inserts_updates_and_deletes(spark):
    schema = "row_id long, name string, x double"
    before = [
        (1, "a", 1.0),
        (2, None, None),
        (3, "a", 1.0),
        (4, "a", None),
        (5, "a", 1.0),
        (6, "old", 6.0),
    ]
    after = [
        (1, "a", 1 + 1e-12),
        (2, None, None),
        (3, "a", 1.1),
        (4, "a", 0.0),
        (5, "A", 1.0),
        (7, None, None),
    ]
    changes_df = diff_tables(
        create_small_df(spark, before, schema),
        create_small_df(spark, after, schema),
        ["row_id"],
    )
    assert sorted(map(tuple, changes_df.collect())) == [
        (3, "update", "a", 1.1),
        (4, "update", "a", 0.0),
        (5, "update", "A", 1.0),
        (6, "delete", "old", 6.0),
        (7, "insert", None, None),
    ]


def test_skew_safe_join_emits_each_pair_once_with_skew_on_either_side(spark):
    left_df = spark.range(9000).selectExpr(
        "id AS a", "if(id < 2, 1, if(id < 6000, 0, id)) AS key"
    )
    right_df = spark.range(9000).selectExpr(
        "id AS b", "if(id < 3, 0, if(id < 7000, 1, id)) AS key"
    )
    heavy_keys_per_side = [
        find_heavy_keys(df, [["key"]], df.columns[:1]) for df in (left_df, right_df)
    ]
    actual_df = skew_safe_inner_join(left_df, right_df, ["key"], *heavy_keys_per_side)
    expected_df = left_df.join(right_df, "key")
    assert all(
        heavy_keys.found[frozenset(["key"])] for heavy_keys in heavy_keys_per_side
    )
    assert sorted(actual_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
