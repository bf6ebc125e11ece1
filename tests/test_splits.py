import math

import pytest
from pyspark.sql import functions as F

from formbook.operators import splits
from formbook.operators.splits import (
    choose_holdout,
    recent_seasons_condition,
    seeded_sample_condition,
)
from formbook.queries.training import split_seeded_random
from formbook.sources.literals import create_small_df


def chosen(df, condition):
    return {row.id for row in df.where(condition).collect()}


@pytest.mark.parametrize(
    ("size", "share", "expected"),
    [
        (11, 0.2, 3),
        (15, 0.2, 3),
        (100, 0.07, 7),
        (1, 0.2, 1),
        (0, 0.2, 0),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_sample_size_is_exact_and_rounded_up(spark, size, share, expected):
    df = spark.range(size)
    assert len(chosen(df, seeded_sample_condition(df, ["id"], share))) == expected


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500)
    shuffled_df = spark.range(499, -1, -1).repartition(7)
    sampled_ids = chosen(df, seeded_sample_condition(df, ["id"]))
    assert sampled_ids == chosen(
        shuffled_df, seeded_sample_condition(shuffled_df, ["id"])
    )
    assert sampled_ids != chosen(df, seeded_sample_condition(df, ["id"], seed=43))


def test_multi_pass_threshold_search_selects_same_rows(spark, monkeypatch):
    df = spark.range(3000)
    sampled_ids = chosen(df, seeded_sample_condition(df, ["id"]))
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    assert chosen(df, seeded_sample_condition(df, ["id"])) == sampled_ids


def test_rows_with_duplicate_keys_stay_in_same_split(spark):
    df = spark.range(10_000).withColumn("key", F.lit("same"))
    assert len(chosen(df, seeded_sample_condition(df, ["key"]))) == 10_000


def test_rejects_out_of_range_sample_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        seeded_sample_condition(spark.range(1), ["id"], 1.5)


def test_recent_seasons_uses_numeric_cutoff_and_excludes_null_seasons(spark):
    df = create_small_df(
        spark, enumerate([2020, 2021, 2023, 2023, None]), "id long, season long"
    )
    is_test, n_test = recent_seasons_condition(df)
    assert (chosen(df, is_test), chosen(df, ~is_test), n_test) == ({2, 3}, {0, 1, 4}, 2)


@pytest.mark.parametrize("recent_rows", [200, 199])
def test_holdout_under_200_rows_falls_back_to_random_split(spark, recent_rows):
    df = spark.range(600).selectExpr(
        "id", f"if(id < {recent_rows}, 2022, 2020) + id % 2 AS season"
    )
    sampled_ids = chosen(df, seeded_sample_condition(df, ["id"]))
    assert chosen(df, choose_holdout(df, ["id"])) == (
        set(range(200)) if recent_rows == 200 else sampled_ids
    )
    assert chosen(df, choose_holdout(df.drop("season"), ["id"])) == sampled_ids


def test_random_split_is_balanced_across_seasons_and_weeks(spark, data_dir):
    split_pdf = split_seeded_random(spark, data_dir).toPandas()
    is_test = split_pdf.split == "test"
    assert split_pdf.row_id.is_unique and is_test.sum() == math.ceil(len(split_pdf) / 5)
    for col_name in ("season", "week"):
        groups = is_test.groupby(split_pdf[col_name])
        assert ((groups.mean() - 0.2).abs() <= 2 / groups.size() ** 0.5).all()
