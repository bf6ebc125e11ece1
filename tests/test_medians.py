import math
from statistics import median

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.operators import tallies
from formbook.operators.medians import Median, approximate_medians, exact_medians
from formbook.operators.tallies import value_counts
from formbook.sources.literals import create_small_df
from tests.helpers import configured, physical_plan


def test_handles_even_counts_nulls_and_non_finite_values(spark):
    rows = [
        (1.0, None, math.inf),
        (2.0, None, None),
        (3.0, None, None),
        (10.0, math.nan, None),
        (None,) * 3,
    ]
    df = create_small_df(spark, rows, "even double, empty double, endless double")
    assert exact_medians(df, df.columns) == {
        "even": Median(4, 2.5),
        "empty": Median(0, 0.0),
        "endless": Median(1, 0.0),
    }
    assert exact_medians(df.limit(0), ["even"]) == {"even": Median(0, 0.0)}
    assert approximate_medians(df, ["empty"]) == {"empty": Median(0, 0.0)}


@given(
    st.lists(st.tuples(st.integers(-5, 5).map(float), st.integers(1, 4)), min_size=1)
)
def test_weighted_median_matches_median_of_repeated_rows(spark, rows):
    values = [value for value, weight in rows for _ in range(weight)]
    actual = exact_medians(
        create_small_df(spark, rows, "x double, copies long"), ["x"], F.col("copies")
    )
    assert actual == {"x": Median(len(values), median(values))}


def test_handles_more_distinct_values_than_fit_in_one_bucket(spark):
    df = spark.range(400_000).selectExpr(
        "sin(id) * id AS spread", "if(id % 3 = 0, 0, cos(id)) AS lumpy"
    )
    arrow_table = df.toArrow()
    exact = exact_medians(df, df.columns)
    approximate = approximate_medians(df, df.columns)
    for name in df.columns:
        values = arrow_table[name].to_numpy()
        assert exact[name] == Median(400_000, np.median(values))
        assert (values < approximate[name].value).mean() <= 0.501
        assert (values > approximate[name].value).mean() <= 0.501


def test_value_counts_aggregates_across_batches_without_exploding_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "_BYTES_AT_ONCE", 300)
    value_exprs = [
        F.expr("double(id % 2)"),
        F.expr("array(0D, -0D, NULL, double('nan'))[id % 4]"),
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        counts_df = value_counts(spark.range(100, numPartitions=2), value_exprs)
        assert "Generate" not in physical_plan(counts_df)
        assert sorted(counts_df.collect()) == [(0, 0.0, 50), (0, 1.0, 50), (1, 0.0, 50)]
