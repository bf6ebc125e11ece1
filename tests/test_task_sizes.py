"""Test that larger inputs increase the number of tasks rather than the rows per task."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from formbook.markets import RUSH_YARDS
from formbook.models.examples import prepare_examples
from formbook.models.forest import fit_forest
from formbook.operators import slicing
from formbook.operators.history import Lag, with_history
from formbook.plans.games import with_home_away_counts
from formbook.sources.scratch import staged
from tests.helpers import configured

ROWS_PER_TASK = 100


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def make_oversized_partition(spark, monkeypatch):
    """Lower the per-task row limit and return a single partition with twice that limit per core."""
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.range(
        2 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism, numPartitions=1
    )


def test_forest_trains_on_all_rows_with_bounded_task_size(spark, monkeypatch):
    training_df = make_oversized_partition(spark, monkeypatch).selectExpr("id AS y")
    monkeypatch.setattr(Pipeline, "fit", lambda _, df: count_rows_per_partition(df))
    sizes = fit_forest(prepare_examples(training_df, RUSH_YARDS, is_test=F.lit(False)))
    assert sum(sizes) == training_df.count() and max(sizes) == ROWS_PER_TASK


def test_home_away_join_has_bounded_task_size(spark, monkeypatch):
    week_exprs = ("1L AS league_id", "2024L AS season", "id % 7 AS week")
    ids = make_oversized_partition(spark, monkeypatch)
    lines = ids.selectExpr(
        *week_exprs, "'current' AS feed", "id AS row_id", "string(id) AS team"
    )
    schedule = ids.selectExpr(
        *week_exprs, "string(id) AS home", "string(-1 - id) AS away"
    )
    with (
        staged(lines) as lines,
        staged(schedule) as schedule,
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        sizes = count_rows_per_partition(
            with_home_away_counts(lines, schedule).filter("home_games = 1")
        )
    assert sum(sizes) == ids.count() and max(sizes) < 2 * ROWS_PER_TASK


def test_history_sort_has_bounded_task_size(spark, monkeypatch):
    df = make_oversized_partition(spark, monkeypatch).selectExpr(
        "id", "id DIV 2 AS player"
    )
    history_df = with_history(df, ["player"], ["id"], [Lag("before", "id")])
    sizes = count_rows_per_partition(history_df.filter("before = id - 1"))
    assert 2 * sum(sizes) == df.count() and max(sizes) < ROWS_PER_TASK
