"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from formbook.markets import MARKETS
from formbook.operators.medians import build_column_sketches
from formbook.plans.audits import find_name_id_conflicts, quarantine_bad_keys
from formbook.plans.features import history_features
from formbook.queries.histories import defense_allowed_rolling, supplier_week_history
from formbook.queries.inputs import load_history_seasons
from formbook.queries.loading_steps import elapsed_days, home_flag
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import ARCHIVE
from tests.helpers import configured, physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "Python",
    "Broadcast",
)


@pytest.fixture(scope="module")
def seasons(spark, data_dir):
    return load_history_seasons(spark, data_dir)


@pytest.fixture
def nothing_is_small(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_feature_plan_has_no_unscalable_operators(seasons, nothing_is_small):
    plan = physical_plan(history_features(seasons, MARKETS))
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]
    assert plan.count("SortMergeJoin") == 2


def test_feature_plan_final_shuffle_is_by_player(seasons, nothing_is_small):
    plan = physical_plan(history_features(seasons, MARKETS))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan)[0] == "player"


def test_feature_plan_on_staged_seasons_does_not_scan_raw_feeds(seasons):
    with seasons.held() as staged_seasons:
        input_files = history_features(staged_seasons, MARKETS).inputFiles()
    assert input_files and not [path for path in input_files if "weekly_" in path]


def test_home_flag_aggregates_before_joining_lines(spark, data_dir, nothing_is_small):
    plan = physical_plan(home_flag(spark, data_dir))
    assert plan.count("SortMergeJoin") == 1 and "hashpartitioning(row_id" not in plan


@pytest.mark.parametrize("query", [home_flag, elapsed_days])
def test_skewed_team_week_is_salted(spark, crowded_dir, query):
    assert "_salt" in physical_plan(query(spark, crowded_dir))


def test_skewed_player_name_is_salted(spark):
    lines = spark.range(9000).selectExpr(
        "'Team' AS player", "id AS player_id", "2024 AS season"
    )
    conflicts_df = find_name_id_conflicts(lines)
    assert (
        "_salt" in physical_plan(conflicts_df)
        and conflicts_df.filter("ids_for_name = 9000").count() == 9000
    )


def test_skewed_file_year_is_salted_in_quarantine(spark, warehouse):
    raw_df = spark.range(9000).selectExpr(
        "id AS row_id", "2016 AS file_year", "'2016' AS season", "'PO' AS week"
    )
    raw_df.write.parquet(warehouse.path("raw/weekly_archive.parquet"))
    feed = Catalog(spark, warehouse.path("raw")).feed(ARCHIVE)
    invalid_df = quarantine_bad_keys(feed, warehouse.table("quarantine"))
    assert (
        "_salt" in physical_plan(invalid_df)
        and invalid_df.filter("file_rows = 9000").count() == 9000
    )


def test_skewed_brand_week_is_salted(spark, tmp_path):
    items = spark.range(9000).selectExpr(
        "id AS l_suppkey",
        "0L AS l_partkey",
        "2D AS l_quantity",
        "if(id < 10, DATE '2024-01-01', DATE '2024-01-08') AS l_shipdate",
    )
    parts = spark.range(1).selectExpr("id AS p_partkey", "'only' AS p_brand")
    items.write.parquet(str(tmp_path / "lineitem.parquet"))
    parts.write.parquet(str(tmp_path / "part.parquet"))
    history_df = supplier_week_history(spark, str(tmp_path))
    assert "_salt" in physical_plan(history_df)
    assert dict(history_df.groupBy("brand_l5").count().collect()) == {
        None: 10,
        20.0: 8990,
    }


def test_sketches_are_merged_in_two_stages(spark):
    plan = physical_plan(build_column_sketches(spark.range(100), ["id"]))
    assert (
        "SinglePartition" not in plan and plan.count("Exchange hashpartitioning") == 2
    )


def test_season_filter_is_pushed_down_to_scans(seasons):
    plan = physical_plan(seasons.facts.rows)
    assert (
        "PushedFilters: [In(season" in plan and "PushedFilters: [In(file_year" in plan
    )


def test_scans_prune_unused_columns(spark, data_dir):
    plan = physical_plan(
        defense_allowed_rolling(spark, data_dir).select("receptions_allowed_l3")
    )
    assert (
        "struct<opponent_team:string,season:bigint,week:bigint,receptions:double>"
        in plan
    )
