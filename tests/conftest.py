from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from formbook.session import start_session
from formbook.sources.warehouse import Warehouse
from tests.league import generate_league_tables, write_league

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A zone with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The shared dataset, large enough that skew handling splits the most common player name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small dataset with rows for every kind of edge case."""
    return write_league(tmp_path_factory.mktemp("league"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small dataset, with a stat line and a prop line duplicated to skew all their keys."""
    tables = generate_league_tables()
    stat_lines, prop_lines = tables["weekly_stats"], tables["prop_lines"]
    get_game_key = itemgetter("player_display_name", "recent_team", "season", "week")
    heavy_prop_key, *other_keys = map(
        itemgetter("player", "team", "season", "week"), prop_lines
    )
    heavy_stat_line = next(
        line
        for line in stat_lines
        if get_game_key(line) in set(other_keys) - {heavy_prop_key}
    )
    stat_lines += [heavy_stat_line | {"row_id": 100_000 + i} for i in range(9000)]
    prop_lines += [prop_lines[0] | {"line_id": 100_000 + i} for i in range(9000)]
    return write_league(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
