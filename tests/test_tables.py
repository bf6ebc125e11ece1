import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.errors import FormbookError, MissingOutputError
from formbook.sources import files
from formbook.sources.literals import create_small_df
from formbook.sources.scratch import create_scratch_dir, staged
from formbook.sources.tables import Table
from tests.helpers import (
    SimulatedCrash,
    column,
    configured,
    list_data_files,
    list_active_files,
)


@pytest.fixture
def table(spark, warehouse):
    scores_table = warehouse.table("scores", "season")
    scores_table.overwrite(
        create_small_df(
            spark, [(2021, 1), (2022, 2), (2023, 3)], "season long, row_id long"
        ),
        tag=1,
    )
    return scores_table


def test_empty_overwrite_preserves_schema_and_replaces_metadata(spark, table):
    assert table.notes() == {"tag": 1}
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(create_small_df(spark, [], "season long, row_id long"))
    assert table.read().dtypes == [("season", "bigint"), ("row_id", "bigint")]
    assert table.read().isEmpty() and table.notes() == {}


def test_read_fails_without_manifest(spark, warehouse):
    uncommitted_table = warehouse.table("unfinished")
    spark.range(3).write.parquet(uncommitted_table.path)
    with pytest.raises(MissingOutputError, match="missing or half-written"):
        uncommitted_table.read()


def test_overwrite_partitions_can_move_last_row_out_of_partition(table):
    unchanged_files = list_active_files(table, 2021)
    affected_partitions = ["season=2022", "season=2023"]
    table.overwrite_partitions(
        table.read(affected_partitions).withColumn("season", F.lit(2023).cast("long")),
        affected_partitions,
    )
    assert column(table.read(), "season") == [2021, 2023, 2023]
    assert list_active_files(table, 2021) == unchanged_files


def test_overwrite_writes_each_row_once_and_reuses_slots(table):
    initial_files = list_data_files(table.path)
    assert (
        table.overwrite_partitions(
            table.read().withColumn("row_id", F.col("row_id") * 10)
        )
        == 3
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(table.path) - initial_files
        )
        == 3
    )
    for _ in range(2):
        table.overwrite(table.read().withColumn("row_id", F.col("row_id") + 1))
    assert (
        column(table.read(), "row_id") == [12, 22, 32]
        and len(list_data_files(table.path)) == 6
    )


@pytest.mark.parametrize(
    "write", [Table.overwrite, Table.overwrite_partitions, Table.append]
)
def test_crash_before_commit_leaves_table_unchanged(table, monkeypatch, write):
    def simulate_crash(*_):
        raise SimulatedCrash

    updated_df = table.read().withColumn("row_id", F.col("row_id") * 10)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_json", simulate_crash)
        write(table, updated_df, tag=2)
    assert column(table.read(), "row_id") == [1, 2, 3] and table.notes() == {"tag": 1}
    write(table, updated_df, tag=2)
    retained_ids = [1, 2, 3] if write is Table.append else []
    assert column(table.read(), "row_id") == [
        *retained_ids,
        10,
        20,
        30,
    ] and table.notes() == {"tag": 2}


def test_rejects_null_partition_value(table):
    with pytest.raises(Exception, match="has no season"):
        table.overwrite(
            table.read().withColumn("season", F.nullif("season", F.lit(2022)))
        )
    assert column(table.read(), "row_id") == [1, 2, 3]


def test_overwrite_partitions_with_empty_df_clears_partition(table):
    table.overwrite_partitions(table.read().limit(0), table.partitions_at([[2022]]))
    assert column(table.read(), "row_id") == [1, 3]


def test_write_json_replaces_entire_document(spark, tmp_path):
    path = str(tmp_path / "deep/note.json")
    assert files.read_json(spark, path) is None
    for document in ({"name": "Zoë", "x": 0.1 + 0.2}, {}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert not list(tmp_path.glob("deep/_draft*"))


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    with staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(shared_dir).path) and staged_df.count() == 3
    assert not file.parent.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FormbookError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
