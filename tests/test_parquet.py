import time
from pathlib import Path

import pyarrow.parquet as pq

from formbook.sources.parquet import compact_writer
from tests.helpers import list_data_files

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_overwrite_uses_zstd_and_cleans_up_shuffle_files(spark, warehouse):
    existing_files = list_shuffle_files(spark)
    table = warehouse.table("numbers")
    table.overwrite(spark.range(10_000).repartition(4, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    column_chunks = [
        pq.read_metadata(path).row_group(0).column(0)
        for path in list_data_files(table.path)
    ]
    assert {chunk.compression for chunk in column_chunks} == {"ZSTD"}


def test_overlapping_writers_restore_session_config(spark):
    first = compact_writer(spark.range(1))
    second = compact_writer(spark.range(1))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_writer_temporarily_caps_codegen_method_size_at_jit_limit(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(conf_key)
    with compact_writer(spark.range(1)):
        assert int(spark.conf.get(conf_key)) <= 8000
    assert spark.conf.get(conf_key) == original_value


def test_sequential_ids_are_delta_encoded(spark, warehouse):
    table = warehouse.table("numbers")
    table.overwrite(spark.range(50_000, numPartitions=1))
    [path] = list_data_files(table.path)
    assert (
        "DELTA_BINARY_PACKED" in pq.read_metadata(path).row_group(0).column(0).encodings
    )
    assert table.read().toArrow()["id"].to_pylist() == list(range(50_000))
