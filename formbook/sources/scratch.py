"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, enables column pruning in later
passes, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from formbook.errors import FormbookError
from formbook.sources.files import resolve_hadoop_path
from formbook.sources.parquet import compact_writer, plain_encoding_options

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SPLIT_COL = "_apart"
# Below this size, per-file overhead outweighs the gain in parallelism.
_MIN_ROWS_PER_FILE = 50_000


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty temporary directory that is deleted when the Spark application exits."""
    temp_dir = _create_temp_dir(spark, _get_shared_root(spark))
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty temporary directory that is deleted when the ``with`` block exits."""
    temp_dir = create_scratch_dir(spark)
    try:
        yield temp_dir
    finally:
        _remove_temp_dir(spark, temp_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame to Parquet for the lifetime of the application."""
    return _write_and_read(frame, create_scratch_dir(frame.sparkSession))


def materialize_numeric(frame: DataFrame, split_condition: Column) -> DataFrame:
    """Like :func:`materialize`, but tuned for a table that consists mostly of computed doubles.

    Rows matching ``split_condition`` are written to separate files, so a query for only those rows
    can skip the other files using Parquet statistics.
    """
    spark = frame.sparkSession
    flagged_df = frame.withColumn(_SPLIT_COL, split_condition)
    path = f"{create_scratch_dir(spark)}/rows"
    with compact_writer(flagged_df) as writer:
        writer.options(**plain_encoding_options(frame)).partitionBy(_SPLIT_COL).parquet(
            path
        )
    return spark.read.schema(flagged_df.schema).parquet(path).drop(_SPLIT_COL)


@contextmanager
def staged(frame: DataFrame, row_count: int | None = None) -> Iterator[DataFrame]:
    """Materialize the DataFrame to Parquet for the duration of the ``with`` block.

    If ``row_count`` is given, each file is capped at one core's share of the rows, so later passes
    use all cores even if the source was not splittable.
    """
    with passing_folder(frame.sparkSession) as temp_dir:
        yield _write_and_read(frame, temp_dir, row_count)


def _write_and_read(
    frame: DataFrame, temp_dir: str, row_count: int | None = None
) -> DataFrame:
    with compact_writer(frame) as writer:
        if row_count is not None:
            rows_per_core = (
                row_count // frame.sparkSession.sparkContext.defaultParallelism + 1
            )
            writer.option("maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE))
        writer.parquet(f"{temp_dir}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{temp_dir}/rows")


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir.rstrip('/')}/formbook-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    return temp_dir


def _remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Delete a directory that :func:`_create_temp_dir` created for the same ``with`` block."""
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise FormbookError(
        f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )
