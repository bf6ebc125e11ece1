"""Parquet write settings that reduce disk usage and run time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CONF_OVERRIDES = {
    # Shuffle files otherwise remain until the next JVM garbage collection, so a multi-step job
    # would need enough disk space for all of its shuffles at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM never JIT-compiles larger methods, so such stages are faster without whole-stage
    # codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each row reads from every column vector in a batch, so the batch should fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "500",
}

# Scopes can run concurrently, so they are reference counted per session: the first to enter applies
# the overrides and the last to exit restores the original config.
_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def compact_writer(frame: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Zstandard writer, with shuffle files cleaned up as soon as the write finishes."""
    with large_pass(frame.sparkSession):
        yield frame.write.option("compression", "zstd")


@contextmanager
def large_pass(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config for processing large, wide tables."""
    with _lock:
        if not _active_scope_counts[spark]:
            _original_conf[spark] = {
                key: spark.conf.get(key) for key in _CONF_OVERRIDES
            }
            _apply_conf(spark, _CONF_OVERRIDES)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _apply_conf(spark, _original_conf.pop(spark))


def plain_encoding_options(frame: DataFrame) -> dict[str, str]:
    """Return writer options that trade disk space for speed on high-cardinality double columns."""
    double_cols = [name for name, dtype in frame.dtypes if dtype == "double"]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_cols
    }
    return dictionary_options | {"parquet.compression.codec.zstd.level": "1"}


def _apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    for key, value in conf.items():
        spark.conf.set(key, value)
