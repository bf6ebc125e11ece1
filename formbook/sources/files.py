"""JSON I/O and file listing helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search recursively for a non-empty, non-hidden file and return its relative path, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    subfolders = []
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            subfolders.append(name)
        elif status.getLen() > 0:
            return name
    for name in sorted(subfolders, key=lambda name: "=" in name):
        if nested_path := find_first_data_file(spark, f"{folder}/{name}"):
            return f"{name}/{nested_path}"
    return None


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON document at ``path``, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
    )


def hash_file_listing(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def _get_hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
