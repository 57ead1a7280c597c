"""Small metadata operations on the cluster file system (HDFS, S3A, local).

These go through Hadoop's ``FileSystem`` so that they work on whatever storage
the session is configured for. They move only markers and commit records, never
table data.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists.

    Creating without overwrite is what makes a commit record a single-writer
    claim: a second writer of the same record gets an error instead of
    silently replacing it.
    """
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Create ``path`` holding ``value`` as JSON; fails if it exists."""
    write_text(spark, path, json.dumps(value, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str) -> dict:
    """The JSON value held by a small file."""
    return json.loads(read_text(spark, path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under ``path`` (a file or a folder tree)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
