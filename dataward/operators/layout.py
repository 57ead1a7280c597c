"""Physical layout jobs: rewrite a table so that time-range reads skip data.

Parquet keeps min/max statistics per row group, and Spark skips row groups
(and with them whole files) whose range cannot match a pushed-down filter.
That only helps when the data is clustered by the filtered column, which is
what these jobs arrange. Every job writes to a new location; none rewrites
its input.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.functions.text import size_pretty
from dataward.sources import files

TARGET_FILE_BYTES = 128 * 1024 * 1024


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal; compared with a bare column it is pushed to the scan."""
    return F.lit(value).cast("timestamp_ntz")


def in_time_range(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= column < end``; NULL never qualifies."""
    c = F.col(column)
    return df.where((c >= ts_literal(start)) & (c < ts_literal(end)))


def file_count_for(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES, minimum: int = 1) -> int:
    """How many files of about ``target_bytes`` the data at ``path`` fills."""
    return max(minimum, math.ceil(files.stored_bytes(spark, path) / target_bytes))


EPOCH = datetime(1970, 1, 1)


def skip_key(column: str) -> str:
    """Name of the stored range key that stands in for ``column``."""
    return f"{column}__us"


def epoch_micros(column: str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column, computed
    on wall-clock values, so it does not depend on the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{column}`)")


def micros_of(value: str) -> int:
    """Microseconds since 1970-01-01 of a ``yyyy-MM-dd HH:mm:ss`` wall-clock value."""
    delta = datetime.fromisoformat(value) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def cluster_by(df: DataFrame, column: str, path: str, num_files: int) -> str:
    """Write ``df`` range-partitioned and sorted by ``column``.

    Each output file holds one contiguous, non-overlapping range of
    ``column`` and is sorted inside, so row-group statistics are tight and a
    range filter reads only the files and row groups that overlap it.

    Spark's Parquet reader cannot turn predicates on a ``timestamp_ntz``
    column into row-group filters, so for such a column the files also store
    its epoch microseconds (:func:`skip_key`), a plain ``long`` that the
    reader can skip on; :func:`read_time_range` filters on both.
    """
    key = column
    if dict(df.dtypes)[column] == "timestamp_ntz":
        key = skip_key(column)
        df = df.withColumn(key, epoch_micros(column))
    (
        df.repartitionByRange(num_files, F.col(key).asc_nulls_last())
        .sortWithinPartitions(F.col(key).asc_nulls_last())
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def near_range(key: str, start: str, end: str) -> Column:
    """Skip-key predicate for ``[start, end)``. A file written without the key
    reads it as NULL, so NULL passes and the exact timestamp predicate
    decides; row groups without NULLs are still skipped by their min/max."""
    c = F.col(key)
    return c.isNull() | ((c >= F.lit(micros_of(start))) & (c < F.lit(micros_of(end))))


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, column: str, start: str, end: str) -> DataFrame:
    """Read ``[start, end)`` of ``column`` from a copy written by
    :func:`cluster_by`: the stored range key lets Parquet skip every row group
    outside the range, and the exact predicate on ``column`` decides rows."""
    key = skip_key(column)
    full = T.StructType(schema.fields + [T.StructField(key, T.LongType(), True)])
    df = spark.read.schema(full).parquet(path)
    return in_time_range(df.where(near_range(key, start, end)), column, start, end).select(*schema.fieldNames())


def block_ranges(spark: SparkSession, path: str, column: str, schema: T.StructType | None = None) -> DataFrame:
    """Per stored file: minimum and maximum of ``column`` and its row count."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"), F.col(column).alias("_v"))
        .groupBy("file_path")
        .agg(F.min("_v").alias("min_value"), F.max("_v").alias("max_value"), F.count(F.lit(1)).alias("rows"))
    )


def month_label(column: str) -> Column:
    """The ``yyyy-MM`` month of a timestamp column (NULL for NULL)."""
    return F.date_format(F.col(column), "yyyy-MM")


def partition_by_month(df: DataFrame, column: str, path: str, month_column: str, num_files: int) -> str:
    """Write one folder per month of ``column`` (``month_column=yyyy-MM``).

    Rows are range-partitioned on the timestamp itself into ``num_files``
    balanced, contiguous ranges (Spark samples the column to choose the
    bounds), so each task writes into one or two month folders and no task
    ever receives a whole month, however large a month is. Sorting within a
    task keeps each file's row groups tight in time as well; for a
    ``timestamp_ntz`` column the files also carry the skip key of
    :func:`cluster_by`, so a range covering part of a month skips row groups.
    """
    if dict(df.dtypes)[column] == "timestamp_ntz":
        df = df.withColumn(skip_key(column), epoch_micros(column))
    (
        df.withColumn(month_column, month_label(column))
        .repartitionByRange(num_files, F.col(column).asc_nulls_last())
        .sortWithinPartitions(F.col(column).asc_nulls_last())
        .write.mode("errorifexists")
        .partitionBy(month_column)
        .parquet(path)
    )
    return path


def months_between(start: str, end: str) -> list[str]:
    """The ``yyyy-MM`` labels of every month that [start, end) overlaps."""
    s = datetime.fromisoformat(start)
    e = datetime.fromisoformat(end)
    months, y, m = [], s.year, s.month
    while (y, m) < (e.year, e.month) or ((y, m) == (e.year, e.month) and e > datetime(e.year, e.month, 1)):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def read_month_range(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column: str,
    month_column: str,
    start: str,
    end: str,
) -> DataFrame:
    """Read ``[start, end)`` from a month-partitioned table.

    A filter on the timestamp alone does not prune a derived month folder, so
    the month predicate is added explicitly; only overlapping folders are listed.
    """
    key = skip_key(column)
    full = T.StructType(
        schema.fields + [T.StructField(key, T.LongType(), True), T.StructField(month_column, T.StringType(), True)]
    )
    df = spark.read.schema(full).parquet(path).where(F.col(month_column).isin(months_between(start, end)))
    if isinstance(schema[column].dataType, T.TimestampNTZType):
        df = df.where(near_range(key, start, end))
    return in_time_range(df, column, start, end).drop(key)


def column_statistics(df: DataFrame) -> DataFrame:
    """One row per column: non-NULL and NULL counts, minimum, maximum (as
    text) and an approximate distinct count, computed in one pass."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count(c).alias(f"{f.name}__n"),
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            F.min(c).cast("string").alias(f"{f.name}__min"),
            F.max(c).cast("string").alias(f"{f.name}__max"),
            F.approx_count_distinct(c, 0.02).alias(f"{f.name}__ndv"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"{f.name}__n").alias("non_null"),
            F.col(f"{f.name}__nulls").alias("nulls"),
            F.col(f"{f.name}__min").alias("min_value"),
            F.col(f"{f.name}__max").alias("max_value"),
            F.col(f"{f.name}__ndv").alias("approx_distinct"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def compact(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    register_as: str | None = None,
) -> str:
    """Rewrite ``df`` into similar-sized files and record its statistics.

    The ``rebalance`` hint lets adaptive execution split or merge partitions
    to the advisory size, so files come out evenly sized whatever the input's
    fragmentation. Column statistics are written beside the data
    (``path/_stats``) and, when ``register_as`` is given, the copy is
    registered as an external catalog table and analysed for the optimizer.
    """
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    try:
        data_path = f"{path}/data"
        df.hint("rebalance").write.mode("errorifexists").parquet(data_path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    copy = spark.read.schema(df.schema).parquet(data_path)
    column_statistics(copy).write.mode("errorifexists").parquet(f"{path}/_stats")
    if register_as:
        spark.sql(f"CREATE TABLE {register_as} USING parquet LOCATION '{data_path}'")
        spark.sql(f"ANALYZE TABLE {register_as} COMPUTE STATISTICS FOR ALL COLUMNS")
    return data_path


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def table_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Stored bytes per table, raw and human-readable.

    Sizes come from the file listing (Spark's ``binaryFile`` source with only
    ``path`` and ``length`` selected, so no file content is read).
    """
    parts = []
    for name, path in paths.items():
        glob = path if files.is_dir(spark, path) else f"{path[:-1]}[{path[-1]}]"
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(glob)
            .select("length")
        )
        parts.append(listing.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).select(F.lit(name).alias("table_name"), "bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("bytes").cast("long").alias("bytes"), size_pretty(F.col("bytes")).alias("size"))
