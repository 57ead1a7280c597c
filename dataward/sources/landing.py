"""Landing raw feeds and delivered files as all-text rows with an arrival order.

A staging table must never reject a row, so every column is landed as text
exactly as received (only rendered, never trimmed or validated). Spark has no
stable row order, so arrival order is recorded once, at landing, from the
file order and each row's position in its file, before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.session import new_run_dir

# Row positions within one file stay below 2**40; the file's rank fills the bits above.
ROW_BITS = 40


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render one value as text: integers and decimals in plain decimal
    (decimals keep their scale, e.g. ``3.50``), timestamps as
    ``yyyy-MM-dd HH:mm:ss``, dates as ``yyyy-MM-dd``; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def row_position() -> Column:
    """A row's place in its Parquet file."""
    return F.col("_metadata.row_index")


def record_position() -> Column:
    """A number that grows with the records of a text file, and is unique in it.

    Text files have no row index. Spark reads them in stretches, and counts the
    rows of a task from zero. A task reads no more bytes than a stretch may
    have, unless it reads a single file's only one, and a record takes at least
    one byte. So a stretch's first byte plus the count stays below the first
    byte of the next stretch.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.col("_metadata.file_block_start") + in_task


def with_arrival_seq(df: DataFrame, name: str = "arrival_seq", position: Column | None = None, first_rank: int = 0) -> DataFrame:
    """Add a unique ``long`` that follows file order, then row order in the file.

    ``df`` must be a direct file scan (it reads the hidden ``_metadata``
    column), of Parquet files unless ``position`` is given. The files are those
    that Spark has listed to plan the scan, ranked by path. The ranks are
    stored, so Spark knows their size and picks the join that suits it. The
    rank, from ``first_rank`` on, fills the bits above the row position.
    """
    spark = df.sparkSession
    paths = sorted(urlparse(p).path for p in df.inputFiles())
    folder = new_run_dir(spark, "file-order")
    spark.createDataFrame(list(enumerate(paths, first_rank)), "_file_rank long, _file string").write.parquet(folder)
    ranks = spark.read.parquet(folder)
    scanned = df.withColumn("_file", F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))).withColumn(
        "_row", row_position() if position is None else position
    )
    seq = F.shiftleft(F.col("_file_rank"), ROW_BITS) + F.col("_row")
    return scanned.join(ranks, "_file").withColumn(name, seq).drop("_file", "_row", "_file_rank")


def stage_raw(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Land ``df`` (a direct file scan) as text columns plus ``arrival_seq``."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [as_text(F.col(c), types[c]).alias(c) for c in columns]
    return with_arrival_seq(df).select("arrival_seq", *texts)


# Stands for a quoted empty CSV value while a file is read: a character that no text may hold.
_EMPTY = "\uffff"
UNREADABLE = "unreadable"

_OPTIONS = {
    # Quotes in values are doubled; quoted values may hold line breaks. A header
    # that differs from the declared columns is an error, not a silent mix-up.
    "csv": {"header": True, "enforceSchema": False, "multiLine": True, "lineSep": "\n", "escape": '"', "emptyValue": _EMPTY},
    "json": {},
}


def _read_files(spark: SparkSession, form: str, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, UNREADABLE]])
    reader = spark.read.format(form).options(mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE, **_OPTIONS[form])
    return reader.schema(schema).load(path)


def land_files(spark: SparkSession, deliveries: dict[str, str], columns: dict[str, str]) -> DataFrame:
    """Records of delivered files as text columns plus ``arrival_seq``,
    ``source_format`` and ``unreadable``.

    ``deliveries`` names the folder of each format: ``csv`` (with a header) or
    ``json`` (an object per line). ``columns`` gives each delivered column its
    landed name. A record lands the same whichever format
    carried it: nothing is trimmed, numbers keep their digits, and a missing
    value is NULL while an empty text stays empty, in CSV as ``""``. A record
    that does not fit the columns is kept: ``unreadable`` then holds its raw
    text, and its columns what could be read.
    """
    landed, files = [], 0
    for form, path in deliveries.items():
        scan = _read_files(spark, form, path, list(columns))
        rows = with_arrival_seq(scan, "_landed", record_position(), files)
        files += len(scan.inputFiles())
        values = {c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) if form == "csv" else F.col(c) for c in columns}
        texts = [values[c].alias(name) for c, name in columns.items()]
        landed.append(rows.select(F.col("_landed").alias("arrival_seq"), *texts, F.lit(form).alias("source_format"), UNREADABLE))
    return reduce(DataFrame.unionByName, landed)
