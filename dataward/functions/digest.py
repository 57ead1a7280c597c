"""Order-independent content digests of tables.

Each row is encoded as text (columns in table order, integers in decimal,
dates ``yyyy-MM-dd``, strings unchanged, NULL as ``\\N``, joined by U+001F).
A row's value is the integer spelled by the first 15 hex digits of the MD5 of
that text; a table's digest is the sum of its rows' values as
``decimal(38,0)``. Sums commute, so the digest does not depend on row order or
partitioning, repeated rows add again, and it is computed with an ordinary
partial aggregation. 15 hex digits (60 bits) keep every term a positive
``long``; the decimal sum cannot overflow for any realistic row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_SEPARATOR = "\u001f"
NULL_MARK = "\\N"


def _field_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def row_encoding(df: DataFrame) -> Column:
    """The text encoding of a row of ``df`` that its digest is taken from."""
    return F.concat_ws(FIELD_SEPARATOR, *[_field_text(f.name, f.dataType) for f in df.schema.fields])


def row_value(df: DataFrame) -> Column:
    """A row's contribution to the table digest, as ``decimal(38,0)``."""
    head = F.substr(F.md5(F.encode(row_encoding(df), "UTF-8")), F.lit(1), F.lit(15))
    return F.conv(head, 16, 10).cast("decimal(38,0)")


def table_digest(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``content_digest`` (0 for an empty table)."""
    return df.select(row_value(df).alias("_v")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(38,0)").alias("content_digest"),
    )
