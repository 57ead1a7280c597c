"""Catalog reports over all input tables: row counts and stored sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators.layout import table_sizes as sizes_of
from dataward.sources.tables import PROJECT_TABLES, read_table, table_path

SIZED_TABLES = ["trips", "customer_staging", "retail_feed", "books", "loans", "students"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled ``count(*)`` per table (0 for an empty one).

    Each count reads no column, so Spark answers it from Parquet row-group
    metadata rather than from the data.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per input table, labelled with the table's lower-case name."""
    return row_counts({name: read_table(spark, data_dir, name) for name in PROJECT_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in PROJECT_TABLES
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes per table, raw and human-readable (``221 MB``)."""
    return sizes_of(spark, {name: table_path(data_dir, name) for name in SIZED_TABLES})
