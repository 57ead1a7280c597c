"""Statement-log analytics: costliest statements, unused indexes, latency quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators.relational import top_k
from dataward.plans.trips import grouped_quantiles
from dataward.sources.tables import read_table

# The index catalog as (table_name, index_name).
INDEX_CATALOG = [
    ("invoices", "invoices_pkey"),
    ("invoices", "idx_invoices_customer"),
    ("customers", "customers_pkey"),
    ("cards", "idx_cards_customer"),
    ("backup_history", "idx_backup_date"),
    ("loans", "idx_loans_book"),
    ("trips", "idx_trips_pickup"),
]


def top_statements(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` statements with the highest total execution time, with call
    and row counts; NULL totals rank last, ties by statement text."""
    log = read_table(spark, data_dir, "statement_log", ["statement", "exec_ms", "rows_out"])
    per = log.groupBy("statement").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("exec_ms").alias("total_exec_ms"), F.sum("rows_out").alias("total_rows")
    )
    return top_k(per, [F.col("total_exec_ms").desc_nulls_last(), F.col("statement").asc()], k)


TOP_STATEMENTS_SQL = """
SELECT statement, CAST(count(*) AS BIGINT) AS calls, sum(exec_ms) AS total_exec_ms, CAST(sum(rows_out) AS BIGINT) AS total_rows
FROM statement_log GROUP BY statement ORDER BY total_exec_ms DESC NULLS LAST, statement ASC LIMIT 5
"""


def unused_objects(spark: SparkSession, catalog: list[tuple[str, str]], usage: DataFrame) -> DataFrame:
    """Catalog indexes never named by ``usage.object_name``, except primary-key
    indexes (names containing ``pk``).

    The catalog is a short parameter list, so the log is semi-joined against
    it (a broadcast of the catalog) and only the few used names come back.
    """
    cat = spark.createDataFrame(catalog, "table_name string, index_name string")
    used = (
        usage.select(F.col("object_name").alias("index_name"))
        .join(F.broadcast(cat.select("index_name")), "index_name", "left_semi")
        .distinct()
    )
    return cat.join(used, "index_name", "left_anti").where(~F.col("index_name").contains("pk")).select("table_name", "index_name")


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog indexes that no logged statement scanned, ignoring primary keys."""
    return unused_objects(spark, INDEX_CATALOG, read_table(spark, data_dir, "statement_log", ["object_name"]))


UNUSED_INDEXES_SQL = """
WITH cat(table_name, index_name) AS (VALUES
  ('invoices', 'invoices_pkey'), ('invoices', 'idx_invoices_customer'), ('customers', 'customers_pkey'),
  ('cards', 'idx_cards_customer'), ('backup_history', 'idx_backup_date'), ('loans', 'idx_loans_book'),
  ('trips', 'idx_trips_pickup'))
SELECT table_name, index_name FROM cat
WHERE index_name NOT LIKE '%pk%' AND NOT EXISTS (SELECT 1 FROM statement_log s WHERE s.object_name = cat.index_name)
"""


def statement_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile execution time per table and action."""
    log = read_table(spark, data_dir, "statement_log", ["table_name", "action", "exec_ms"])
    grouped = log.withColumn("action", F.upper("action"))
    return grouped_quantiles(grouped, ["table_name", "action"], "exec_ms", [0.5, 0.99], ["p50_ms", "p99_ms"], "calls")
