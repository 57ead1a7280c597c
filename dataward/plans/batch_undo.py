"""Take one bad batch back out of the customer table after later ones were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.plans.customer_records import VALUE_COLUMNS
from dataward.plans.customers import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    CUSTOMER_TABLE_SQL,
    batch_winners,
    cleanse,
    rebuild_customers,
    rejection_reason,
    with_parsed_id,
)
from dataward.session import new_run_dir
from dataward.sources.tables import read_table
from dataward.sources.versions import PartedTable

BAD_BATCH = 4
PARTS = 64


def undo_batch(table: PartedTable, staging: DataFrame, batch_id: int) -> DataFrame:
    """Bring ``table`` to what it would be without ``batch_id``, as a new version;
    returns a row per customer that changes: ``action`` (``restore``, or
    ``remove`` if no other batch knows the customer) and the values put back.

    The batch still shapes those customers whom no later batch has set. Their
    values go back to those of the last batch before. Only staging rows with an
    id of the batch are looked at, and only parts of the table with a change are
    stored again.
    """
    spark, path = table.spark, new_run_dir(table.spark, "batch_undo")
    valid = with_parsed_id(staging).where(rejection_reason().isNull())
    ids = valid.where(F.col("batch_id") == batch_id).select("parsed_id").distinct()
    winners = batch_winners(valid.join(ids, "parsed_id", "left_semi"))
    other = F.col("batch_id") != batch_id
    last = winners.groupBy("parsed_id").agg(
        F.max("batch_id").alias("newest"), F.max_by(F.when(other, F.col("winner_seq")), F.when(other, F.col("batch_id"))).alias("arrival_seq")
    )
    last.where(F.col("newest") == batch_id).write.parquet(f"{path}/shaped")
    shaped = spark.read.parquet(f"{path}/shaped")

    earlier = cleanse(valid.join(shaped.select("arrival_seq"), "arrival_seq", "left_semi"))
    earlier = earlier.select("customer_id", F.struct(*VALUE_COLUMNS).alias("earlier"))
    keys = shaped.select(F.col("parsed_id").alias("customer_id"))
    now = table.holding(keys).select("customer_id", F.struct(*VALUE_COLUMNS).alias("now"))
    changed = keys.join(now, "customer_id").join(earlier, "customer_id", "left").where("earlier IS NULL OR earlier <> now")
    action = F.when(F.col("earlier").isNull(), "remove").otherwise("restore").alias("action")
    changed.select("customer_id", action, "earlier.*").write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    table.replace(changes.select("customer_id"), changes.where("action = 'restore'").select(*CUSTOMER_COLUMNS), {"undone_batch": batch_id})
    return changes


def load_customers(spark: SparkSession, staging: DataFrame) -> PartedTable:
    """The customer table after all batches, in its own folder."""
    table = PartedTable(spark, f"{new_run_dir(spark, 'customers')}/customers", CUSTOMER_SCHEMA, "customer_id", PARTS)
    table.upsert(rebuild_customers(staging))
    return table


def customer_batch_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers that batch 4 still shapes, with the values to put back."""
    staging = read_table(spark, data_dir, "customer_staging")
    return undo_batch(load_customers(spark, staging), staging, BAD_BATCH)


_WITHOUT = CUSTOMER_TABLE_SQL.replace("FROM customer_staging WHERE TRUE", f"FROM customer_staging WHERE batch_id <> {BAD_BATCH}")
CUSTOMER_BATCH_UNDO_SQL = f"""
WITH t AS ({CUSTOMER_TABLE_SQL}), r AS ({_WITHOUT})
SELECT t.customer_id, CASE WHEN r.customer_id IS NULL THEN 'remove' ELSE 'restore' END AS action, r.* EXCLUDE (customer_id)
FROM t LEFT JOIN r USING (customer_id) WHERE r IS DISTINCT FROM t
"""
