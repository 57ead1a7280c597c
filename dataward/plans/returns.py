"""Returned goods against what the customer had bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.sources.tables import read_table

ITEM = ["customer_id", "stock_code"]


def match_returns(feed: DataFrame) -> DataFrame:
    """A row per return: its ``returned_units``, and ``covered_units``, those the
    customer had bought and not yet returned.

    A customer's balance of a product never falls below zero. So the units not
    covered up to some moment are the depth of the lowest point that a plain
    running sum has reached, and a return leaves uncovered what it adds to that.

    Sums run within each month, and over the months before it, so that one
    busy customer and product does not make one long task.
    """
    is_return = F.col("invoice_no").startswith("C")
    counts = (is_return & (F.col("quantity") < 0)) | (~is_return & (F.col("quantity") > 0))
    known = feed.where(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull() & counts)
    # Purchases of one moment come first and need no invoice.
    invoice = F.when(is_return, F.col("invoice_no")).alias("invoice_no")
    moves = known.groupBy(*ITEM, "invoice_date", invoice).agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    moves = moves.withColumn("month", F.date_format("invoice_date", "yyyy-MM"))

    order = Window.partitionBy(*ITEM, "month").orderBy("invoice_date", F.asc_nulls_first("invoice_no")).rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumn("sum", F.sum("units").over(order)).withColumn("low", F.min("sum").over(order))
    months = moves.groupBy(*ITEM, "month").agg(F.sum("units").alias("total"), F.min("low").alias("lowest"))
    before = Window.partitionBy(*ITEM).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0)))
    months = months.withColumn("start_low", F.least(F.coalesce(F.min(F.col("start") + F.col("lowest")).over(before), F.lit(0)), F.lit(0)))

    placed = moves.join(months.select(*ITEM, "month", "start", "start_low"), [*ITEM, "month"])
    low = F.least("start_low", F.col("start") + F.col("low"))
    # The lowest point before this move: that of the moves before it in the month, or of the months before.
    earlier = F.least("start_low", F.col("start") + F.coalesce(F.lag("low").over(order.rowsBetween(-1, -1)), F.col("start_low") - F.col("start")))
    found = placed.withColumn("uncovered", earlier - low).where("invoice_no IS NOT NULL")
    return found.select(*ITEM, "invoice_no", "invoice_date", (-F.col("units")).alias("returned_units"), (-F.col("units") - F.col("uncovered")).alias("covered_units"))


def retail_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return of the retail feed with the units that purchases cover."""
    return match_returns(read_table(spark, data_dir, "retail_feed", [*ITEM, "invoice_no", "invoice_date", "quantity"]))
