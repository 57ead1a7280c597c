"""Look back along one order of all rows, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataward.session import new_run_dir


def carry_forward(df: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the last ``value`` that is not NULL among the rows
    before, in ascending ``order`` over the whole table.

    Rows are stored in sorted ranges of about equal size. Each range looks back
    in itself, and takes what it doesn't find from the last value of the ranges
    before, a table of one row per range. ``order`` should tell rows apart;
    those that tie are looked at in any order.
    """
    path = new_run_dir(df.sparkSession, "ordered")
    ranges = df.withColumn("_value", value).repartitionByRange(*order)
    # Stored, because ranges may be cut elsewhere when they are computed again.
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    last = rows.where("_value IS NOT NULL").groupBy("_range").agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    every = rows.select("_range").distinct().join(last, "_range", "left")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select("_range", F.last("_last", True).over(before).alias("_carried"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_found", F.last("_value", True).over(within)).join(carried, "_range")
    return found.withColumn(name, F.coalesce("_found", "_carried")).drop("_range", "_value", "_found", "_carried")
