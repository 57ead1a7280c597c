"""Small relational building blocks shared by the jobs.

Each is a thin composition of DataFrame operations chosen for how it plans:
scalars are one-row aggregates attached by broadcast, "one row per key" is an
aggregation rather than a window, and "latest k" is a bounded top-k sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (an uncorrelated scalar
    subquery) to every row. The single row is broadcast; nothing else moves."""
    return df.crossJoin(F.broadcast(one_row.limit(1)))


def count_where(**predicates: Column) -> list[Column]:
    """Conditional counts, one per named predicate, for a single ``agg``.
    NULL predicates count as false; an empty input gives 0."""
    return [F.count_if(F.coalesce(p, F.lit(False))).cast("long").alias(name) for name, p in predicates.items()]


def measure_where(value: Column, predicate: Column, name: str) -> list[Column]:
    """Mean and total of ``value`` over rows matching ``predicate`` (total 0
    when none) and the percentage of all rows that match."""
    hit = F.coalesce(predicate, F.lit(False))
    return [
        F.avg(F.when(hit, value)).alias(f"{name}_mean"),
        F.coalesce(F.sum(F.when(hit, value)), F.lit(0)).alias(f"{name}_total"),
        F.try_divide(F.count_if(hit) * 100.0, F.count(F.lit(1))).alias(f"{name}_share"),
    ]


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL keys occurring more than once, their row counts, and the total
    of surplus rows (the same on every row; absent when nothing repeats)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counted = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    total = counted.agg(F.sum(F.col("row_count") - 1).alias("surplus_total"))
    return attach_scalar(counted, total)


def distinct_on(df: DataFrame, keys: list[str], order_by: list[str], descending: bool = False) -> DataFrame:
    """One whole row per key: the one whose ``order_by`` columns are smallest
    (largest with ``descending``), compared in order with NULL lowest.

    ``min_by``/``max_by`` over a struct of the row is an aggregate, so Spark
    reduces each key map-side instead of sorting a whole key group in one task.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if descending else F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*others), F.struct(*order_by)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def sort_rows(df: DataFrame, *keys: str | Column, descending: bool = False) -> DataFrame:
    """Total order with NULLs last when ascending and first when descending
    (the SQL-standard default, the reverse of Spark's)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    ordered = [c.desc_nulls_first() if descending else c.asc_nulls_last() for c in cols]
    return df.orderBy(*ordered)


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by``, planned as a bounded top-k."""
    return df.orderBy(*order_by).limit(k)
