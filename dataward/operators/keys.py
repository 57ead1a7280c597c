"""Keyed set operations: upserts, idempotent inserts, foreign keys and cascades.

All of them are equi-joins on declared keys. Spark picks the join strategy at
run time (adaptive execution broadcasts a side only when its measured size is
under the broadcast threshold, and splits skewed partitions of the larger
side), so nothing here forces a broadcast of a side whose size grows with the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys; replace every non-key column of existing ones.

    ``source`` must hold at most one row per key.
    """
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert only keys absent from ``target``; existing rows win, so applying
    the same source twice changes nothing."""
    return target.unionByName(source.join(target.select(*keys), keys, "left_anti"))


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` names no parent ``pk``; NULL is allowed."""
    parents = parent.select(F.col(pk).alias(fk)).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")


def cascade_delete(
    parent: DataFrame, children: list[tuple[DataFrame, str]], pk: str, predicate: Column
) -> tuple[DataFrame, list[DataFrame]]:
    """Delete parents matching ``predicate`` and every child row pointing at them.

    ``children`` are ``(child, fk)`` pairs of cascading foreign keys. Returns
    the kept parents and the kept rows of each child. A child with a NULL or
    dangling key is kept: it points at no deleted parent.
    """
    deleted = parent.where(predicate).select(pk).distinct()
    kept_parent = parent.where(~F.coalesce(predicate, F.lit(False)))
    kept_children = [
        child.join(deleted.withColumnRenamed(pk, fk), fk, "left_anti") for child, fk in children
    ]
    return kept_parent, kept_children


def distinct_gap(key: str) -> Column:
    """``count(*) - count(distinct key)``: each NULL key adds one."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(key))
