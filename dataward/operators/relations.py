"""Deletes that follow foreign keys through any number of tables.

A relation says what happens to child rows whose parent row goes: with
``cascade`` they go too, otherwise they block the delete. Each row wanted for
deletion is decided on its own. From the bottom up, every table learns which of
its rows may not go: those that a blocking child names, or a cascading child
that may not go itself. From the top down, the rest is deleted. Each relation
costs one join in either direction, on distinct keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relation:
    """Rows of ``child`` name a row of ``parent`` by ``foreign_key`` = ``key``.
    A NULL foreign key names nothing."""

    child: str
    foreign_key: str
    parent: str
    key: str
    cascade: bool = True


def _flag(df: DataFrame, column: str, rows: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with ``flag`` also set where ``column`` is among ``rows``' ``key``."""
    keys = rows.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct().withColumn("_found", F.lit(True))
    joined = df.join(keys, df[column] == keys["_key"], "left")
    return joined.withColumn(flag, F.col(flag) | F.coalesce("_found", F.lit(False))).drop("_key", "_found")


def _downwards(relations: list[Relation], table: str, above: tuple[str, ...] = ()) -> list[str]:
    """``table`` and all tables below it, each after all of its parents."""
    if table in above:
        raise ValueError(f"relations lead from {table} back to itself")
    order = [table]
    for r in relations:
        if r.parent == table:
            below = _downwards(relations, r.child, (*above, table))
            order = [t for t in order if t not in below] + below
    return order


def delete_related(tables: dict[str, DataFrame], relations: list[Relation], table: str, wanted: Column) -> dict[str, DataFrame]:
    """``table`` and every table below it, with a column ``deleted``: whether
    the row goes when the rows of ``table`` for which ``wanted`` holds are deleted.

    Child rows that name no deleted row stay, dangling ones included. Rows that
    repeat a key share its fate. Relations may join a table to several parents,
    but not lead back to a table.
    """
    order = _downwards(relations, table)
    marked = {}
    for name in reversed(order):
        df = tables[name].withColumn("_blocked", F.lit(False))
        for r in relations:
            if r.parent == name:
                child = marked[r.child]
                df = _flag(df, r.key, child.where("_blocked") if r.cascade else child, r.foreign_key, "_blocked")
        marked[name] = df
    result = {table: marked[table].withColumn("deleted", F.coalesce(wanted, F.lit(False)) & ~F.col("_blocked"))}
    for name in order[1:]:
        df = marked[name].withColumn("deleted", F.lit(False))
        for r in relations:
            if r.child == name and r.cascade and r.parent in result:
                df = _flag(df, r.foreign_key, result[r.parent].where("deleted"), r.key, "deleted")
        result[name] = df
    return {name: df.drop("_blocked") for name, df in result.items()}


def split_deleted(marked: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The rows that stay and those that go, of each table."""
    kept = {name: df.where("NOT deleted").drop("deleted") for name, df in marked.items()}
    return kept, {name: df.where("deleted").drop("deleted") for name, df in marked.items()}
