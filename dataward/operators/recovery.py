"""Snapshots, differentials and point-in-time reconstruction of tables.

A snapshot is a compressed Parquet copy of a set of tables plus a manifest
(row count, content digest, schema, stored bytes) written last, so a snapshot
without a manifest is incomplete and is never restored. A table's state at a
point in time is rebuilt from a base copy and a logical change log with one
keyed aggregation: the last counted change per key wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.functions.digest import table_digest
from dataward.functions.text import quote_literal
from dataward.operators.keys import insert_missing
from dataward.operators.relational import attach_scalar
from dataward.sources import files

MANIFEST = "_manifest"
SET_OPS = ("insert", "update")
DELETE_OP = "delete"
DROP_OP = "drop"
LONG_MIN = -(1 << 63)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("content_digest", T.DecimalType(38, 0), True),
    ]
)


def state_at(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    columns: list[str],
    target: str,
    op: str = "op",
    seq: str = "seq",
    ts: str = "commit_ts",
) -> DataFrame:
    """The table as it stood after every change committed at or before ``target``.

    Changes apply in ``seq`` order whatever their file order. ``insert`` and
    ``update`` set the row of a key (creating it if absent), ``delete``
    removes it, and a ``drop`` empties the table: the base and every change
    before the last counted drop are ignored. The last drop is a one-row
    aggregate attached by broadcast; the winner per key is a partial
    aggregation, so a key changed very often is reduced map-side.
    """
    counted = changes.where(F.col(ts) <= F.lit(target).cast("timestamp_ntz"))
    last_drop = counted.where(F.col(op) == DROP_OP).agg(F.max(seq).alias("_drop"))
    events = counted.where(F.col(op).isin(*SET_OPS, DELETE_OP) & F.col(key).isNotNull()).select(
        key, *columns, op, F.col(seq).alias("_seq")
    )
    base_rows = base.select(key, *columns, F.lit(SET_OPS[0]).alias(op), F.lit(None).cast("long").alias("_seq"))
    alive = attach_scalar(base_rows.unionByName(events), last_drop).where(
        F.col("_drop").isNull() | (F.col("_seq") > F.col("_drop"))
    )
    order = F.coalesce(F.col("_seq"), F.lit(LONG_MIN))
    latest = alive.groupBy(key).agg(F.max_by(F.struct(op, *columns), order).alias("_s"))
    return latest.where(F.col(f"_s.{op}") != DELETE_OP).select(key, *[F.col(f"_s.{c}").alias(c) for c in columns])


def differential(current: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``base``, whatever the
    key's value (an id below the base's maximum counts too). Updates of base
    rows and deletions are not captured."""
    return current.join(base.select(*keys), keys, "left_anti")


def restore_with_differential(base: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Base rows plus differential rows with new keys; the base wins on a shared
    key, so applying the same differential again changes nothing."""
    return insert_missing(base, delta, keys)


def insert_statements(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """``(key, statement)``: a replayable ``INSERT ... ON CONFLICT DO NOTHING``
    per row, with text quoted as SQL literals and NULL written as ``NULL``."""
    values = [F.col(key).cast("string")]
    for c in columns:
        values += [F.lit(", "), quote_literal(F.col(c))]
    statement = F.concat(
        F.lit(f"INSERT INTO {table} ({', '.join([key, *columns])}) VALUES ("),
        *values,
        F.lit(f") ON CONFLICT ({key}) DO NOTHING;"),
    )
    return df.select(key, statement.alias("statement"))


def manifest_of(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, content_digest`` for each table."""
    parts = [table_digest(df).select(F.lit(name).alias("table_name"), "row_count", "content_digest") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def take_snapshot(spark: SparkSession, tables: dict[str, DataFrame], path: str, compression: str = "zstd") -> DataFrame:
    """Write a compressed copy of each table under ``path`` and then the
    manifest (counts and digests of the copies, schemas, stored bytes).
    Returns the manifest rows."""
    for name, df in tables.items():
        df.write.mode("errorifexists").option("compression", compression).parquet(f"{path}/{name}")
    copies = {name: spark.read.schema(df.schema).parquet(f"{path}/{name}") for name, df in tables.items()}
    stored = {name: files.stored_bytes(spark, f"{path}/{name}") for name in tables}
    schemas = {name: df.schema.json() for name, df in tables.items()}
    extra = spark.createDataFrame(
        [(n, schemas[n], stored[n]) for n in tables], "table_name string, schema_json string, stored_bytes long"
    )
    manifest = manifest_of(copies).join(F.broadcast(extra), "table_name")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{MANIFEST}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of a complete snapshot; ``FileNotFoundError`` if there is none."""
    if not files.exists(spark, f"{path}/{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return spark.read.parquet(f"{path}/{MANIFEST}")


def snapshot_tables(spark: SparkSession, path: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of a complete snapshot, read with their recorded schemas."""
    rows = {r.table_name: r for r in read_manifest(spark, path).select("table_name", "schema_json").collect()}
    wanted = tables if tables is not None else sorted(rows)
    missing = [t for t in wanted if t not in rows]
    if missing:
        raise FileNotFoundError(f"snapshot at {path} has no table {missing}")
    return {
        t: spark.read.schema(T.StructType.fromJson(json.loads(rows[t].schema_json))).parquet(f"{path}/{t}") for t in wanted
    }


def restore_snapshot(spark: SparkSession, path: str, target: str, tables: list[str] | None = None) -> DataFrame:
    """Write the chosen tables of the snapshot at ``path`` as new copies under
    ``target`` (never over the snapshot) and return their manifest. Fails,
    restoring nothing, when the snapshot is missing or incomplete."""
    chosen = snapshot_tables(spark, path, tables)
    for name, df in chosen.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    restored = {name: spark.read.schema(df.schema).parquet(f"{target}/{name}") for name, df in chosen.items()}
    return manifest_of(restored)


def verify_copies(sources: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """Per table: row counts and digests of source and copy, and whether both match."""
    src = manifest_of(sources).withColumnRenamed("row_count", "source_rows").withColumnRenamed("content_digest", "source_digest")
    cpy = manifest_of(copies).withColumnRenamed("row_count", "copy_rows").withColumnRenamed("content_digest", "copy_digest")
    both = src.join(cpy, "table_name", "full")
    same: Column = (F.col("source_rows") == F.col("copy_rows")) & (F.col("source_digest") == F.col("copy_digest"))
    return both.select(
        "table_name", "source_rows", "copy_rows", "source_digest", "copy_digest", F.coalesce(same, F.lit(False)).alias("matches")
    )
