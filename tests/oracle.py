"""Helpers that compare a Spark result with DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from dataward.sources.tables import PROJECT_TABLES


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != DuckDB {w}"


def plan_text(df) -> str:
    """The formatted physical plan, with full scan details (pushed filters, read schema)."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return str(df._jdf.queryExecution().explainString(mode))
