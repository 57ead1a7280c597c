"""Declared table constraints, checked as a report instead of a failed load.

Parquet tables accept any row, so a table's constraints (NOT NULL, primary
key, UNIQUE, CHECK ... IN, length limits) become a job that lists every
(key, rule) a table breaks. Row rules are evaluated in one projection and
exploded; key rules use aggregations (never windows), so a value shared by
very many rows is counted map-side instead of landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.session import new_run_dir


@dataclass(frozen=True)
class TableConstraints:
    """A table's declared constraints: key, NOT NULL and UNIQUE columns,
    length limits in characters and allowed values."""

    key: str
    not_null: tuple = ()
    unique: tuple = ()
    max_length: dict = field(default_factory=dict)
    allowed: dict = field(default_factory=dict)


ROW_RULE_PREFIXES = ("not_null:", "length:", "check:")


def row_violations(df: DataFrame, c: TableConstraints) -> DataFrame:
    """(key, rule) for the rules that each row can break on its own
    (NOT NULL, length, CHECK): one projection, no shuffle."""
    row_rules = []
    for col in c.not_null:
        row_rules.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for col, limit in c.max_length.items():
        row_rules.append(F.when(F.length(F.col(col)) > limit, F.lit(f"length:{col}")))
    for col, values in c.allowed.items():
        row_rules.append(F.when(~F.col(col).isin(list(values)), F.lit(f"check:{col}")))
    return df.select(c.key, F.explode(F.filter(F.array(*row_rules), lambda r: r.isNotNull())).alias("rule"))


def primary_key_violations(df: DataFrame, c: TableConstraints) -> DataFrame:
    """(key, 'primary_key') for every non-NULL key held by more than one row."""
    return (
        df.where(F.col(c.key).isNotNull())
        .groupBy(c.key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(c.key, F.lit("primary_key").alias("rule"))
    )


def shared_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that more than one row holds."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(col)


def unique_violations(df: DataFrame, c: TableConstraints, col: str, shared: DataFrame | None = None) -> DataFrame:
    """(key, 'unique:<col>') for every row whose non-NULL ``col`` value is
    ``shared`` with another row (counted by aggregation, then a semi join)."""
    shared = shared_values(df, col) if shared is None else shared
    return df.join(shared, col, "left_semi").select(c.key, F.lit(f"unique:{col}").alias("rule"))


def _union_distinct(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_constraints(df: DataFrame, c: TableConstraints) -> DataFrame:
    """One row per (key, rule) broken: ``not_null:<col>``, ``primary_key``,
    ``unique:<col>``, ``length:<col>`` or ``check:<col>``.

    NULL passes CHECK, UNIQUE and length rules (NOT NULL reports it). A row
    breaking several rules appears once per rule.
    """
    parts = [row_violations(df, c), primary_key_violations(df, c)]
    parts += [unique_violations(df, c, col) for col in c.unique]
    return _union_distinct(parts)


def check_after_upsert(
    previous: DataFrame,
    previous_report: DataFrame,
    changes: DataFrame,
    merged: DataFrame,
    c: TableConstraints,
) -> DataFrame:
    """The report of ``merged`` (``previous`` upserted with ``changes``),
    computed from the report of ``previous`` instead of the whole table.

    Rows that were not replaced keep their row and key rules. A UNIQUE
    value's holders can only change if a changed row has it now or had it
    before, so only those touched values are recounted. They are stored first,
    so Spark knows how many they are: after a small batch it filters ``merged``
    map-side, without shuffling the table by the unique column. So are those
    that turn out to be shared, mostly few, to find their holders. The full
    :func:`check_constraints` runs instead when keys are NULL or duplicated (in
    ``changes`` or in the previous report), where rows cannot be told apart by
    key.
    """
    key = c.key
    report = previous_report.select(key, "rule")
    unsafe_report = report.where(F.col(key).isNull() | (F.col("rule") == "primary_key")).limit(1).count()
    unsafe_changes = (
        changes.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).count()
    )
    if unsafe_report or unsafe_changes:
        return check_constraints(merged, c)

    changed_keys = changes.select(key).distinct()
    kept = report.join(changed_keys, key, "left_anti")
    # Keys are unique and non-NULL on both sides, so the upsert adds no
    # primary-key violation; kept rows keep their row rules.
    parts = [row_violations(changes, c), kept.where(_is_row_rule())]
    replaced = previous.join(changed_keys, key, "left_semi")
    for col in c.unique:
        touched = (
            changes.select(col).unionByName(replaced.select(col)).where(F.col(col).isNotNull()).distinct()
        )
        touched = _stored(touched, "touched-values")
        shared = _stored(shared_values(merged.select(col).join(touched, col, "left_semi"), col), "shared-values")
        parts.append(unique_violations(merged.select(key, col), c, col, shared))
        rule = f"unique:{col}"
        untouched = (
            kept.where(F.col("rule") == rule)
            .join(previous.select(key, col), key)
            # An anti join would be moved to the whole table, ahead of the join with the few kept rows.
            .join(touched.withColumn("_touched", F.lit(True)), col, "left")
            .where("_touched IS NULL")
            .select(key, "rule")
        )
        parts.append(untouched)
    return _union_distinct(parts)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _is_row_rule():
    """Whether a report row's rule is one a row breaks on its own."""
    cond = F.lit(False)
    for prefix in ROW_RULE_PREFIXES:
        cond = cond | F.col("rule").startswith(prefix)
    return cond
