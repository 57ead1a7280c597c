"""Library recovery: snapshots, restores, differentials, point-in-time state,
foreign keys, cascading deletes and the scheduled backup job.

``books`` is the table's state at 2026-06-01 00:00:00 and ``book_changes`` its
logical change log for June 2026; the other library tables are ``students``
and ``loans`` (whose student and book ids are foreign keys).
"""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators import recovery, reports
from dataward.operators.keys import cascade_delete, find_orphans
from dataward.plans.backups import HISTORY_SCHEMA, PURGE_SCHEMA
from dataward.session import new_run_dir
from dataward.sources import files
from dataward.sources.tables import read_table
from dataward.sources.versions import AppendLog, VersionedTable

BOOK_COLUMNS = ["title", "author"]
DEFAULT_TARGET = "2026-06-20 12:00:00"
END_OF_LOG = "2026-07-01 00:00:00"
LIBRARY_TABLES = ["students", "books", "loans"]
LIBRARY_KEYS = {"students": ["student_id"], "books": ["book_id"], "loans": ["loan_id"]}


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def books_at(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Books as they stood at ``target``, from the base copy and the change log."""
    changes = read_table(spark, data_dir, "book_changes")
    return recovery.state_at(_books(spark, data_dir), changes, "book_id", BOOK_COLUMNS, target)


def book_state_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books as they stood at 2026-06-20 12:00:00 (changes at that instant included)."""
    return books_at(spark, data_dir, DEFAULT_TARGET)


def book_state_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books after the whole change log, across the table drop and the changes after it."""
    return books_at(spark, data_dir, END_OF_LOG)


def _state_sql(target: str) -> str:
    return f"""
WITH c AS (SELECT * FROM book_changes WHERE commit_ts <= TIMESTAMP '{target}'),
d AS (SELECT max(seq) AS drop_seq FROM c WHERE op = 'drop'),
e AS (
  SELECT book_id, title, author, 'insert' AS op, CAST(NULL AS BIGINT) AS seq FROM books
  WHERE (SELECT drop_seq FROM d) IS NULL
  UNION ALL
  SELECT book_id, title, author, op, seq FROM c
  WHERE op IN ('insert', 'update', 'delete') AND book_id IS NOT NULL
    AND ((SELECT drop_seq FROM d) IS NULL OR seq > (SELECT drop_seq FROM d))
),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY coalesce(seq, -9223372036854775808) DESC) AS rn FROM e)
SELECT book_id, title, author FROM r WHERE rn = 1 AND op <> 'delete'
"""


BOOK_STATE_AT_SQL = _state_sql(DEFAULT_TARGET)
BOOK_STATE_LATEST_SQL = _state_sql(END_OF_LOG)


def book_differential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current books whose id the full copy lacks."""
    return recovery.differential(book_state_at(spark, data_dir), _books(spark, data_dir), ["book_id"])


def book_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books added since the full copy (ids absent from it, whatever their
    value), written as a differential copy tied to its full copy."""
    root = new_run_dir(spark, "book_differential")
    full = VersionedTable(spark, f"{root}/full")
    base = full.commit(_books(spark, data_dir), {"kind": "full"})
    delta = VersionedTable(spark, f"{root}/differential")
    delta.commit(book_differential_rows(spark, data_dir), {"kind": "differential", "base_folder": base["folder"]})
    return delta.read()


BOOK_DIFFERENTIAL_SQL = f"""
WITH cur AS ({BOOK_STATE_AT_SQL})
SELECT * FROM cur WHERE book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
"""


def book_restore_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore books from the full copy, then the differential on top (existing
    rows win); fails when the full copy is missing; writes a new version."""
    root = new_run_dir(spark, "book_restore")
    full = VersionedTable(spark, f"{root}/full")
    full.commit(_books(spark, data_dir))
    restored = recovery.restore_with_differential(full.read(), book_differential_rows(spark, data_dir), ["book_id"])
    target = VersionedTable(spark, f"{root}/restored")
    target.commit(restored)
    return target.read()


BOOK_RESTORE_DIFFERENTIAL_SQL = f"""
WITH cur AS ({BOOK_STATE_AT_SQL})
SELECT book_id, title, author FROM books
UNION ALL
SELECT * FROM cur WHERE book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
"""


def book_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each differential row as a replayable insert statement; the script is
    written as ordered text part files (concatenated in name order)."""
    script = recovery.insert_statements(book_differential_rows(spark, data_dir), "books", "book_id", BOOK_COLUMNS)
    folder = new_run_dir(spark, "book_insert_script")
    script.orderBy("book_id").select("statement").write.mode("errorifexists").text(folder)
    return script


BOOK_INSERT_SCRIPT_SQL = f"""
WITH cur AS ({BOOK_STATE_AT_SQL}),
d AS (SELECT * FROM cur WHERE book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL))
SELECT book_id, 'INSERT INTO books (book_id, title, author) VALUES (' || CAST(book_id AS VARCHAR) || ', '
  || CASE WHEN title IS NULL THEN 'NULL' ELSE '''' || replace(title, '''', '''''') || '''' END || ', '
  || CASE WHEN author IS NULL THEN 'NULL' ELSE '''' || replace(author, '''', '''''') || '''' END
  || ') ON CONFLICT (book_id) DO NOTHING;' AS statement
FROM d
"""


def loan_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with a non-NULL student or book id that names no parent row."""
    loans = read_table(spark, data_dir, "loans", ["loan_id", "student_id", "book_id"])
    students = read_table(spark, data_dir, "students", ["student_id"])
    books = read_table(spark, data_dir, "books", ["book_id"])
    by_student = find_orphans(loans, students, "student_id", "student_id").select("loan_id", F.lit("student").alias("missing_parent"))
    by_book = find_orphans(loans, books, "book_id", "book_id").select("loan_id", F.lit("book").alias("missing_parent"))
    return by_student.unionByName(by_book)


LOAN_ORPHANS_SQL = """
SELECT loan_id, 'student' AS missing_parent FROM loans l
WHERE student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = l.student_id)
UNION ALL
SELECT loan_id, 'book' FROM loans l
WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = l.book_id)
"""


def library_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete books with no author and, through the cascading key, their loans;
    remaining books and loans are written as one new library version.
    Returns the remaining loans."""
    books = _books(spark, data_dir)
    loans = read_table(spark, data_dir, "loans")
    kept_books, (kept_loans,) = cascade_delete(books, [(loans, "book_id")], "book_id", F.col("author").isNull())
    root = new_run_dir(spark, "library_cascade_delete")
    library = VersionedTable(spark, f"{root}/library")
    folder = f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}"
    kept_books.write.mode("errorifexists").parquet(f"{root}/library/{folder}/books")
    kept_loans.write.mode("errorifexists").parquet(f"{root}/library/{folder}/loans")
    library.publish(folder, {"tables": ["books", "loans"]})
    return spark.read.schema(loans.schema).parquet(f"{root}/library/{folder}/loans")


LIBRARY_CASCADE_DELETE_SQL = """
SELECT * FROM loans l
WHERE book_id IS NULL OR NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = l.book_id AND b.author IS NULL)
"""


def _library(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LIBRARY_TABLES}


def library_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zstd-compressed copy of students, books and loans with a manifest of
    row counts, content digests, schemas and stored size."""
    manifest = recovery.take_snapshot(spark, _library(spark, data_dir), new_run_dir(spark, "library_snapshot"))
    return manifest.select("table_name", "row_count", "content_digest")


def _digest_sql(table: str, columns: list[str]) -> str:
    def text(c: str) -> str:
        return f"coalesce(CAST({c} AS VARCHAR), '\\N')"

    encoding = f"concat_ws(chr(31), {', '.join(text(c) for c in columns)})"
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(coalesce(sum(CAST(('0x' || substr(md5({encoding}), 1, 15)) AS BIGINT)), 0) AS DECIMAL(38,0)) AS content_digest "
        f"FROM {table}"
    )


LIBRARY_SNAPSHOT_SQL = " UNION ALL ".join(
    [
        _digest_sql("students", ["student_id", "full_name", "department"]),
        _digest_sql("books", ["book_id", "title", "author"]),
        _digest_sql("loans", ["loan_id", "student_id", "book_id", "borrowed_on"]),
    ]
)


def library_restore(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Snapshot the library, then restore the chosen tables (default all) from
    that snapshot as new copies; returns the restored tables' manifest."""
    snapshot = new_run_dir(spark, "library_snapshot")
    recovery.take_snapshot(spark, _library(spark, data_dir), snapshot)
    return recovery.restore_snapshot(spark, snapshot, new_run_dir(spark, "library_restore"), tables)


SNAPSHOT_VERIFY_SQL = f"""
SELECT table_name, row_count AS source_rows, row_count AS copy_rows, content_digest AS source_digest,
  content_digest AS copy_digest, true AS matches
FROM ({LIBRARY_SNAPSHOT_SQL})
"""


def snapshot_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the library, read the copies back and compare counts and
    digests with the source tables."""
    snapshot = new_run_dir(spark, "library_snapshot")
    sources = _library(spark, data_dir)
    recovery.take_snapshot(spark, sources, snapshot)
    return recovery.verify_copies(sources, recovery.snapshot_tables(spark, snapshot))


# -- the scheduled backup job -------------------------------------------------------

RETENTION_DAYS = 3


def run_backup_job(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    job_type: str,
    as_of: str,
    history: AppendLog,
    retention: AppendLog,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """One run of the backup job: a FULL snapshot of ``tables`` or a DIFF of
    the rows added since the latest full snapshot, then a history row, the
    retention rule over the history and, on failure, an alert. Returns the
    history row written."""
    started = time.perf_counter()
    path, size_kb, error = None, None, None
    try:
        if job_type == "FULL":
            path = f"{root}/backups/full-{as_of.replace(' ', 'T').replace(':', '')}"
            recovery.take_snapshot(spark, tables, path)
            files.write_json(spark, f"{root}/backups/_latest_full/{path.rsplit('/', 1)[1]}.json", {"path": path})
        elif job_type == "DIFF":
            fulls = files.list_names(spark, f"{root}/backups/_latest_full")
            if not fulls:
                raise FileNotFoundError("no full backup to take a differential against")
            base = files.read_json(spark, f"{root}/backups/_latest_full/{sorted(fulls)[-1]}")["path"]
            base_tables = recovery.snapshot_tables(spark, base)
            path = f"{root}/backups/diff-{as_of.replace(' ', 'T').replace(':', '')}"
            for name, df in tables.items():
                recovery.differential(df, base_tables[name], LIBRARY_KEYS.get(name, df.columns[:1])).write.mode(
                    "errorifexists"
                ).parquet(f"{path}/{name}")
        else:
            raise ValueError(f"unknown backup type {job_type!r}")
        size_kb = max(1, files.stored_bytes(spark, path) // 1024)
    except Exception:
        error = traceback.format_exc(limit=2)
    duration = int((time.perf_counter() - started) * 1000)
    next_id = (history.read().agg(F.max("backup_id")).first()[0] or 0) + 1
    row = spark.createDataFrame(
        [(next_id, job_type, as_of, path if error is None else None, size_kb if error is None else None, duration,
          "SUCCESS" if error is None else "FAILED", error)],
        "backup_id long, backup_type string, backup_date string, file_path string, file_size_kb int, "
        "duration_ms long, status string, error_message string",
    ).withColumn("backup_date", F.col("backup_date").cast("timestamp_ntz"))
    history.append(row.select(*HISTORY_SCHEMA.fieldNames()), {"backup_id": next_id})
    kept, purged = reports.apply_retention(history.read(), as_of, retention_days)
    retention.append(purged.join(retention.read().select("backup_id"), "backup_id", "left_anti"), {"as_of": as_of})
    if error is not None:
        alert = row.select(
            F.col("backup_id").alias("run_id"), F.col("backup_date").alias("alert_time"), F.col("backup_type"),
            F.lit(reports.NO_TARGET).alias("target"), F.col("error_message").alias("error"),
            F.concat(F.lit(reports.ALERT_SUBJECT), F.col("backup_type"), F.lit(")")).alias("subject"),
        )
        reports.alert_messages(alert).write.mode("append").json(f"{root}/alerts")
    return history.read().where(F.col("backup_id") == next_id)


def library_backup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job twice over the library (a FULL copy of the base
    tables, then a DIFF of the current state, with books rebuilt from the
    change log), appending to a copy of the backup history; returns the two
    history rows written."""
    root = new_run_dir(spark, "library_backup_job")
    history = AppendLog(spark, f"{root}/history", HISTORY_SCHEMA)
    history.append(read_table(spark, data_dir, "backup_history").select(
        *[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields]), {"seed": True})
    retention = AppendLog(spark, f"{root}/retention_log", PURGE_SCHEMA)
    base = _library(spark, data_dir)
    full = run_backup_job(spark, root, base, "FULL", "2026-06-01 00:00:00", history, retention)
    current = {**base, "books": book_state_at(spark, data_dir)}
    diff = run_backup_job(spark, root, current, "DIFF", DEFAULT_TARGET, history, retention)
    return full.unionByName(diff)
