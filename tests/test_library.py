import datetime as dt

import pytest
from pyspark.sql import functions as F

from dataward.operators import recovery
from dataward.plans import library
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize(
    "fn,sql",
    [
        (library.book_state_at, library.BOOK_STATE_AT_SQL),
        (library.book_state_latest, library.BOOK_STATE_LATEST_SQL),
        (library.book_differential, library.BOOK_DIFFERENTIAL_SQL),
        (library.book_restore_differential, library.BOOK_RESTORE_DIFFERENTIAL_SQL),
        (library.book_insert_script, library.BOOK_INSERT_SCRIPT_SQL),
        (library.loan_orphans, library.LOAN_ORPHANS_SQL),
        (library.library_cascade_delete, library.LIBRARY_CASCADE_DELETE_SQL),
        (library.library_snapshot, library.LIBRARY_SNAPSHOT_SQL),
        (library.snapshot_verify, library.SNAPSHOT_VERIFY_SQL),
    ],
)
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["book_changes"])


def test_state_at_rules(spark):
    base = spark.createDataFrame([(1, "A", "x"), (2, "B", "y"), (3, "C", None)], SCHEMAS["books"])
    t = dt.datetime
    log = changes(
        spark,
        [
            (5, t(2026, 6, 2), "update", 1, "A2", "x"),
            (4, t(2026, 6, 2), "update", 1, "A1", "x"),  # same instant, lower seq: applied first
            (6, t(2026, 6, 3), "delete", 2, None, None),
            (7, t(2026, 6, 3), "delete", 99, None, None),  # unknown id: no effect
            (8, t(2026, 6, 4), "update", 50, "New", "z"),  # update creates a missing row
            (9, t(2026, 6, 5, 12), "insert", 3, "C2", "w"),  # exactly at the target: counted
            (10, t(2026, 6, 6), "drop", None, None, None),
            (11, t(2026, 6, 7), "insert", 7, "G", "g"),
        ],
    )
    at = {r.book_id: (r.title, r.author) for r in recovery.state_at(base, log, "book_id", ["title", "author"], "2026-06-05 12:00:00").collect()}
    assert at == {1: ("A2", "x"), 3: ("C2", "w"), 50: ("New", "z")}
    after = {r.book_id for r in recovery.state_at(base, log, "book_id", ["title", "author"], "2026-07-01 00:00:00").collect()}
    assert after == {7}
    before = recovery.state_at(base, log, "book_id", ["title", "author"], "2026-05-01 00:00:00")
    assert sorted(tuple(r) for r in before.collect()) == sorted(tuple(r) for r in base.collect())


def test_latest_state_ignores_file_order(spark, sf01):
    base = spark.read.parquet(f"{sf01}/books.parquet")
    log = spark.read.parquet(f"{sf01}/book_changes.parquet")
    shuffled = log.repartition(7, F.rand(3))
    a = recovery.state_at(base, log, "book_id", ["title", "author"], library.END_OF_LOG)
    b = recovery.state_at(base, shuffled, "book_id", ["title", "author"], library.END_OF_LOG)
    assert normalized(a.collect()) == normalized(b.collect())


def test_differential_restore_laws(spark, sf01):
    base = spark.read.parquet(f"{sf01}/books.parquet")
    delta = library.book_differential_rows(spark, sf01)
    once = recovery.restore_with_differential(base, delta, ["book_id"])
    twice = recovery.restore_with_differential(once, delta, ["book_id"])
    assert normalized(once.collect()) == normalized(twice.collect())
    # An id below the base maximum is still picked up.
    small = spark.createDataFrame([(1, "A", None), (5, "E", None)], SCHEMAS["books"])
    current = spark.createDataFrame([(1, "A", None), (3, "C", None), (5, "E", None), (9, "I", None)], SCHEMAS["books"])
    assert sorted(r.book_id for r in recovery.differential(current, small, ["book_id"]).collect()) == [3, 9]


def test_insert_statement_quoting(spark):
    # Made-up titles with quotes and Unicode.
    rows = spark.createDataFrame([(10, "O'Brien's \"Kitap\"", None), (11, "Çalı", "Ayşe")], SCHEMAS["books"])
    got = {r.book_id: r.statement for r in recovery.insert_statements(rows, "books", "book_id", ["title", "author"]).collect()}
    assert got[10] == "INSERT INTO books (book_id, title, author) VALUES (10, 'O''Brien''s \"Kitap\"', NULL) ON CONFLICT (book_id) DO NOTHING;"
    assert got[11] == "INSERT INTO books (book_id, title, author) VALUES (11, 'Çalı', 'Ayşe') ON CONFLICT (book_id) DO NOTHING;"


def test_snapshot_restore_verify(spark, sf01):
    restored = library.library_restore(spark, sf01)
    snap = library.library_snapshot(spark, sf01)
    assert normalized(restored.collect()) == normalized(snap.collect())
    only_books = library.library_restore(spark, sf01, ["books"])
    assert [r.table_name for r in only_books.collect()] == ["books"]
    verified = library.snapshot_verify(spark, sf01).collect()
    assert len(verified) == 3 and all(r.matches for r in verified)
    with pytest.raises(FileNotFoundError):
        recovery.restore_snapshot(spark, new_run_dir(spark, "missing"), new_run_dir(spark, "target"))


def test_digest_independent_of_order_and_counts_repeats(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "c"), (2, "b", "c")], SCHEMAS["books"])
    d1 = recovery.manifest_of({"t": df}).first()
    d2 = recovery.manifest_of({"t": df.repartition(3).orderBy(F.desc("book_id"))}).first()
    d3 = recovery.manifest_of({"t": df.limit(2)}).first()
    assert d1.content_digest == d2.content_digest and d1.row_count == 3 and d3.content_digest != d1.content_digest
    empty = recovery.manifest_of({"t": df.where("false")}).first()
    assert empty.row_count == 0 and empty.content_digest == 0


def test_cascade_delete_all_books(spark, sf01):
    from dataward.operators.keys import cascade_delete

    books = spark.read.parquet(f"{sf01}/books.parquet")
    loans = spark.read.parquet(f"{sf01}/loans.parquet")
    _, (kept,) = cascade_delete(books, [(loans, "book_id")], "book_id", F.lit(True))
    orphan_or_null = loans.where(F.col("book_id").isNull()).count() + loans.where("book_id is not null").join(
        books, "book_id", "left_anti"
    ).count()
    assert kept.count() == orphan_or_null


def test_backup_job_runs(spark, sf01):
    rows = library.library_backup_job(spark, sf01).collect()
    assert [r.backup_type for r in rows] == ["FULL", "DIFF"]
    assert all(r.status == "SUCCESS" and r.file_size_kb >= 1 for r in rows)


def test_backup_job_failure_records_and_alerts(spark, sf01):
    from dataward.plans.backups import HISTORY_SCHEMA, PURGE_SCHEMA
    from dataward.sources.versions import AppendLog

    root = new_run_dir(spark, "failing_backup")
    history = AppendLog(spark, f"{root}/history", HISTORY_SCHEMA)
    retention = AppendLog(spark, f"{root}/retention_log", PURGE_SCHEMA)
    tables = {"books": spark.read.parquet(f"{sf01}/books.parquet")}
    row = library.run_backup_job(spark, root, tables, "DIFF", "2026-06-02 00:00:00", history, retention).first()
    assert row.status == "FAILED" and row.file_path is None and "no full backup" in row.error_message
    alerts = spark.read.json(f"{root}/alerts").collect()
    assert len(alerts) == 1 and alerts[0].subject.endswith("(DIFF)")
    ok = library.run_backup_job(spark, root, tables, "FULL", "2026-06-10 00:00:00", history, retention).first()
    assert ok.status == "SUCCESS" and ok.backup_id == row.backup_id + 1
    purged = library.run_backup_job(spark, root, tables, "DIFF", "2026-06-20 00:00:00", history, retention)
    assert purged.first().status == "SUCCESS"
    assert [r.backup_id for r in retention.read().collect()] == [ok.backup_id]  # older than three days
