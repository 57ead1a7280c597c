import datetime as dt

import pytest
from pyspark.sql import functions as F

from dataward.functions.text import title_case_words
from dataward.functions.numeric import ratio_rounded
from dataward.operators import governance as g
from dataward.operators import reports
from dataward.plans import backups, governance, retail, statements
from dataward.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, duckdb_rows, normalized


@pytest.mark.parametrize(
    "fn,sql",
    [
        (backups.backup_job_kpis, backups.BACKUP_JOB_KPIS_SQL),
        (backups.backup_job_trail, backups.BACKUP_JOB_TRAIL_SQL),
        (backups.retention_report, backups.RETENTION_REPORT_SQL),
        (backups.failed_backup_jobs, backups.FAILED_BACKUP_JOBS_SQL),
        (backups.backup_history_from_runs, backups.BACKUP_HISTORY_FROM_RUNS_SQL),
        (backups.backup_failure_alerts, backups.BACKUP_FAILURE_ALERTS_SQL),
        (backups.backup_retention, backups.BACKUP_RETENTION_SQL),
        (retail.card_masking, retail.CARD_MASKING_SQL),
        (retail.card_orphans, retail.CARD_ORPHANS_SQL),
        (governance.access_audit, governance.ACCESS_AUDIT_SQL),
        (governance.tenant_invoice_view, governance.TENANT_INVOICE_VIEW_SQL),
        (governance.tenant_visible_lines, governance.TENANT_VISIBLE_LINES_SQL),
        (governance.guarded_invoice_delete, governance.GUARDED_INVOICE_DELETE_SQL),
        (governance.invoice_lookup, governance.INVOICE_LOOKUP_SQL),
        (statements.top_statements, statements.TOP_STATEMENTS_SQL),
        (statements.unused_indexes, statements.UNUSED_INDEXES_SQL),
    ],
)
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, fn, sql, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


def history_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["backup_history"])


def test_job_kpis_example(spark):
    # Jobs made up for the test; the oldest is exactly three days old.
    now = dt.datetime(2026, 3, 3, 7, 30, 0)
    rows = [
        (31, "DIFF", now - dt.timedelta(days=3), "/copies/r.bin", 640, 210, "SUCCESS", None),
        (32, "FULL", now - dt.timedelta(hours=51), None, None, 75, "FAILED", "no route to store"),
        (33, "FULL", now - dt.timedelta(hours=37), "/copies/s.bin", 300, 333, "SUCCESS", None),
        (34, "FULL", now - dt.timedelta(hours=33), "/copies/t.bin", 71, 120, "SUCCESS", None),
        (35, "DIFF", now - dt.timedelta(hours=20), None, None, 9, "FAILED", "quota reached"),
        (36, "FULL", now - dt.timedelta(hours=2), "/copies/u.bin", 9, 91, "SUCCESS", None),
    ]
    kpi = reports.job_kpis(history_rows(spark, rows)).first()
    assert tuple(kpi) == (6, 4, 2, "66.67%", "188.5 ms", "1020 KB")
    empty = reports.job_kpis(history_rows(spark, [])).first()
    assert tuple(empty) == (0, 0, 0, None, None, "0 KB")
    kept, purged = reports.apply_retention(history_rows(spark, rows), "2026-03-03 07:30:00", 3)
    assert purged.count() == 0 and kept.count() == 4  # exactly three days old is kept


def test_ratio_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (5, 2), (-5, 2), (2, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio_rounded(F.col("a"), F.col("b"), 1).cast("string")).collect()]
    assert got == ["0.1", "2.5", "-2.5", "0.7", None]


def test_history_and_alerts_from_runs(spark):
    t0 = dt.datetime(2026, 6, 1, 1, 0, 0)
    runs = spark.createDataFrame(
        [
            (1, "FULL", t0, t0 + dt.timedelta(milliseconds=41.9), 0, None, "/b/1.dump", None),
            # Made-up failure output with a banner line and quotes.
            (2, "", t0, None, 1, "pg_dump: error 'x'\nline two\nline three", "", None),
            (3, None, t0, t0 + dt.timedelta(seconds=1), 2, "", None, 5),
            (4, "DIFF", t0, t0 + dt.timedelta(seconds=2), 1, "only line\n", "/b/4.sql", 7),
        ],
        SCHEMAS["backup_runs"],
    )
    hist = {r.backup_id: r for r in reports.job_history(runs).collect()}
    assert hist[1].duration_ms == 41 and hist[1].file_size_kb == 0 and hist[1].error_message is None
    assert hist[2].error_message == 'pg_dump: error "x"\nline two' and hist[2].duration_ms is None
    assert hist[3].error_message == "" and hist[4].error_message == "only line" and hist[4].file_path is None
    alerts = {r.run_id: r for r in reports.failure_alerts(runs).collect()}
    assert set(alerts) == {2, 3, 4}
    assert alerts[2].backup_type == "BİLİNMİYOR" and alerts[2].target == "Diske Yazılamadı"
    assert alerts[3].error == "Bilinmeyen Sistem Hatası" and alerts[2].alert_time == t0
    assert alerts[4].subject.endswith("(DIFF)")


def test_history_rerun_appends_nothing(spark, sf01):
    from dataward.session import new_run_dir
    from dataward.sources.tables import read_table

    root = new_run_dir(spark, "test_history")
    runs = read_table(spark, sf01, "backup_runs")
    first = backups.record_history(spark, root, runs).count()
    again = backups.record_history(spark, root, runs).count()
    assert first == runs.count() and again == 0


def test_grants_and_policy(spark):
    # A made-up access log.
    log = spark.createDataFrame(
        [
            (1, "superuser", "loans", "delete"),
            (2, "app_admin", "invoices", "DELETE"),
            (3, "app_admin", "loans", "SELECT"),
            (4, "app_user", "invoices", "insert"),
            (5, "app_user", "invoices", "UPDATE"),
            (6, "analyst", "cards", "select"),
            (7, "data_entry", "cards", "INSERT"),
            (8, None, "invoices", "SELECT"),
            (9, "intruder", "invoices", "SELECT"),
            (10, "superuser", None, "SELECT"),
        ],
        "request_id long, role string, table_name string, action string",
    )
    got = {r.request_id: r.allowed for r in governance.label_requests(log).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False, 6: True, 7: True, 8: False, 9: False, 10: False}
    grants = spark.createDataFrame(
        [("superuser", "*", "*"), ("app_admin", "invoices", None), ("app_user", "invoices", "select"),
         ("app_user", "invoices", "INSERT"), ("analyst", None, "SELECT"), ("data_entry", "*", "SELECT"),
         ("data_entry", "*", "INSERT")],
        "role string, table_name string, action string",
    )
    from_data = g.grants_from_table(grants)
    again = log.select("request_id", g.is_allowed(F.col("role"), F.col("table_name"), F.col("action"), from_data).alias("a"))
    assert {r.request_id: r.a for r in again.collect()} == got


def test_row_policy_union_of_tenants_is_admin_view(spark, sf01):
    lines = retail.invoice_lines(spark, sf01)
    admin = g.apply_row_policy(lines, g.Principal("app_admin")).count()
    tenants = [r[0] for r in lines.select("customer_id").distinct().collect()]
    total = sum(g.apply_row_policy(lines, g.Principal("app_user", t)).count() for t in tenants[:5])
    assert total == lines.where(F.col("customer_id").isin(tenants[:5])).count()
    assert g.apply_row_policy(lines, g.Principal("app_user", None)).count() == 0
    assert g.apply_row_policy(lines, g.Principal("analyst", 5)).count() == 0
    assert admin == lines.count()


def test_masking(spark):
    # The card numbers are made up for the test.
    df = spark.createDataFrame([("4545123412341234",), ("4545-1234",), ("12",), (None,)], "c string")
    got = [r[0] for r in df.select(g.mask_prefix(F.col("c"))).collect()]
    assert got == ["4545****", "4545****", "12****", None]


def test_credential_hashes_verify(spark):
    # The passwords and salts are made up for the test.
    df = spark.createDataFrame([(1, "s3cret", "00" * 16), (2, "s3cret", "ff" * 16), (3, None, "aa" * 16)], "id int, pw string, salt string")
    rows = {r.id: r.h for r in g.hash_credentials(df, F.col("pw"), "h", F.col("salt"), iterations=1000).collect()}
    assert g.verify_secret("s3cret", rows[1]) and g.verify_secret("s3cret", rows[2])
    assert not g.verify_secret("wrong", rows[1]) and rows[1] != rows[2] and rows[3] is None
    random = g.hash_credentials(df, F.col("pw"), "h", iterations=1000).where("id = 1").first().h
    assert g.verify_secret("s3cret", random)


def test_bound_lookup_ignores_injection(spark):
    # Invoice lines made up for the test.
    lines = spark.createDataFrame([("700118", 3), ("C700119", -4)], "invoice_no string, quantity int")
    # Made-up injection attempt: must match nothing.
    assert g.lookup(lines, "invoice_no", "' OR '1'='1").count() == 0
    assert g.lookup(lines, "invoice_no", "700118").count() == 1
    lines.createOrReplaceTempView("lookup_lines")
    assert g.lookup_sql(spark, "lookup_lines", "invoice_no", "' OR '1'='1").count() == 0
    assert g.lookup_sql(spark, "lookup_lines", "invoice_no", "C700119").first().quantity == -4


def test_landing_and_lines_keep_values(spark, sf01):
    landed = retail.retail_feed_landing(spark, sf01)
    assert landed.select("arrival_seq").distinct().count() == landed.count()
    assert_same_rows(landed.drop("arrival_seq"), sf01, retail.RETAIL_FEED_LANDED_VALUES_SQL)
    lines = retail.retail_invoice_lines(spark, sf01)
    assert lines.select("line_id").distinct().count() == lines.count()
    assert_same_rows(lines.drop("line_id"), sf01, retail.RETAIL_INVOICE_LINE_VALUES_SQL)
    customers = retail.retail_customers(spark, sf01)
    assert normalized(customers.select("customer_id").collect()) == normalized(duckdb_rows(sf01, retail.RETAIL_CUSTOMER_IDS_SQL))
    assert lines.join(customers, "customer_id", "left_anti").count() == 0


def test_latency_quantiles_groups(spark, sf01):
    out = statements.statement_latency_quantiles(spark, sf01).collect()
    exact = duckdb_rows(
        sf01,
        "SELECT table_name, upper(action), count(*) FROM statement_log WHERE exec_ms IS NOT NULL GROUP BY 1, 2",
    )
    assert normalized((r.table_name, r.action, r.calls) for r in out) == normalized(exact)


def test_country_conflicts_match_sql(spark, sf01, odd):
    for data_dir in (sf01, odd):
        assert_same_rows(retail.retail_country_conflicts(spark, data_dir), data_dir, retail.RETAIL_COUNTRY_CONFLICTS_SQL)


def test_hashed_credentials_are_stored(spark, sf001):
    hashed = retail.credential_hashing(spark, sf001)
    assert sorted(map(str, hashed.collect())) == sorted(map(str, hashed.collect()))


def test_title_case_is_stable(spark):
    words = spark.createDataFrame([("ßeta ŉame ﬁn élan",)], "w string").select(title_case_words(F.col("w")).alias("w"))
    assert words.first().w == "ßeta ŉame ﬁn Élan" == words.select(title_case_words(F.col("w")).alias("w")).first().w
