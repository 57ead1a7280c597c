"""Access control over the invoice lines: grants, row policy, guarded deletes, lookups.

Every job reads the statement log (who asked for what) and, where needed, the
invoice lines normalised from the retail feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.operators.governance import (
    Principal,
    guarded_delete,
    is_allowed,
    lookup_counts,
    secure_view,
    visible_counts,
)
from dataward.plans.retail import invoice_lines, is_invoice_line
from dataward.session import new_run_dir
from dataward.sources.tables import read_table
from dataward.sources.versions import AppendLog, VersionedTable

DEFAULT_PRINCIPAL = Principal("app_user", 10000005)

SECURITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)


def label_requests(log: DataFrame) -> DataFrame:
    """``request_id`` and ``allowed`` for every logged request, under the fixed grants."""
    return log.select("request_id", is_allowed(F.col("role"), F.col("table_name"), F.col("action")).alias("allowed"))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request labelled allowed or denied under the role grants."""
    return label_requests(read_table(spark, data_dir, "statement_log", ["request_id", "role", "table_name", "action"]))


ACCESS_AUDIT_SQL = """
SELECT request_id, coalesce(
     role = 'superuser' AND table_name IS NOT NULL
  OR role = 'app_admin' AND table_name = 'invoices'
  OR role = 'app_user' AND table_name = 'invoices' AND upper(action) IN ('SELECT', 'INSERT')
  OR role = 'analyst' AND table_name IS NOT NULL AND upper(action) = 'SELECT'
  OR role = 'data_entry' AND table_name IS NOT NULL AND upper(action) IN ('SELECT', 'INSERT'), false) AS allowed
FROM statement_log
"""


def tenant_invoice_view(spark: SparkSession, data_dir: str, principal: Principal = DEFAULT_PRINCIPAL) -> DataFrame:
    """The narrow invoice view for one principal: row policy first, then only
    invoice number and quantity (the customer id stays hidden)."""
    return secure_view(spark, invoice_lines(spark, data_dir), "invoice_view", ["invoice_no", "quantity"], principal)


TENANT_INVOICE_VIEW_SQL = """
SELECT invoice_no, quantity FROM retail_feed
WHERE customer_id = 10000005 AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
"""


def _invoice_requests(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    log = read_table(spark, data_dir, "statement_log", ["request_id", "logged_at", "role", "tenant_id", "table_name", "action", "invoice_no"])
    return log.where((F.col("table_name") == "invoices") & (F.lower("action") == action))


def tenant_visible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged invoice read, how many lines its principal may see."""
    requests = _invoice_requests(spark, data_dir, "select")
    counted = visible_counts(requests, invoice_lines(spark, data_dir))
    return counted.select("request_id", F.col("visible_rows").alias("visible_lines"))


TENANT_VISIBLE_LINES_SQL = """
WITH lines AS (
  SELECT customer_id FROM retail_feed
  WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
), per AS (SELECT customer_id, count(*) AS n FROM lines GROUP BY customer_id),
tot AS (SELECT count(*) AS n FROM lines)
SELECT s.request_id, CAST(CASE
  WHEN s.role IN ('app_admin', 'superuser') THEN (SELECT n FROM tot)
  WHEN s.role = 'app_user' AND s.tenant_id IS NOT NULL THEN coalesce(per.n, 0)
  ELSE 0 END AS BIGINT) AS visible_lines
FROM statement_log s LEFT JOIN per ON per.customer_id = s.tenant_id
WHERE s.table_name = 'invoices' AND lower(s.action) = 'select'
"""


def guarded_invoice_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the admin's invoice deletes, refuse everyone else's; the kept
    lines become a new table version and the refusals go to the security log.
    Returns the audit rows."""
    root = new_run_dir(spark, "guarded_invoice_delete")
    kept, audit = guarded_delete(invoice_lines(spark, data_dir), _invoice_requests(spark, data_dir, "delete"), "invoice_no")
    VersionedTable(spark, f"{root}/invoice_lines").commit(kept)
    log = AppendLog(spark, f"{root}/security_log", SECURITY_LOG_SCHEMA)
    log.append(audit)
    return log.read()


GUARDED_INVOICE_DELETE_SQL = """
SELECT request_id, role AS user_name, logged_at AS event_time, 'YETKİSİZ_SİLME_GİRİŞİMİ' AS event_type,
  'Kullanıcı fatura silmeye çalıştı. Hedef Fatura No: ' || invoice_no AS message
FROM statement_log s
WHERE table_name = 'invoices' AND lower(action) = 'delete' AND (role IS NULL OR role <> 'app_admin')
  AND EXISTS (SELECT 1 FROM retail_feed r WHERE r.invoice_no = s.invoice_no AND r.customer_id IS NOT NULL
              AND NOT starts_with(r.invoice_no, 'C'))
"""


def invoice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged invoice lookup answered by matching its text as a bound value."""
    log = read_table(spark, data_dir, "statement_log", ["request_id", "invoice_no"]).where(F.col("invoice_no").isNotNull())
    matched = lookup_counts(log, invoice_lines(spark, data_dir).select("invoice_no"), "invoice_no")
    return matched.select("request_id", F.col("matched").alias("matched_lines"))


INVOICE_LOOKUP_SQL = """
WITH lines AS (
  SELECT invoice_no FROM retail_feed
  WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
), c AS (SELECT invoice_no, count(*) AS n FROM lines GROUP BY invoice_no)
SELECT s.request_id, CAST(coalesce(c.n, 0) AS BIGINT) AS matched_lines
FROM statement_log s LEFT JOIN c ON c.invoice_no = s.invoice_no
WHERE s.invoice_no IS NOT NULL
"""


def foreign_requests(log: DataFrame, lines: DataFrame) -> DataFrame:
    """The requests of ``log`` for an invoice with lines of other customers, with
    their number. A request without a tenant owns no line.

    Lines are counted per invoice and per invoice and customer beforehand; the
    difference is what belongs to others, so no request meets single lines.
    """
    own = lines.groupBy("invoice_no", F.col("customer_id").alias("tenant_id")).agg(F.count("*").alias("own_lines"))
    every = own.groupBy("invoice_no").agg(F.sum("own_lines").alias("all_lines"))
    found = log.join(every, "invoice_no").join(own, ["invoice_no", "tenant_id"], "left")
    found = found.withColumn("foreign_lines", F.col("all_lines") - F.coalesce("own_lines", F.lit(0)))
    return found.where("foreign_lines > 0").select("request_id", "logged_at", "tenant_id", "invoice_no", "foreign_lines")


def cross_tenant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """App users' invoice requests that reached for another customer's invoice."""
    log = read_table(spark, data_dir, "statement_log", ["request_id", "logged_at", "tenant_id", "invoice_no", "role", "table_name"])
    lines = read_table(spark, data_dir, "retail_feed", ["invoice_no", "customer_id"]).where(is_invoice_line())
    return foreign_requests(log.where("role = 'app_user' AND table_name = 'invoices'"), lines)


CROSS_TENANT_REQUESTS_SQL = """
SELECT r.request_id, r.logged_at, r.tenant_id, r.invoice_no, count(*) AS foreign_lines
FROM statement_log r JOIN retail_feed f ON f.invoice_no = r.invoice_no AND f.customer_id IS DISTINCT FROM r.tenant_id
WHERE r.role = 'app_user' AND r.table_name = 'invoices' AND f.customer_id IS NOT NULL AND NOT starts_with(f.invoice_no, 'C')
GROUP BY ALL
"""
