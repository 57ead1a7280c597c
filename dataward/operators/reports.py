"""Reports over job logs: KPIs, audit trails, failures, alerts and retention.

Each report is a DataFrame transformation over a log table. Headline figures
are one aggregation; "latest k" lists are top-k sorts (Spark keeps k rows per
task and merges them, so no full sort of the log); formatted text is built
with native string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.numeric import fixed, ratio_rounded
from dataward.functions.text import first_lines
from dataward.operators.relational import top_k

SUCCESS = "SUCCESS"
FAILED = "FAILED"
CLOCK = "yyyy-MM-dd HH:mm:ss"

# Texts used in alerts and trails: unknown job type, no target written, unknown error, no error.
UNKNOWN_TYPE = "BİLİNMİYOR"
NO_TARGET = "Diske Yazılamadı"
UNKNOWN_ERROR = "Bilinmeyen Sistem Hatası"
NO_ERROR = "Yok"
ALERT_SUBJECT = "[CRITICAL] PostgreSQL Backup Job Failed - kutuphanedb ("


def latest(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``order_col`` (a planned top-k)."""
    return top_k(df, [F.col(order_col).desc()], k)


def job_kpis(history: DataFrame) -> DataFrame:
    """One row: job counts, success rate, mean successful duration, total size.

    Only status ``SUCCESS`` counts as succeeded and ``FAILED`` as failed;
    other statuses count in the total only. The rate is ``NULL`` for an empty
    history instead of a division by zero.
    """
    ok = F.col("status") == SUCCESS
    agg = history.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.sum(F.when(ok, F.col("duration_ms"))).alias("_dur"),
        F.count(F.when(ok, F.col("duration_ms"))).alias("_dur_n"),
        F.sum("file_size_kb").alias("_size"),
    )
    rate = ratio_rounded(F.col("succeeded") * 100, F.col("total_jobs"), 2)
    mean = ratio_rounded(F.col("_dur"), F.col("_dur_n"), 1)
    return agg.select(
        F.col("total_jobs").cast("long"),
        F.col("succeeded").cast("long"),
        F.col("failed").cast("long"),
        F.concat(fixed(rate, 2), F.lit("%")).alias("success_rate"),
        F.concat(fixed(mean, 1), F.lit(" ms")).alias("mean_success_ms"),
        F.concat(F.coalesce(F.col("_size"), F.lit(0)).cast("string"), F.lit(" KB")).alias("total_size"),
    )


def short_error(c: Column, chars: int = 40) -> Column:
    """The first ``chars`` characters and always ``...``; ``Yok`` when NULL."""
    return F.when(c.isNull(), F.lit(NO_ERROR)).otherwise(
        F.concat(F.substr(c, F.lit(1), F.lit(chars)), F.lit("..."))
    )


def job_trail(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest jobs by id, formatted for the audit report."""
    return latest(history, "backup_id", k).select(
        "backup_id",
        "backup_type",
        F.date_format("backup_date", CLOCK).alias("backup_time"),
        F.coalesce(F.col("file_size_kb").cast("string"), F.lit("-")).alias("size_kb"),
        F.concat(F.col("duration_ms").cast("string"), F.lit(" ms")).alias("duration"),
        F.when(F.col("status") == SUCCESS, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status_label"),
        short_error(F.col("error_message")).alias("error"),
    )


def retention_report(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest purges by id: file, time, space freed, status."""
    return latest(log, "retention_id", k).select(
        "retention_id",
        "deleted_file_path",
        F.date_format("deleted_date", CLOCK).alias("deleted_time"),
        F.concat(F.col("file_size_kb").cast("string"), F.lit(" KB")).alias("space_freed"),
        "status",
    )


def failed_jobs(history: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` latest jobs with status exactly ``FAILED``, with the full error."""
    return latest(history.where(F.col("status") == FAILED), "backup_id", k).select(
        "backup_id", "backup_type", F.date_format("backup_date", CLOCK).alias("backup_time"), "error_message"
    )


def run_error(output: Column, lines: int = 2) -> Column:
    """Error text of a failed run: its first ``lines`` output lines with ``'``
    turned into ``"``; ``''`` when the output is NULL or empty."""
    return F.coalesce(F.translate(first_lines(output, lines), "'", '"'), F.lit(""))


def job_history(runs: DataFrame, error_lines: int = 2) -> DataFrame:
    """History rows from raw run records.

    Duration is end minus start in whole milliseconds (truncated toward zero).
    Exit code 0 is a success keeping its file (size 0 when unknown); anything
    else is a failure with no file and the cleaned error text.
    """
    ok = F.col("exit_code") == 0
    return runs.select(
        F.col("run_id").alias("backup_id"),
        F.col("job_type").alias("backup_type"),
        F.coalesce("ended_at", "started_at").alias("backup_date"),
        F.when(ok, F.col("file_path")).alias("file_path"),
        F.when(ok, F.coalesce(F.col("file_size_kb"), F.lit(0))).alias("file_size_kb"),
        F.expr("timestampdiff(MILLISECOND, started_at, ended_at)").cast("long").alias("duration_ms"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(~ok, run_error(F.col("output"), error_lines)).alias("error_message"),
    )


def failure_alerts(runs: DataFrame, error_lines: int = 2) -> DataFrame:
    """One alert per failed run: time, type, target, error and subject, with
    defaults for missing or empty fields."""
    failed = runs.where(F.col("exit_code") != 0)
    backup_type = F.coalesce(F.nullif(F.col("job_type"), F.lit("")), F.lit(UNKNOWN_TYPE))
    return failed.select(
        "run_id",
        F.coalesce("ended_at", "started_at").alias("alert_time"),
        backup_type.alias("backup_type"),
        F.coalesce(F.nullif(F.col("file_path"), F.lit("")), F.lit(NO_TARGET)).alias("target"),
        F.coalesce(F.nullif(run_error(F.col("output"), error_lines), F.lit("")), F.lit(UNKNOWN_ERROR)).alias("error"),
        F.concat(F.lit(ALERT_SUBJECT), backup_type, F.lit(")")).alias("subject"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts rendered as mail-style messages (one row each), ready to hand
    to a delivery system; nothing is sent from here."""
    body = F.format_string(
        "Zaman: %s\nYedek Tipi: %s\nHedef: %s\nHata: %s",
        F.date_format("alert_time", CLOCK),
        F.col("backup_type"),
        F.col("target"),
        F.col("error"),
    )
    return alerts.select("run_id", "subject", body.alias("body"))


def apply_retention(history: DataFrame, as_of: str, days: int) -> tuple[DataFrame, DataFrame]:
    """Split the successful backups with a file into (kept, purged).

    A backup is purged when it is older than ``days`` days at ``as_of``; one
    exactly that old is kept. Purged rows are the retention-log rows; no file
    is removed.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    catalog = history.where((F.col("status") == SUCCESS) & F.col("file_path").isNotNull())
    old = F.col("backup_date") < cutoff
    purged = catalog.where(old).select(
        "backup_id",
        F.col("file_path").alias("deleted_file_path"),
        F.lit(as_of).cast("timestamp_ntz").alias("deleted_date"),
        "file_size_kb",
        F.lit("DELETED").alias("status"),
    )
    kept = catalog.where(~F.coalesce(old, F.lit(False)))
    return kept, purged
