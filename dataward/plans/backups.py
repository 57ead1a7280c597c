"""Backup-job audit: history from run records, KPIs, trails, failures, alerts, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.operators import reports
from dataward.operators.ordered import carry_forward
from dataward.session import new_run_dir
from dataward.sources.tables import read_table
from dataward.sources.versions import AppendLog, VersionedTable

RETENTION_AS_OF = "2026-07-01 00:00:00"
RETENTION_DAYS = 3

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("backup_id", T.LongType(), True),
        T.StructField("backup_type", T.StringType(), True),
        T.StructField("backup_date", T.TimestampNTZType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_size_kb", T.IntegerType(), True),
        T.StructField("duration_ms", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)
PURGE_SCHEMA = T.StructType(
    [
        T.StructField("backup_id", T.LongType(), True),
        T.StructField("deleted_file_path", T.StringType(), True),
        T.StructField("deleted_date", T.TimestampNTZType(), True),
        T.StructField("file_size_kb", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)


def backup_job_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job counts, success rate, mean successful duration and total size, as text."""
    return reports.job_kpis(read_table(spark, data_dir, "backup_history"))


BACKUP_JOB_KPIS_SQL = """
WITH a AS (
  SELECT count(*) AS total_jobs,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         sum(duration_ms) FILTER (WHERE status = 'SUCCESS') AS dur,
         count(duration_ms) FILTER (WHERE status = 'SUCCESS') AS dur_n,
         sum(file_size_kb) AS size
  FROM backup_history
), r AS (
  SELECT *,
    CASE WHEN total_jobs > 0 THEN (2 * succeeded * 10000 + total_jobs) // (2 * total_jobs) END AS rate_r,
    CASE WHEN dur_n > 0 THEN sign(dur) * ((2 * abs(dur) * 10 + dur_n) // (2 * dur_n)) END AS mean_r
  FROM a
)
SELECT CAST(total_jobs AS BIGINT) AS total_jobs, CAST(succeeded AS BIGINT) AS succeeded, CAST(failed AS BIGINT) AS failed,
  printf('%d.%02d', rate_r // 100, rate_r % 100) || '%' AS success_rate,
  CASE WHEN mean_r IS NOT NULL THEN
    (CASE WHEN mean_r < 0 THEN '-' ELSE '' END) || printf('%d.%d', abs(mean_r) // 10, abs(mean_r) % 10) || ' ms' END AS mean_success_ms,
  CAST(coalesce(size, 0) AS BIGINT)::VARCHAR || ' KB' AS total_size
FROM r
"""


def backup_job_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest backup jobs by id, formatted for the audit report."""
    return reports.job_trail(read_table(spark, data_dir, "backup_history"))


BACKUP_JOB_TRAIL_SQL = """
SELECT backup_id, backup_type, strftime(backup_date, '%Y-%m-%d %H:%M:%S') AS backup_time,
  coalesce(CAST(file_size_kb AS VARCHAR), '-') AS size_kb,
  CAST(duration_ms AS VARCHAR) || ' ms' AS duration,
  CASE WHEN status = 'SUCCESS' THEN 'SUCCESS' ELSE 'FAILED' END AS status_label,
  CASE WHEN error_message IS NULL THEN 'Yok' ELSE substr(error_message, 1, 40) || '...' END AS error
FROM backup_history ORDER BY backup_id DESC LIMIT 10
"""


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest purges by id: file, time, space freed, status."""
    return reports.retention_report(read_table(spark, data_dir, "retention_log"))


RETENTION_REPORT_SQL = """
SELECT retention_id, deleted_file_path, strftime(deleted_date, '%Y-%m-%d %H:%M:%S') AS deleted_time,
  CAST(file_size_kb AS VARCHAR) || ' KB' AS space_freed, status
FROM retention_log ORDER BY retention_id DESC LIMIT 5
"""


def failed_backup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three latest jobs with status FAILED, with their full error text."""
    return reports.failed_jobs(read_table(spark, data_dir, "backup_history"))


FAILED_BACKUP_JOBS_SQL = """
SELECT backup_id, backup_type, strftime(backup_date, '%Y-%m-%d %H:%M:%S') AS backup_time, error_message
FROM backup_history WHERE status = 'FAILED' ORDER BY backup_id DESC LIMIT 3
"""


def record_history(spark: SparkSession, history_root: str, runs: DataFrame) -> DataFrame:
    """Append the history rows of ``runs`` to the history log at
    ``history_root``, skipping ids already recorded, so a rerun appends no
    row twice. Returns the rows appended."""
    log = AppendLog(spark, history_root, HISTORY_SCHEMA)
    rows = reports.job_history(runs)
    new = rows.join(log.read().select("backup_id"), "backup_id", "left_anti")
    log.append(new)
    return new


def backup_history_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows built from raw run records, appended to a history log."""
    root = new_run_dir(spark, "backup_history")
    record_history(spark, root, read_table(spark, data_dir, "backup_runs"))
    return AppendLog(spark, root, HISTORY_SCHEMA).read()


def _duck_error(col: str = "output") -> str:
    first_two = f"array_to_string(list_slice(string_split({col}, chr(10)), 1, 2), chr(10))"
    stripped = f"regexp_replace({first_two}, '\\n+$', '')"
    return f"coalesce(replace({stripped}, '''', '\"'), '')"


BACKUP_HISTORY_FROM_RUNS_SQL = f"""
SELECT run_id AS backup_id, job_type AS backup_type, coalesce(ended_at, started_at) AS backup_date,
  CASE WHEN exit_code = 0 THEN file_path END AS file_path,
  CASE WHEN exit_code = 0 THEN coalesce(file_size_kb, 0) END AS file_size_kb,
  CAST(CASE WHEN ended_at IS NOT NULL THEN
    trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) END AS BIGINT) AS duration_ms,
  CASE WHEN exit_code = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
  CASE WHEN exit_code <> 0 THEN {_duck_error()} END AS error_message
FROM backup_runs
"""


def backup_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per failed run; the rendered messages are written to an
    alert folder (one message per row, nothing is sent)."""
    alerts = reports.failure_alerts(read_table(spark, data_dir, "backup_runs"))
    folder = new_run_dir(spark, "backup_alerts")
    reports.alert_messages(alerts).write.mode("errorifexists").json(folder)
    return alerts


BACKUP_FAILURE_ALERTS_SQL = f"""
WITH f AS (SELECT *, CASE WHEN job_type IS NULL OR job_type = '' THEN 'BİLİNMİYOR' ELSE job_type END AS bt
           FROM backup_runs WHERE exit_code <> 0)
SELECT run_id, coalesce(ended_at, started_at) AS alert_time, bt AS backup_type,
  CASE WHEN file_path IS NULL OR file_path = '' THEN 'Diske Yazılamadı' ELSE file_path END AS target,
  CASE WHEN {_duck_error()} = '' THEN 'Bilinmeyen Sistem Hatası' ELSE {_duck_error()} END AS error,
  '[CRITICAL] PostgreSQL Backup Job Failed - kutuphanedb (' || bt || ')' AS subject
FROM f
"""


def run_retention(spark: SparkSession, root: str, history: DataFrame, as_of: str, days: int) -> DataFrame:
    """Apply the retention rule: append purge rows to the retention log and
    write the kept catalog as a new version. Removes no files."""
    kept, purged = reports.apply_retention(history, as_of, days)
    log = AppendLog(spark, f"{root}/retention_log", PURGE_SCHEMA)
    fresh = purged.join(log.read().select("backup_id"), "backup_id", "left_anti")
    log.append(fresh, {"as_of": as_of})
    VersionedTable(spark, f"{root}/catalog").commit(kept, {"as_of": as_of})
    return fresh


def backup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful backups older than three days at 2026-07-01, logged as purged."""
    root = new_run_dir(spark, "backup_retention")
    run_retention(spark, root, read_table(spark, data_dir, "backup_history"), RETENTION_AS_OF, RETENTION_DAYS)
    return AppendLog(spark, f"{root}/retention_log", PURGE_SCHEMA).read()


BACKUP_RETENTION_SQL = """
SELECT backup_id, file_path AS deleted_file_path, TIMESTAMP '2026-07-01 00:00:00' AS deleted_date, file_size_kb,
  'DELETED' AS status
FROM backup_history
WHERE status = 'SUCCESS' AND file_path IS NOT NULL AND backup_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 3 DAY
"""


def restore_chains(history: DataFrame, as_of: str, days: int) -> DataFrame:
    """For each usable differential backup: ``full_backup_id``, the last usable
    full copy before it; ``is_latest``, whether it is the last one on that copy;
    and ``restorable``, whether retention keeps them both.

    Backups count in order of their date, then their id.
    """
    order = ["backup_date", "backup_id"]
    _, purged = reports.apply_retention(history, as_of, days)
    usable = (F.col("status") == reports.SUCCESS) & F.col("file_path").isNotNull() & F.col("backup_type").isin("FULL", "DIFF")
    catalog = history.where(usable).select(*order, "backup_type").join(purged.select("backup_id", F.lit(True).alias("gone")), "backup_id", "left")
    catalog = catalog.select(*order, "backup_type", F.col("gone").isNull().alias("stored"))
    full = F.when(F.col("backup_type") == "FULL", F.struct(F.col("backup_id").alias("id"), "stored"))
    chained = carry_forward(catalog, order, full, "full").where(F.col("backup_type") == "DIFF")
    last = chained.where("full IS NOT NULL").groupBy("full.id").agg(F.max_by("backup_id", F.struct(*order)).alias("backup_id"))
    found = chained.join(last.select("backup_id", F.lit(True).alias("is_latest")), "backup_id", "left")
    return found.select(
        "backup_id",
        F.col("full.id").alias("full_backup_id"),
        F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
        F.coalesce(F.col("full.stored") & F.col("stored"), F.lit(False)).alias("restorable"),
    )


def backup_restore_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full copy that each differential backup must be restored on."""
    return restore_chains(read_table(spark, data_dir, "backup_history"), RETENTION_AS_OF, RETENTION_DAYS)


BACKUP_RESTORE_CHAINS_SQL = """
WITH b AS (
  SELECT backup_id, backup_date, backup_type, backup_date >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 3 DAY AS stored
  FROM backup_history WHERE status = 'SUCCESS' AND file_path IS NOT NULL AND backup_type IN ('FULL', 'DIFF')
), c AS (
  SELECT *, last_value(CASE WHEN backup_type = 'FULL' THEN {'id': backup_id, 'stored': stored} END IGNORE NULLS)
    OVER (ORDER BY backup_date, backup_id ROWS UNBOUNDED PRECEDING) AS f FROM b
)
SELECT backup_id, f.id AS full_backup_id,
  f.id IS NOT NULL AND row_number() OVER (PARTITION BY f.id ORDER BY backup_date DESC, backup_id DESC) = 1 AS is_latest,
  coalesce(f.stored AND stored, false) AS restorable
FROM c WHERE backup_type = 'DIFF'
"""


def find_incidents(runs: DataFrame, page_after: str = "2 days") -> DataFrame:
    """Unbroken stretches of failed runs of one job type, each with the success
    that ended it, and whether it lasted for ``page_after`` or longer.

    A stretch and its end share the last success before them, so one aggregation
    finds both. Missing and empty job types form one series.
    """
    series = F.when(F.coalesce(F.col("job_type"), F.lit("")) == "", reports.UNKNOWN_TYPE).otherwise(F.col("job_type"))
    succeeded = F.col("exit_code") == 0
    rows = runs.select(series.alias("job_type"), "started_at", "run_id", "exit_code")
    rows = carry_forward(rows, ["job_type", "started_at", "run_id"], F.when(succeeded, F.struct("job_type", "run_id")), "success")
    after = F.when(F.col("success.job_type") == F.col("job_type"), F.col("success.run_id"))
    run = F.struct("started_at", "run_id")
    stretches = rows.groupBy("job_type", after.alias("after")).agg(
        F.min(F.when(~succeeded, run)).alias("first"),
        F.max(F.when(~succeeded, run)).alias("last"),
        F.count_if(~succeeded).alias("failed_runs"),
        F.max(F.when(succeeded, run)).alias("end"),
    )
    until = F.coalesce("end.started_at", "last.started_at")
    return stretches.where("failed_runs > 0").select(
        F.col("first.run_id").alias("first_run_id"),
        "job_type",
        F.col("first.started_at").alias("started_at"),
        "failed_runs",
        F.col("end.run_id").alias("resolved_by"),
        (until >= F.col("first.started_at") + F.expr(f"INTERVAL {page_after}")).alias("page"),
    )


def backup_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of the backup jobs, from the first failure to the next success."""
    return find_incidents(read_table(spark, data_dir, "backup_runs", ["run_id", "job_type", "started_at", "exit_code"]))


BACKUP_INCIDENTS_SQL = """
WITH r AS (SELECT run_id, started_at, exit_code = 0 AS ok, coalesce(nullif(job_type, ''), 'BİLİNMİYOR') AS job_type FROM backup_runs),
g AS (
  SELECT *, count(*) FILTER (ok) OVER (PARTITION BY job_type ORDER BY started_at, run_id) AS successes,
    lead(CASE WHEN ok THEN {'id': run_id, 'at': started_at} END IGNORE NULLS) OVER (PARTITION BY job_type ORDER BY started_at, run_id) AS s FROM r
)
SELECT arg_min(run_id, (started_at, run_id)) AS first_run_id, job_type, min(started_at) AS started_at, count(*) AS failed_runs,
  any_value(s.id) AS resolved_by, coalesce(any_value(s.at), max(started_at)) >= min(started_at) + INTERVAL 2 DAY AS page
FROM g WHERE NOT ok GROUP BY job_type, successes
"""
