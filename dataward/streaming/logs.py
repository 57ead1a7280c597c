"""Log streams: backup run records to history and alerts, statement log to access labels.

These are stateless row transformations, so they use Spark's file sink, which
is exactly-once on its own: each sink keeps a log of the micro-batches it has
committed, and a replayed micro-batch is not written twice. Each output has
its own query and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dataward.operators import reports
from dataward.operators.governance import is_allowed
from dataward.session import new_run_dir
from dataward.sources.tables import stream_table

# Security-log event type of a denied request.
DENIED_EVENT = "ERISIM_REDDEDILDI"


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start an exactly-once append of a stream to files at ``path``."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_backup_streams(runs: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """History rows, alerts and rendered alert messages as run records arrive."""
    alerts = reports.failure_alerts(runs)
    return [
        to_files(reports.job_history(runs), f"{root}/history", f"{root}/_checkpoints/history", available_now=available_now),
        to_files(alerts, f"{root}/alerts", f"{root}/_checkpoints/alerts", available_now=available_now),
        to_files(reports.alert_messages(alerts), f"{root}/messages", f"{root}/_checkpoints/messages", "json", available_now),
    ]


def backup_failure_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``backup_runs`` as a stream; return the alerts written."""
    root = new_run_dir(spark, "backup_alert_stream")
    runs = stream_table(spark, data_dir, "backup_runs")
    queries = start_backup_streams(runs, root)
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def start_access_streams(log: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Allowed/denied labels for every request, and denied requests appended
    to the security log."""
    flagged = log.withColumn("allowed", is_allowed(F.col("role"), F.col("table_name"), F.col("action")))
    security = flagged.where(~F.col("allowed")).select(
        "request_id",
        F.col("role").alias("user_name"),
        F.col("logged_at").alias("event_time"),
        F.lit(DENIED_EVENT).alias("event_type"),
        F.concat_ws(" ", F.coalesce(F.upper("action"), F.lit("?")), F.coalesce("table_name", F.lit("?"))).alias("message"),
    )
    return [
        to_files(flagged.select("request_id", "allowed"), f"{root}/labels", f"{root}/_checkpoints/labels", available_now=available_now),
        to_files(security, f"{root}/security_log", f"{root}/_checkpoints/security_log", available_now=available_now),
    ]


def access_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume ``statement_log`` as a stream; return the allowed/denied labels written."""
    root = new_run_dir(spark, "access_audit_stream")
    log = stream_table(spark, data_dir, "statement_log")
    queries = start_access_streams(log, root)
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/labels")
