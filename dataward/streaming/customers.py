"""Customer staging as a stream: incremental loads and per-batch quality profiles.

A staging batch may span many files, which arrive in any order and in several
micro-batches, and one file may hold rows of several batches. The stream
therefore only collects: each micro-batch's rows are appended once to a log of
arrivals, whose commit records name the epoch, so an epoch replayed after a
crash changes nothing. Batches are then applied when the caller says that they
are complete: because the stream has caught up with a finished folder, or
because the source has closed them. Rows that arrive for a batch after that are
set aside, and loaded as late rows.

Each append's commit record names its batches, so a load reads only those
appends that hold rows of batches still to be applied.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dataward.operators.quality import profile, staging_measures
from dataward.plans.customers import DISCARD_COLUMNS, CustomerLoader, buckets_for
from dataward.plans.late_rows import load_late
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS, read_table, stream_table
from dataward.sources.versions import AppendLog

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType(), True),
        *[
            T.StructField(m, T.LongType(), True)
            for m in [
                "total_rows",
                "missing_names",
                "bad_emails",
                "bad_phones",
                "bad_birth_dates",
                "bad_registration_dates",
                "surplus_duplicate_ids",
            ]
        ],
    ]
)


def start_arrivals(stream: DataFrame, arrivals: AppendLog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's rows to ``arrivals``, once per epoch."""

    def collect(micro_batch: DataFrame, epoch_id: int) -> None:
        latest = arrivals.latest()
        if latest is None or latest["epoch"] < epoch_id:
            folder = arrivals.stage(micro_batch)
            batches = arrivals.read_staged(folder).select("batch_id").distinct().collect()
            arrivals.publish(folder, {"epoch": epoch_id, "batches": sorted(r[0] for r in batches)})

    writer = stream.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_arrived(loader: CustomerLoader, arrivals: AppendLog, complete: list[int] | None = None) -> None:
    """Apply the ``complete`` batches (all that arrived, by default) in
    ascending order; batches the loader has already committed are skipped."""
    appends = arrivals.commits()
    arrived = {b for c in appends for b in c["batches"]}
    done = {c["batch_id"] for c in loader.table.commits()}
    pending = sorted((arrived if complete is None else set(complete)) - done)
    if pending:
        rows = arrivals.read_appends([c for c in appends if not done.issuperset(c["batches"])])
        loader.load(rows, pending, {"arrivals": len(appends)})


def _set_aside(loader: CustomerLoader, arrivals: AppendLog, late: AppendLog) -> None:
    """Store the rows that arrived after their batch was applied, each once, as one delivery."""
    appends, last = arrivals.commits(), late.latest()
    looked_at = last["arrivals"] if last else 0
    applied = {c["batch_id"]: c["arrivals"] for c in loader.table.commits() if c["batch_id"] >= 0}
    # The appends by the batches that they are late for: few, as batches are applied in turn.
    by_batches = defaultdict(list)
    for entry in appends[looked_at:]:
        missed = tuple(b for b in entry["batches"] if applied.get(b, entry["version"]) < entry["version"])
        if missed:
            by_batches[missed].append(entry)
    parts = [arrivals.read_appends(entries).where(F.col("batch_id").isin(*missed)) for missed, entries in by_batches.items()]
    if parts:
        late.append(reduce(DataFrame.unionByName, parts), {"arrivals": len(appends)})


def load_late_arrivals(loader: CustomerLoader, arrivals: AppendLog) -> DataFrame:
    """Load all rows that arrived after their batch was applied, and return what
    became of each (see :func:`dataward.plans.late_rows.judge_late`).

    Rows are first stored as a numbered delivery, so a load that was broken off
    goes on with the same rows, whatever has arrived since.
    """
    late = AppendLog(loader.spark, f"{loader.root}/late", SCHEMAS["customer_staging"])
    _set_aside(loader, arrivals, late)
    outcomes = loader.spark.createDataFrame([], "arrival_seq long, batch_id int, outcome string")
    deliveries = late.commits()
    for i, delivery in enumerate(deliveries):
        load_id = -delivery["version"]
        if loader.done(load_id):
            continue
        # What was applied before: rows of applied batches, but for those still set aside.
        batches = [c["batch_id"] for c in loader.table.commits() if c["batch_id"] >= 0]
        waiting = late.read_appends(deliveries[i:]).select("arrival_seq")
        on_time = arrivals.read().where(F.col("batch_id").isin(batches)).join(waiting, "arrival_seq", "left_anti")
        outcomes = outcomes.union(load_late(loader, late.read_appends([delivery]), on_time, load_id))
    return outcomes


def profile_arrived(log: AppendLog, arrivals: AppendLog, complete: list[int] | None = None) -> None:
    """Profile each ``complete`` batch (all that arrived, by default) once and
    append the profiles to ``log``."""
    done = {r[0] for r in log.read().select("batch_id").collect()}  # a row per batch
    appends = arrivals.commits()
    pending = sorted(({b for c in appends for b in c["batches"]} if complete is None else set(complete)) - done)
    if not pending:
        return
    rows = arrivals.read_appends([c for c in appends if not done.issuperset(c["batches"])])
    new = profile(rows.where(F.col("batch_id").isin(pending)), staging_measures(), ["batch_id"])
    log.append(new.select(*[F.col(f.name).cast(f.dataType) for f in PROFILE_SCHEMA.fields]))


def _collect_staging(spark: SparkSession, data_dir: str, root: str) -> AppendLog:
    """Consume ``customer_staging`` as a stream until it is caught up."""
    arrivals = AppendLog(spark, f"{root}/arrivals", SCHEMAS["customer_staging"])
    start_arrivals(stream_table(spark, data_dir, "customer_staging"), arrivals, f"{root}/checkpoint").awaitTermination()
    return arrivals


def run_customer_stream(spark: SparkSession, data_dir: str) -> CustomerLoader:
    """Stream ``customer_staging`` in and apply its batches."""
    root = new_run_dir(spark, "customer_stream")
    loader = CustomerLoader(spark, f"{root}/state", buckets=buckets_for(spark, read_table(spark, data_dir, "customer_staging", ["customer_id"])))
    load_arrived(loader, _collect_staging(spark, data_dir, root))
    return loader


def customer_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after the whole stream (the same rows as the batch
    incremental load)."""
    return run_customer_stream(spark, data_dir).table.read()


def customer_stream_discard_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discard log the streaming load appended (the same rows as the
    batch load's log; ids are assigned the same way)."""
    return run_customer_stream(spark, data_dir).discards.read().select(*DISCARD_COLUMNS)


def customer_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch staging quality profiles of the batches that streamed in."""
    root = new_run_dir(spark, "customer_profile_stream")
    log = AppendLog(spark, f"{root}/profiles", PROFILE_SCHEMA)
    profile_arrived(log, _collect_staging(spark, data_dir, root))
    return log.read()
