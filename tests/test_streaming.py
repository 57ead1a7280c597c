from pyspark.sql import functions as F

from dataward.plans import backups, customers, governance, trips
from dataward.plans.customers import CustomerLoader
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS
from dataward.sources.versions import AppendLog, VersionedTable
from dataward.streaming import customers as cs
from dataward.streaming import logs
from dataward.streaming import trips as ts
from tests.oracle import normalized


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_streams_equal_batch_jobs(spark, sf01):
    same(cs.customer_stream_load(spark, sf01), customers.final_customers(spark, sf01))
    same(cs.customer_profile_stream(spark, sf01), customers.customer_staging_profile(spark, sf01))
    same(ts.trip_range_average_stream(spark, sf01), trips.trip_range_average(spark, sf01))
    same(logs.backup_failure_alert_stream(spark, sf01), backups.backup_failure_alerts(spark, sf01))
    same(logs.access_audit_stream(spark, sf01), governance.access_audit(spark, sf01))


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def _arrive_in_parts(spark, staging, root):
    """Stream staging in as four files that all hold rows of every batch, one
    file per micro-batch, stopping and restarting after each."""
    landing = new_run_dir(spark, "landing")
    arrivals = AppendLog(spark, f"{root}/arrivals", SCHEMAS["customer_staging"])
    for i, part in enumerate(staging.randomSplit([1.0] * 4, seed=5)):
        _land(spark, part, landing, f"part-{i}")
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(SCHEMAS["customer_staging"]).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
            cs.start_arrivals(stream, arrivals, f"{root}/checkpoint").awaitTermination()
    return arrivals


def test_batches_over_several_files_load_whole(spark, odd):
    staging = spark.read.schema(SCHEMAS["customer_staging"]).parquet(f"{odd}/customer_staging.parquet")
    root = new_run_dir(spark, "stream_restart")
    arrivals = _arrive_in_parts(spark, staging, root)
    same(arrivals.read(), staging)
    batches = sorted(r[0] for r in staging.select("batch_id").distinct().collect())
    loader = CustomerLoader(spark, f"{root}/state")
    cs.load_arrived(loader, arrivals, batches[:1])
    cs.load_arrived(loader, arrivals)
    same(loader.table.read(), customers.rebuild_customers(staging))
    assert [c["batch_id"] for c in loader.table.commits()] == batches

    log = AppendLog(spark, f"{root}/profiles", cs.PROFILE_SCHEMA)
    cs.profile_arrived(log, arrivals, batches[:1])
    cs.profile_arrived(log, arrivals)
    same(log.read(), customers.customer_staging_profile(spark, odd))


def test_late_arrivals_end_as_if_on_time(spark, odd):
    """Every batch is applied after the first file; what follows is late."""
    staging = spark.read.schema(SCHEMAS["customer_staging"]).parquet(f"{odd}/customer_staging.parquet")
    root = new_run_dir(spark, "late_stream")
    arrivals = AppendLog(spark, f"{root}/arrivals", SCHEMAS["customer_staging"])
    loader = CustomerLoader(spark, f"{root}/state", buckets=4)
    seen = []
    for i, part in enumerate(staging.randomSplit([2.0, 1.0, 1.0], seed=3)):
        _land(spark, part, f"{root}/landing", f"part-{i}")
        stream = spark.readStream.schema(SCHEMAS["customer_staging"]).parquet(f"{root}/landing/*")
        cs.start_arrivals(stream, arrivals, f"{root}/checkpoint").awaitTermination()
        cs.load_arrived(loader, arrivals)
        seen += [r.arrival_seq for r in cs.load_late_arrivals(loader, arrivals).collect()]
        assert cs.load_late_arrivals(loader, arrivals).count() == 0
    on_time = {r.arrival_seq for r in arrivals.read(1).collect()}
    assert sorted(seen) == sorted(r.arrival_seq for r in staging.collect() if r.arrival_seq not in on_time)
    same(loader.table.read(), customers.rebuild_customers(staging))
    dropped = customers.classify(staging).where("discard_reason IS NOT NULL").select("arrival_seq", "discard_reason")
    same(loader.discards.read().select("arrival_seq", "discard_reason"), dropped)


def test_replayed_epoch_is_a_no_op(spark, odd):
    staging = spark.read.schema(SCHEMAS["customer_staging"]).parquet(f"{odd}/customer_staging.parquet")
    loader = CustomerLoader(spark, new_run_dir(spark, "replay"))
    first = min(r[0] for r in staging.select("batch_id").distinct().collect())
    batch = staging.where(F.col("batch_id") == first)
    loader.apply_batch(batch, first)
    before = (len(loader.table.commits()), loader.discards.read().count())
    loader.apply_batch(batch, first)  # what an at-least-once replay does
    assert (len(loader.table.commits()), loader.discards.read().count()) == before


def test_trip_average_stream_restart_counts_each_row_once(spark, sf01):
    trips_df = spark.read.schema(SCHEMAS["trips"]).parquet(f"{sf01}/trips.parquet")
    landing = new_run_dir(spark, "trip_landing")
    parts = trips_df.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = new_run_dir(spark, "trip_stream")
    table = VersionedTable(spark, f"{root}/averages")

    def run():
        stream = spark.readStream.schema(SCHEMAS["trips"]).parquet(f"{landing}/*")
        ts.start_range_average(stream, table, f"{root}/checkpoint").awaitTermination()

    _land(spark, parts[0], landing, "p0")
    run()
    _land(spark, parts[1], landing, "p1")
    _land(spark, parts[2], landing, "p2")
    run()
    run()
    same(table.read(), trips.range_average(trips_df, "pickup_datetime", trips.RANGE_START, trips.RANGE_END, "passenger_count", "trip_duration", "avg_trip_duration"))


def test_alert_stream_restart_writes_each_alert_once(spark, sf01):
    runs = spark.read.schema(SCHEMAS["backup_runs"]).parquet(f"{sf01}/backup_runs.parquet")
    landing = new_run_dir(spark, "runs_landing")
    root = new_run_dir(spark, "alerts_stream")
    a, b = runs.randomSplit([1.0, 1.0], seed=3)

    def run():
        stream = spark.readStream.schema(SCHEMAS["backup_runs"]).parquet(f"{landing}/*")
        for q in logs.start_backup_streams(stream, root):
            q.awaitTermination()

    _land(spark, a, landing, "a")
    run()
    _land(spark, b, landing, "b")
    run()
    run()
    alerts = spark.read.parquet(f"{root}/alerts")
    assert alerts.count() == alerts.select("run_id").distinct().count()
    same(alerts, backups.reports.failure_alerts(runs))
    assert spark.read.parquet(f"{root}/history").count() == runs.count()


def test_stream_discard_log_equals_batch_log(spark, odd):
    from tests.oracle import assert_same_rows

    log = cs.customer_stream_discard_log(spark, odd)
    assert_same_rows(log.drop("discard_id"), odd, customers.CUSTOMER_DISCARD_VALUES_SQL)
