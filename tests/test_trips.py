import datetime as dt

from pyspark.sql import functions as F

from dataward.operators import layout
from dataward.plans import trips
from dataward.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, plan_text


def test_range_average_matches_sql(spark, sf01):
    assert_same_rows(trips.trip_range_average(spark, sf01), sf01, trips.TRIP_RANGE_AVERAGE_SQL)


def test_range_filter_reaches_scan(spark, sf01):
    plan = plan_text(trips.trip_range_average(spark, sf01))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(pickup_datetime" in plan and "LessThan(pickup_datetime" in plan


def test_range_bounds_nulls_and_groups(spark):
    rows = [
        ("a", dt.datetime(2016, 1, 1), 1, 10),  # exactly at start: included
        ("b", dt.datetime(2016, 3, 1), 1, 1000),  # exactly at end: excluded
        ("c", dt.datetime(2016, 2, 29, 23, 59, 59), None, 4),  # NULL group
        ("d", dt.datetime(2016, 2, 1), 1, None),  # NULL duration ignored
        ("d", dt.datetime(2016, 2, 1), 1, None),
        ("e", None, 1, 7),  # NULL pickup never qualifies
        ("f", dt.datetime(2016, 1, 5), 2, -5),  # negative durations count
    ]
    df = spark.createDataFrame(rows, "trip_id string, pickup_datetime timestamp_ntz, passenger_count int, trip_duration int")
    out = trips.range_average(df, "pickup_datetime", trips.RANGE_START, trips.RANGE_END, "passenger_count", "trip_duration", "avg")
    got = {r.passenger_count: r.avg for r in out.collect()}
    assert got == {1: 10.0, None: 4.0, 2: -5.0}


def test_in_range_and_duplicates_match_sql(spark, sf01):
    assert_same_rows(trips.trips_in_range(spark, sf01), sf01, trips.TRIPS_IN_RANGE_SQL)
    assert_same_rows(trips.trip_duplicate_ids(spark, sf01), sf01, trips.TRIP_DUPLICATE_IDS_SQL)


def test_quantiles_within_rank_error(spark, sf01):
    out = {r.passenger_count: r for r in trips.trip_duration_quantiles(spark, sf01).collect()}
    base = layout.in_time_range(
        spark.read.parquet(f"{sf01}/trips.parquet"), "pickup_datetime", trips.RANGE_START, trips.RANGE_END
    ).where("trip_duration is not null")
    for key, values in base.groupBy("passenger_count").agg(F.sort_array(F.collect_list("trip_duration")).alias("v")).collect():
        r = out[key]
        n = len(values)
        assert r.rows == n
        for p, got in ((0.5, r.p50_duration), (0.95, r.p95_duration)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_layout_copies_keep_rows(spark, sf01):
    assert_same_rows(trips.trips_cluster_by_pickup(spark, sf01), sf01, trips.ALL_TRIPS_SQL)
    assert_same_rows(trips.trips_compact(spark, sf01), sf01, trips.ALL_TRIPS_SQL)
    assert_same_rows(trips.trips_partition_by_month(spark, sf01), sf01, trips.TRIPS_PARTITION_BY_MONTH_SQL)


def test_month_reader_prunes_and_matches_range(spark, sf01):
    df = trips.trips_month_range(spark, sf01)
    assert_same_rows(df, sf01, trips.TRIPS_IN_RANGE_SQL)
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "pickup_month" in plan


def test_clustered_files_do_not_overlap(spark, sf01):
    ranges = sorted(
        (r.min_pickup, r.max_pickup) for r in trips.trips_block_ranges(spark, sf01).collect() if r.min_pickup is not None
    )
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_months_between():
    assert layout.months_between("2016-01-01 00:00:00", "2016-03-01 00:00:00") == ["2016-01", "2016-02"]
    assert layout.months_between("2016-01-15 00:00:00", "2016-03-01 00:00:01") == ["2016-01", "2016-02", "2016-03"]
    assert SCHEMAS["trips"]["pickup_datetime"].dataType.typeName() == "timestamp_ntz"


def _scan_rows(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if "Adaptive" in plan.getClass().getName():
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    return sum(int(leaves.apply(i).metrics().apply("numOutputRows").value()) for i in range(leaves.size()))


def test_clustered_copy_skips_row_groups(spark, sf01):
    df = trips.trips_clustered_range(spark, sf01)
    assert_same_rows(df, sf01, trips.TRIPS_IN_RANGE_SQL)
    total = spark.read.parquet(f"{sf01}/trips.parquet").count()
    assert _scan_rows(df) < 0.6 * total


def test_month_copy_reads_only_two_months(spark, sf01):
    df = trips.trips_month_range(spark, sf01)
    total = spark.read.parquet(f"{sf01}/trips.parquet").count()
    assert _scan_rows(df) < 0.6 * total


def test_epoch_micros_is_time_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 0, 0, 0, 7),)], "t timestamp_ntz")
    before = df.select(layout.epoch_micros("t")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(layout.epoch_micros("t")).first()[0] == before == layout.micros_of("2016-01-01 00:00:00.000007")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_copy_skips_within_a_month(spark, sf01):
    from dataward.session import new_run_dir
    from tests.oracle import duckdb_rows

    path = new_run_dir(spark, "month_skip")
    source = spark.read.schema(SCHEMAS["trips"]).parquet(f"{sf01}/trips.parquet")
    layout.partition_by_month(source, "pickup_datetime", path, "pickup_month", 8)
    start, end = "2016-02-10 00:00:00", "2016-02-12 00:00:00"
    df = layout.read_month_range(spark, path, SCHEMAS["trips"], "pickup_datetime", "pickup_month", start, end)
    want = duckdb_rows(sf01, f"SELECT count(*) FROM trips WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'")[0][0]
    assert df.count() == want
    month = layout.read_month_range(spark, path, SCHEMAS["trips"], "pickup_datetime", "pickup_month", "2016-02-01 00:00:00", "2016-03-01 00:00:00")
    assert _scan_rows(df.select(*SCHEMAS["trips"].fieldNames())) < _scan_rows(month)


def test_month_reader_on_a_copy_without_skip_key(spark, sf01):
    from dataward.session import new_run_dir
    from tests.oracle import assert_same_rows

    path = new_run_dir(spark, "month_plain")
    source = spark.read.schema(SCHEMAS["trips"]).parquet(f"{sf01}/trips.parquet")
    source.withColumn("pickup_month", layout.month_label("pickup_datetime")).write.partitionBy("pickup_month").parquet(path)
    df = layout.read_month_range(spark, path, SCHEMAS["trips"], "pickup_datetime", "pickup_month", trips.RANGE_START, trips.RANGE_END)
    assert_same_rows(df.select(*SCHEMAS["trips"].fieldNames()), sf01, trips.TRIPS_IN_RANGE_SQL)
