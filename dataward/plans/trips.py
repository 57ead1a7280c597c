"""Taxi-trip jobs: the time-range benchmark aggregate and the layout jobs that speed it up.

The benchmark averages trip duration per passenger count for pickups in
January and February 2016. Both range bounds are compared with the bare
``pickup_datetime`` column so they reach the Parquet scan as pushed filters;
on a table clustered or partitioned by pickup time (see the layout jobs) the
scan then skips every file and row group outside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.operators import layout
from dataward.operators.relational import duplicate_keys
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS, read_table, table_path
from dataward.sources.versions import TableGroup

RANGE_START = "2016-01-01 00:00:00"
RANGE_END = "2016-03-01 00:00:00"
TRIP_COLUMNS = [f.name for f in SCHEMAS["trips"].fields]


def range_average(df: DataFrame, ts: str, start: str, end: str, by: str, value: str, alias: str) -> DataFrame:
    """Mean of ``value`` per ``by`` over rows with ``start <= ts < end``.

    NULL ``by`` forms its own group; NULL values are ignored by the mean.
    Spark plans a partial aggregate before the shuffle, so only one row per
    group and task crosses the network.
    """
    return layout.in_time_range(df, ts, start, end).groupBy(by).agg(F.avg(value).alias(alias))


def trip_range_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per passenger count for pickups in [2016-01-01, 2016-03-01)."""
    trips = read_table(spark, data_dir, "trips", ["pickup_datetime", "passenger_count", "trip_duration"])
    return range_average(
        trips, "pickup_datetime", RANGE_START, RANGE_END, "passenger_count", "trip_duration", "avg_trip_duration"
    )


TRIP_RANGE_AVERAGE_SQL = """
SELECT passenger_count, CAST(avg(trip_duration) AS DOUBLE) AS avg_trip_duration
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2016-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2016-03-01 00:00:00'
GROUP BY passenger_count
"""


def trips_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with a pickup in [2016-01-01, 2016-03-01), all columns."""
    return layout.in_time_range(read_table(spark, data_dir, "trips"), "pickup_datetime", RANGE_START, RANGE_END)


TRIPS_IN_RANGE_SQL = """
SELECT * FROM trips
WHERE pickup_datetime >= TIMESTAMP '2016-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2016-03-01 00:00:00'
"""


def trip_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, with counts and the surplus total."""
    return duplicate_keys(read_table(spark, data_dir, "trips", ["trip_id"]), ["trip_id"])


TRIP_DUPLICATE_IDS_SQL = """
WITH c AS (SELECT trip_id, count(*) AS row_count FROM trips GROUP BY trip_id HAVING count(*) > 1)
SELECT trip_id, row_count, CAST(sum(row_count - 1) OVER () AS BIGINT) AS surplus_total FROM c
"""


def grouped_quantiles(df: DataFrame, by: list, value: str, probs: list[float], names: list[str], count_name: str) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    from partial aggregates, so a very large group never has to be sorted in
    one task. With accuracy 10,000 each returned value is a member of the
    group whose rank is within 0.0001 * n of the requested rank.
    """
    q = F.percentile_approx(F.col(value), probs, 10000)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*by, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile trip duration per passenger count
    over the benchmark's two-month range."""
    trips = read_table(spark, data_dir, "trips", ["pickup_datetime", "passenger_count", "trip_duration"])
    in_range = layout.in_time_range(trips, "pickup_datetime", RANGE_START, RANGE_END)
    return grouped_quantiles(
        in_range, ["passenger_count"], "trip_duration", [0.5, 0.95], ["p50_duration", "p95_duration"], "rows"
    )


MIN_CLUSTERED_FILES = 8


def _file_count(spark: SparkSession, data_dir: str) -> int:
    # ~128 MB files; at least a few, so that even a small table can skip.
    return layout.file_count_for(spark, table_path(data_dir, "trips"), minimum=MIN_CLUSTERED_FILES)


def trips_cluster_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite trips to a new location range-partitioned and sorted by pickup
    time; returns the rewritten table (the same rows as the input)."""
    path = new_run_dir(spark, "trips_clustered")
    layout.cluster_by(read_table(spark, data_dir, "trips"), "pickup_datetime", path, _file_count(spark, data_dir))
    return spark.read.schema(SCHEMAS["trips"]).parquet(path)


ALL_TRIPS_SQL = "SELECT * FROM trips"


def trips_clustered_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pickup-clustered copy, then read the benchmark range back
    from it; row groups outside January and February are skipped."""
    path = new_run_dir(spark, "trips_clustered")
    layout.cluster_by(read_table(spark, data_dir, "trips"), "pickup_datetime", path, _file_count(spark, data_dir))
    return layout.read_time_range(spark, path, SCHEMAS["trips"], "pickup_datetime", RANGE_START, RANGE_END)


def trips_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file of the pickup-clustered copy: pickup range, row count and
    whether the benchmark's two-month range has to read it."""
    path = new_run_dir(spark, "trips_clustered")
    layout.cluster_by(read_table(spark, data_dir, "trips"), "pickup_datetime", path, _file_count(spark, data_dir))
    ranges = layout.block_ranges(spark, path, "pickup_datetime", SCHEMAS["trips"])
    needed = (F.col("max_value") >= layout.ts_literal(RANGE_START)) & (F.col("min_value") < layout.ts_literal(RANGE_END))
    return ranges.select(
        "file_path",
        F.col("min_value").alias("min_pickup"),
        F.col("max_value").alias("max_pickup"),
        "rows",
        F.coalesce(needed, F.lit(False)).alias("read_by_range"),
    )


def trips_partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite trips with one folder per pickup month; returns the
    partitioned table with its ``pickup_month`` column."""
    path = new_run_dir(spark, "trips_by_month")
    layout.partition_by_month(read_table(spark, data_dir, "trips"), "pickup_datetime", path, "pickup_month", _file_count(spark, data_dir))
    with_month = T.StructType(SCHEMAS["trips"].fields + [T.StructField("pickup_month", T.StringType(), True)])
    return spark.read.schema(with_month).parquet(path).select(*TRIP_COLUMNS, "pickup_month")


def trips_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-partitioned copy, then read the benchmark range back
    through the pruning reader (only the January and February folders)."""
    path = new_run_dir(spark, "trips_by_month")
    layout.partition_by_month(read_table(spark, data_dir, "trips"), "pickup_datetime", path, "pickup_month", _file_count(spark, data_dir))
    return layout.read_month_range(
        spark, path, SCHEMAS["trips"], "pickup_datetime", "pickup_month", RANGE_START, RANGE_END
    ).select(*TRIP_COLUMNS)


TRIPS_PARTITION_BY_MONTH_SQL = "SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM trips"


def trips_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite trips into evenly sized files with recorded column statistics;
    returns the compacted copy (the same rows as the input)."""
    path = new_run_dir(spark, "trips_compact")
    data_path = layout.compact(spark, read_table(spark, data_dir, "trips"), path, register_as=layout.unique_table_name("trips_compact"))
    return spark.read.schema(SCHEMAS["trips"]).parquet(data_path)


def merge_deliveries(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``: each column's value, the trip's length ``seconds``
    by its two times, and ``reason``, why the trip is no good (NULL if it is).

    Deliveries of one trip agree if no column has two different values; NULL
    differs from nothing. Smallest and largest values tell, so rows are combined
    before the shuffle, however often a trip was delivered.
    """
    columns = [c for c in trips.columns if c != "trip_id"]
    merged = trips.groupBy("trip_id").agg(
        *[F.min(c).alias(c) for c in columns], *[F.max(c).alias(f"_{c}") for c in columns]
    )
    conflict = F.lit(False)
    for c in columns:
        conflict = conflict | F.coalesce(F.col(c) != F.col(f"_{c}"), F.lit(False))
    seconds = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    reason = (
        F.when(conflict, "conflict")
        .when(F.coalesce(F.col("seconds") < 1, F.lit(True)), "no_duration")
        .when(F.col("trip_duration") != F.col("seconds"), "wrong_duration")
    )
    return merged.withColumn("seconds", seconds).withColumn("reason", reason).select("trip_id", *columns, "seconds", "reason")


def load_clean_trips(trips: DataFrame, store: TableGroup) -> DataFrame:
    """Publish ``trips`` as two tables and return the first: ``clean`` has one
    row per good trip, with its duration filled in; ``quarantine`` has every
    raw row of the others, unchanged, with the reason."""
    merged = merge_deliveries(trips)
    clean = merged.where("reason IS NULL").withColumn("trip_duration", F.col("seconds")).select(*trips.columns)
    bad = merged.where("reason IS NOT NULL").select("trip_id", "reason")
    store.commit({"clean": clean, "quarantine": trips.join(bad, "trip_id").select(*trips.columns, "reason")})
    return store.read("clean")


def trip_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw trips into a table with one row per trip, and a quarantine."""
    return load_clean_trips(read_table(spark, data_dir, "trips"), TableGroup(spark, new_run_dir(spark, "trip_clean_load")))


_VALUES = [c for c in TRIP_COLUMNS if c != "trip_id"]
_SECONDS = "CAST(trunc((epoch_us(min(dropoff_datetime)) - epoch_us(min(pickup_datetime))) / 1000000.0) AS BIGINT)"
TRIP_CLEAN_LOAD_SQL = f"""
SELECT trip_id, {", ".join(f"{_SECONDS} AS trip_duration" if c == "trip_duration" else f"min({c}) AS {c}" for c in _VALUES)}
FROM trips GROUP BY trip_id
HAVING {" AND ".join(f"count(DISTINCT {c}) <= 1" for c in _VALUES)}
  AND {_SECONDS} >= 1 AND coalesce(min(trip_duration), {_SECONDS}) = {_SECONDS}
"""
