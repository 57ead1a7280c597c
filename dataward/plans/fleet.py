"""How many cars are on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.plans.trips import TRIP_CLEAN_LOAD_SQL, merge_deliveries
from dataward.sources.tables import read_table


def daily_peaks(trips: DataFrame) -> DataFrame:
    """``vendor_id, trip_day, peak_trips, peak_at``: the most trips under way at
    one moment of each day, and the first such moment.

    ``trips`` have a vendor and end after they begin. Every trip adds one at its
    pickup and takes one off at its dropoff. These changes are summed per second
    first, so a vendor's day has at most as many rows as seconds. What is under
    way at midnight comes from a sum over the days before, so a trip costs two
    changes, however many days it lasts.
    """
    changes = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )
    each = trips.select("vendor_id", F.explode(changes).alias("c")).select("vendor_id", F.to_date("c.at").alias("trip_day"), "c.at", "c.change")
    moments = each.groupBy("vendor_id", "trip_day", "at").agg(F.sum("change").alias("change"))

    by_day = Window.partitionBy("vendor_id").orderBy("trip_day")
    days = moments.groupBy("vendor_id", "trip_day").agg(F.sum("change").alias("change")).select(
        "vendor_id",
        "trip_day",
        (F.sum("change").over(by_day) - F.col("change")).alias("before"),
        F.sum("change").over(by_day).alias("after"),
        F.lead("trip_day").over(by_day).alias("next_day"),
    )
    so_far = Window.partitionBy("vendor_id", "trip_day").orderBy("at")
    running = moments.withColumn("running", F.sum("change").over(so_far))
    highest = running.groupBy("vendor_id", "trip_day").agg(F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("top"))
    # A day begins with the trips of the day before, unless some begin or end at midnight itself.
    midnight = F.col("trip_day").cast("timestamp_ntz")
    at_midnight = running.where(F.col("at") == midnight).select("vendor_id", "trip_day", F.col("running").alias("first"))
    busy = days.join(highest, ["vendor_id", "trip_day"]).join(at_midnight, ["vendor_id", "trip_day"], "left")
    begins, peak = F.col("before") + F.coalesce("first", F.lit(0)), F.col("before") - F.col("top.less")
    eventful = busy.select(
        "vendor_id", "trip_day", F.greatest(begins, peak).alias("peak_trips"), F.when(begins >= peak, midnight).otherwise(F.col("top.at")).alias("peak_at")
    )
    between = F.sequence(F.date_add("trip_day", 1), F.date_sub("next_day", 1))
    quiet = days.where((F.col("after") > 0) & (F.datediff("next_day", "trip_day") > 1)).select("vendor_id", F.explode(between).alias("trip_day"), "after")
    quiet = quiet.select("vendor_id", "trip_day", F.col("after").alias("peak_trips"), midnight.alias("peak_at"))
    return eventful.where("peak_trips > 0").unionByName(quiet)


def trip_fleet_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's daily peak of trips under way, over all good trips."""
    return daily_peaks(merge_deliveries(read_table(spark, data_dir, "trips")).where("reason IS NULL"))


TRIP_FLEET_PEAKS_SQL = f"""
WITH t AS ({TRIP_CLEAN_LOAD_SQL}),
d AS (
  SELECT vendor_id, pickup_datetime AS p, unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM t
), m AS (SELECT DISTINCT vendor_id, CAST(day AS DATE) AS day, greatest(p, CAST(day AS TIMESTAMP)) AS moment FROM d),
n AS (SELECT m.vendor_id, m.day, m.moment, count(*) AS n FROM m JOIN t ON t.vendor_id = m.vendor_id AND t.pickup_datetime <= m.moment AND t.dropoff_datetime > m.moment GROUP BY ALL)
SELECT vendor_id, day AS trip_day, n AS peak_trips, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY vendor_id, day ORDER BY n DESC, moment) = 1
"""
