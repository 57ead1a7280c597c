"""The benchmark average kept current while trip records stream in.

A stateful streaming aggregation keeps, per passenger count, the running sum
and count of trip durations in the checkpointed state store; its state is
one small row per group, whatever the volume of trips. There is no watermark,
because no record may be dropped for arriving late: a trip picked up in
January that arrives in March still updates January's figures. Each
micro-batch writes the complete current result as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dataward.plans.trips import RANGE_END, RANGE_START, range_average
from dataward.session import new_run_dir
from dataward.sources.tables import stream_table
from dataward.sources.versions import VersionedTable


def start_range_average(stream: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stateful benchmark average; each micro-batch commits the
    complete current result as a version of ``table`` (once per epoch)."""
    averages = range_average(
        stream, "pickup_datetime", RANGE_START, RANGE_END, "passenger_count", "trip_duration", "avg_trip_duration"
    )

    def publish(result: DataFrame, epoch_id: int) -> None:
        if table.find(epoch=epoch_id) is None:
            table.commit(result, {"epoch": epoch_id})

    writer = (
        averages.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def trip_range_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips table in file order and return the benchmark average
    after the whole stream has been consumed."""
    root = new_run_dir(spark, "trip_average_stream")
    table = VersionedTable(spark, f"{root}/averages")
    stream = stream_table(spark, data_dir, "trips")
    start_range_average(stream, table, f"{root}/checkpoint").awaitTermination()
    return table.read()
