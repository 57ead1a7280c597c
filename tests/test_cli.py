from dataward.__main__ import resolve
from dataward.plans import trips
from dataward.streaming import logs


def test_resolves_plan_and_streaming_jobs():
    assert resolve("trips:trip_range_average") is trips.trip_range_average
    assert resolve("streaming.logs:access_audit_stream") is logs.access_audit_stream
