"""Fleet peaks, returns, backup incidents and requests for others' invoices."""

import datetime
from collections import Counter, defaultdict

import pytest

from dataward.plans import backups, fleet, governance, returns
from dataward.sources.tables import read_table
from tests.oracle import assert_same_rows

JOBS = [
    (fleet.trip_fleet_peaks, fleet.TRIP_FLEET_PEAKS_SQL),
    (backups.backup_incidents, backups.BACKUP_INCIDENTS_SQL),
    (governance.cross_tenant_requests, governance.CROSS_TENANT_REQUESTS_SQL),
]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_as_sql(spark, data_root, job, sql, size):
    assert_same_rows(job(spark, f"{data_root}/{size}"), f"{data_root}/{size}", sql)


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_peaks_of_long_and_touching_trips(spark):
    trips = [
        (1, at("2016-01-01T23:00"), at("2016-01-05T00:00")),  # three whole days, and none of the fifth
        (1, at("2016-01-02T08:00"), at("2016-01-02T09:00")),
        (1, at("2016-01-02T09:00"), at("2016-01-02T10:00")),
        (2, at("2016-01-02T00:00"), at("2016-01-02T00:01")),
    ]
    found = fleet.daily_peaks(spark.createDataFrame(trips, "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    assert sorted((v, d.day, n, t) for v, d, n, t in found.collect()) == [
        (1, 1, 1, at("2016-01-01T23:00")),
        (1, 2, 2, at("2016-01-02T08:00")),
        (1, 3, 1, at("2016-01-03T00:00")),
        (1, 4, 1, at("2016-01-04T00:00")),
        (2, 2, 1, at("2016-01-02T00:00")),
    ]


def plain_matching(rows):
    """Balances kept by hand, one move after the other."""
    moves = Counter()
    for r in rows:
        if r.customer_id is None or r.invoice_no is None:
            continue
        back = r.invoice_no.startswith("C")
        if (back and r.quantity < 0) or (not back and r.quantity > 0):
            moves[r.customer_id, r.stock_code, r.invoice_date, back, r.invoice_no if back else ""] += r.quantity
    balance, found = defaultdict(int), set()
    for (customer, stock, date, back, invoice), units in sorted(moves.items()):
        if back:
            covered = min(-units, balance[customer, stock])
            found.add((customer, stock, invoice, date, -units, covered))
            units = -covered
        balance[customer, stock] += units
    return found


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_returns_of_the_feed(spark, data_root, size):
    feed = read_table(spark, f"{data_root}/{size}", "retail_feed")
    found = returns.retail_return_matching(spark, f"{data_root}/{size}").collect()
    assert found and set(map(tuple, found)) == plain_matching(feed.collect()) and len(found) == len(set(found))


def test_returns_over_several_months(spark):
    """Few items with many moves, so that balances often reach zero, also across months."""
    start = at("2011-01-15T00:00")
    rows = [
        (i % 2, "a", f"C{i * 7 % 10}" if i * 13 % 5 < 2 else str(i), start + datetime.timedelta(days=i * 37 % 150), (i * 11 % 9 + 1) * (-1 if i * 13 % 5 < 2 else 1))
        for i in range(300)
    ]
    feed = spark.createDataFrame(rows, "customer_id int, stock_code string, invoice_no string, invoice_date timestamp_ntz, quantity int")
    found = set(map(tuple, returns.match_returns(feed).collect()))
    assert found == plain_matching(feed.collect())
    assert {covered == units for *_, units, covered in found} == {True, False}
