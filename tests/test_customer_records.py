"""Customer history, owners of rejected rows, purchases, clean trips and restore chains."""

import datetime

import pytest
from pyspark.sql import functions as F

from dataward.operators.ordered import carry_forward
from dataward.plans import backups, customer_records, customers, purchases, trips
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS, read_table
from dataward.sources.versions import TableGroup
from tests.oracle import assert_same_rows, normalized

JOBS = [
    (customer_records.customer_history, customer_records.CUSTOMER_HISTORY_SQL),
    (customer_records.customer_discard_recovery, customer_records.CUSTOMER_DISCARD_RECOVERY_SQL),
    (purchases.retail_companion_products, purchases.RETAIL_COMPANION_PRODUCTS_SQL),
    (purchases.retail_cohort_retention, purchases.RETAIL_COHORT_RETENTION_SQL),
    (trips.trip_clean_load, trips.TRIP_CLEAN_LOAD_SQL),
    (backups.backup_restore_chains, backups.BACKUP_RESTORE_CHAINS_SQL),
]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_as_sql(spark, data_root, job, sql, size):
    assert_same_rows(job(spark, f"{data_root}/{size}"), f"{data_root}/{size}", sql)


def test_history_gives_back_the_table_after_any_batch(spark, odd):
    staging = read_table(spark, odd, "customer_staging")
    history = customer_records.record_history(staging).persist()
    for batch in (1, 3, 6):
        then = customers.rebuild_customers(staging.where(F.col("batch_id") <= batch))
        assert normalized(customer_records.customers_after(history, batch).collect()) == normalized(then.collect())


def test_owner_of_ambiguous_rows_is_left_open(spark):
    # People, addresses and numbers made up for the test.
    known = spark.createDataFrame(
        [(1, "a@x.com", "+905551112233"), (2, "b@x.com", "+905551112233"), (3, "c@x.com", "+905550000000"), (4, "d@x.com", "+900000000000")],
        "customer_id int, email string, phone string",
    )
    rows = [(1, "A@x.com", None), (2, None, "0555 111 22 33"), (3, "a@x.com", "05551112233"), (4, "c@x.com", "5550000000"), (5, "a@x.com", "5550000000"), (6, "no", "0"), (7, None, None), (8, "zz@x.com", "5550000000")]
    found = customer_records.find_owners(spark.createDataFrame(rows, "arrival_seq long, email string, phone string"), known)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 1, "email"), (2, 2, None, None), (3, 2, None, None), (4, 1, 3, "both"), (5, 2, None, None), (6, 0, None, None), (7, 0, None, None), (8, 1, 3, "phone"),
    ]


def test_every_trip_is_clean_or_in_quarantine(spark, odd):
    raw = read_table(spark, odd, "trips")
    store = TableGroup(spark, new_run_dir(spark, "clean_trips"))
    clean, bad = trips.load_clean_trips(raw, store), store.read("quarantine")
    assert clean.join(bad, "trip_id").count() == 0
    assert normalized(bad.drop("reason").collect()) == normalized(raw.join(clean, "trip_id", "left_anti").select(*raw.columns).collect())
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"conflict", "no_duration", "wrong_duration"}
    again = trips.load_clean_trips(clean.withColumn("trip_duration", F.col("trip_duration").cast("int")), TableGroup(spark, new_run_dir(spark, "again")))
    assert normalized(again.collect()) == normalized(clean.collect())


def test_contradictory_trips(spark):
    t = datetime.datetime
    start, end = t(2016, 1, 1), t(2016, 1, 1, 0, 10)
    rows = {"good": [(start, end, None), (start, end, 600)], "conflict": [(start, end, 600), (start, end, 601)], "none": [(start, start, None)], "wrong": [(start, end, 5)]}
    rows = [(k, 1, a, b, None, d, 0.0, 0.0, 0.0, 0.0, None) for k, v in rows.items() for a, b, d in v]
    found = trips.merge_deliveries(spark.createDataFrame(rows, SCHEMAS["trips"])).collect()
    assert {r.trip_id: r.reason for r in found} == {"good": None, "conflict": "conflict", "none": "no_duration", "wrong": "wrong_duration"}


def test_both_sides_share_as_many_invoices(spark, odd):
    lines = read_table(spark, odd, "retail_feed", ["invoice_no", "stock_code"])
    counts = {(r.stock_code, r.companion): r.shared_invoices for r in purchases.shared_invoices(lines).collect()}
    assert counts and all(counts[b, a] == n for (a, b), n in counts.items())


def test_values_carried_over_many_ranges(spark):
    # Most rows tie on the first column, as after an outage that logs everything at once.
    rows = [(5 if 10 < i < 290 else i // 290 * 9, i, i if i % 70 == 20 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "day int, id int, mark int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = carry_forward(df, ["day", "id"], F.col("mark"), "last").orderBy("day", "id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last, expected = None, []
    for _, _, mark in sorted(rows, key=lambda r: r[:2]):
        expected.append(last)
        last = mark if mark is not None else last
    assert [r["last"] for r in found] == expected
