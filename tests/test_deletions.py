"""Deletes through chains of relations."""

import pytest
from pyspark.sql import functions as F

from dataward.operators.relations import Relation, delete_related
from dataward.plans import deletions
from dataward.session import new_run_dir
from dataward.sources.versions import TableGroup
from tests.oracle import assert_same_rows


def deleted(marked):
    return {name: sorted(r[0] for r in df.where("deleted").collect()) for name, df in marked.items()}


def tables(spark):
    """Invented orders: a parcel that was sent blocks what leads to it."""
    return {
        "people": spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "id int"),
        "orders": spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, None), (14, 9)], "order_id int, person int"),
        "items": spark.createDataFrame([(100, 10), (101, 12), (102, 13)], "item int, order_id int"),
        "parcels": spark.createDataFrame([(7, 101), (8, None)], "parcel int, item int"),
    }


CHAIN = [Relation("orders", "person", "people", "id"), Relation("items", "order_id", "orders", "order_id")]


def test_cascades_reach_the_last_table(spark):
    found = deleted(delete_related(tables(spark), CHAIN, "people", F.col("id") <= 2))
    assert found == {"people": [1, 2], "orders": [10, 11, 12], "items": [100, 101]}


def test_a_block_far_below_stops_the_whole_chain(spark):
    relations = [*CHAIN, Relation("parcels", "item", "items", "item", cascade=False)]
    found = deleted(delete_related(tables(spark), relations, "people", F.col("id").isNotNull()))
    assert found == {"people": [1, 3, 3], "orders": [10], "items": [100], "parcels": []}


def test_a_table_with_two_parents(spark):
    data = tables(spark)
    data["shops"] = spark.createDataFrame([(5, 1)], "shop int, owner int")
    data["orders"] = data["orders"].withColumn("shop", F.when(F.col("order_id") == 14, 5))
    relations = [*CHAIN, Relation("orders", "shop", "shops", "shop"), Relation("shops", "owner", "people", "id")]
    found = deleted(delete_related(data, relations, "people", F.col("id") == 1))
    assert found == {"people": [1], "shops": [5], "orders": [10, 14], "items": [100]}


def test_relations_in_a_circle_are_refused(spark):
    with pytest.raises(ValueError):
        delete_related(tables(spark), [*CHAIN, Relation("people", "id", "items", "item")], "people", F.lit(True))


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_customers_with_invoices_stay(spark, data_root, size):
    assert_same_rows(deletions.retail_customer_delete(spark, f"{data_root}/{size}"), f"{data_root}/{size}", deletions.RETAIL_CUSTOMER_DELETE_SQL)


def test_refused_customers_keep_their_cards_and_a_second_run_deletes_nothing(spark):
    customers = spark.createDataFrame([(1, "x"), (2, "y")], "customer_id int, country string")
    lines = spark.createDataFrame([("i", 1)], "invoice_no string, customer_id int")
    cards = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (9, "c")], "customer_id int, card_number string")
    store = TableGroup(spark, new_run_dir(spark, "customer_delete"))
    assert sorted(map(tuple, deletions.delete_customers(customers, lines, cards, store).collect())) == [(1, 1, 1, False), (2, 0, 2, True)]
    left = store.read("customers"), store.read("cards")
    assert left[0].collect() == [(1, "x")] and sorted(left[1].collect()) == [(1, "a"), (9, "c")]
    assert not any(r.deleted for r in deletions.delete_customers(left[0], lines, left[1], store).collect())


def test_closed_departments_leave_no_orphans(spark):
    departments = spark.createDataFrame([("Kimya",), ("Fizik",)], "department string")
    students = spark.createDataFrame([(1, "Kimya"), (2, "Fizik"), (3, None), (4, "kimya")], "student_id long, department string")
    loans = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 99), (14, 1)], "loan_id long, student_id long")
    store = TableGroup(spark, new_run_dir(spark, "closure"))
    gone = deletions.close_department(departments, students, loans, "Kimya", store).collect()
    assert sorted(map(tuple, gone)) == [("departments", "Kimya"), ("loans", "10"), ("loans", "14"), ("students", "1")]
    assert sorted(r.loan_id for r in store.read("loans").collect()) == [11, 12, 13]
    assert deletions.close_department(departments, students, loans, "Tarih", store).count() == 0
    assert store.read("students").count() == 4
