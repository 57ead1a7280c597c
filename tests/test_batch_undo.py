"""Taking a batch back out of the customer table."""

import pytest
from pyspark.sql import functions as F

from dataward.plans import batch_undo
from dataward.plans.customers import rebuild_customers
from dataward.sources.tables import read_table
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_same_as_sql(spark, data_root, size):
    assert_same_rows(batch_undo.customer_batch_undo(spark, f"{data_root}/{size}"), f"{data_root}/{size}", batch_undo.CUSTOMER_BATCH_UNDO_SQL)


def test_table_is_as_if_the_batch_never_was(spark, odd):
    staging = read_table(spark, odd, "customer_staging")
    table = batch_undo.load_customers(spark, staging)
    assert batch_undo.undo_batch(table, staging, 99).count() == 0
    assert batch_undo.undo_batch(table, staging, 6).count() > 0
    without = staging.where(F.col("batch_id") != 6)
    assert normalized(table.read().collect()) == normalized(rebuild_customers(without).collect())


def test_undoing_the_only_batch_leaves_an_empty_table(spark, odd):
    staging = read_table(spark, odd, "customer_staging").where(F.col("batch_id") == 1).limit(20)
    table = batch_undo.load_customers(spark, staging)
    gone = batch_undo.undo_batch(table, staging, 1)
    assert {r.action for r in gone.collect()} == {"remove"} and table.read().count() == 0
