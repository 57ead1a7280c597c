"""Deletes across related tables: retail customers and library departments.

The remaining rows of all tables are published together, so no reader finds a
card without its customer or a loan without its student in between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators.relations import Relation, delete_related, split_deleted
from dataward.plans.retail import invoice_lines, normalize_customers
from dataward.session import new_run_dir
from dataward.sources.tables import read_table
from dataward.sources.versions import TableGroup

#: Invoices are kept for the books, so a customer with any stays; cards go with their customer.
RETAIL_RELATIONS = [
    Relation("invoice_lines", "customer_id", "customers", "customer_id", cascade=False),
    Relation("cards", "customer_id", "customers", "customer_id"),
]

LIBRARY_RELATIONS = [
    Relation("students", "department", "departments", "department"),
    Relation("loans", "student_id", "students", "student_id"),
]


def delete_customers(customers: DataFrame, lines: DataFrame, cards: DataFrame, store: TableGroup) -> DataFrame:
    """Delete every customer that no invoice line names, with their cards.

    Publishes the remaining ``customers`` and ``cards`` and a ``report``, which
    is returned: a row per customer with the numbers of lines and cards before
    the delete, and whether the customer was deleted.
    """
    tables = {"customers": customers, "invoice_lines": lines, "cards": cards}
    marked = delete_related(tables, RETAIL_RELATIONS, "customers", F.lit(True))
    report = marked["customers"].select("customer_id", "deleted")
    for name, count in (("invoice_lines", "invoice_lines"), ("cards", "card_rows")):
        counts = tables[name].groupBy("customer_id").agg(F.count("*").alias(count))
        report = report.join(counts, "customer_id", "left").fillna(0, [count])
    kept, _ = split_deleted(marked)
    store.commit({"customers": kept["customers"], "cards": kept["cards"], "report": report})
    return store.read("report").select("customer_id", "invoice_lines", "card_rows", "deleted")


def retail_customer_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask to delete every retail customer; those with invoice lines are refused."""
    customers = normalize_customers(read_table(spark, data_dir, "retail_feed", ["customer_id", "country"]))
    store = TableGroup(spark, new_run_dir(spark, "retail_customer_delete"))
    return delete_customers(customers, invoice_lines(spark, data_dir), read_table(spark, data_dir, "cards"), store)


RETAIL_CUSTOMER_DELETE_SQL = """
SELECT customer_id,
  count(*) FILTER (WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')) AS invoice_lines,
  (SELECT count(*) FROM cards c WHERE c.customer_id = r.customer_id) AS card_rows,
  count(*) FILTER (WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')) = 0 AS deleted
FROM retail_feed r WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def close_department(departments: DataFrame, students: DataFrame, loans: DataFrame, department: str, store: TableGroup) -> DataFrame:
    """Delete a department, its students and their loans.

    Publishes what remains of the three tables and the ``deleted`` rows, which
    are returned as ``table_name`` and ``row_id``. An unknown department deletes
    nothing.
    """
    tables = {"departments": departments, "students": students, "loans": loans}
    marked = delete_related(tables, LIBRARY_RELATIONS, "departments", F.col("department") == department)
    kept, gone = split_deleted(marked)
    ids = {"departments": "department", "students": "student_id", "loans": "loan_id"}
    rows = [gone[t].select(F.lit(t).alias("table_name"), F.col(i).cast("string").alias("row_id")) for t, i in ids.items()]
    store.commit({**kept, "deleted": reduce(DataFrame.unionByName, rows)}, {"department": department})
    return store.read("deleted")
