"""What retail customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.plans.retail import is_invoice_line
from dataward.sources.tables import read_table

COMPANIONS = 3


def shared_invoices(lines: DataFrame) -> DataFrame:
    """``stock_code, companion, shared_invoices`` for every two products on one
    invoice, from either side.

    An invoice names each product once, and pairs are made in one direction
    only, counted where they arise and mirrored afterwards. So a long invoice
    gives half its pairs, a frequent product one row per companion and task, and
    both sides have the same count.
    """
    products = lines.select("invoice_no", "stock_code").distinct()
    others = products.withColumnRenamed("stock_code", "companion")
    pairs = products.join(others, "invoice_no").where("stock_code < companion")
    counted = pairs.groupBy("stock_code", "companion").agg(F.count("*").alias("shared_invoices"))
    both = F.array(F.struct("stock_code", "companion"), F.struct(F.col("companion").alias("stock_code"), F.col("stock_code").alias("companion")))
    return counted.select(F.explode(both).alias("pair"), "shared_invoices").select("pair.*", "shared_invoices")


def retail_companion_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products most often on the same invoice as each product."""
    feed = read_table(spark, data_dir, "retail_feed", ["invoice_no", "stock_code", "customer_id"])
    best = Window.partitionBy("stock_code").orderBy(F.desc("shared_invoices"), "companion")
    ranked = shared_invoices(feed.where(is_invoice_line())).withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= COMPANIONS).select("stock_code", "position", "companion", "shared_invoices")


_LINES = "customer_id IS NOT NULL AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')"
RETAIL_COMPANION_PRODUCTS_SQL = f"""
WITH p AS (SELECT DISTINCT invoice_no, stock_code FROM retail_feed WHERE {_LINES}),
c AS (
  SELECT a.stock_code, b.stock_code AS companion, count(*) AS shared_invoices
  FROM p a JOIN p b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2
)
SELECT stock_code, position, companion, shared_invoices
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY shared_invoices DESC, companion) AS position FROM c)
WHERE position <= 3
"""


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Customers and revenue per month of first purchase and month of purchase.

    ``purchases`` has ``customer_id, invoice_date, revenue``. Rows are summed up
    per customer and month first, so what follows has a row per month in which a
    customer bought something.
    """
    months = purchases.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = months.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # A row per pair of months from here on.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_later"),
        size.alias("cohort_size"),
        "customers",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and for how much."""
    feed = read_table(spark, data_dir, "retail_feed", ["invoice_no", "invoice_date", "quantity", "unit_price", "customer_id"])
    revenue = F.col("quantity") * F.col("unit_price")
    return cohort_retention(feed.where(is_invoice_line()).select("customer_id", "invoice_date", revenue.alias("revenue")))


RETAIL_COHORT_RETENTION_SQL = f"""
WITH l AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS month, CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue
  FROM retail_feed WHERE {_LINES}
), f AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later, cohort_size,
  count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
FROM l JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
