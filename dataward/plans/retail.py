"""Retail feed: landing, normalisation into customers and invoice lines, card data.

The raw feed holds one row per invoice line, with the customer's country on
every line. Normalising it gives one customer row per customer id (with its
credentials stored only as salted slow hashes) and the invoice lines of known
customers without cancelled invoices (numbers starting with ``C``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.operators.governance import hash_credentials, mask_prefix
from dataward.operators.ids import with_increasing_ids
from dataward.operators.keys import find_orphans
from dataward.session import new_run_dir
from dataward.sources.landing import stage_raw
from dataward.sources.tables import read_table
from dataward.sources.versions import AppendLog, VersionedTable

# The password every customer is given at the bulk load, to be changed on first login.
INITIAL_SECRET = "change-me-on-first-login"

LINE_COLUMNS = ["line_id", "invoice_no", "stock_code", "quantity", "unit_price", "customer_id"]


def retail_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed as all-text rows with an arrival order, into its own folder."""
    feed = read_table(spark, data_dir, "retail_feed")
    landing = AppendLog(spark, new_run_dir(spark, "retail_landing"))
    landing.append(stage_raw(feed))
    return landing.read()


# The landed values without the arrival order (whose values are open).
RETAIL_FEED_LANDED_VALUES_SQL = """
SELECT invoice_no, stock_code, description, CAST(quantity AS VARCHAR) AS quantity,
  strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date, CAST(unit_price AS VARCHAR) AS unit_price,
  CAST(customer_id AS VARCHAR) AS customer_id, country
FROM retail_feed
"""


def normalize_customers(raw: DataFrame) -> DataFrame:
    """One row per non-NULL customer id with its most frequent country (the
    smallest on a tie), including customers with only cancelled invoices."""
    return (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.mode("country", True).alias("country"))
    )


def is_invoice_line() -> Column:
    """Whether a feed row has a customer and an invoice that was not cancelled."""
    return F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull() & ~F.col("invoice_no").startswith("C")


def normalize_lines(raw: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Invoice lines with a customer and a non-cancelled invoice number, each
    with a unique surrogate ``line_id``. With ``customers`` given, lines whose
    customer is missing there are rejected (the foreign key)."""
    lines = raw.where(is_invoice_line())
    if customers is not None:
        lines = lines.join(customers.select("customer_id"), "customer_id", "left_semi")
    columns = ["invoice_no", "stock_code", "quantity", "unit_price", "customer_id"]
    return with_increasing_ids(lines.select(*columns), 1, "line_id")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised invoice lines (no foreign-key pass: every line's
    customer comes from the same feed)."""
    return normalize_lines(read_table(spark, data_dir, "retail_feed", ["invoice_no", "stock_code", "quantity", "unit_price", "customer_id"]))


def retail_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the feed with their country, written as a keyed table
    whose credentials are stored only as salted slow hashes."""
    raw = read_table(spark, data_dir, "retail_feed", ["customer_id", "country"])
    table = VersionedTable(spark, new_run_dir(spark, "retail_customers"))
    customers = normalize_customers(raw)
    hashed = hash_credentials(customers, F.lit(INITIAL_SECRET), "password_hash")
    table.commit(hashed, {"key": "customer_id"})
    return table.read().select("customer_id", "country")


RETAIL_CUSTOMER_IDS_SQL = "SELECT DISTINCT customer_id FROM retail_feed WHERE customer_id IS NOT NULL"


def credential_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retail customer with its initial secret replaced by a salted
    PBKDF2 hash (algorithm, cost and salt stored with the digest). Salts are
    random, so the table is written once and read back."""
    customers = normalize_customers(read_table(spark, data_dir, "retail_feed", ["customer_id", "country"]))
    table = VersionedTable(spark, new_run_dir(spark, "credentials"))
    table.commit(hash_credentials(customers, F.lit(INITIAL_SECRET), "password_hash"))
    return table.read()


def retail_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines of known customers without cancellations, with surrogate
    ids, written as the invoice-line table after the foreign-key check."""
    raw = read_table(spark, data_dir, "retail_feed", ["invoice_no", "stock_code", "quantity", "unit_price", "customer_id"])
    customers = raw.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    table = VersionedTable(spark, new_run_dir(spark, "invoice_lines"))
    table.commit(normalize_lines(raw, customers))
    return table.read()


# The line values without the surrogate id (whose values are open).
RETAIL_INVOICE_LINE_VALUES_SQL = """
SELECT invoice_no, stock_code, quantity, unit_price, customer_id
FROM retail_feed
WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C')
"""


def card_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with all but the first four characters replaced by ``****``."""
    cards = read_table(spark, data_dir, "cards")
    return cards.select("customer_id", mask_prefix(F.col("card_number")).alias("masked_card"))


CARD_MASKING_SQL = """
SELECT customer_id, CASE WHEN card_number IS NOT NULL THEN substr(card_number, 1, 4) || '****' END AS masked_card FROM cards
"""


def card_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose non-NULL customer id is not a retail customer."""
    cards = read_table(spark, data_dir, "cards")
    customers = read_table(spark, data_dir, "retail_feed", ["customer_id"])
    return find_orphans(cards, customers, "customer_id", "customer_id")


CARD_ORPHANS_SQL = """
SELECT customer_id, card_number FROM cards c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_feed r WHERE r.customer_id = c.customer_id)
"""


def retail_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail customers whose feed lines name more than one country: one row
    per customer and country with its line count, and whether it is the
    country the customer table keeps (the most frequent, smallest on a tie)."""
    raw = read_table(spark, data_dir, "retail_feed", ["customer_id", "country"]).where(F.col("customer_id").isNotNull())
    per_country = raw.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("lines"))
    conflicted = per_country.groupBy("customer_id").agg(F.count(F.lit(1)).alias("countries")).where("countries > 1")
    kept = normalize_customers(raw).withColumnRenamed("country", "kept_country")
    return (
        per_country.join(conflicted.select("customer_id"), "customer_id", "left_semi")
        .join(kept, "customer_id")
        .select("customer_id", "country", "lines", (F.col("country") == F.col("kept_country")).alias("kept"))
    )


RETAIL_COUNTRY_CONFLICTS_SQL = """
WITH per AS (
  SELECT customer_id, country, count(*) AS lines FROM retail_feed WHERE customer_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS countries,
         row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, country ASC) AS rk
  FROM per
)
SELECT customer_id, country, CAST(lines AS BIGINT) AS lines, rk = 1 AS kept FROM ranked WHERE countries > 1
"""
