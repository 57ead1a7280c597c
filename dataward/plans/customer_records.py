"""Customer records over time: delivered files, the history of every customer,
and the customers behind rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.functions.cleanse import DEFAULT_PROFILE, CleansingProfile, clean_phone, email_is_valid
from dataward.plans.customers import (
    CLEAN_CUSTOMER_IDS_SQL,
    CLEAN_CUSTOMER_PHONES_SQL,
    CUSTOMER_COLUMNS,
    CUSTOMER_STATES_SQL,
    CUSTOMER_TABLE_SQL,
    REASON_MISSING_ID,
    append_discards,
    classify,
    cleanse,
    rebuild_customers,
    rejection_reason,
    with_parsed_id,
)
from dataward.session import new_run_dir
from dataward.sources.landing import land_files
from dataward.sources.tables import STAGING_TEXT_COLUMNS, read_table
from dataward.sources.versions import AppendLog, PartedTable

VALUE_COLUMNS = CUSTOMER_COLUMNS[1:]


def land_customer_files(spark: SparkSession, csv: str, json: str) -> DataFrame:
    """Land delivered customer batches as a staging table of text columns.

    The delivered sequence number is kept as ``source_seq``; ``arrival_seq`` is
    the order of landing.
    """
    columns = {"arrival_seq": "source_seq"} | {c: c for c in ["batch_id", *STAGING_TEXT_COLUMNS]}
    staging = AppendLog(spark, new_run_dir(spark, "customer_file_landing"))
    staging.append(land_files(spark, {"csv": csv, "json": json}, columns))
    return staging.read().select("arrival_seq", *columns.values(), "source_format")


def record_history(staging: DataFrame, profile: CleansingProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every state each customer was in: the customer's columns, ``valid_from``
    (the batch that set it) and ``valid_to`` (the batch that replaced it, NULL
    if none did).

    A batch keeps one row per customer however often it names them, so the
    states of one customer are at most as many as the batches. Equal states in a
    row are one.
    """
    states = cleanse(classify(staging).where("is_winner"), profile, keep=["batch_id"])
    order = Window.partitionBy("customer_id").orderBy("batch_id")
    values = F.struct(*VALUE_COLUMNS)
    first = F.row_number().over(order) == 1
    changes = states.withColumn("_new", first | ~values.eqNullSafe(F.lag(values).over(order))).where("_new").drop("_new")
    return changes.withColumn("valid_to", F.lead("batch_id").over(order)).withColumnRenamed("batch_id", "valid_from")


def customers_after(history: DataFrame, batch_id: int) -> DataFrame:
    """The customer table as it stood after a batch."""
    held = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return history.where(held).select(*CUSTOMER_COLUMNS)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every customer, with the batches between which it held."""
    return record_history(read_table(spark, data_dir, "customer_staging"))


_VALUES = ", ".join(VALUE_COLUMNS)
CUSTOMER_HISTORY_SQL = f"""
WITH s AS (SELECT *, row({_VALUES}) AS v FROM ({CUSTOMER_STATES_SQL})),
c AS (SELECT *, lag(v) OVER (PARTITION BY customer_id ORDER BY batch_id) AS before FROM s)
SELECT customer_id, {_VALUES}, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY customer_id ORDER BY batch_id) AS valid_to
FROM c WHERE before IS NULL OR before IS DISTINCT FROM v
"""


def load_delta(table: PartedTable, discards: AppendLog, delta: DataFrame, batch_id: int) -> DataFrame:
    """Load raw rows as one further batch, ``batch_id``, storing only the parts
    of the customer table again that hold one of its customers.

    Returns a row per customer in the delta: ``change`` (``inserted``,
    ``updated``, or ``same`` if all values stay) and the values after the load.
    Rejected and duplicate rows go to ``discards`` first.
    """
    spark, path = table.spark, new_run_dir(table.spark, "customer_delta")
    # Stored, because the table's parts below are looked up more than once.
    classify(delta.withColumn("batch_id", F.lit(batch_id))).write.parquet(f"{path}/classified")
    classified = spark.read.parquet(f"{path}/classified")
    append_discards(discards, classified, batch_id)
    winners = cleanse(classified.where("is_winner"))
    before = table.holding(winners).select("customer_id", F.struct(*VALUE_COLUMNS).alias("_before"))
    same = F.col("_before") == F.struct(*VALUE_COLUMNS)
    change = F.when(F.col("_before").isNull(), "inserted").when(same, "same").otherwise("updated")
    report = winners.join(before, "customer_id", "left").select("customer_id", change.alias("change"), *VALUE_COLUMNS)
    report.write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    table.upsert(report.where("change <> 'same'").select(*CUSTOMER_COLUMNS), {"batch_id": batch_id})
    return report


def find_owners(rows: DataFrame, customers: DataFrame, profile: CleansingProfile = DEFAULT_PROFILE) -> DataFrame:
    """The customer behind each of ``rows`` (``arrival_seq, email, phone``) in
    ``customers`` (one row each) by e-mail and phone: ``candidates`` (customers that match either), and, if
    there is one only, ``customer_id`` and what it ``matched_by``.

    Customers are counted per e-mail, per phone and per pair of both beforehand.
    The three counts give the number of candidates, so an address or phone that
    many rows and many customers share makes no pairs of them.
    """

    def counted(*keys: str) -> DataFrame:
        known = customers.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        name = "_".join(keys)
        return known.groupBy(*keys).agg(F.count("*").alias(f"n_{name}"), F.min("customer_id").alias(f"id_{name}"))

    phone = clean_phone(F.col("phone"), profile)
    wanted = rows.select(
        "arrival_seq",
        F.when(email_is_valid(F.col("email")), F.lower("email")).alias("email"),
        F.when(phone != profile.placeholder_phone, phone).alias("phone"),
    )
    for keys in (["email"], ["phone"], ["email", "phone"]):
        wanted = wanted.join(counted(*keys), keys, "left")
    wanted = wanted.fillna(0, ["n_email", "n_phone", "n_email_phone"])
    one = F.col("candidates") == 1
    by = F.when(F.col("n_email_phone") == 1, "both").when(F.col("n_email") == 1, "email").otherwise("phone")
    return wanted.withColumn("candidates", F.col("n_email") + F.col("n_phone") - F.col("n_email_phone")).select(
        "arrival_seq",
        "candidates",
        F.when(one, F.coalesce("id_email", "id_phone")).alias("customer_id"),
        F.when(one, by).alias("matched_by"),
    )


def customer_discard_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer behind each staging row rejected for lack of a usable id."""
    staging = read_table(spark, data_dir, "customer_staging")
    rejected = with_parsed_id(staging).where(rejection_reason() == REASON_MISSING_ID)
    return find_owners(rejected, rebuild_customers(staging))



CUSTOMER_DISCARD_RECOVERY_SQL = f"""
WITH t AS ({CUSTOMER_TABLE_SQL}), i AS ({CLEAN_CUSTOMER_IDS_SQL}), f AS ({CLEAN_CUSTOMER_PHONES_SQL}),
r AS (
  SELECT s.arrival_seq, nullif(f.phone, '+900000000000') AS phone,
    CASE WHEN regexp_full_match(s.email, '(?i)[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,4}}') THEN lower(s.email) END AS email
  FROM customer_staging s JOIN i USING (arrival_seq) JOIN f USING (arrival_seq) WHERE i.customer_id IS NULL
), m AS (
  SELECT r.arrival_seq, t.customer_id, t.email IS NOT DISTINCT FROM r.email AS e, t.phone IS NOT DISTINCT FROM r.phone AS p
  FROM r JOIN t ON t.email = r.email UNION
  SELECT r.arrival_seq, t.customer_id, t.email IS NOT DISTINCT FROM r.email, t.phone IS NOT DISTINCT FROM r.phone
  FROM r JOIN t ON t.phone = r.phone
)
SELECT r.arrival_seq, count(m.customer_id) AS candidates, CASE WHEN count(m.customer_id) = 1 THEN min(m.customer_id) END AS customer_id,
  CASE WHEN count(m.customer_id) = 1 THEN CASE WHEN bool_and(e AND p) THEN 'both' WHEN bool_and(e) THEN 'email' ELSE 'phone' END END AS matched_by
FROM r LEFT JOIN m USING (arrival_seq) GROUP BY r.arrival_seq
"""
