"""Customer ETL: quarantine, deduplicate, cleanse and upsert raw staging batches.

Raw customer rows land in ``customer_staging`` as text, in numbered batches.
Each batch is loaded the same way:

1. **Quarantine.** A row whose id does not parse as an integer, or whose name
   is NULL or blank, is rejected with its reason.
2. **Deduplicate.** Among the remaining rows of the batch, each customer id
   keeps one golden record: a row with an ``@`` in its e-mail first, then one
   whose phone has at least ten digits, then the latest arrival. The other
   rows are logged as duplicates.
3. **Cleanse** the golden record's fields (name, e-mail, phone, dates,
   categories).
4. **Upsert** into the customer table: a new id is inserted, an existing id
   has all its fields replaced, even by less complete values.

Rejected and duplicate rows go to an append-only discard log with their raw
values. :class:`CustomerLoader` applies batches one at a time to versioned
storage (exactly what a scheduled or streaming load does);
:func:`rebuild_customers` computes the same final table for all batches in
one pass, which is what reports over the final table use.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataward.functions.cleanse import (
    DEFAULT_PROFILE,
    CleansingProfile,
    clean_email,
    clean_id,
    clean_name,
    clean_phone,
    email_is_valid,
    map_gender,
    map_status,
    parse_date_any,
    phone_digit_count,
)
from dataward.functions.text import is_blank
from dataward.operators.components import connected_components
from dataward.operators.constraints import TableConstraints, check_after_upsert, check_constraints
from dataward.operators.dedup import flag_winners, pick_winners
from dataward.operators.ids import with_increasing_ids
from dataward.operators.keys import upsert
from dataward.operators.quality import compare_profiles, production_measures, profile, staging_measures
from dataward.operators.relational import attach_scalar, top_k
from dataward.session import new_run_dir
from dataward.sources.tables import STAGING_TEXT_COLUMNS, read_table
from dataward.sources.versions import AppendLog, VersionedTable

STAGING = "customer_staging"

# Discard reasons, as the discard log records them: missing id, missing name, duplicate.
REASON_MISSING_ID = "Müşteri ID bulunamadı (NULL)"
REASON_MISSING_NAME = "Ad Soyad alanı boş (NULL)"
REASON_DUPLICATE = "Mükerrer Kayıt (Deduplicated)"

#: Spark refuses tables of more buckets.
MOST_BUCKETS = 100_000

DEFAULT_AS_OF = "2026-07-01 00:00:00"

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("full_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("registered_on", T.DateType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

DISCARD_SCHEMA = T.StructType(
    [
        T.StructField("discard_id", T.LongType(), True),
        T.StructField("arrival_seq", T.LongType(), True),
        T.StructField("batch_id", T.IntegerType(), True),
        *[T.StructField(c, T.StringType(), True) for c in STAGING_TEXT_COLUMNS],
        T.StructField("discard_reason", T.StringType(), True),
        T.StructField("discard_time", T.TimestampNTZType(), True),
    ]
)
DISCARD_COLUMNS = [f.name for f in DISCARD_SCHEMA.fields]

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("batch_id", T.IntegerType(), True),
    ]
)

# The customer table's declared constraints.
CUSTOMER_CONSTRAINTS = TableConstraints(
    key="customer_id",
    not_null=tuple(CUSTOMER_COLUMNS),
    unique=("email",),
    max_length={"full_name": 150, "email": 150, "phone": 15, "gender": 10, "status": 20},
    allowed={"gender": ("Erkek", "Kadın"), "status": ("Aktif", "Pasif")},
)


# ---------------------------------------------------------------------------
# Row-level steps
# ---------------------------------------------------------------------------


def with_parsed_id(staged: DataFrame) -> DataFrame:
    """Staging rows with ``parsed_id``, the raw id read as a 32-bit integer."""
    return staged.withColumn("parsed_id", clean_id(F.col("customer_id")))


def rejection_reason() -> Column:
    """Why a parsed row is quarantined, or NULL when it is not."""
    return F.when(F.col("parsed_id").isNull(), F.lit(REASON_MISSING_ID)).when(
        is_blank(F.col("full_name")), F.lit(REASON_MISSING_NAME)
    )


def ranking_preferences() -> list[Column]:
    """Golden-record preferences, strongest first; NULL input counts as false."""
    return [
        F.col("email").contains("@"),
        phone_digit_count(F.col("phone")) >= 10,
    ]


def batch_winners(valid: DataFrame, among: dict[str, Column] | None = None) -> DataFrame:
    """Per (batch_id, parsed_id): the winning ``arrival_seq``, those ``among``
    some of the rows (see :func:`pick_winners`) and the group size."""
    return pick_winners(valid, ["batch_id", "parsed_id"], ranking_preferences(), "arrival_seq", "winner_seq", "group_rows", among)


def classify(staged: DataFrame) -> DataFrame:
    """Every staging row with ``parsed_id``, ``is_winner`` and ``discard_reason``
    (NULL for the golden records). Ranking is within each batch."""
    parsed = with_parsed_id(staged).withColumn("_reject", rejection_reason())
    winners = batch_winners(parsed.where(F.col("_reject").isNull()))
    flagged = flag_winners(parsed, winners, "arrival_seq", "winner_seq")
    reason = F.coalesce(F.col("_reject"), F.when(~F.col("is_winner"), F.lit(REASON_DUPLICATE)))
    return flagged.withColumn("discard_reason", reason).drop("_reject")


def cleanse(rows: DataFrame, profile: CleansingProfile = DEFAULT_PROFILE, keep: list[str] | None = None) -> DataFrame:
    """Typed customer rows from raw golden records (which carry ``parsed_id``),
    plus any ``keep`` columns carried through unchanged."""
    return rows.select(
        F.col("parsed_id").alias("customer_id"),
        clean_name(F.col("full_name")).alias("full_name"),
        clean_email(F.col("email"), F.col("full_name"), profile).alias("email"),
        clean_phone(F.col("phone"), profile).alias("phone"),
        parse_date_any(F.col("birth_date"), profile.birth_fallback, profile.date_layouts).alias("birth_date"),
        parse_date_any(F.col("registered_on"), profile.registration_fallback, profile.date_layouts).alias(
            "registered_on"
        ),
        map_gender(F.col("gender"), profile).alias("gender"),
        map_status(F.col("status"), profile).alias("status"),
        *(keep or []),
    )


# ---------------------------------------------------------------------------
# Batch loader on versioned storage
# ---------------------------------------------------------------------------


def append_discards(log: AppendLog, classified: DataFrame, batch_id: int, as_of: str = DEFAULT_AS_OF) -> dict:
    """Append a batch's rejected and duplicate rows (see :func:`classify`) to
    ``log``, once however often it is called; ids follow those in the log."""
    existing = log.find(batch_id=batch_id)
    if existing:
        return existing
    last = log.latest()
    start = (last or {}).get("max_discard_id") or 0
    dropped = classified.where(F.col("discard_reason").isNotNull())
    rows = with_increasing_ids(dropped, start + 1, "discard_id").select(
        "discard_id",
        "arrival_seq",
        "batch_id",
        *STAGING_TEXT_COLUMNS,
        "discard_reason",
        F.lit(as_of).cast("timestamp_ntz").alias("discard_time"),
    )
    folder = log.stage(rows)
    top = log.read_staged(folder).agg(F.max("discard_id")).first()[0]
    return log.publish(folder, {"batch_id": batch_id, "max_discard_id": top if top is not None else start})


def store_classified(spark: SparkSession, staging: DataFrame, root: str) -> tuple[DataFrame, list[int]]:
    """Classify ``staging`` in one pass into a new folder under ``root``; the
    rows read back, and their batches in ascending order."""
    path = f"{root}/classified/{uuid.uuid4().hex[:12]}"
    classify(staging).write.mode("errorifexists").partitionBy("batch_id").parquet(path)
    classified = spark.read.parquet(path)
    return classified, sorted(r[0] for r in classified.select("batch_id").distinct().collect())


class CustomerLoader:
    """Applies staging batches, one at a time, to a versioned customer table.

    Layout under ``root``: ``customers/`` (one version per batch, bucketed
    by customer id into ``buckets`` buckets, so the per-batch upsert and key
    check never shuffle the table itself), ``changes/`` (each batch's customers,
    in the same buckets),
    ``discards/`` (one append per batch) and ``violations/`` (constraint
    report per batch). A batch is done when its table version is committed;
    applying a done batch again changes nothing, and a retried batch rebuilds
    from the previous committed version. Discards are appended before the
    table version and never twice for one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        profile: CleansingProfile = DEFAULT_PROFILE,
        as_of: str = DEFAULT_AS_OF,
        block_on_email_collision: bool = False,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.profile = profile
        self.as_of = as_of
        self.block_on_email_collision = block_on_email_collision
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self.table = VersionedTable(spark, f"{root}/customers", CUSTOMER_SCHEMA, "customer_id", self.buckets)
        self.changes = VersionedTable(spark, f"{root}/changes", CUSTOMER_SCHEMA, "customer_id", self.buckets)
        self.discards = AppendLog(spark, f"{root}/discards", DISCARD_SCHEMA)
        self.violations = AppendLog(spark, f"{root}/violations", VIOLATION_SCHEMA)

    def done(self, batch_id: int) -> dict | None:
        """The commit of ``batch_id``'s version, or None while it is not done."""
        return self.table.find(batch_id=batch_id)

    def apply_batch(self, staged: DataFrame, batch_id: int) -> dict:
        """Load one batch of raw staging rows; returns its commit record (or
        why it was blocked)."""
        if self.done(batch_id):
            return self.done(batch_id)
        classified = classify(staged).persist()
        try:
            return self.apply_classified(classified, batch_id)
        finally:
            classified.unpersist()

    def apply_classified(self, classified: DataFrame, batch_id: int, meta: dict | None = None) -> dict:
        """Load one batch whose rows are already classified (see :func:`classify`);
        ``meta`` is noted in its commit record.

        Appending the discards and writing and checking the new table version
        are independent until publishing, so they run as concurrent Spark jobs
        from two driver threads; the version is published only after both have
        finished, so discards are always visible before the version.
        """
        finished = self.done(batch_id)
        if finished:
            return finished
        with ThreadPoolExecutor(max_workers=1) as pool:
            discards = pool.submit(append_discards, self.discards, classified, batch_id, self.as_of)
            folder, checked = self._stage_version(classified, batch_id)
            discards.result()
        if self.block_on_email_collision:
            collisions = self.violations.read_staged(checked).where(F.col("rule") == "unique:email").limit(1).count()
            if collisions:
                return {"batch_id": batch_id, "blocked": True, "folder": folder}
        return self.table.publish(folder, {"batch_id": batch_id, "violations": checked, **(meta or {})})

    def _stage_version(self, classified: DataFrame, batch_id: int) -> tuple[str, str]:
        """Write the upserted table and its constraint report; neither is published yet.

        From the second version on, the report is derived from the previous one
        and the batch (see :func:`check_after_upsert`), so a batch does not
        shuffle the whole table to recheck uniqueness.
        """
        # Winners are stored in buckets like the table's, so they move once, and
        # neither the upsert nor the check moves them or the table by customer.
        winners = cleanse(classified.where("is_winner"), self.profile).repartition(self.buckets, "customer_id")
        winners = self.changes.read_staged(self.changes.stage(winners))
        previous = self.table.latest()
        folder = self.table.stage(upsert(self.table.read_or_empty(), winners, ["customer_id"]))
        merged = self.table.read_staged(folder)
        if previous is None:
            report = check_constraints(merged, CUSTOMER_CONSTRAINTS)
        else:
            report = check_after_upsert(
                self.table.read(previous["version"]), self.violations_of(previous), winners, merged, CUSTOMER_CONSTRAINTS
            )
        report = report.withColumn("batch_id", F.lit(batch_id))
        checked = self.violations.stage(report)
        self.violations.publish(checked, {"batch_id": batch_id, "folder_checked": folder})
        return folder, checked

    def violations_of(self, entry: dict) -> DataFrame:
        """The constraint report checked for a published version (a retried
        batch may leave earlier reports in the log; this is the one that was
        checked for the version that got published)."""
        return self.violations.read_staged(entry["violations"])

    def load(self, staging: DataFrame, batch_ids: list[int] | None = None, meta: dict | None = None) -> list[dict]:
        """Apply batches in ascending ``batch_id`` (all present by default).

        Ranking only ever compares rows of one batch, so every pending batch
        is classified in a single pass, written once under the loader's
        folder (which also cuts the lineage), and then applied batch by batch.
        """
        pending = staging if batch_ids is None else staging.where(F.col("batch_id").isin(batch_ids))
        done = {c.get("batch_id") for c in self.table.commits()}
        if done:
            pending = pending.where(~F.col("batch_id").isin(list(done)))
        classified, found = store_classified(self.spark, pending, self.root)
        wanted = sorted({*done, *found} if batch_ids is None else batch_ids)
        return [self.done(b) if b in done else self.apply_classified(classified.where(F.col("batch_id") == b), b, meta) for b in wanted]


# ---------------------------------------------------------------------------
# One-pass forms over all batches
# ---------------------------------------------------------------------------


def rebuild_customers(staging: DataFrame, profile: CleansingProfile = DEFAULT_PROFILE, with_source: bool = False) -> DataFrame:
    """The customer table after applying every batch in order, in one pass.

    Rejected rows never change the table and a later batch's winner always
    replaces an earlier one, so each id ends with its golden record from the
    latest batch that has one. Both steps are hash aggregations; the raw row is
    fetched with a semi join on the unique arrival sequence.
    """
    parsed = with_parsed_id(staging)
    valid = parsed.where(rejection_reason().isNull())
    per_batch = batch_winners(valid)
    latest = per_batch.groupBy("parsed_id").agg(F.max_by("winner_seq", "batch_id").alias("arrival_seq"))
    winners = parsed.join(latest.select("arrival_seq"), "arrival_seq", "left_semi")
    if not with_source:
        return cleanse(winners, profile)
    sourced = winners.select(
        "*",
        F.col("arrival_seq").alias("source_arrival_seq"),
        F.col("batch_id").alias("source_batch_id"),
        (~email_is_valid(F.col("email"))).alias("email_generated"),
    )
    return cleanse(sourced, profile, keep=["source_arrival_seq", "source_batch_id", "email_generated"])


def _staging(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, STAGING, columns)


def buckets_for(spark: SparkSession, staging: DataFrame, rows_per_bucket: int = 2_000_000, most: int = MOST_BUCKETS) -> int:
    """Buckets of the customer table: by its customers, about 128 MB each, and
    never fewer than the cluster's cores. Further deliveries of known customers
    add none."""
    ids = staging.agg(F.approx_count_distinct(clean_id(F.col("customer_id")))).first()[0]
    return min(most, max(spark.sparkContext.defaultParallelism, -(-ids // rows_per_bucket)))


# ---------------------------------------------------------------------------
# Named jobs
# ---------------------------------------------------------------------------


def customer_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging batch 1 into a fresh customer table and return its rows.

    E-mail collisions block publishing the version (the rows are still
    returned, from the written but unpublished folder, with the collisions in
    the violation report).
    """
    loader = CustomerLoader(
        spark, new_run_dir(spark, "customer_initial_load"), block_on_email_collision=True, buckets=buckets_for(spark, _staging(spark, data_dir, ["customer_id"]))
    )
    result = loader.apply_batch(_staging(spark, data_dir).where(F.col("batch_id") == 1), 1)
    return loader.table.read_staged(result["folder"])


def run_incremental_load(spark: SparkSession, data_dir: str) -> CustomerLoader:
    """Load every staging batch, in order, into a fresh loader folder."""
    loader = CustomerLoader(spark, new_run_dir(spark, "customer_incremental_load"), buckets=buckets_for(spark, _staging(spark, data_dir, ["customer_id"])))
    loader.load(_staging(spark, data_dir))
    return loader


def customer_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every staging batch in order as versioned upserts; the final table."""
    return run_incremental_load(spark, data_dir).table.read()


def customer_discard_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row the incremental load drops, with raw values and reason.
    What a batch drops depends on its own rows only, so no table is loaded."""
    root = new_run_dir(spark, "customer_discard_log")
    log = AppendLog(spark, f"{root}/discards", DISCARD_SCHEMA)
    classified, batches = store_classified(spark, _staging(spark, data_dir), root)
    for b in batches:
        append_discards(log, classified.where(F.col("batch_id") == b), b)
    return log.read().select(*DISCARD_COLUMNS)


def discard_review(log: DataFrame, latest: int = 3, name_chars: int = 15) -> DataFrame:
    """The discard log in id order with names cut short, flagging the latest
    ``latest`` discards and showing their time of day.

    The latest ids come from a top-k (a bounded sort), attached as a one-row
    threshold; the final ordering is a range-partitioned sort.
    """
    threshold = top_k(log.select("discard_id"), [F.col("discard_id").desc()], latest).agg(F.min("discard_id").alias("_cut"))
    flagged = attach_scalar(log, threshold).withColumn(
        "is_latest", F.coalesce(F.col("discard_id") >= F.col("_cut"), F.lit(False))
    )
    return flagged.select(
        "arrival_seq",
        "discard_id",
        "customer_id",
        F.substr(F.col("full_name"), F.lit(1), F.lit(name_chars)).alias("short_name"),
        "discard_reason",
        "is_latest",
        F.when(F.col("is_latest"), F.date_format("discard_time", "HH:mm:ss")).alias("discard_clock"),
    ).orderBy("discard_id")


def customer_discard_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review view of the discard log: id order, short names, latest three flagged."""
    return discard_review(customer_discard_log(spark, data_dir))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and parsed id, the winning staging row and its group size."""
    staged = _staging(spark, data_dir, ["arrival_seq", "batch_id", "customer_id", "full_name", "email", "phone"])
    valid = with_parsed_id(staged).where(rejection_reason().isNull())
    return batch_winners(valid).select(
        "batch_id",
        F.col("parsed_id").alias("customer_id"),
        F.col("winner_seq").alias("winner_arrival_seq"),
        F.col("group_rows").cast("long"),
    )


CUSTOMER_GOLDEN_RECORDS_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS INTEGER) END AS pid
  FROM customer_staging
), v AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, pid ORDER BY
              coalesce(contains(email, '@'), false) DESC,
              coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10, false) DESC,
              arrival_seq DESC) AS rn,
            count(*) OVER (PARTITION BY batch_id, pid) AS n
  FROM p WHERE pid IS NOT NULL AND full_name IS NOT NULL AND trim(full_name, ' ') <> ''
)
SELECT batch_id, pid AS customer_id, arrival_seq AS winner_arrival_seq, CAST(n AS BIGINT) AS group_rows FROM v WHERE rn = 1
"""


def customer_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows staged, rejected for id or name, duplicates, and winners
    inserted as new customers or updating existing ones.

    A winner updates when its id won in an earlier batch (rejected rows never
    reach the table and no id is ever removed). One scan groups the rows by
    (batch, id, rejection); the first batch of each id is then a window over
    those groups, whose partitions hold at most one row per batch however hot
    the id, and a final aggregate per batch adds everything up.
    """
    staged = _staging(spark, data_dir, ["batch_id", "customer_id", "full_name"])
    parsed = with_parsed_id(staged).withColumn("_reject", rejection_reason())
    groups = parsed.groupBy("batch_id", "parsed_id", "_reject").agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("_reject").isNull()
    first = F.min("batch_id").over(Window.partitionBy("parsed_id", "_reject"))
    marked = groups.withColumn("_first", first)
    return marked.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("staged_rows"),
        F.coalesce(F.sum(F.when(F.col("_reject") == REASON_MISSING_ID, F.col("n"))), F.lit(0)).cast("long").alias("missing_id"),
        F.coalesce(F.sum(F.when(F.col("_reject") == REASON_MISSING_NAME, F.col("n"))), F.lit(0)).cast("long").alias("missing_name"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).cast("long").alias("duplicates"),
        F.count_if(valid & (F.col("batch_id") == F.col("_first"))).cast("long").alias("inserted"),
        F.count_if(valid & (F.col("batch_id") != F.col("_first"))).cast("long").alias("updated"),
    )


CUSTOMER_BATCH_SUMMARY_SQL = r"""
WITH p AS (
  SELECT batch_id, full_name,
    CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[ 	

]+|[ 	

]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(customer_id, '^[ 	

]+|[ 	

]+$', '', 'g') AS INTEGER) END AS pid
  FROM customer_staging
), r AS (
  SELECT batch_id, pid, CASE WHEN pid IS NULL THEN 1 WHEN full_name IS NULL OR trim(full_name, ' ') = '' THEN 2 END AS reject
  FROM p
), g AS (
  SELECT batch_id, pid, count(*) AS n, min(batch_id) OVER (PARTITION BY pid) AS first_batch
  FROM r WHERE reject IS NULL GROUP BY batch_id, pid
), a AS (
  SELECT batch_id, count(*) AS staged_rows, count(*) FILTER (WHERE reject = 1) AS missing_id,
         count(*) FILTER (WHERE reject = 2) AS missing_name
  FROM r GROUP BY batch_id
), b AS (
  SELECT batch_id, sum(n - 1) AS duplicates, count(*) FILTER (WHERE batch_id = first_batch) AS inserted,
         count(*) FILTER (WHERE batch_id <> first_batch) AS updated
  FROM g GROUP BY batch_id
)
SELECT a.batch_id, CAST(staged_rows AS BIGINT) AS staged_rows, CAST(missing_id AS BIGINT) AS missing_id,
  CAST(missing_name AS BIGINT) AS missing_name, CAST(coalesce(duplicates, 0) AS BIGINT) AS duplicates,
  CAST(coalesce(inserted, 0) AS BIGINT) AS inserted, CAST(coalesce(updated, 0) AS BIGINT) AS updated
FROM a LEFT JOIN b ON a.batch_id = b.batch_id
"""


def customer_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of raw staging rows per batch."""
    return profile(_staging(spark, data_dir), staging_measures(), ["batch_id"])


CUSTOMER_STAGING_PROFILE_SQL = r"""
SELECT batch_id,
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE full_name IS NULL OR trim(full_name, ' ') = '') AS BIGINT) AS missing_names,
  CAST(count(*) FILTER (WHERE email IS NULL OR NOT regexp_full_match(email, '(?i)[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}')) AS BIGINT) AS bad_emails,
  CAST(count(*) FILTER (WHERE phone IS NULL OR length(regexp_replace(phone, '[^0-9]', '', 'g')) < 10) AS BIGINT) AS bad_phones,
  CAST(count(*) FILTER (WHERE birth_date IS NULL OR birth_date = 'gecersiz_tarih' OR NOT (
      regexp_full_match(birth_date, '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}') OR regexp_full_match(birth_date, '[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}'))) AS BIGINT) AS bad_birth_dates,
  CAST(count(*) FILTER (WHERE registered_on IS NULL OR registered_on = '2026.99.99' OR NOT (
      regexp_full_match(registered_on, '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}') OR regexp_full_match(registered_on, '[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}'))) AS BIGINT) AS bad_registration_dates,
  CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS surplus_duplicate_ids
FROM customer_staging GROUP BY batch_id
"""


def final_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after all batches, rebuilt in one pass."""
    return rebuild_customers(_staging(spark, data_dir))


def customer_production_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven quality measures over the final customer table."""
    return profile(final_customers(spark, data_dir), production_measures())


def customer_quality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures over all staging rows (one group) against the final table."""
    before = profile(_staging(spark, data_dir), staging_measures())
    after = profile(final_customers(spark, data_dir), production_measures())
    return compare_profiles(before, after)


def customer_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the final customer table that break its declared constraints."""
    return check_constraints(final_customers(spark, data_dir), CUSTOMER_CONSTRAINTS)


def customer_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lowest customer ids of the final table with their main fields."""
    return (
        final_customers(spark, data_dir)
        .select("customer_id", "full_name", "email", "phone", "birth_date", "status")
        .orderBy("customer_id")
        .limit(5)
    )


def customer_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct parsed ids and distinct valid e-mails per batch
    (HyperLogLog++ sketches, 1% relative standard deviation, merged map-side)."""
    staged = _staging(spark, data_dir, ["batch_id", "customer_id", "email"])
    return staged.groupBy("batch_id").agg(
        F.approx_count_distinct(clean_id(F.col("customer_id")), 0.01).alias("distinct_ids"),
        F.approx_count_distinct(F.when(email_is_valid(F.col("email")), F.lower("email")), 0.01).alias(
            "distinct_emails"
        ),
    )


def identity_links(staged: DataFrame, profile: CleansingProfile = DEFAULT_PROFILE) -> DataFrame:
    """``(customer_id, token)`` links: a valid e-mail (lower-cased) or a cleaned
    phone other than the placeholder."""
    parsed = with_parsed_id(staged).where(F.col("parsed_id").isNotNull())
    email = F.when(email_is_valid(F.col("email")), F.concat(F.lit("e:"), F.lower("email")))
    phone_clean = clean_phone(F.col("phone"), profile)
    phone = F.when(phone_clean != profile.placeholder_phone, F.concat(F.lit("p:"), phone_clean))
    return parsed.select(
        F.col("parsed_id").alias("customer_id"), F.explode(F.array(email, phone)).alias("token")
    ).where(F.col("token").isNotNull())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked, directly or through a chain, by a shared e-mail or
    phone; each cluster is named by its smallest id."""
    staged = _staging(spark, data_dir, ["customer_id", "email", "phone"])
    components = connected_components(identity_links(staged), "customer_id", "token", "cluster_id")
    ids = with_parsed_id(staged).where(F.col("parsed_id").isNotNull()).select(F.col("parsed_id").alias("customer_id")).distinct()
    return ids.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("cluster_id")
    )


# -- single-rule views over every staging row ----------------------------------


def clean_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw staging ids parsed into 32-bit integers (NULL when not one)."""
    s = _staging(spark, data_dir, ["arrival_seq", "customer_id"])
    return s.select("arrival_seq", clean_id(F.col("customer_id")).alias("customer_id"))


CLEAN_CUSTOMER_IDS_SQL = r"""
SELECT arrival_seq,
  CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS INTEGER) END AS customer_id
FROM customer_staging
"""


def clean_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw names trimmed, whitespace collapsed and title-cased per word."""
    s = _staging(spark, data_dir, ["arrival_seq", "full_name"])
    return s.select("arrival_seq", clean_name(F.col("full_name")).alias("full_name"))


def clean_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw addresses lower-cased, others generated from the name, for
    rows with a non-blank name."""
    s = _staging(spark, data_dir, ["arrival_seq", "full_name", "email"]).where(~is_blank(F.col("full_name")))
    return s.select("arrival_seq", clean_email(F.col("email"), F.col("full_name")).alias("email"))


CLEAN_CUSTOMER_EMAILS_SQL = r"""
SELECT arrival_seq,
  CASE WHEN email IS NOT NULL AND regexp_full_match(email, '(?i)[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}')
       THEN lower(email)
       ELSE translate(regexp_replace(lower(replace(full_name, 'İ', 'i')), '[ \t\n\r\f\x0B]', '', 'g'), 'ışğüçö', 'isguco') || '@kutuphane.com'
  END AS email
FROM customer_staging WHERE full_name IS NOT NULL AND trim(full_name, ' ') <> ''
"""


def clean_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw phones as +90 and ten digits, or the placeholder."""
    s = _staging(spark, data_dir, ["arrival_seq", "phone"])
    return s.select("arrival_seq", clean_phone(F.col("phone")).alias("phone"))


CLEAN_CUSTOMER_PHONES_SQL = r"""
WITH d AS (SELECT arrival_seq, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM customer_staging)
SELECT arrival_seq, CASE
  WHEN phone IS NULL THEN '+900000000000'
  WHEN length(d) = 10 THEN '+90' || d
  WHEN length(d) = 11 AND starts_with(d, '0') THEN '+90' || substr(d, 2)
  WHEN length(d) = 12 AND starts_with(d, '90') THEN '+' || d
  ELSE '+900000000000' END AS phone
FROM d
"""


def parse_customer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw birth and registration dates read by shape, with fixed fallbacks."""
    s = _staging(spark, data_dir, ["arrival_seq", "birth_date", "registered_on"])
    p = DEFAULT_PROFILE
    return s.select(
        "arrival_seq",
        parse_date_any(F.col("birth_date"), p.birth_fallback, p.date_layouts).alias("birth_date"),
        parse_date_any(F.col("registered_on"), p.registration_fallback, p.date_layouts).alias("registered_on"),
    )


def _duck_date(col: str, fallback: str) -> str:
    layouts = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}", "%d.%m.%Y"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    ]
    branches = " ".join(
        f"WHEN regexp_full_match({col}, '{shape}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE)" for shape, fmt in layouts
    )
    return f"coalesce(CASE {branches} END, DATE '{fallback}')"


PARSE_CUSTOMER_DATES_SQL = f"""
SELECT arrival_seq, {_duck_date('birth_date', '1900-01-01')} AS birth_date,
       {_duck_date('registered_on', '2026-01-01')} AS registered_on
FROM customer_staging
"""


def map_customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender and status synonyms mapped to canonical values."""
    s = _staging(spark, data_dir, ["arrival_seq", "gender", "status"])
    return s.select("arrival_seq", map_gender(F.col("gender")).alias("gender"), map_status(F.col("status")).alias("status"))


MAP_CUSTOMER_CATEGORIES_SQL = """
SELECT arrival_seq,
  CASE WHEN lower(gender) IN ('e', 'erkek', 'male', 'm') THEN 'Erkek'
       WHEN lower(gender) IN ('k', 'kadin', 'kadın', 'female', 'f') THEN 'Kadın'
       ELSE 'Erkek' END AS gender,
  CASE WHEN lower(status) IN ('aktif', 'aktif_uye') THEN 'Aktif'
       WHEN lower(status) = 'pasif' THEN 'Pasif'
       ELSE 'Aktif' END AS status
FROM customer_staging
"""


# -- SQL statements of the same results, used to check the jobs -----------------------

_DUCK_PID = (
    r"CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?[0-9]+') "
    r"THEN TRY_CAST(regexp_replace(customer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS INTEGER) END"
)
_DUCK_NAME = (
    r"array_to_string(list_transform(regexp_extract_all(regexp_replace(trim(full_name, ' '), '[ \t\n\r\f\x0B]+', ' ', 'g'), "
    r"'[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{Nd}]') "
    r"THEN upper(t[1]) || lower(replace(replace(t[2:], 'İ', 'i'), 'I', 'i')) ELSE t END), '')"
)
_DUCK_EMAIL = (
    r"CASE WHEN email IS NOT NULL AND regexp_full_match(email, '(?i)[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}') "
    r"THEN lower(email) ELSE translate(regexp_replace(lower(replace(full_name, 'İ', 'i')), '[ \t\n\r\f\x0B]', '', 'g'), "
    r"'ışğüçö', 'isguco') || '@kutuphane.com' END"
)
_DUCK_PHONE = (
    r"CASE WHEN phone IS NULL THEN '+900000000000' "
    r"WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '+90' || regexp_replace(phone, '[^0-9]', '', 'g') "
    r"WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '0') "
    r"THEN '+90' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) "
    r"WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '90') "
    r"THEN '+' || regexp_replace(phone, '[^0-9]', '', 'g') ELSE '+900000000000' END"
)
_DUCK_GENDER = (
    "CASE WHEN lower(gender) IN ('e', 'erkek', 'male', 'm') THEN 'Erkek' "
    "WHEN lower(gender) IN ('k', 'kadin', 'kadın', 'female', 'f') THEN 'Kadın' ELSE 'Erkek' END"
)
_DUCK_STATUS = "CASE WHEN lower(status) IN ('aktif', 'aktif_uye') THEN 'Aktif' WHEN lower(status) = 'pasif' THEN 'Pasif' ELSE 'Aktif' END"


def _final_table_sql(where: str = "TRUE", batch: str = "", latest: str = "rb = 1") -> str:
    return f"""
WITH p AS (SELECT *, {_DUCK_PID} AS pid FROM customer_staging WHERE {where}),
v AS (SELECT * FROM p WHERE pid IS NOT NULL AND full_name IS NOT NULL AND trim(full_name, ' ') <> ''),
w AS (SELECT *, row_number() OVER (PARTITION BY batch_id, pid ORDER BY
        coalesce(contains(email, '@'), false) DESC,
        coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10, false) DESC,
        arrival_seq DESC) AS rn FROM v),
b AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY batch_id DESC) AS rb FROM w WHERE rn = 1)
SELECT {batch} pid AS customer_id, {_DUCK_NAME} AS full_name, {_DUCK_EMAIL} AS email, {_DUCK_PHONE} AS phone,
  {_duck_date('birth_date', '1900-01-01')} AS birth_date, {_duck_date('registered_on', '2026-01-01')} AS registered_on,
  {_DUCK_GENDER} AS gender, {_DUCK_STATUS} AS status
FROM b WHERE {latest}
"""


CUSTOMER_TABLE_SQL = _final_table_sql()
#: What each batch stores of each customer it names.
CUSTOMER_STATES_SQL = _final_table_sql(batch="batch_id,", latest="TRUE")
CUSTOMER_INITIAL_LOAD_SQL = _final_table_sql("batch_id = 1")
CLEAN_CUSTOMER_NAMES_SQL = f"SELECT arrival_seq, {_DUCK_NAME} AS full_name FROM customer_staging"

_DUCK_PRODUCTION_PROFILE = r"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE full_name IS NULL OR trim(full_name, ' ') = '') AS BIGINT) AS missing_names,
  CAST(count(*) FILTER (WHERE email IS NULL OR NOT regexp_full_match(email, '(?i)[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}')) AS BIGINT) AS bad_emails,
  CAST(count(*) FILTER (WHERE phone IS NULL OR NOT regexp_full_match(phone, '\+90[0-9]{10}')) AS BIGINT) AS bad_phones,
  CAST(count(*) FILTER (WHERE birth_date IS NULL) AS BIGINT) AS bad_birth_dates,
  CAST(count(*) FILTER (WHERE registered_on IS NULL) AS BIGINT) AS bad_registration_dates,
  CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS surplus_duplicate_ids
FROM t
"""
CUSTOMER_PRODUCTION_PROFILE_SQL = f"WITH t AS ({CUSTOMER_TABLE_SQL}) {_DUCK_PRODUCTION_PROFILE}"

CUSTOMER_FIRST_ROWS_SQL = f"""
WITH t AS ({CUSTOMER_TABLE_SQL})
SELECT customer_id, full_name, email, phone, birth_date, status FROM t ORDER BY customer_id LIMIT 5
"""


def _quality_comparison_sql() -> str:
    staging_all = CUSTOMER_STAGING_PROFILE_SQL.replace("SELECT batch_id,", "SELECT").replace("GROUP BY batch_id", "")
    measures = ["total_rows", "missing_names", "bad_emails", "bad_phones", "bad_birth_dates", "bad_registration_dates", "surplus_duplicate_ids"]
    rows = " UNION ALL ".join(f"SELECT '{m}' AS measure, b.{m} AS before_value, a.{m} AS after_value FROM b, a" for m in measures)
    return f"WITH t AS ({CUSTOMER_TABLE_SQL}), b AS ({staging_all}), a AS ({_DUCK_PRODUCTION_PROFILE}) {rows}"


CUSTOMER_QUALITY_COMPARISON_SQL = _quality_comparison_sql()


def _violations_sql() -> str:
    parts = [f"SELECT customer_id, 'not_null:{c}' AS rule FROM t WHERE {c} IS NULL" for c in CUSTOMER_COLUMNS]
    parts.append("SELECT customer_id, 'primary_key' FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1")
    parts.append(
        "SELECT customer_id, 'unique:email' FROM t WHERE email IN "
        "(SELECT email FROM t WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)"
    )
    for c, limit in CUSTOMER_CONSTRAINTS.max_length.items():
        parts.append(f"SELECT customer_id, 'length:{c}' FROM t WHERE length({c}) > {limit}")
    for c, values in CUSTOMER_CONSTRAINTS.allowed.items():
        allowed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT customer_id, 'check:{c}' FROM t WHERE {c} NOT IN ({allowed})")
    return f"WITH t AS ({CUSTOMER_TABLE_SQL}) " + " UNION ".join(parts)


CUSTOMER_CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


# The discard log without its ids (whose values are open): every rejected or
# duplicate staging row with its raw values, reason and time.
CUSTOMER_DISCARD_VALUES_SQL = f"""
WITH p AS (SELECT *, {_DUCK_PID} AS pid FROM customer_staging),
r AS (SELECT *, CASE WHEN pid IS NULL THEN 'Müşteri ID bulunamadı (NULL)'
                     WHEN full_name IS NULL OR trim(full_name, ' ') = '' THEN 'Ad Soyad alanı boş (NULL)' END AS reject FROM p),
w AS (SELECT *, row_number() OVER (PARTITION BY batch_id, pid ORDER BY
        coalesce(contains(email, '@'), false) DESC,
        coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10, false) DESC,
        arrival_seq DESC) AS rn FROM r WHERE reject IS NULL)
SELECT arrival_seq, batch_id, customer_id, full_name, email, phone, birth_date, registered_on, gender, status,
  reject AS discard_reason, TIMESTAMP '2026-07-01 00:00:00' AS discard_time FROM r WHERE reject IS NOT NULL
UNION ALL
SELECT arrival_seq, batch_id, customer_id, full_name, email, phone, birth_date, registered_on, gender, status,
  'Mükerrer Kayıt (Deduplicated)', TIMESTAMP '2026-07-01 00:00:00' FROM w WHERE rn > 1
"""


# -- follow-up reports over the load ---------------------------------------------------


def customer_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses held by more than one customer in the final table:
    one row per address and holder, with the number of holders, whether the
    holder's address was generated from the name, and the batch it came from.

    Holders are never collected into a list; a generated address shared by
    very many namesakes only makes its join partition large, which adaptive
    execution splits.
    """
    table = rebuild_customers(_staging(spark, data_dir), with_source=True)
    shared = (
        table.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where("holders > 1")
    )
    return table.join(shared, "email").select(
        "email", "customer_id", "holders", "email_generated", F.col("source_batch_id").alias("batch_id")
    )


def customer_violation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of every published customer-table version, per
    rule: how each batch left the table (from the reports the load checked
    before publishing each version)."""
    loader = run_incremental_load(spark, data_dir)
    reports = [loader.violations_of(entry).withColumn("version", F.lit(entry["version"])) for entry in loader.table.commits()]
    history = reports[0]
    for r in reports[1:]:
        history = history.unionByName(r)
    return history.groupBy("version", "batch_id", "rule").agg(F.count(F.lit(1)).alias("violations"))


def customer_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity clusters with several customer ids: one row per id with its
    cleaned name, the cluster's most common name (most ids, smallest on a
    tie) and whether they agree, as candidates for merging one person's
    records across ids.

    The common name is found in two aggregations, ids per (cluster, name)
    and then the best name per cluster, so even a cluster holding a large
    share of all ids is reduced map-side and never gathered into one list.
    """
    clusters = customer_identity_clusters(spark, data_dir)
    names = final_customers(spark, data_dir).select("customer_id", "full_name")
    members = clusters.join(names, "customer_id")
    per_name = members.groupBy("cluster_id", "full_name").agg(F.count(F.lit(1)).alias("ids"))
    common = per_name.groupBy("cluster_id").agg(
        F.sum("ids").alias("cluster_ids"),
        F.min_by("full_name", F.struct(-F.col("ids"), F.col("full_name"))).alias("common_name"),
    )
    return (
        members.join(common.where("cluster_ids > 1"), "cluster_id")
        .select(
            "cluster_id",
            "customer_id",
            "full_name",
            "common_name",
            F.coalesce(F.col("full_name") == F.col("common_name"), F.lit(False)).alias("matches_common"),
            F.col("cluster_ids").cast("long"),
        )
    )
