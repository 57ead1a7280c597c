"""Data-quality profiles: many conditional counts computed in one pass.

A profile is a list of named measures, each a Column aggregate. All measures
of a profile are evaluated by a single ``agg`` (per group, or over the whole
table), so profiling costs one scan and one small shuffle however many
measures there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.functions.cleanse import EMAIL_PATTERN, email_is_valid, phone_digit_count
from dataward.functions.text import is_blank
from dataward.operators.keys import distinct_gap

MEASURES = [
    "total_rows",
    "missing_names",
    "bad_emails",
    "bad_phones",
    "bad_birth_dates",
    "bad_registration_dates",
    "surplus_duplicate_ids",
]

# Dates "look right" when shaped 4-2-2 or 2-2-4 digits with - / or . separators.
DATE_SHAPES = [
    r"^[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}\z",
    r"^[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}\z",
]
# Junk literals known to occur in the raw date columns.
BIRTH_JUNK = "gecersiz_tarih"
REGISTRATION_JUNK = "2026.99.99"
PRODUCTION_PHONE = r"^\+90[0-9]{10}\z"


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def bad_raw_date(c: Column, junk: str) -> Column:
    """A raw date that is NULL, a known junk literal, or not shaped like a date."""
    looks_right = F.lit(False)
    for shape in DATE_SHAPES:
        looks_right = looks_right | c.rlike(shape)
    return c.isNull() | (c == junk) | ~looks_right


def staging_measures() -> list[Column]:
    """Measures over raw text rows (``customer_staging`` columns)."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        _count(is_blank(F.col("full_name"))).alias("missing_names"),
        _count(~email_is_valid(F.col("email"))).alias("bad_emails"),
        _count(F.col("phone").isNull() | (phone_digit_count(F.col("phone")) < 10)).alias("bad_phones"),
        _count(bad_raw_date(F.col("birth_date"), BIRTH_JUNK)).alias("bad_birth_dates"),
        _count(bad_raw_date(F.col("registered_on"), REGISTRATION_JUNK)).alias("bad_registration_dates"),
        # Sum over repeated raw ids of (count - 1) equals non-NULL ids minus distinct ids.
        (F.count("customer_id") - F.count_distinct("customer_id")).alias("surplus_duplicate_ids"),
    ]


def production_measures() -> list[Column]:
    """The same measures over the typed customer table.

    Placeholder phones and fallback dates pass these tests, so the profile
    overstates the quality of cleaned data.
    """
    return [
        F.count(F.lit(1)).alias("total_rows"),
        _count(is_blank(F.col("full_name"))).alias("missing_names"),
        _count(F.col("email").isNull() | ~F.col("email").rlike(EMAIL_PATTERN)).alias("bad_emails"),
        _count(F.col("phone").isNull() | ~F.col("phone").rlike(PRODUCTION_PHONE)).alias("bad_phones"),
        _count(F.col("birth_date").isNull()).alias("bad_birth_dates"),
        _count(F.col("registered_on").isNull()).alias("bad_registration_dates"),
        distinct_gap("customer_id").alias("surplus_duplicate_ids"),
    ]


def profile(df: DataFrame, measures: list[Column], by: list[str] | None = None) -> DataFrame:
    """All ``measures`` in one aggregation, per ``by`` group or over the whole table."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*measures)


def compare_profiles(before: DataFrame, after: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row per measure with its value in two one-row profiles."""

    def long_form(p: DataFrame, name: str) -> DataFrame:
        return p.select(*[F.col(m).cast("long").alias(m) for m in measures]).unpivot(
            [], measures, "measure", name
        )

    return long_form(before, "before_value").join(long_form(after, "after_value"), "measure")
