"""Cleansing rules for raw customer fields, as native Column expressions.

The rules are parameters collected in :class:`CleansingProfile`; the default
profile is the one the customer ETL uses (Turkish phone numbers, a generated
e-mail domain, five accepted date layouts, Turkish category labels).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataward.functions.text import (
    ascii_digits,
    collapse_whitespace,
    neutral_lower,
    title_case_words,
)

# Whole-string e-mail shape, case-insensitive; \z so that a final newline fails.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}\z"
# Optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Leading or trailing ASCII whitespace.
EDGE_WHITESPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+\z"

# Accepted date layouts: whole-string shape (ASCII digits) and the pattern that reads it.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "dd.MM.yyyy"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
]

# Turkish letters and their ASCII spellings, lower case, used for generated e-mails.
TURKISH_LETTERS = "ışğüçö"
ASCII_LETTERS = "isguco"


@dataclass(frozen=True)
class CleansingProfile:
    """Parameters of the customer cleansing rules."""

    email_domain: str = "kutuphane.com"
    country_code: str = "90"
    placeholder_phone: str = "+900000000000"
    date_layouts: tuple = tuple(DATE_LAYOUTS)
    birth_fallback: str = "1900-01-01"
    registration_fallback: str = "2026-01-01"
    # Lower-cased synonyms of each canonical category value.
    gender_synonyms: dict = field(
        default_factory=lambda: {
            "Erkek": ["e", "erkek", "male", "m"],
            "Kadın": ["k", "kadin", "kadın", "female", "f"],
        }
    )
    gender_default: str | None = "Erkek"
    status_synonyms: dict = field(
        default_factory=lambda: {"Aktif": ["aktif", "aktif_uye"], "Pasif": ["pasif"]}
    )
    status_default: str | None = "Aktif"


DEFAULT_PROFILE = CleansingProfile()


def clean_id(c: Column) -> Column:
    """Text id to ``int``: optional sign and ASCII digits after stripping edge
    whitespace; leading zeros allowed; anything else, or a value outside the
    32-bit range, gives NULL."""
    stripped = F.regexp_replace(c, EDGE_WHITESPACE, "")
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("int"))


def clean_name(c: Column) -> Column:
    """Trim spaces, collapse whitespace runs to one space, then title-case."""
    return title_case_words(collapse_whitespace(F.trim(c)))


def email_is_valid(c: Column) -> Column:
    """True when the whole untrimmed value has an e-mail shape; false for NULL."""
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def generated_email(name: Column, profile: CleansingProfile = DEFAULT_PROFILE) -> Column:
    """An address built from a raw name: lower-cased, whitespace removed,
    Turkish letters folded to ASCII, then ``@`` and the profile's domain."""
    local = F.translate(
        F.regexp_replace(neutral_lower(name), r"\s+", ""), TURKISH_LETTERS, ASCII_LETTERS
    )
    return F.concat(local, F.lit("@" + profile.email_domain))


def clean_email(c: Column, name: Column, profile: CleansingProfile = DEFAULT_PROFILE) -> Column:
    """A valid raw address lower-cased, otherwise one generated from the name."""
    return F.when(email_is_valid(c), F.lower(c)).otherwise(generated_email(name, profile))


def phone_digit_count(c: Column) -> Column:
    """How many ASCII digits a raw phone holds (NULL for NULL)."""
    return F.length(ascii_digits(c))


def clean_phone(c: Column, profile: CleansingProfile = DEFAULT_PROFILE) -> Column:
    """``+<country>`` and ten digits, or the placeholder.

    Ten digits get the country prefix; eleven starting with ``0`` lose the
    ``0``; twelve starting with the country code get a ``+``.
    """
    d = ascii_digits(c)
    n = F.length(d)
    cc = profile.country_code
    return (
        F.when(c.isNull(), F.lit(profile.placeholder_phone))
        .when(n == 10, F.concat(F.lit("+" + cc), d))
        .when((n == 11) & d.startswith("0"), F.concat(F.lit("+" + cc), F.substr(d, F.lit(2))))
        .when((n == 10 + len(cc)) & d.startswith(cc), F.concat(F.lit("+"), d))
        .otherwise(F.lit(profile.placeholder_phone))
    )


def parse_date_any(c: Column, fallback: str, layouts=DATE_LAYOUTS) -> Column:
    """Read a date by the exact shape of the raw text, else ``fallback``.

    A shape naming no real calendar date (such as 30 February or year 0)
    takes the fallback too.
    """
    parsed = F.coalesce(
        *[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for shape, fmt in layouts]
    )
    real = F.when(F.year(parsed) >= 1, parsed)
    return F.coalesce(real, F.to_date(F.lit(fallback)))


def map_category(c: Column, synonyms: dict, default: str | None) -> Column:
    """Map lower-cased (not trimmed) synonyms to canonical values, else ``default``.

    ``I`` is folded to ``i`` before lowering so the result does not depend on
    the JVM's default locale.
    """
    lowered = F.lower(F.translate(c, "I", "i"))
    expr = None
    for canonical, words in synonyms.items():
        cond = lowered.isin(list(words))
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.lit(default))


def map_gender(c: Column, profile: CleansingProfile = DEFAULT_PROFILE) -> Column:
    """Canonical gender (``Erkek`` or ``Kadın`` in the default profile)."""
    return map_category(c, profile.gender_synonyms, profile.gender_default)


def map_status(c: Column, profile: CleansingProfile = DEFAULT_PROFILE) -> Column:
    """Canonical status (``Aktif`` or ``Pasif`` in the default profile)."""
    return map_category(c, profile.status_synonyms, profile.status_default)
