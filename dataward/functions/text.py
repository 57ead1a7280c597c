"""String expressions with the semantics the cleansing rules need.

Everything here is a native Column expression (no Python UDF), so it runs in
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"
# A maximal run of Unicode letters and decimal digits, or of anything else.
WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
WORD_START = r"^[\p{L}\p{Nd}]"


def neutral_lower(c: Column) -> Column:
    """Locale-neutral lower case in which both ``I`` and ``İ`` become ``i``.

    Both are folded before lowering: Java lowers ``İ`` to ``i`` plus a
    combining dot, and Spark lowers non-ASCII strings with the JVM's default
    locale, under which ``I`` may become a dotless ``ı``.
    """
    return F.lower(F.translate(c, "Iİ", "ii"))


def title_case_words(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest; other characters stay as they are.

    ``jean-luc o'neil`` becomes ``Jean-Luc O'Neil``, unlike ``initcap`` which
    only starts words after spaces.
    """

    def capital(first: Column) -> Column:
        # A letter like ß has a capital of two letters; it stays, so that casing twice changes nothing.
        return F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)

    pieces = F.regexp_extract_all(c, F.lit(WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(WORD_START),
            F.concat(capital(F.substr(p, F.lit(1), F.lit(1))), neutral_lower(F.substr(p, F.lit(2)))),
        ).otherwise(p),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def collapse_whitespace(c: Column) -> Column:
    """Every run of ASCII whitespace replaced by one space."""
    return F.regexp_replace(c, WHITESPACE_RUN, " ")


def is_blank(c: Column) -> Column:
    """NULL, or empty after trimming spaces. Never NULL itself."""
    return c.isNull() | (F.trim(c) == "")


def ascii_digits(c: Column) -> Column:
    """The ASCII digits of ``c`` in order, everything else dropped."""
    return F.regexp_replace(c, "[^0-9]", "")


def quote_literal(c: Column) -> Column:
    """SQL literal: the value in single quotes with inner quotes doubled;
    NULL becomes the bare word ``NULL``."""
    return F.when(c.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    )


def first_lines(c: Column, n: int) -> Column:
    """The first ``n`` lines of ``c`` (split at ``\\n``), rejoined with ``\\n``,
    with trailing newlines removed, as a shell's command substitution does."""
    joined = F.array_join(F.slice(F.split(c, "\n"), 1, n), "\n")
    return F.regexp_replace(joined, r"\n+\z", "")


def size_pretty(c: Column) -> Column:
    """Human-readable byte count in the style of ``pg_size_pretty``: a value is
    shown in the largest of bytes, kB, MB, GB, TB, PB in which it is below
    10240, rounded half away from zero."""
    units = ["kB", "MB", "GB", "TB", "PB"]
    b = c.cast("decimal(38,0)")
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    expr = expr.when(F.abs(b) < 10240, F.concat(b.cast("string"), F.lit(" bytes")))
    for i, unit in enumerate(units, start=1):
        scaled = F.round(b / F.lit(1024**i).cast("decimal(38,0)"), 0).cast("decimal(38,0)")
        if i < len(units):
            expr = expr.when(F.abs(scaled) < 10240, F.concat(scaled.cast("string"), F.lit(" " + unit)))
        else:
            expr = expr.otherwise(F.concat(scaled.cast("string"), F.lit(" " + unit)))
    return expr
