"""Exact decimal arithmetic for formatted report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, halves away
    from zero, computed exactly in integers and returned as
    ``decimal(38, digits)``; NULL when the denominator is 0 or NULL.

    A double (or a decimal division rounded to a fixed scale first) can land
    a value just below a half on the wrong side; integer division cannot.
    """
    q = numerator.cast("decimal(38,0)") * F.lit(10**digits)
    n = denominator.cast("decimal(38,0)")
    top, bottom = F.abs(q) * 2 + n, n * 2
    # (top - top mod bottom) is an exact multiple of bottom, so this quotient is exact.
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(q < 0, -magnitude).otherwise(magnitude)
    scaled = (signed.cast("decimal(38,0)") / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(n > 0, scaled)


def fixed(value: Column, digits: int) -> Column:
    """A decimal written with exactly ``digits`` decimals (``80.00``)."""
    return value.cast(f"decimal(38,{digits})").cast("string")
