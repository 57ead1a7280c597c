"""Choosing one golden record per key without a window over the key.

The usual ``row_number() over (partition by key order by ...)`` sends every
row of a key to one task, so a single hot key (a default id typed in for many
different people, say) becomes one enormous sort. Here the winner is found by
hash aggregation instead: each row gets a preference class (its boolean
preferences read as a binary number) and the aggregate keeps, per class, the
highest tie-break value. Every aggregate is a ``max`` over a ``long``, so
Spark combines it map-side and a hot key shrinks to one row per task before
the shuffle. The winner is the highest tie-break in the best non-empty class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PREFERENCES = 4


def preference_class(preferences: list[Column]) -> Column:
    """Preferences (NULL counts as false) as a number: earlier ones weigh more."""
    k = len(preferences)
    if not 0 < k <= MAX_PREFERENCES:
        raise ValueError(f"between 1 and {MAX_PREFERENCES} preferences are supported")
    cls = F.lit(0)
    for i, p in enumerate(preferences):
        cls = cls + F.when(F.coalesce(p, F.lit(False)), F.lit(1 << (k - 1 - i))).otherwise(F.lit(0))
    return cls


def pick_winners(
    df: DataFrame,
    keys: list[str],
    preferences: list[Column],
    tie_break: str,
    winner_name: str = "winner",
    size_name: str = "group_rows",
    among: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the ``tie_break`` value of the best row and the group size.

    Rows are ordered by ``preferences`` (true first, in order), then by the
    higher ``tie_break``, which must be unique and non-NULL. ``among`` names
    further winners, each the best of the rows for which its condition holds.
    """
    classes = range((1 << len(preferences)) - 1, -1, -1)
    cls = preference_class(preferences)
    chosen = {winner_name: F.lit(True)} | (among or {})
    best_per_class = [
        F.max(F.when((cls == c) & rows, F.col(tie_break))).alias(f"_{name}{c}") for name, rows in chosen.items() for c in classes
    ]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_name), *best_per_class)
    winners = [F.coalesce(*[F.col(f"_{name}{c}") for c in classes]).alias(name) for name in chosen]
    return grouped.select(*keys, *winners, size_name)


def flag_winners(df: DataFrame, winners: DataFrame, tie_break: str, winner_name: str = "winner") -> DataFrame:
    """``df`` with ``is_winner``: whether the row is its key's golden record.

    The join is on the unique tie-break column, so it is skew-free whatever
    the distribution of the grouping keys.
    """
    chosen = winners.select(F.col(winner_name).alias(tie_break)).withColumn("is_winner", F.lit(True))
    return df.join(chosen, tie_break, "left").withColumn("is_winner", F.coalesce("is_winner", F.lit(False)))
