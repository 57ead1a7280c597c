"""Increasing surrogate ids without a single-partition sort.

A global ``row_number()`` would move every row into one task. Instead each
row gets ``start + monotonically_increasing_id()``: the partition index in the
upper bits and the position in the partition below. Ids are unique and all at
least ``start``, so a log's next batch of ids can start above its previous
maximum; they are not dense. A retried task recomputes the same partition,
so ids stay unique within a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_increasing_ids(df: DataFrame, start: int, name: str) -> DataFrame:
    """``df`` with ``name``: unique ``long`` ids, all at least ``start``."""
    return df.select((F.lit(start) + F.monotonically_increasing_id()).alias(name), *df.columns)
