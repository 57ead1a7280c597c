"""Staging rows that arrive after their batch was applied.

A late row counts as a row of its own batch. It may win there over the row that
was taken when the batch was applied, and then change the customer, unless a
later batch has said something newer. After a late load the customer table and
the discard log are as if every row had been on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.plans.customers import (
    CUSTOMER_GOLDEN_RECORDS_SQL,
    REASON_DUPLICATE,
    CustomerLoader,
    batch_winners,
    rejection_reason,
    with_parsed_id,
)
from dataward.session import new_run_dir


def judge_late(late: DataFrame, on_time: DataFrame) -> DataFrame:
    """What becomes of every row of ``late``, and of the rows of ``on_time`` that
    lose their place to one, as staging rows with ``parsed_id`` and

    - ``is_late``,
    - ``outcome``: ``rejected``, ``duplicate``, ``superseded`` by a later batch, or ``applied``,
    - ``is_winner`` and ``discard_reason``, as a batch load takes them.

    ``on_time`` are all rows applied before. Each id and batch is summed up to
    its winners with and without the late rows, so an id that many rows share
    makes no large group. Where the two differ, a late row has won. Only these
    places are looked up among the whole rows, which therefore move once.
    """
    new = with_parsed_id(late).withColumn("is_late", F.lit(True))
    known = with_parsed_id(on_time).withColumn("is_late", F.lit(False))
    rows = new.unionByName(known)
    winners = batch_winners(rows.where(rejection_reason().isNull()), {"had_won": ~F.col("is_late")})
    taken = F.when(~F.col("winner_seq").eqNullSafe(F.col("had_won")), F.struct("batch_id", "winner_seq", "had_won"))
    # At most one place per batch.
    by_id = winners.groupBy("parsed_id").agg(F.max("batch_id").alias("newest"), F.collect_list(taken).alias("taken"))
    places = by_id.select("newest", F.inline("taken"))
    won = F.struct(F.col("winner_seq").alias("arrival_seq"), (F.col("batch_id") == F.col("newest")).alias("is_newest"))
    displaced = F.struct(F.col("had_won").alias("arrival_seq"), F.lit(None).cast("boolean").alias("is_newest"))
    changed = places.select(F.inline(F.array(won, displaced))).where("arrival_seq IS NOT NULL").withColumn("changed", F.lit(True))
    judged = rows.join(changed, "arrival_seq", "left").where("is_late OR changed")
    lost = F.when(F.col("is_newest").isNull(), F.lit(REASON_DUPLICATE))
    outcome = (
        F.when(rejection_reason().isNotNull(), "rejected")
        .when(F.col("is_newest").isNull(), "duplicate")
        .when(F.col("is_newest"), "applied")
        .otherwise("superseded")
    )
    return (
        judged.withColumn("outcome", outcome)
        .withColumn("is_winner", F.col("outcome") == "applied")
        .withColumn("discard_reason", F.coalesce(rejection_reason(), lost))
        .drop("is_newest", "changed")
    )


def load_late(loader: CustomerLoader, late: DataFrame, on_time: DataFrame, load_id: int) -> DataFrame:
    """Correct the loader's customer table and discard log for ``late`` rows;
    returns ``arrival_seq, batch_id, outcome`` of each.

    ``load_id`` names this delivery among the loader's commits and must not be a
    batch's; a delivery that was loaded before changes nothing.
    """
    path = new_run_dir(loader.spark, "late_rows")
    judge_late(late, on_time).write.parquet(path)
    judged = loader.spark.read.parquet(path)
    loader.apply_classified(judged, load_id)
    return judged.where("is_late").select("arrival_seq", "batch_id", "outcome")


def late_outcomes_sql(is_late: str) -> str:
    """SQL for the outcomes of the staging rows for which ``is_late`` holds."""
    parsed = CUSTOMER_GOLDEN_RECORDS_SQL.split("), v AS (")[0]
    return f"""{parsed}), g AS ({CUSTOMER_GOLDEN_RECORDS_SQL}),
n AS (SELECT customer_id AS pid, max(batch_id) AS newest FROM g GROUP BY 1)
SELECT p.arrival_seq, p.batch_id,
  CASE WHEN p.pid IS NULL OR p.full_name IS NULL OR trim(p.full_name, ' ') = '' THEN 'rejected'
       WHEN g.winner_arrival_seq IS NULL THEN 'duplicate'
       WHEN n.newest > p.batch_id THEN 'superseded' ELSE 'applied' END AS outcome
FROM p LEFT JOIN g ON g.winner_arrival_seq = p.arrival_seq LEFT JOIN n USING (pid)
WHERE {is_late}
"""
