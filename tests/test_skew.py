from pyspark.sql import functions as F

from dataward.operators.dedup import pick_winners
from dataward.operators.relational import duplicate_keys


def skewed(spark, rows=300_000):
    """Generated rows where key 1000 holds a third of all rows."""
    return spark.range(rows).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit(1000)).otherwise(F.col("id") % 5000 + 2000).alias("key"),
        (F.col("id") % 7 == 0).alias("has_mail"),
        (F.col("id") % 11 == 0).alias("has_phone"),
    )


def test_hot_key_winner_matches_struct_max(spark):
    df = skewed(spark).repartition(8)
    winners = {r.key: (r.winner, r.group_rows) for r in pick_winners(df, ["key"], [F.col("has_mail"), F.col("has_phone")], "seq").collect()}
    expected = {
        r.key: (r.best.seq, r.n)
        for r in df.groupBy("key")
        .agg(F.max(F.struct("has_mail", "has_phone", "seq")).alias("best"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert winners == expected
    assert winners[1000][1] == 100_000


def test_hot_key_duplicate_report(spark):
    report = {r.key: (r.row_count, r.surplus_total) for r in duplicate_keys(skewed(spark), ["key"]).collect()}
    assert report[1000][0] == 100_000
    assert all(total == 300_000 - len(report) for _, total in report.values())
