"""Judging late rows next to a large table."""

from dataward.plans.late_rows import judge_late
from dataward.sources.tables import STAGING_TEXT_COLUMNS


def test_whole_rows_move_once(spark):
    """Two sums, and one join that moves the places that changed and the rows."""
    texts = ", ".join(f"{c} string" for c in STAGING_TEXT_COLUMNS)
    rows = [(i, 1 + i % 3, str(i % 20), f"Name {i}", *[None] * (len(STAGING_TEXT_COLUMNS) - 2)) for i in range(100)]
    staging = spark.createDataFrame(rows, f"arrival_seq long, batch_id int, {texts}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = judge_late(staging.where("arrival_seq % 10 = 0"), staging.where("arrival_seq % 10 <> 0"))
        plan = judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") <= 4
