"""Connected components of a bipartite node–token graph, as Spark joins.

Nodes (say customer ids) are linked when they share a token (an e-mail or a
phone). Every node starts labelled with itself; each round

1. gives every token the smallest label of its nodes,
2. gives every node the smallest label of its tokens, and
3. jumps pointers: a node takes its label's own label, halving chain lengths.

The labels only decrease, and when a round changes nothing each node holds the
smallest node of its component. All steps are aggregations and equi-joins;
adaptive execution splits the partitions of a node or label shared by very
many rows. Each round's labels are written as a table in the shared work
folder and read back, so the lineage stays one round long, a lost executor
recomputes at most one round, and nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataward.session import new_run_dir


def connected_components(
    edges: DataFrame, node: str, token: str, label: str = "component", work_dir: str | None = None
) -> DataFrame:
    """``(node, label)`` for every node that has at least one edge; the label
    is the smallest node of its component. There is no cap on rounds: the
    loop ends when a round changes no label."""
    spark = edges.sparkSession
    work = work_dir or new_run_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    e = saved(edges.select(node, token).where(F.col(node).isNotNull() & F.col(token).isNotNull()).distinct(), "edges")
    labels = None
    total = None
    rounds = 0
    while True:
        rounds += 1
        if labels is None:
            # First round: every node is its own label, so a token's smallest
            # label is its smallest node and no starting table is needed.
            token_min = e.groupBy(token).agg(F.min(node).alias("_t"))
        else:
            token_min = e.join(labels, node).groupBy(token).agg(F.min(label).alias("_t"))
        node_min = e.join(token_min, token).groupBy(node).agg(F.min("_t").alias("_n"))
        if labels is None:
            # Each node's own token groups include it, so _n never exceeds it.
            stepped = node_min.select(node, F.col("_n").alias(label))
        else:
            stepped = labels.join(node_min, node, "left").select(
                node, F.least(F.col(label), F.coalesce("_n", F.col(label))).alias(label)
            )
        parent = stepped.select(F.col(node).alias("_p"), F.col(label).alias("_pl"))
        jumped = stepped.join(parent, stepped[label] == parent["_p"], "left").select(
            node, F.least(F.col(label), F.coalesce("_pl", F.col(label))).alias(label)
        )
        labels = saved(jumped, f"labels-{rounds}")
        # Labels never increase, so an unchanged sum means no label changed.
        # Without edges there are no labels, and the sum is null.
        new_total = _label_sum(labels, label)
        if new_total is None or new_total == total:
            return labels
        total = new_total


def _label_sum(labels: DataFrame, label: str):
    return labels.agg(F.sum(F.col(label).cast("decimal(38,0)"))).first()[0]
