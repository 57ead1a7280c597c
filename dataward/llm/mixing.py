"""Mix sources to target weights by repeating or thinning out their documents.

Words are summed per source, each source gets its share of the corpus's words,
and the ratio of the two is its repetition rate. A document is taken
``floor(rate)`` times, and once more with a probability of the rest, drawn by a
hash of the document: reruns agree, and no document waits for another.

Long documents would carry plain draws far off the target. So the draws are
sorted into narrow steps and the words in each are summed; the limit below which
a draw wins is the step at which the source's words are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.llm.columns import words
from dataward.session import new_run_dir

#: Weights of the sources in code-point order (null last), repeated as needed.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Steps between the lowest and highest draw; a source's words miss its target by half a step's at most.
STEPS = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources share the sum of all sizes by weight. None gets more than
    ``MOST_REPEATS`` times its own size; the excess goes to the others by
    weight. Small sources reach that limit in ascending order of limit over
    weight, so one pass in that order finds who is limited.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limit = F.lit(float(MOST_REPEATS)) * F.col("source_size")
    everything = Window.partitionBy()
    from_here = Window.orderBy(F.desc("ratio")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(everything) - F.sum("limit").over(from_here))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("limited", left >= F.col("ratio") * F.sum("weight").over(from_here))
        .withColumn("spare", F.sum("source_size").over(everything) - F.sum(F.when(F.col("limited"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(F.col("limited"), 0).otherwise(F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("limited"), F.col("limit")).otherwise(F.col("spare") * F.col("weight") / F.col("open")).alias("target"),
        )
    )


def _draw(*columns: str) -> Column:
    """A step from 0 to ``STEPS - 1`` that depends on the columns' values only."""
    return F.pmod(F.xxhash64(F.lit("mixing"), *columns), F.lit(STEPS)).cast("int")


def source_rates(steps: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole``, how often each of a source's documents is taken
    at least, and ``limit``, the first draw that gives no further copy.
    ``steps`` has ``source, draw, size``: the words of each step."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.withColumn("whole", F.floor(rate).cast("int")).withColumnRenamed("source", "of")
    rates = rates.withColumn("due", F.col("target") - F.col("whole") * F.col("source_size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    wins = steps.withColumn("middle", so_far).join(rates, F.col("source").eqNullSafe(F.col("of"))).where((F.col("due") > 0) & (F.col("middle") <= F.col("due")))
    limits = wins.groupBy(F.col("source").alias("won")).agg((F.max("draw") + 1).alias("limit"))
    found = rates.join(limits, F.col("of").eqNullSafe(F.col("won")), "left")
    return found.select("of", "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit"))


def count_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns), ``size`` (words),
    ``source_size``, ``target`` and ``copies``.

    Null texts have size 0. Rows without a source form a source of their own.
    Sources without words have target 0 and are not taken. Rows with the same id
    and text share one draw.
    """
    spark = docs.sparkSession
    size = F.size(words(F.col("text"))).cast("long")
    draw = _draw("doc_id", "text")
    path = new_run_dir(spark, "mixing")
    # STEPS rows per source.
    docs.select("source", draw.alias("draw"), size.alias("size")).groupBy("source", "draw").agg(F.sum("size").alias("size")).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")
    # A row per source. Read back, its size is known, and Spark broadcasts it if that is small.
    source_rates(steps, source_targets(steps)).write.parquet(f"{path}/rates")
    rates = spark.read.parquet(f"{path}/rates")
    sized = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), draw.alias("draw"))
    copies = F.col("whole") + (F.col("draw") < F.col("limit")).cast("int")
    return sized.join(rates, F.col("doc.source").eqNullSafe(F.col("of"))).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    return count_copies(docs).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return count_copies(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
