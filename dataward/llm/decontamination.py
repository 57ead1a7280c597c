"""Benchmark decontamination: find documents that repeat passages of test items.

An item's windows of ten consecutive words (a shorter item is one window) go to
every task as a hash set. Tasks hash the same windows of their documents with
numpy, look them up, and compare the words themselves before a hit counts. The
documents are never shuffled. The set's size is bounded: a larger benchmark is
taken in several blocks, each scanned against all documents.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm.words import ALPHANUMERIC, LOWER, flat_bytes, text_chunks, window_hashes, word_hashes, word_spans
from dataward.session import new_run_dir

WINDOW_WORDS = 10
# Characters of benchmark text per block: about 50 MB of windows in each task.
BLOCK_CHARS = 2_000_000

_HITS = "struct<n_words: long, ranges: array<long>, items: array<string>>"


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts, ends))


def benchmark_windows(items: list[tuple[str, str | None]]) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """Window length -> window hash -> words of the window -> ids of its items."""
    out: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        data, offsets = flat_bytes(pa.array([text], pa.string()))
        data = LOWER[data]
        starts, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
        n = min(len(starts), WINDOW_WORDS)
        if n:
            for i, h in enumerate(window_hashes(word_hashes(data, starts, ends), n).tolist()):
                out[n][h][_phrase(data, starts[i : i + n], ends[i : i + n])].add(item_id)
    return {n: {h: dict(phrases) for h, phrases in hashes.items()} for n, hashes in out.items()}


def _merged(ranges: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint ranges as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _scan(windows):
    """A UDF that adds one block's hits to those of earlier blocks."""

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known = {n: np.array(sorted(hashes), dtype=np.uint64) for n, hashes in windows.value.items()}
        rows = []
        for first, end, data, offsets in text_chunks(texts):
            data = LOWER[data]
            starts, ends, before = word_spans(data, offsets, ALPHANUMERIC)
            words = word_hashes(data, starts, ends)
            ranges, items = defaultdict(list), defaultdict(set)
            for n, hashes in known.items():
                found = window_hashes(words, n)
                # A small table rules out nearly all windows before the exact lookup.
                listed = np.zeros(1 << 20, dtype=bool)
                listed[hashes >> np.uint64(44)] = True
                at = np.flatnonzero(listed[found >> np.uint64(44)])
                at = at[np.isin(found[at], hashes)]
                row = np.searchsorted(before, at, "right") - 1
                for i, r in zip(at.tolist(), row.tolist()):
                    if i + n <= before[r + 1]:
                        ids = windows.value[n][int(found[i])].get(_phrase(data, starts[i : i + n], ends[i : i + n]))
                        if ids:
                            ranges[r].append((i - int(before[r]), i - int(before[r]) + n))
                            items[r] |= ids
            for r in range(end - first):
                old = earlier[first + r].as_py() if earlier[first + r].is_valid else {"ranges": [], "items": []}
                rows.append(
                    {
                        "n_words": int(before[r + 1] - before[r]),
                        "ranges": _merged(ranges[r] + list(zip(old["ranges"][::2], old["ranges"][1::2]))) if r in ranges else old["ranges"],
                        "items": sorted(items[r] | set(old["items"])) if r in items else old["items"],
                    }
                )
        kind = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns) and ``hits`` with
    ``n_words``, ``ranges`` (disjoint word ranges inside benchmark windows, as
    start, end, start, end, ...) and ``items`` (ids of the items met).

    Null and empty texts have no words. Items without words match nothing; an
    item without an id is reported as an empty id. Items that share an id count
    as one. An empty benchmark gives no hits.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(None).cast(_HITS).alias("hits"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        windows = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in block.collect()]))
        found = found.withColumn("hits", _scan(windows)(F.col("doc.text"), F.col("hits")))
        if k + 1 < blocks:  # so that a task holds one block's windows at a time
            path = new_run_dir(spark, "decontamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def _hit_words(ranges: Column) -> Column:
    return F.aggregate(
        F.transform(ranges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda total, x: total + x
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark window; other rows and
    all columns stay as they are."""
    found = find_benchmark_text(docs, benchmark)
    return found.where(F.size("hits.ranges") == 0).select("doc.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, and how many of them stand in benchmark windows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("hits.n_words").alias("n_words"),
        _hit_words(F.col("hits.ranges")).alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (F.size("hits.ranges") > 0).alias("contaminated"),
    )
