"""Near-duplicate documents: one-permutation min-hashes, banded buckets, star links.

1. Each document's five-word shingles are hashed once; the smallest hash in each
   of 256 bins is its signature. Empty bins borrow from full ones in an order
   fixed per bin (optimal densification). Bands of bins give buckets; the lower
   the similarity asked for, the fewer bins a band has.
2. Documents with equal shingle sets form a class, and only a class's smallest
   id goes on, so copies cost one row however many there are.
3. In each bucket every member is compared with one hub only, on full shingle
   sets; pairs grow with bucket members, not with their square.
4. A star can miss a link between two members that both differ from the hub.
   Where a bucket still holds several components, its documents are matched
   again, exactly: ordered from the rarest shingle, two similar sets must share
   a shingle within the first few (prefix and position filter).

Sets of up to 64 shingles are too small for bins; their buckets are the shingles
of that same prefix, which finds every similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm.words import LOWER, NOT_SPACE, mix, text_chunks, window_hashes, word_hashes, word_spans
from dataward.operators.components import connected_components
from dataward.session import new_run_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
SMALL_SET = 64
#: The most similar pairs of just the similarity asked for that may share no band.
MISSED = 1e-4

_BINS, _MOST_ROWS = 256, 8
_EDGES = np.arange(_BINS, dtype=np.uint64) << np.uint64(64 - (_BINS - 1).bit_length())
_DONORS = np.random.default_rng(1).integers(0, _BINS, (64, _BINS))
_FACTORS = np.arange(1, 2 * _MOST_ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer than five
    words has one shingle, the whole of it; one without words has none."""
    for first, end, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets, NOT_SPACE)
        words = word_hashes(data, starts, ends)
        windows = window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def one_permutation_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; ``shingles`` is sorted and not empty."""
    at = np.searchsorted(shingles, _EDGES)
    full = at < np.append(at[1:], len(shingles))
    out = np.where(full, shingles[np.minimum(at, len(shingles) - 1)], np.uint64(0))
    empty = np.flatnonzero(~full)
    for donors in _DONORS:
        if not len(empty):
            break
        donor = donors[empty]
        found = full[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    out[empty] = shingles[0]
    return out


def band_rows(percent: int) -> int:
    """The most bins a band can have without missing too many pairs."""
    return next((r for r in range(_MOST_ROWS, 1, -1) if (1 - (percent / 100) ** r) ** (_BINS // r) <= MISSED), 1)


def buckets_of(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Bucket keys; two sets that are similar enough share at least one."""
    n, keys = len(shingles), []
    if not n:
        return shingles
    if n * percent <= SMALL_SET * 100:
        keys.append(shingles[: n - -(-percent * n // 100) + 1])
    if n > SMALL_SET:
        rows = band_rows(percent)
        bands = mix(one_permutation_signature(shingles))[: _BINS // rows * rows].reshape(-1, rows)
        keys.append(mix((bands * _FACTORS[:rows]).sum(axis=1) + np.arange(len(bands), dtype=np.uint64)))
    return np.unique(np.concatenate(keys))


def _sign(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, buckets = [], [], []
        for s in shingle_sets(batch["text"]):
            sizes.append(len(s))
            # Two sums over independently mixed hashes: 128 bits that name the set.
            digests.append(np.array([s.sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes() if len(s) else None)
            buckets.append(buckets_of(s, percent).view(np.int64))
        flat = np.concatenate(buckets) if buckets else np.zeros(0, np.int64)
        offsets = np.cumsum([0, *map(len, buckets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
            ["doc_id", "n_shingles", "digest", "buckets"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in range(0, len(batch), 1000):
            part = batch.slice(rows, 1000)
            sets = list(shingle_sets(part["text"]))
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(offsets, flat)], ["id", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    close = 100 * F.least(F.size("sa"), F.size("sb")) >= percent * F.greatest(F.size("sa"), F.size("sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(close)
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("id"), "b").union(links.select("b", "b"))
    return connected_components(edges, "id", "b")


def _missed_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be similar: ``sets`` holds
    ``id, component, shingles``. Complete for similar pairs within ``sets``."""
    each = sets.select("id", "component", F.explode("shingles").alias("s"))
    # Counted by component first, so that no task gets all rows of a frequent shingle.
    common = (
        each.groupBy("s", "component")
        .agg(F.count("*").alias("rows"))
        .groupBy("s")
        .agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", "component"))["component"].alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    sizes = sets.select("id", "component", F.size("shingles").alias("n"))
    # Shingles of one component only come first in the order and match nothing, so only their number counts.
    ranked = (
        each.select("id", "s")
        .join(common, "s")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("rows", "s", "largest"))).alias("common"))
        .join(sizes, "id")
        .select("id", "component", "n", F.posexplode("common").alias("i", "c"), F.size("common").alias("m"))
        .select("id", "component", "n", "c.s", "c.largest", (F.col("n") - F.col("m") + F.col("i")).alias("at"))
        .where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100))
    )
    # Members of a shingle's largest component never meet each other: one side is always from another.
    a, b = ranked.where("component != largest").alias("a"), ranked.alias("b")
    needed = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    reach = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id"))
    meets = (F.col("a.s") == F.col("b.s")) & once & (F.col("a.component") != F.col("b.component"))
    return a.join(b, meets & (reach >= needed)).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; further columns are
    ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, its own included) and ``kept`` (the id is that one).
    Texts link if they share at least ``percent`` of all their shingles.

    Texts that are null, empty or blank have no shingles and link with nothing.
    Rows that repeat an id count as one document with the links of all. A row
    without an id is kept only if no row with an id has the same shingles.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(texts.mapInArrow(lambda batches: _sign(batches, percent), "doc_id long, n_shingles long, digest binary, buckets array<long>"), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    members = saved(
        signed.join(classes, "digest").where("doc_id = id").select("id", F.explode("buckets").alias("bucket")).distinct(),
        "buckets",
    )
    # A bucket's hub is its smallest id under an order of the bucket's own, so
    # that the buckets of one family compare its members with different hubs.
    shuffled = F.col("id").bitwiseXOR(F.xxhash64("bucket"))
    hubs = members.groupBy("bucket").agg(F.min(shuffled).alias("low"), F.max(shuffled).alias("high")).where("low < high")
    hubs = hubs.select("bucket", F.col("low").bitwiseXOR(F.xxhash64("bucket")).alias("hub"))
    shared = saved(members.join(hubs, "bucket"), "shared-buckets")
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    found = texts.join(wanted, "doc_id", "left_semi")
    # Repeated ids: their sets are merged, as they count as one document.
    sets = saved(found.mapInArrow(_sets, "id long, shingles array<long>"), "sets")
    stars = shared.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = saved(_similar(stars, sets, percent).distinct(), "star-links")

    first = _components(links)
    labelled = shared.join(first, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = labelled.join(mixed, "bucket", "left_semi").select("id", "component").distinct()
    missed = saved(_missed_candidates(saved(sets.join(rest, "id"), "mixed-sets"), percent), "missed-candidates")
    component = _components(links.union(_similar(missed, sets, percent).distinct()))

    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .withColumn("id", F.coalesce("id", "doc_id"))
        .join(component, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns kept.

    Rows are told apart by a hash of id and text, so those that share an id, or
    have none, are judged by their own texts. Rows equal in both are one. Texts
    without words have no near duplicates.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("doc_id"))
    found = near_duplicates(rows.select("doc_id", "doc.text"), percent)
    kept = found.where("kept").select("doc_id").distinct()
    return rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
