"""Exact k-means that looks again only at vectors whose assignment may change.

A vector keeps the gap between its distances to the nearest and the next
centroid. As long as its centroid, and the one that moved most among the others,
have not together moved further than the gap, it stays where it is. So each
cluster keeps its vectors in a heap ordered by gap, and instead of lowering every
gap after each move, it adds up how far the centroids have drifted: a vector
enters with its gap plus the drift so far, and is due once the drift reaches that
sum. Only due vectors are taken from the heap and compared with all centroids.

A cluster of billions of vectors has its heap in files: each round stores the
vectors it looked at as rows sorted by cluster and due value. Taking what is due
is a filter that skips most of these files, and what it took is stored again with
the next round, so nothing is rewritten and no vector that stays put is read
until the end.

Vectors are whole numbers, so distances, sums and ties are exact, and results do
not depend on how the data is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.session import new_run_dir

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
#: Components are whole numbers up to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# More than the rounding error of any sum of distances between such vectors.
_SLACK = 1e-3
# Vectors compared at once: bounds the numeric temporaries.
_SLICE = 4096


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down.

    Left out are vectors that are null or of another length, or have a component
    that is null, not finite or beyond ``LARGEST``.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = vectors.where((F.size("embedding") == dimensions) & fits)
    return kept.select("vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of several), and
    how much further the next one is."""
    near, gaps = [np.zeros(0, np.int64)], [np.zeros(0)]
    for i in range(0, len(vectors), _SLICE):
        part = vectors[i : i + _SLICE]
        squared = np.stack([((part - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        near.append(squared.argmin(axis=1))
        two = np.sqrt(np.partition(squared, min(1, len(centroids) - 1), axis=1)[:, :2])
        gaps.append(two[:, 1] - two[:, 0] if len(centroids) > 1 else np.full(len(part), np.inf))
    return np.concatenate(near), np.concatenate(gaps)


def _look(vectors: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``vectors`` (``vec_id, vector, cluster``) with their nearest cluster now,
    the one before (``was``) and the drift at which they are due again."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, gap = _nearest(_matrix(batch["vector"]), centroids)
            found = [pa.array(near, pa.int32()), batch["cluster"], pa.array(gap + drift[near])]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], *found], ["vec_id", "vector", "cluster", "was", "due"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.select("vec_id", "vector", "cluster").mapInArrow(look, f"vec_id {kind}, vector array<int>, cluster int, was int, due double")


def _changes(moved: DataFrame, clusters: int) -> np.ndarray:
    """What vectors that changed their cluster add to each cluster's number of
    vectors (first column) and sum of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.insert(_matrix(batch["vector"]), 0, 1, axis=1)
            now, was = (batch[c].to_numpy(zero_copy_only=False) for c in ("cluster", "was"))
            total = total + np.stack([rows[now == j].sum(axis=0) - rows[was == j].sum(axis=0) for j in range(clusters)])
        for j, sums in enumerate(np.atleast_2d(total) if np.ndim(total) else []):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), j, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["cluster", "at", "total"])

    parts = moved.select("vector", "cluster", "was").mapInArrow(add, "cluster int, at int, total long")
    # A number for each cluster and component.
    rows = parts.groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((clusters, 1 + max((r["at"] for r in rows), default=0)), dtype=np.int64)
    for r in rows:
        out[r["cluster"], r["at"]] = r["total"]
    return out


def _due_by(drift: np.ndarray) -> Column:
    """Whether a vector is due at its cluster's ``drift``; Parquet readers use
    this to skip what is not."""
    each = [(F.col("cluster") == j) & (F.col("due") <= float(d) + _SLACK) for j, d in enumerate(drift)]
    return reduce(Column.__or__, each)


class GapHeap:
    """The vectors of all clusters in stored runs, each sorted by cluster and due value."""

    def __init__(self, path: str):
        self.path, self.runs = path, []

    def push(self, vectors: DataFrame) -> DataFrame:
        """Store a run of vectors, and return it."""
        path = f"{self.path}/{len(self.runs)}"
        vectors.sortWithinPartitions("cluster", "due").write.parquet(path)
        # A run's vectors are all there until the next time that due ones are taken.
        self.runs.append((vectors.sparkSession.read.parquet(path), None))
        return self.runs[-1][0]

    def pop(self, drift: np.ndarray) -> DataFrame:
        """Take the vectors that are due at each cluster's ``drift``."""
        due = [self._left(run, taken).where(_due_by(drift)) for run, taken in self.runs]
        self.runs = [(run, drift) for run, _ in self.runs]
        return reduce(DataFrame.unionByName, due)

    def all(self) -> DataFrame:
        """The vectors not taken."""
        return reduce(DataFrame.unionByName, [self._left(run, taken) for run, taken in self.runs])

    @staticmethod
    def _left(run: DataFrame, taken: np.ndarray | None) -> DataFrame:
        return run if taken is None else run.where(~_due_by(taken))


def starting_vectors(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(clusters).collect()], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of each row of ``vectors``
    (``vec_id``, ``vector`` of whole numbers), and the centroids.

    Each round assigns the vectors and replaces the centroids by their means,
    rounded down; a last assignment follows. Of equally near centroids the
    first counts, and one without vectors stays. Repeated rows count each. Fewer
    vectors than clusters make fewer clusters; without vectors there are none.
    """
    spark = vectors.sparkSession
    centroids = starting_vectors(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    heap = GapHeap(new_run_dir(spark, "clusters"))
    drift = np.zeros(len(centroids))
    looked = heap.push(_look(vectors.withColumn("cluster", F.lit(-1)), centroids, drift))
    totals = 0
    for _ in range(rounds):
        totals = totals + _changes(looked.where("cluster != was"), len(centroids))
        held = totals[:, 0] > 0
        moved = centroids.copy()
        moved[held] = totals[held, 1:] // totals[held, :1]
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        centroids = moved
        others = [np.delete(steps, j).max(initial=0.0) for j in range(len(steps))]
        drift = drift + steps + others
        looked = heap.push(_look(heap.pop(drift), centroids, drift))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch["cluster"].to_numpy(zero_copy_only=False)]
            squared = ((_matrix(batch["vector"]) - own) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array(squared)], ["vec_id", "cluster", "distance"])

    kind = dict(vectors.dtypes)["vec_id"]
    return heap.all().select("vec_id", "vector", "cluster").mapInArrow(measure, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found, centroids = cluster_vectors(vectors)
    path = new_run_dir(spark, "clusters")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    # A row for each cluster.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    inertia = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
