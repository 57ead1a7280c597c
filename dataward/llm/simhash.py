"""Near-duplicate documents by fingerprint: SimHash and multi-index hashing.

A fingerprint has 64 bits; each is set if it is set in over half the hashes of a
text's four-word shingles, so similar texts differ in few bits. Two fingerprints
link if they differ in at most four.

The bits are cut into three segments. Of four differing bits, at most one falls
into the first or at most one into the second or none into the third, so linked
fingerprints meet in a table of one segment's values if each also looks up the
values one bit away in the first two. What meets there is compared in full.

A segment value shared by very many different fingerprints would make too many
pairs. Its fingerprints are not paired but entered at all points within two bits
of them: two fingerprints differ in at most four bits exactly if they share such
a point, so links stay whole and the work grows with the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from dataward.llm.words import LOWER, NOT_SPACE, text_chunks, word_spans
from dataward.operators.components import connected_components
from dataward.session import new_run_dir

SHINGLE_WORDS = 4
HASH_SEED = 42
MOST_DIFFERING = 4
#: Fingerprints of one segment value that are compared pair by pair; beyond it, entering points costs less.
MOST_PAIRED = 1000

# First bit, width and differing bits looked up of each segment.
_SEGMENTS = ((0, 23, 1), (23, 23, 1), (46, 18, 0))
# Shingles hashed at once: bounds the numeric temporaries, whatever a text's length.
_SLICE = 1 << 18


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """The fingerprints of runs of texts, in order. A text of fewer than four
    words has one shingle, the whole of it; one without words, or null, has the
    fingerprint zero."""
    for _, _, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets, NOT_SPACE)
        # Words set apart by one space: keep each word and the byte behind it.
        keep = NOT_SPACE[data]
        keep[ends[ends < len(data)]] = True
        place = np.append(0, np.cumsum(keep))
        joined = np.where(NOT_SPACE[data], data, np.uint8(32))[keep].tobytes()
        starts, ends = place[starts], place[ends]

        words = np.diff(before)
        n = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
        row = np.repeat(np.arange(len(n)), n)
        first = np.arange(len(row)) - (np.cumsum(n) - n - before[:-1])[row]
        last = first + np.minimum(words, SHINGLE_WORDS)[row] - 1
        ones = np.zeros((len(n), 64), dtype=np.int64)
        for i in range(0, len(row), _SLICE):
            part = slice(i, i + _SLICE)
            spans = zip(starts[first[part]].tolist(), ends[last[part]].tolist())
            hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8")
            at = np.flatnonzero(np.append(True, np.diff(row[part]) > 0))
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
            ones[row[part][at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
        yield np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<i8").ravel()


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """The 64-bit fingerprint of each text, as a signed number."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *fingerprints(texts)]))


def _slot(segment: int, fingerprint: Column) -> Column:
    """One number for a segment and the value that a fingerprint has there."""
    at, width, _ = _SEGMENTS[segment]
    value = F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1))
    return value.bitwiseOR(F.lit(segment << 32))


def _slots(fingerprint: Column) -> Column:
    """The slots where a fingerprint is stored."""
    return F.array(*[_slot(i, fingerprint) for i in range(len(_SEGMENTS))])


def _near_slots(segment: int, fingerprint: Column) -> Column:
    """The slots of a segment's value with one of its set bits cleared."""
    at, width, _ = _SEGMENTS[segment]
    bits = F.array(*[F.lit(1 << b) for b in range(at, at + width)])
    held = F.filter(bits, lambda bit: fingerprint.bitwiseAND(bit) != 0)
    return F.transform(held, lambda bit: _slot(segment, fingerprint.bitwiseXOR(bit)))


def _lookups(fingerprint: Column) -> Column:
    """Slots that a fingerprint looks up: its own and those one bit away. Of two
    values one bit apart, one has that bit set, so clearing bits finds the other."""
    near = [_near_slots(i, fingerprint) for i, (_, _, radius) in enumerate(_SEGMENTS) if radius]
    return F.concat(_slots(fingerprint), *near)


def _points(fingerprint: Column) -> Column:
    """All 2,081 points within two bits of a fingerprint."""
    masks = [0, *(1 << b for b in range(64)), *(1 << a | 1 << b for a, b in combinations(range(64), 2))]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda mask: fingerprint.bitwiseXOR(mask))


def link_fingerprints(found: DataFrame, most_paired: int = MOST_PAIRED) -> DataFrame:
    """``fingerprint, component`` for the different ``fingerprint`` values of
    ``found`` that link with others; the component is the smallest one reachable."""
    spark = found.sparkSession
    work = new_run_dir(spark, "simhash")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    each = saved(found.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    stored = each.select(F.col("fingerprint").alias("b"), F.explode(_slots(F.col("fingerprint"))).alias("slot"))
    lookups = each.select(F.col("fingerprint").alias("a"), F.explode(_lookups(F.col("fingerprint"))).alias("slot"))
    crowded = saved(stored.groupBy("slot").count().where(F.col("count") > most_paired).select("slot"), "crowded-slots")

    pairs = lookups.join(stored.join(crowded, "slot", "left_anti"), "slot").where("a != b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_DIFFERING
    links = pairs.where(close).select(F.least("a", "b").alias("hub"), F.greatest("a", "b").alias("fingerprint")).distinct()

    crowd = lookups.join(crowded, "slot", "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    points = crowd.select("fingerprint", F.explode(_points(F.col("fingerprint"))).alias("point"))
    hubs = points.groupBy("point").agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("high")).where("hub < high")
    stars = points.join(hubs, "point").where("fingerprint != hub").select("hub", "fingerprint").distinct()

    edges = saved(links.unionByName(stars), "links")
    both = edges.select("fingerprint", "hub").union(edges.select("hub", "hub"))
    return connected_components(both, "fingerprint", "hub")


def fingerprint_components(docs: DataFrame, most_paired: int = MOST_PAIRED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; further columns are
    ignored): ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Texts without words share the fingerprint zero and link like any other.
    Rows that repeat an id each keep their own fingerprint. Rows without an id
    link others, too, but give no component its number; it is null where no
    linked row has an id.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'simhash')}/documents"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash(F.col("text").cast("string")).alias("fingerprint")).write.parquet(path)
    found = spark.read.parquet(path)
    linked = link_fingerprints(found, most_paired)
    # Counted by fingerprint first, so copies cost one row however many there are.
    lowest = found.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(linked, "fingerprint", "left")
    group = F.coalesce("component", "fingerprint")
    lowest = lowest.select("fingerprint", "low", group.alias("component"))
    component = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = lowest.join(component, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return fingerprint_components(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
