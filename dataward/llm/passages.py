"""Passages of fifty words that repeat, exactly or nearly, across documents.

Two passages repeat each other if they share at least four fifths of all their
five-word shingles. Of 46 shingles in each, 41 must agree. So one word at most
is changed, added or missing between them, and 25 words in a row are equal.

1. A hash function gives every stretch of 25 words the smallest hash among its
   runs of twelve words. In the Cartesian tree of a text's hashes, each node
   stands for all stretches that have its run as their smallest. Only nodes wide
   enough for a whole stretch matter. Texts that share a passage share at least
   one of these compact windows.
2. Places with the same window and the same words around it are copies. They are
   listed with one of them, not with each other.
3. Where a window has few different surroundings, all of them are compared.
4. Where it has many, as in common phrases, comparing all would be quadratic.
   There each passage is looked up by what another one must share with it: 41
   shingles, with a gap at any place. Those that agree are listed with the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.llm.words import LOWER, NOT_SPACE, mix, text_chunks, window_hashes, word_hashes, word_spans
from dataward.session import new_run_dir

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILAR_PERCENT = 80
#: Different surroundings of a window that are compared with each other. Beyond, passages are looked up.
COMPARED = 64

_WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
# Shingles that two passages must share for the similarity asked for.
_ENOUGH = -(-2 * _WIDTH * SIMILAR_PERCENT // (100 + SIMILAR_PERCENT))
# Shingles in a row that such passages have in common at least, and those of a run of twelve words.
_STRETCH = -(-_ENOUGH // 2)
_RUN = 8
# Shingles before and from a run on that can be in one passage with it, and one more for an added word.
_BEFORE = _WIDTH - _RUN + 1
_AFTER = _WIDTH + 1
# Where 41 shared shingles can have a gap: how many stand before it, and how many shingles it touches.
_GAPS = [(left, gap) for left in range(1, _ENOUGH) for gap in (SHINGLE_WORDS - 1, SHINGLE_WORDS)] + [(_ENOUGH, 0)]
_SEED = 0xA24BAED4963EE407
_LINK = "text_id long, start int, end int, other long, other_start int, other_end int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from the running
    minima of blocks of that width in both directions."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def _values(shingles: np.ndarray, function: int, late: np.ndarray | None = None) -> np.ndarray:
    """One hash function's values of shingles. Those at places ``late`` come after all others."""
    hashes = mix(shingles ^ np.uint64(_SEED * (function + 1) & (1 << 64) - 1))
    if late is not None:
        hashes >>= np.uint64(1)
        hashes[late] |= np.uint64(1 << 63)
    return hashes


def compact_windows(
    shingles: np.ndarray, function: int, width: int = _WIDTH, late: np.ndarray | None = None, left_out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Values and places of one hash function's nodes that are the smallest of
    some ``width`` consecutive shingles, without those at places ``left_out``."""
    hashes = _values(shingles, function, late)
    if left_out is not None:
        hashes[left_out] = np.iinfo(np.uint64).max
    lowest = sliding_minimum(hashes, width)
    if not len(lowest):
        return hashes[:0], np.zeros(0, np.int64)
    # A node is the smallest of a stretch if the largest minimum of the stretches around it is its own value.
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(~sliding_minimum(~around, width) == hashes)
    return hashes[at], at


def _repetitive(shingles: np.ndarray) -> np.ndarray:
    """Whether each run of twelve words only repeats one to four words. Such runs
    look alike at every place, so a stretch should have one as its smallest only
    if it holds nothing else."""
    repeats = np.zeros(max(0, len(shingles) - _RUN + 1), bool)
    for period in range(1, _RUN // 2 + 1):
        differ = np.append(0, np.cumsum(shingles[period:] != shingles[:-period]))
        repeats |= differ[_RUN - period :] == differ[: len(differ) - _RUN + period]
    return repeats


def _lowest(shingles: np.ndarray) -> np.ndarray:
    """Value of the compact window of each stretch of 25 words."""
    runs = window_hashes(shingles.astype(np.uint64), _RUN)
    return sliding_minimum(_values(runs, 0, _repetitive(shingles)), _STRETCH - _RUN + 1)


def _windows(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compact windows of texts whose shingles stand between ``starts`` and
    ``ends``: text, value, place, and a hash of what stands around. Of a text's
    places that are equal in value and surroundings, the first counts."""
    runs = window_hashes(shingles.astype(np.uint64), _RUN)
    inside = np.zeros(len(runs) + 1, np.int8)
    inside[starts] += 1
    inside[ends - _RUN + 1] -= 1
    outside = np.cumsum(inside[:-1], dtype=np.int8) == 0
    value, at = compact_windows(runs, 0, _STRETCH - _RUN + 1, _repetitive(shingles), outside)
    value, at = value[~outside[at]], at[~outside[at]]
    text = np.searchsorted(starts, at, "right") - 1
    total = np.append(np.uint64(0), np.cumsum(runs))
    low, high = np.maximum(at - _BEFORE, starts[text]), np.minimum(at + _AFTER, ends[text])
    around = mix(total[high - _RUN + 1] - total[low] + (((at - low) << 8) + high - at).astype(np.uint64))
    first = np.sort(np.unique(mix(value ^ around) + text.astype(np.uint64), return_index=True)[1])
    at = (at - starts[text])[first].astype(np.int32)
    return text[first], value[first].view(np.int64), at, (around[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text that is long enough: its number of shingles, and 16 bits of each shingle's hash."""
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch["text"]):
            data = LOWER[data]
            starts, ends, before = word_spans(data, offsets, NOT_SPACE)
            long = np.flatnonzero(np.diff(before) >= PASSAGE_WORDS)
            if len(long):
                every = (window_hashes(word_hashes(data, starts, ends), SHINGLE_WORDS) >> np.uint64(48)).astype("<u2")
                starts, ends = before[long], before[long + 1] - SHINGLE_WORDS + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(long + row)),
                        pa.array((ends - starts).astype(np.int32)),
                        pa.array([every[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "size", "shingles"],
                )


def _text_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The compact windows of each text."""
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch["shingles"], 1 << 20):
            text, value, at, around = _windows(data.view("<u2"), offsets[:-1] // 2, offsets[1:] // 2)
            yield pa.RecordBatch.from_arrays([batch["text_id"].take(pa.array(text + row)), *map(pa.array, (value, at, around))], ["text_id", "value", "at", "around"])


def _best_switch(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` columns, the most that agree if the first of them count
    in ``left`` and the others in ``right``. Both are running counts."""
    best, reach = left - right, 1
    while reach < width + 1:
        step = min(reach, width + 1 - reach)
        best = np.maximum(best[:, :-step], best[:, step:])
        reach += step
    return best - left[:, :-width] + right[:, width:]


def matching_passages(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare surroundings, one pair a row: ``row, start, end, other_start,
    other_end`` of the shingles that repeat. Values below zero agree with nothing."""
    same, count = {}, {}
    for shift in (-1, 0, 1):
        same[shift] = np.zeros(a.shape, bool)
        here, there = slice(max(0, -shift), a.shape[1] - max(0, shift)), slice(max(0, shift), a.shape[1] + min(0, shift))
        same[shift][:, here] = (a[:, here] == b[:, there]) & (a[:, here] >= 0)
        count[shift] = np.zeros((len(a), a.shape[1] + 1), np.int8)
        np.cumsum(same[shift], axis=1, dtype=np.int8, out=count[shift][:, 1:])
    # A word added in b moves what follows by one. Then b's passage ends one word earlier in a.
    for left, right in ((0, 0), (0, 1), (-1, 0), (0, -1), (1, 0)):
        width = _WIDTH - (right > left)
        if left == right:
            hits = count[0][:, width:] - count[0][:, :-width] >= _ENOUGH
        else:
            hits = _best_switch(count[left], count[right], width) >= _ENOUGH
        row = np.flatnonzero(hits.any(axis=1))
        if len(row):
            hits, column = hits[row], np.arange(a.shape[1])
            low, high = hits.argmax(axis=1), hits.shape[1] - hits[:, ::-1].argmax(axis=1) + width - 1
            shared = (same[left][row] | same[right][row]) & (column >= low[:, None]) & (column < high[:, None])
            start, last = shared.argmax(axis=1), a.shape[1] - 1 - shared[:, ::-1].argmax(axis=1)
            yield row, start, last + 1, start + np.where(same[left][row, start], left, right), last + 1 + np.where(same[right][row, last], right, left)


def _links(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text_id", "start", "end", "other", "other_start", "other_end"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all surroundings of each window."""
    for batch in batches:
        places = batch["places"]
        sizes, places = places.value_lengths().to_numpy(), places.flatten()
        text, at, last_text, last_at, low = (places.field(c).to_numpy() for c in ("text_id", "at", "last_text", "last_at", "low"))
        words = places.field("shingles")
        lengths = pa.compute.binary_length(words).to_numpy() // 2
        around = np.full((len(text), _BEFORE + _AFTER), -1, np.int32)
        flat = np.frombuffer(b"".join(words.to_pylist()), "<u2")
        row = np.repeat(np.arange(len(text)), lengths)
        around[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths - (low - at + _BEFORE), lengths)] = flat
        first = np.cumsum(sizes) - sizes
        pairs = [(first[sizes == n][:, None] + np.triu_indices(n, 1)[k]).ravel() for n in np.unique(sizes) for k in (1, 0)]
        here, there = np.concatenate(pairs[::2] or [[]]).astype(int), np.concatenate(pairs[1::2] or [[]]).astype(int)
        for i in range(0, len(here), 20_000):
            a, b = here[i : i + 20_000], there[i : i + 20_000]
            for row, start, end, other_start, other_end in matching_passages(around[a], around[b]):
                x, y = a[row], b[row]
                # Surroundings that first stand in the same text can have copies in another one.
                again = text[x] == text[y]
                swap = again & (last_text[x] == text[x])
                t, p = np.where(again & ~swap, last_text[x], text[x]), np.where(again & ~swap, last_at[x], at[x]) - _BEFORE
                o, q = np.where(swap, last_text[y], text[y]), np.where(swap, last_at[y], at[y]) - _BEFORE
                more = SHINGLE_WORDS - 1
                columns = np.stack([t, p + start, p + end + more, o, q + other_start, q + other_end + more])
                turned = np.where(t < o, columns[[3, 4, 5, 0, 1, 2]], columns)
                yield _links(*turned[:, t != o])


def _crowded_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that can be like others with which they share crowded windows
    only. For each place of a gap, a bit of ``four`` or ``five`` (the shingles
    that an added or a changed word touches) tells whether this is so."""
    for batch in batches:
        for text, shingles, crowded in zip(batch["text_id"].to_pylist(), batch["shingles"], batch["crowded"]):
            shingles = np.frombuffer(shingles.as_buffer(), "<u2")
            lowest = _lowest(shingles)
            other = np.append(0, np.cumsum(~np.isin(lowest, crowded.values.to_numpy().view(np.uint64))))
            if other[-1] == len(lowest):
                continue
            count = len(shingles) - _ENOUGH + 1
            bits = {SHINGLE_WORDS - 1: np.zeros(count, np.int64), SHINGLE_WORDS: np.zeros(count, np.int64)}
            for left, gap in _GAPS:
                at = np.arange(count - gap)
                free = np.zeros(len(at), np.int64)
                for start, size in ((at, left), (at + left + gap, _ENOUGH - left)):
                    if size >= _STRETCH:
                        free += other[start + size - _STRETCH + 1] - other[start]
                bits[gap or SHINGLE_WORDS][: len(at)] |= (free == 0).astype(np.int64) << left
            at = np.flatnonzero(bits[SHINGLE_WORDS - 1] | bits[SHINGLE_WORDS])
            padded = np.append(shingles, np.zeros(SHINGLE_WORDS, shingles.dtype))
            passages = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[at]
            passages, first = np.unique(np.ascontiguousarray(passages).view(f"V{2 * _WIDTH}").ravel(), return_index=True)
            at = at[first]
            four, five = (pa.array(b[at]) for b in bits.values())
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * _WIDTH), len(at), [None, pa.py_buffer(passages.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), text)), pa.array(at, pa.int32()), data, four, five], ["text_id", "at", "shingles", "four", "five"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What another passage must share with each one: 41 shingles, with a gap at any place."""
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), "<u2").reshape(-1, _WIDTH).astype(np.uint64)
        total = np.zeros((len(shingles), _WIDTH + 1), np.uint64)
        np.cumsum(mix(shingles + np.uint64(1)), axis=1, out=total[:, 1:])
        four, five = batch["four"].to_numpy(), batch["five"].to_numpy()
        for left, gap in _GAPS:
            row = np.flatnonzero((four if gap == SHINGLE_WORDS - 1 else five) >> left & 1)
            if len(row):
                one, two = total[row, left], total[row, _ENOUGH + gap] - total[row, left + gap]
                key = mix(one * np.uint64(0x9E3779B97F4A7C15) + two + np.uint64(left))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["id"].take(pa.array(row))], ["key", "id"])


def _merged(ranges: DataFrame, *keys: str, others: tuple = ()) -> DataFrame:
    """Overlapping ``start, end`` of equal ``keys`` as one."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_new", new).withColumn("_range", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_range").agg(F.min("start").alias("start"), F.max("end").alias("end"), *others).drop("_range")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, same_as, same_start``: word ranges (``end``
    exclusive) that repeat in another document, and where the passage stands
    there. A document that others name has a row for its own range.

    Different texts that share a passage name each other (the later one names the
    earlier one), or both name one that has the same passage. Texts that are null
    or shorter than a passage have none. Each row is a document of its own, also
    if it repeats another or has no id.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "passages")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(_sign, "doc_id long, size int, shingles binary")
    signed = saved(signed.withColumn("text_id", F.monotonically_increasing_id()), "texts")
    windows = signed.select("text_id", "shingles").mapInArrow(_text_windows, "text_id long, value long, at int, around int")
    # A text that repeats only itself has no partner. All groups below lie within one value, so the windows move once.
    place, value, around = F.struct("text_id", "at"), Window.partitionBy("value"), Window.partitionBy("value", "around")
    shared = windows.withColumn("one", F.min("text_id").over(value)).withColumn("another", F.max("text_id").over(value)).where("one < another")
    shared = shared.withColumn("first", F.min(place).over(around)).withColumn("last", F.max(place).over(around))
    shared = shared.withColumn("is_first", place == F.col("first"))
    shared = shared.withColumn("n", F.sum(F.col("is_first").cast("int")).over(value)).where("n > 1 or not is_first")
    last = F.when(F.col("is_first"), F.col("last")).alias("last")
    shared = saved(shared.select("text_id", "at", F.when(F.col("n") > 1, F.col("value")).alias("value"), "n", "is_first", "first", last), "shared-windows")

    copies = shared.where("text_id != first.text_id")
    copies = copies.withColumn("start", F.greatest(F.col("at") - _BEFORE, F.lit(0)))
    copies = copies.withColumn("end", F.col("at") + _AFTER + SHINGLE_WORDS - 1).withColumn("shift", F.col("first.at") - F.col("at"))
    copies = copies.select("text_id", "start", "end", F.col("first.text_id").alias("other"), (F.col("start") + F.col("shift")).alias("other_start"), (F.col("end") + F.col("shift")).alias("other_end"))

    compared = shared.where(F.col("is_first") & F.col("n").between(2, COMPARED))
    compared = compared.select("value", "text_id", "at", F.col("last.text_id").alias("last_text"), F.col("last.at").alias("last_at"))
    compared = compared.withColumn("low", F.greatest(F.col("at") - _BEFORE, F.lit(0))).join(signed.select("text_id", "shingles"), "text_id")
    around = F.substring("shingles", 2 * F.col("low") + 1, 2 * (F.col("at") + _AFTER - F.col("low")))
    compared = compared.withColumn("shingles", around).groupBy("value")
    compared = compared.agg(F.collect_list(F.struct("text_id", "at", "last_text", "last_at", "low", "shingles")).alias("places"))
    compared = compared.select("places").mapInArrow(_compare, _LINK)

    crowded = shared.where(F.col("n") > max(COMPARED, 1)).groupBy("text_id").agg(F.collect_set("value").alias("crowded"))
    crowded = crowded.join(signed.select("text_id", "shingles"), "text_id").select("text_id", "shingles", "crowded")
    crowded = crowded.mapInArrow(_crowded_passages, "text_id long, at int, shingles binary, four long, five long")
    # Written together, so that the texts move once for both.
    both = saved(compared.unionByName(crowded, allowMissingColumns=True), "compared-and-crowded")
    links = copies.unionByName(both.where("other is not null").select(copies.columns))
    crowded = both.where("other is null").select("text_id", "at", "shingles", "four", "five")
    passage = F.xxhash64("shingles").alias("passage")
    different = crowded.groupBy(passage).agg(F.min(place).alias("first"), F.max(place).alias("last"), *(F.first(c).alias(c) for c in ("shingles", "four", "five")))
    different = saved(different.withColumn("id", F.monotonically_increasing_id()), "different-passages")
    copied = different.where("first.text_id < last.text_id").select("passage", "first")
    same = crowded.select(passage, place.alias("place")).join(copied, "passage").select("place", "first")

    keys = different.select("shingles", "four", "five", "id").mapInArrow(_keys, "key long, id long")
    listed = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    alike = keys.withColumn("first_id", F.first("id").over(listed)).where("id != first_id").select("id", "first_id").distinct()
    alike = alike.join(different.select("id", F.col("first").alias("place"), "last"), "id")
    alike = alike.join(different.select(F.col("id").alias("first_id"), "first"), "first_id")
    # Passages that first stand in the same text can have copies in another one.
    alike = alike.withColumn("place", F.when(F.col("place.text_id") == F.col("first.text_id"), F.col("last")).otherwise(F.col("place")))
    found = same.unionByName(alike.select("place", "first")).where("place.text_id != first.text_id")
    start, other = F.col("place.at"), F.col("first.at")
    found = found.select("place.text_id", start.alias("start"), (start + PASSAGE_WORDS).alias("end"), F.col("first.text_id").alias("other"), other.alias("other_start"), (other + PASSAGE_WORDS).alias("other_end"))

    links = links.unionByName(found).withColumn("shift", F.col("start") - F.col("other_start"))
    others = (F.min("other_start").alias("other_start"), F.max("other_end").alias("other_end"))
    checked = saved(_merged(links, "text_id", "other", "shift", others=others).where(F.col("end") - F.col("start") >= _ENOUGH), "passages")

    own = checked.select(F.col("other").alias("text_id"), F.col("other_start").alias("start"), F.col("other_end").alias("end")).distinct()
    own = _merged(own, "text_id").select("text_id", "start", "end", F.col("text_id").alias("other"), F.col("start").alias("other_start"))
    names = signed.select("text_id", "doc_id", "size")
    rows = checked.select(own.columns).unionByName(own).join(names, "text_id").join(names.select(F.col("text_id").alias("other"), F.col("doc_id").alias("same_as")), "other")
    # Surroundings and passages can be cut short where a text ends.
    end = F.least("end", F.col("size") + SHINGLE_WORDS - 1).alias("end")
    return rows.select("doc_id", "start", end, "same_as", F.col("other_start").alias("same_start"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that repeat in others."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
