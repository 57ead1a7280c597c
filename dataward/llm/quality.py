"""Document quality: base counts and distance from the language's usual text.

A document is compared with all text of its language in two histograms: how its
characters spread over classes (small and capital letters, digits, marks, ...),
and how often the language's most common words occur. The measure is the
Jensen-Shannon distance, from 0 for equal to 1 for disjoint histograms. Short
documents scatter widely, so each distance counts from a least length on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm.columns import words
from dataward.session import new_run_dir

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

#: Character classes in the order in which they are taken out of a text; what is left is a class too.
CHARACTER_CLASSES = ("[a-z]+", r"[\x20\x09-\x0D]+", "[A-Z]+", "[0-9]+", r"[.,;:?'\"()-]+", r"[\x00-\x7F]+")
#: Five very common words of each language; its text is told by how often they occur.
COMMON_WORDS = {
    "de": ("der", "die", "und", "das", "von"),
    "en": ("the", "of", "and", "to", "is"),
    "es": ("de", "la", "que", "el", "en"),
    "fr": ("de", "la", "le", "et", "en"),
}
CHARACTER_MIN_CHARS, CHARACTER_DISTANCE = 200, 0.27
WORD_MIN_WORDS, WORD_DISTANCE = 100, 0.19


def character_histogram(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``chars``, the characters of each class, and ``rare``, the
    text without letters, digits, white space and punctuation."""
    left, sizes = docs.withColumn("_left0", F.coalesce(F.col(text), F.lit(""))), []
    for i, pattern in enumerate(CHARACTER_CLASSES):
        left = left.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", pattern, ""))
        sizes.append(F.length(f"_left{i}") - F.length(f"_left{i + 1}"))
    last = f"_left{len(CHARACTER_CLASSES)}"
    left = left.withColumn("chars", F.array(*sizes, F.length(last))).withColumn("rare", F.col(f"_left{len(CHARACTER_CLASSES) - 1}"))
    return left.drop(*[f"_left{i}" for i in range(len(CHARACTER_CLASSES) + 1)])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _shares(values: Column) -> Column:
    return F.transform(values, lambda x: F.try_divide(x, _total(values)))


def jensen_shannon_distance(a: Column, b: Column) -> Column:
    """Distance of two histograms of counts; null if either is all zeros."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(F.try_divide(2 * p, p + q))).otherwise(0.0)

    return F.sqrt(F.greatest(_total(F.zip_with(_shares(a), _shares(b), lambda p, q: (part(p, q) + part(q, p)) / 2)), F.lit(0.0)))


def word_histogram(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``chars``) with ``common``: how often each common word of
    the document's language stands between two spaces, then the white space not
    used up by that. Null for languages without a word list."""
    lists = F.create_map(*[F.lit(x) for lang, listed in COMMON_WORDS.items() for x in (lang, list(listed))])
    spaced = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    docs = docs.withColumn("_words", F.get(F.array(F.try_element_at(lists, F.col("lang"))), F.lit(0))).withColumn("_spaced", spaced)
    n = len(COMMON_WORDS["en"])
    for i in range(n):
        word = F.concat(F.lit(" "), F.get("_words", F.lit(i)), F.lit(" "))
        docs = docs.withColumn(f"_word{i}", (F.length("_spaced") - F.length(F.replace("_spaced", word, F.lit("  ")))) / (F.length(word) - 2))
    counts = [F.col(f"_word{i}") for i in range(n)]
    other = F.greatest(F.col("chars")[1] - sum(counts), F.lit(0.0))
    return docs.withColumn("common", F.when(F.col("_words").isNotNull(), F.array(*counts, other))).drop(
        "_words", "_spaced", *[f"_word{i}" for i in range(n)]
    )


def language_references(counted: DataFrame) -> DataFrame:
    """A row per language of ``lang, chars, common`` rows: the sums of all
    documents' histograms as ``all_chars`` and ``all_common``."""
    sums = {
        f"all_{name}": F.array(*[F.sum(F.get(name, F.lit(i)).cast("double")) for i in range(n)])
        for name, n in (("chars", len(CHARACTER_CLASSES) + 1), ("common", len(COMMON_WORDS["en"]) + 1))
    }
    return counted.groupBy("lang").agg(*[total.alias(name) for name, total in sums.items()])


def _repeated_words(hashes: str) -> Column:
    """Words inside windows whose hash occurs twice or more, from the array column of window hashes."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(all_: Column) -> Column:
        twice = F.filter(all_, lambda w, k: (w.h == F.get(all_, k - 1).h) | (w.h == F.get(all_, k + 1).h))
        return F.sort_array(F.transform(twice, lambda w: w.i))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    # transform() over a one-element array names a value, so that it is computed once.
    def once(value: Column, f) -> Column:
        return F.transform(F.array(value), f)[0]

    return once(by_hash, lambda all_: once(again(all_), covered))


def judge_documents(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``text``, ``lang`` and any others): ``doc``
    (its ``carried`` columns, by default all), the base counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``char_distance`` and
    ``word_distance`` from the language's text (null if too short to tell),
    ``base_failed`` and ``kept``.

    Null texts have no words and fail. Rows without a language are compared
    with each other. A language without a word list is judged by characters only.

    Texts are counted once: the counts are written to the shared work folder and
    read again for the languages' sums and for the verdicts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\v\f\r"))) > 0)
    base = (
        character_histogram(docs.select(F.struct(*(carried or docs.columns)).alias("doc"), "lang", "text"))
        .withColumn("words", words(F.col("text")))
        .withColumn("lines", lines)
        .withColumn("n_symbols", F.length("rare") - F.length(F.regexp_replace("rare", "[#*$%&|<>]+", "")))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    )
    # Hashes of two, four and five words in a row; the last four of each array reach past the end.
    def hashed(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    pair = F.zip_with("hashes", F.slice("hashes", 2, F.size("hashes")), hashed)
    four = F.zip_with("pairs", F.slice("pairs", 3, F.size("hashes")), hashed)
    five = F.zip_with("fours", F.slice("hashes", 5, F.size("hashes")), hashed)
    whole = F.slice("fives", F.lit(1), F.greatest(F.size("fives") - WINDOW_WORDS + 1, F.lit(0)))
    counted = (
        word_histogram(base)
        .withColumn("pairs", pair)
        .withColumn("fours", four)
        .withColumn("fives", five)
        .withColumn("windows", whole)
        .select(
            "doc",
            "lang",
            "chars",
            "common",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size("windows") > F.size(F.array_distinct("windows")), _repeated_words("windows")).otherwise(0).alias("n_repeat_words"),
        )
    )
    path = f"{new_run_dir(docs.sparkSession, 'quality')}/counts"
    counted.write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    # A row per language code: a few thousand short rows at most.
    references = F.broadcast(language_references(counted).withColumnRenamed("lang", "of"))
    counted = counted.join(references, F.col("lang").eqNullSafe(F.col("of")), "left").drop("lang", "of")
    long_enough = F.aggregate("chars", F.lit(0), lambda total, n: total + n) >= CHARACTER_MIN_CHARS
    judged = counted.withColumns(
        {
            "char_distance": F.when(long_enough, jensen_shannon_distance(F.col("chars"), F.col("all_chars"))),
            "word_distance": F.when(F.col("n_words") >= WORD_MIN_WORDS, jensen_shannon_distance(F.col("common"), F.col("all_common"))),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        }
    )
    distances = ((F.col("char_distance"), CHARACTER_DISTANCE), (F.col("word_distance"), WORD_DISTANCE))
    usual = reduce(Column.__and__, [F.coalesce(d <= most, F.lit(True)) for d, most in distances])
    return judged.drop("chars", "common", "all_chars", "all_common").withColumn("kept", ~F.col("base_failed") & usual)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that fail; other rows and all columns stay as they are."""
    return judge_documents(docs).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, distances and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judge_documents(docs, ["doc_id"]).select(F.col("doc.doc_id").alias("doc_id"), "*").drop("doc")
