"""Language by compression: the language whose text helps most to compress a text.

Each language has a zstandard dictionary of raw sample text. A text is compressed
once with each; the smallest result names the language. If the runner-up is
almost as small, the text is ambiguous and the operator gives no language.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The sample behind a dictionary: pieces of texts per language, and characters of each.
SAMPLE_PIECES, SAMPLE_CHARS = 60, 2_000
# Characters compressed at a time, so that the dictionary helps all along a long text.
BLOCK = 4_000
MIN_MARGIN = 0.02
# Matches from three bytes on, as short as word endings, tell languages apart best.
SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=19, hash_log=17, chain_log=17, search_log=3, min_match=3, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False
)

_NO_LETTERS = regex.compile(r"\P{L}+")


def _normal(text: str) -> str:
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def fit_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Language -> dictionary, from ``doc_id, text, lang`` rows.

    The sample takes the pieces with the smallest hashes, from anywhere in the
    texts. Rows without text or language are left out."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
    pieces = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / SAMPLE_CHARS).cast("int"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    chosen = (
        known.select("doc_id", "lang", F.explode(pieces).alias("piece"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PIECES)
    )
    # A few dozen rows per language.
    piece = F.substr("text", F.col("piece") * SAMPLE_CHARS + 1, F.lit(SAMPLE_CHARS))
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "place", piece.alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "place", "text").collect():
        texts.setdefault(row.lang, []).append(_normal(row.text))
    return {lang: "\n".join(t).encode() for lang, t in texts.items()}


@cache
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, text in dictionaries:
        sample = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sample.precompute_compress(compression_params=SETTINGS)
        out.append((lang, zstandard.ZstdCompressor(dict_data=sample, compression_params=SETTINGS)))
    return out


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns) and ``language``
    with ``lang`` (null if ambiguous), ``best`` and ``margin`` (by how much of
    its size the runner-up is larger, 0 to 1). Only the text is looked at.

    Texts that are null or have no letter have neither, and margin 0. With one
    language known, the margin is 1.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    @F.arrow_udf("struct<lang: string, best: string, margin: double>")
    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = _normal(text.as_py() or "")
            sizes = []
            if text:
                blocks = [text[i : i + BLOCK].encode() for i in range(0, len(text), BLOCK)]
                sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(known.value))
            margin = (1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0) if sizes else 0.0
            best = sizes[0][1] if sizes else None
            rows.append({"lang": best if margin >= MIN_MARGIN else None, "best": best, "margin": margin})
        return pa.array(rows, pa.struct([("lang", pa.string()), ("best", pa.string()), ("margin", pa.float64())]))

    return docs.select(F.struct(*docs.columns).alias("doc"), predict(F.col("text")).alias("language"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; ``rejected`` if the runner-up is
    too close to be sure, or the text has no letters. A third of the documents is held
    out: their languages are never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    dictionaries = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = predict_language(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("language.best").alias("best"),
        F.col("language.margin").alias("score"),
        F.col("language.lang").isNull().alias("rejected"),
    ).select("doc_id", held_out.alias("held_out"), F.coalesce("best", F.lit("und")).alias("lang_pred"), "score", "rejected")
