"""Token ids of a corpus in compact files, in document order.

Ids are replaced by their frequency rank, so that common tokens get small
numbers, and each number takes as many whole bytes as it needs (one to four).
The byte counts stand apart from the bytes: a control byte describes four
numbers. A reader therefore finds all borders with one table lookup and a
running sum and decodes whole batches with numpy, without a loop over tokens.

A corpus is a folder with two Parquet tables:

- ``ranks``: ``rank, token``, a row for each token that occurs;
- ``documents``: ``shard, offset, doc_id, n_tokens, control, data``, by ascending
  ``doc_id`` over the shards and in each. ``offset`` counts the shard's ids
  before the document. The last control byte of a document is filled up with
  zeros of one byte each.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dataward.llm.words import LOWER, NOT_SPACE, text_chunks
from dataward.session import new_run_dir

END_ID = 2
# Word pieces whose ids a task remembers: about 40 MB.
REMEMBERED = 1_000_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
# Bytes that end a run of letters for every tokenizer rule: ASCII, neither letter nor white space.
_BREAK = NOT_SPACE & ~_LETTER
_BREAK[128:] = False
# The character that byte-level vocabularies use for each byte: itself if printable, else the next unused one.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


class PieceEncoder:
    """Encodes whole texts with a lower-casing, word-splitting tokenizer.

    Such a tokenizer never joins what white space, or the end of a run of
    letters, sets apart. Texts are cut there, and each different piece is
    encoded once. Texts that hold a special token's string or combining marks,
    for which cuts or early lower-casing could matter, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """The known pieces, and where the ids of each begin in ``ids``."""
        self.known, self.begins, self.ids = pa.array([], pa.large_binary()), np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode different pieces and add them to the known ones. Words of
        lower-case letters need no normalizing and go straight to the model."""
        ids: list[list[int]] = []
        rest = []
        for i, word in enumerate(pieces.cast(pa.large_string()).to_pylist()):
            if word.isascii():
                plain = word.isalpha()
            elif plain := word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
                word = "".join(map(_BYTE_CHARS.__getitem__, word.encode()))
            if plain:
                ids.append([t.id for t in self.tokenizer.model.tokenize(word)])
            else:
                ids.append([])
                rest.append((i, word))
        for (i, _), found in zip(rest, self._whole([word for _, word in rest])):
            ids[i] = found
        self.known = pa.concat_arrays([self.known, pieces])
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), "<u4"))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece among the known ones, after learning new ones."""
        if len(self.known) > REMEMBERED:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known)
        new = places.is_null().to_numpy(zero_copy_only=False)
        places = places.fill_null(0).to_numpy().astype(np.int64)
        if new.any():
            coded = pieces.filter(pa.array(new)).dictionary_encode()
            places[new] = len(self.known) + coded.indices.to_numpy()
            self._learn(coded.dictionary)
        return places

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty."""
        for _, _, data, offsets in text_chunks(texts):
            raw = data.tobytes()
            low = LOWER[data]
            apart = {}
            if any(s in raw for s in self.special) or b"\xcc" in raw or b"\xcd" in raw:
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    text = raw[a:b]
                    if any(s in text for s in self.special) or b"\xcc" in text or b"\xcd" in text:
                        apart[i] = np.array(self._whole([text.decode()])[0], dtype="<u4")
                        low[a:b] = 32
            solid = NOT_SPACE[low]
            first = solid.copy()
            first[1:] &= ~solid[:-1] | (_LETTER[low[:-1]] & _BREAK[low[1:]])
            borders = offsets[offsets < len(low)]
            first[borders] = solid[borders]
            # White space left out, pieces follow each other.
            at = np.flatnonzero(first[solid])
            letters = low[solid]
            pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(letters))), pa.py_buffer(letters)])
            places = self._places(pieces)
            many = self.begins[places + 1] - self.begins[places]
            ends = np.cumsum(many)
            out = self.ids[np.repeat(self.begins[places] - ends + many, many) + np.arange(int(ends[-1]) if len(ends) else 0)]
            before = np.append(0, np.cumsum(first))[offsets]
            borders = np.append(0, ends)[before]
            for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
                yield apart.get(i, out[a:b])


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: ids as little-endian integers of two bytes, or of four
    where the vocabulary needs them, ended by ``end_id``."""
    size = np.dtype("<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _binary([np.append(ids, end_id).astype(size) for ids in _encoder(tokenizer_path).encode(texts)])

    return docs.select("doc_id", encode(F.col("text").cast("string")).alias("ids"), F.lit(size.itemsize).alias("width"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids, width in zip(batch["ids"], batch["width"]):
            counts = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"))
            if len(counts) > len(total):
                total = np.append(total, np.zeros(len(counts) - len(total), np.int64))
            total[: len(counts)] += counts
    tokens = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], ["token", "n"])


def compress(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of some numbers below 2**32."""
    numbers = np.append(numbers, np.zeros(-len(numbers) % 4, numbers.dtype)).astype("<u4")
    code = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]


# The byte counts of the four numbers that each control byte describes.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def decompress(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The numbers, with the zeros that fill up the last control byte. Streams
    of several documents may follow each other."""
    widths = _WIDTHS[control].ravel()
    at = np.cumsum(widths) - widths
    data = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    return (data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24) & _KEEP[widths]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new corpus folder ``path``.

    A null or empty text has the end id only. Rows without an id come first;
    rows that repeat an id follow each other.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "token-ids")
    encode_documents(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(work)
    staged = spark.read.parquet(work)
    counts = staged.select("ids", "width").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # At most one row for each token of the vocabulary.
    tokens = [r.token for r in counts.orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame(list(enumerate(tokens)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(tokens, default=0) + 1, dtype=np.uint32)
    ranks[tokens] = np.arange(len(tokens), dtype=np.uint32)
    ranks = spark.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes, controls, data = [], [], []
            for ids, width in zip(batch["ids"], batch["width"]):
                numbers = ranks.value[np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}")]
                sizes.append(len(numbers))
                control, packed = compress(numbers)
                controls.append(control)
                data.append(packed)
            ends = offset + np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(batch), pa.int32()), pa.array(ends - np.array(sizes, np.int64)), batch["doc_id"], pa.array(sizes, pa.int64()), _binary(controls), _binary(data)],
                ["shard", "offset", "doc_id", "n_tokens", "control", "data"],
            )
            offset = int(ends[-1]) if len(ends) else offset

    kind = dict(docs.dtypes)["doc_id"]
    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    packed = ordered.mapInArrow(pack, f"shard int, offset long, doc_id {kind}, n_tokens long, control binary, data binary")
    packed.write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A corpus's documents: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian integers of four bytes)."""
    tokens = np.array([r.token for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    tokens = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(controls: pa.Array, data: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for control, packed, n in zip(controls, data, sizes):
            numbers = decompress(np.frombuffer(control.as_buffer(), np.uint8), np.frombuffer(packed.as_buffer(), np.uint8))
            out.append(tokens.value[numbers[: n.as_py()]])
        return _binary(out)

    docs = spark.read.parquet(f"{path}/documents")
    # One row per shard, that is per file.
    shards = docs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return docs.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", decode("control", "data", "n_tokens").alias("ids")
    )


def token_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared work folder and read them
    back. The tokenizer defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = new_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(docs.sparkSession, path)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids in its token files."""
    corpus = token_corpus(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return corpus.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
