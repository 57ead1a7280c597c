"""Merkle proofs against a tree built by hand, for odd sizes and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dataward.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The top digest, and for each node the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            beside[i] += nodes[a ^ 1 : (a ^ 1) + 1]
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [a // 2 for a in at]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    out = []
    for g, up in zip(names, above):
        for row, beside in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), trees[g][1]):
            out.append((leaf(row), trees[g][0], root, beside + up))
    return sorted(out)


def prove(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.withColumn("leaf", manifest.leaf_digest(*[F.col(c) for c in manifest.LEAF_COLUMNS]))
    return manifest.prove_documents(docs)


def proofs(found):
    return sorted((r.doc.leaf, r.subroot, r.root, [s.before or s.after for s in r.proof if s.before or s.after]) for r in found)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 37, "de": 16, "ß": 17, None: 3, "zz": 1}], ids=str)
def test_proofs_of_trees_of_any_size(spark, sizes):
    rows = [(100 - i, "s", g, i, f"text {i} é", "x", "y") for g, n in sizes.items() for i in range(n)]
    found = prove(spark, rows).withColumn("folded", manifest.fold(F.col("doc.leaf"), F.col("proof"))).collect()
    assert proofs(found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_odd_rows_have_proofs(spark):
    same = (1, None, "en", 3, "abc", "x", "y")
    rows = [same, same, same, (1, "s", "en", 4, "other", "x", "y"), (None, None, None, None, None, None, None), (2, "", "en", 0, "", "x", "y"), (3, "s", "en", 10**6, "long " * 200_000, "x", "y")]
    found = prove(spark, rows).collect()
    assert proofs(found) == expected(rows)
    assert prove(spark, []).count() == 0


def test_tampering_changes_the_root(spark, sf001):
    found = manifest.document_proofs(spark, sf001).collect()
    assert len(found) == len({r.doc_id for r in found}) > 0 and len({r.root for r in found}) == 1
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").select(F.crc32(F.col("doc_id").cast("string")).alias("crc"), "*").collect()}
    assert all(r.verified == (docs[r.doc_id].crc % 7 != 0 or docs[r.doc_id].n_chars is None) for r in found)
