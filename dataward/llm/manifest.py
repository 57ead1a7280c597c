"""A dataset manifest that proves each document: Merkle trees of content digests.

Each document is a leaf, hashed from its columns. The leaves of a language, in
order of their ids, are hashed in pairs, the results again, and so on up to one
digest; the languages' digests are joined the same way into the root of the
dataset. Whoever knows the root can check a document with its proof, the digests
that stood beside it on the way up.

The manifest holds records: the digest of a node, and the digests of everything
up to four levels below it. A record is named by its content, so equal subtrees
are stored once. Proofs are read from the top: a request starts at the root, and
in each record the next digit of its leaf's rank selects a child, while the nodes
not selected join the proof, which is turned round at the end. Requests with the
same digits so far go down as one, so a level has at most as many rows as records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.session import new_run_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a record; its node has up to 2**4 nodes that many levels below.
LEVELS = 4

_WIDTH = 1 << LEVELS


def leaf_digest(*values: Column) -> Column:
    """A document's digest: each value as ``-`` if null, else its length in
    bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def rank_leaves(leaves: DataFrame, path: str) -> DataFrame:
    """``leaves`` (``group, key, leaf`` and more) with ``tree``, the number of
    leaves in lower groups (null first), which names the group; ``rank``, the
    place in the group by key and digest; and ``width``, the group's leaves.

    Sorted ranges are stored and numbered one by one, then shifted by the sizes
    of the ranges before, so no task holds a group.
    """
    order = ["group", "key", "leaf"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    stored = leaves.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    # One row for each stored range, then one for each group.
    ranges = stored.groupBy("part").agg(F.count("*").alias("n"))
    ranges = ranges.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    in_part = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored.join(ranges, "part").withColumn("place", F.col("before") + in_part)
    groups = numbered.groupBy(F.col("group").alias("same")).agg(F.min("place").alias("tree"), F.count("*").alias("width"))
    ranked = numbered.join(groups, F.col("group").eqNullSafe(F.col("same"))).withColumn("rank", F.col("place") - F.col("tree"))
    return ranked.drop("group", "key", "same", "part", "place", "before")


def _parents(nodes: Column) -> Column:
    """The digests of every two consecutive nodes; a last single one alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _records(nodes: DataFrame) -> DataFrame:
    """``tree, rank, width, digest, levels``: a record for each ``_WIDTH``
    consecutive nodes of a tree. ``nodes`` has ``tree, rank, leaf`` and
    ``width``, the number of nodes of the tree. ``levels`` starts at the bottom."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "leaf"))), lambda x: x["leaf"])
    records = nodes.groupBy("tree", F.floor(F.col("rank") / _WIDTH).alias("block"), "width").agg(children.alias("level0"))
    for k in range(LEVELS):
        # A tree is finished when one node remains, which then stands for itself.
        unfinished = F.col("width") > F.lit(1 << k)
        records = records.withColumn(f"level{k + 1}", F.when(unfinished, _parents(F.col(f"level{k}"))))
    levels = F.filter(F.array(*[f"level{k}" for k in range(LEVELS + 1)]), lambda x: x.isNotNull())
    return records.select(
        "tree",
        F.col("block").alias("rank"),
        F.ceil(F.col("width") / _WIDTH).alias("width"),
        F.element_at(levels, -1)[0].alias("digest"),
        levels.alias("levels"),
    )


def build_trees(nodes: DataFrame, most_leaves: int, path: str) -> tuple[DataFrame, list[DataFrame]]:
    """The top nodes (``tree, digest``) of all trees over ``nodes`` (``tree,
    rank, width, leaf``), and the stored records, from the bottom to the top."""
    spark, steps = nodes.sparkSession, []
    while not steps or most_leaves > 1:
        _records(nodes).write.parquet(f"{path}/{len(steps)}")
        steps.append(spark.read.parquet(f"{path}/{len(steps)}"))
        nodes = steps[-1].withColumnRenamed("digest", "leaf")
        most_leaves = -(-most_leaves // _WIDTH)
    return steps[-1].select("tree", "digest"), steps


def _beside(levels: Column, digit: Column) -> Column:
    """The nodes beside the way from a record's node down to a child, as what
    stands before and after the way; at most one of the two is not empty."""
    steps = []
    for k in reversed(range(LEVELS)):
        at = F.shiftright(digit, k)
        odd = at.bitwiseAND(F.lit(1)) == 1
        before = F.when(odd, F.get(F.get(levels, F.lit(k)), at - 1))
        after = F.when(~odd, F.get(F.get(levels, F.lit(k)), at + 1))
        steps.append(F.struct(F.coalesce(before, F.lit("")).alias("before"), F.coalesce(after, F.lit("")).alias("after"), (F.size(levels) > k + 1).alias("real")))
    return F.transform(F.filter(F.array(*steps), lambda s: s["real"]), lambda s: s.dropFields("real"))


def descend(tops: DataFrame, steps: list[DataFrame], requests: DataFrame) -> DataFrame:
    """``requests`` (``tree, rank`` and more) with ``way``: the nodes beside the
    way from the top of ``tops`` (``tree, digest, way``) down to the leaf."""
    reached = tops.withColumn("rank", F.lit(0).cast("long"))
    for k in reversed(range(len(steps))):
        records = steps[k].select("digest", "levels").dropDuplicates(["digest"])
        opened = reached.join(records, "digest").select("tree", F.col("rank").alias("block"), "way", "levels")
        wanted = requests
        if k:
            wanted = requests.select("tree", F.floor(F.col("rank") / _WIDTH**k).alias("rank")).distinct()
        digit = F.pmod("rank", F.lit(_WIDTH)).cast("int")
        reached = (
            wanted.withColumn("block", F.floor(F.col("rank") / _WIDTH))
            .join(opened, ["tree", "block"])
            .withColumn("way", F.concat("way", _beside(F.col("levels"), digit)))
            .withColumn("digest", F.get(F.get("levels", F.lit(0)), digit))
            .drop("block", "levels")
        )
    return reached


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof (from the bottom up) lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_documents(docs: DataFrame, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``, which holds each document's digest in
    ``leaf``: ``doc`` (all its columns), ``subroot`` (of its group), ``root`` and
    ``proof`` (``before, after`` from the bottom up).

    Rows without a group form the first one; rows without a key come first in
    theirs. Rows that repeat a key are leaves of their own, in the order of
    their digests. An empty table has no root.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "manifest")
    leaves = docs.select(F.struct(*docs.columns).alias("doc"), F.col(group).alias("group"), F.col(key).alias("key"), "leaf")
    # Stored first: sorting into ranges reads its input twice, and making digests reads whole texts.
    leaves.write.parquet(f"{work}/digests")
    leaves = spark.read.parquet(f"{work}/digests")
    rank_leaves(leaves, f"{work}/ordered").write.parquet(f"{work}/leaves")
    leaves = spark.read.parquet(f"{work}/leaves")
    widest = leaves.agg(F.max("width")).first()[0] or 0
    subroots, below = build_trees(leaves, widest, f"{work}/records")

    # The groups' digests are the leaves of one more tree.
    upper = subroots.select(F.col("tree").alias("of"), F.lit(0).alias("group"), F.col("tree").alias("key"), F.col("digest").alias("leaf"))
    rank_leaves(upper, f"{work}/subroots").write.parquet(f"{work}/upper")
    upper = spark.read.parquet(f"{work}/upper")
    roots, above = build_trees(upper, upper.count(), f"{work}/upper-records")

    nothing = F.array().cast("array<struct<before:string,after:string>>")
    tops = descend(roots.withColumn("way", nothing), above, upper.select("tree", "rank", "of", "leaf"))
    tops = tops.join(roots.select("tree", F.col("digest").alias("root")), "tree")
    tops = tops.select(F.col("of").alias("tree"), F.col("leaf").alias("subroot"), "root", "way")
    found = descend(tops.select("tree", F.col("subroot").alias("digest"), "way"), below, leaves.select("tree", "rank", "doc"))
    return found.join(tops.drop("way"), "tree").select("doc", "subroot", "root", F.reverse("way").alias("proof"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, proof and the root it leads to, where one in seven
    documents was tampered with after the manifest was made: its length is off by one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(*LEAF_COLUMNS)
    columns = [F.col(c) for c in LEAF_COLUMNS]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = [F.col("n_chars") + F.when(tampered, 1).otherwise(0) if c == "n_chars" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select("doc_id", "lang", leaf_digest(*columns).alias("leaf"), leaf_digest(*changed).alias("now"))
    beside = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return (
        prove_documents(leaves)
        .withColumn("folded_root", fold(F.col("doc.now"), F.col("proof")))
        .select(
            "doc.doc_id",
            "doc.leaf",
            "subroot",
            "root",
            F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
