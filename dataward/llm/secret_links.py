"""Secrets in texts: certain ones by form, weak ones by what stands beside them.

Some strings are secrets by their form. Others (an account name, a random
string, an address) mean little alone but together make a working credential.
Weak candidates are therefore joined with the other parts around them, and
reported only where the complementary parts occur within ``SCOPE`` characters.
One string plays one role: a random string that is given as an account name does
not make a pair with itself.

Texts are searched once. Only the lengths of matches and of the gaps between
them go on, so neither texts nor secrets are ever shuffled or stored. The join
works on stretches of ``SCOPE`` characters: of each stretch and role it needs the
first start and last end only, so it grows with the candidates, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataward.session import new_run_dir

SCOPE = 200

#: Kind: pattern, the group whose length counts, its least length, and the part's role.
CERTAIN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "account": (r"""(?i)(?<![a-z0-9])(client|account|user|login|access_?key)(_?id|_?name)?["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 3, 3, "identifier"),
    "random": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20, "secret"),
    "endpoint": (r"""(?i)(?<![a-z0-9])(https?|jdbc:[a-z]+|s3|ftp)://[^\x00-\x20"'<>]+""", 0, 8, "endpoint"),
}
#: What must stand near a weak part of each role.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}

_KINDS = {**CERTAIN, **WEAK}
#: Which role a string plays if it matches as several kinds: that of the first.
PRECEDENCE = ("access", "assign", "hex", "account", "random")


def _lengths(text: Column, pattern: str, group: int) -> Column:
    """For each match, the length of the gap before it, its own, and its group's."""
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    lengths = F.transform(F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("g"), found.alias("m"), values.alias("v")), _row)
    return F.when(F.regexp_like(text, F.lit(pattern)), lengths)


def _row(x: Column) -> Column:
    return F.struct(F.length(x["g"]).alias("gap"), F.length(x["m"]).alias("length"), F.length(x["v"]).alias("value"))


def _spans(matches: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of all long enough matches."""
    each = matches.select("row", F.explode(F.map_filter("found", lambda _, v: v.isNotNull())).alias("kind", "found"))
    each = each.select("row", "kind", F.posexplode("found").alias("i", "m")).select("row", "kind", "i", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.create_map(*[F.lit(x) for kind, (_, _, n, _) in _KINDS.items() for x in (kind, n)])
    return (
        each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where(F.col("value") >= least[F.col("kind")])
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _stretches(spans: DataFrame, apart: int) -> DataFrame:
    """``spans`` with ``group``: from 1 in each row, the next wherever a span
    starts ``apart`` characters or more after the end of all before."""
    before = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("start") - F.max("end").over(before) >= apart, F.lit(True)).cast("int")
    return spans.withColumn("opens", opens).withColumn("group", F.sum("opens").over(so_far)).drop("opens")


def _parts(spans: DataFrame) -> DataFrame:
    """``spans`` with their ``role``; of those that overlap, the first by
    precedence. Endpoints stay, as they may hold the other parts."""
    strings = _stretches(spans.where("kind <> 'endpoint'"), 0)
    place = F.array_position(F.array(*map(F.lit, PRECEDENCE)), F.col("kind"))
    chosen = strings.groupBy("row", "group").agg(F.min(F.struct(place.alias("place"), "start", "end", "kind")).alias("part"))
    roles = F.create_map(*[F.lit(x) for kind, (_, _, _, role) in _KINDS.items() for x in (kind, role)])
    parts = chosen.select("row", "part.kind", "part.start", "part.end").unionByName(spans.where("kind = 'endpoint'"))
    return parts.withColumn("role", roles[F.col("kind")])


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans whose complementary parts all occur within the scope."""
    parts = _parts(spans)
    first, last = F.floor(F.col("start") / SCOPE), F.floor((F.col("end") - 1) / SCOPE)
    touched = (
        parts.select("row", F.col("role").alias("other"), "start", "end", F.explode(F.sequence(first, last)).alias("stretch"))
        .groupBy("row", "other", "stretch")
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    # Parts in a stretch that the span touches are always near; of the stretches beside it, the nearest part decides.
    near = (F.col("first") - F.col("end") <= SCOPE) & (F.col("start") - F.col("last") <= SCOPE)
    needed = F.create_map(*[x for role, others in COMPLEMENTS.items() for x in (F.lit(role), F.array(*map(F.lit, others)))])
    return (
        parts.where(F.col("kind").isin(*WEAK))
        .withColumn("stretch", F.explode(F.sequence(first - 1, last + 1)))
        .join(touched, ["row", "stretch"])
        .where(near)
        .groupBy("row", "kind", "start", "end", "role")
        .agg(F.collect_set("other").alias("others"))
        .where(F.size(F.array_except(needed[F.col("role")], "others")) == 0)
        .select("row", "kind", "start", "end")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``start, end, kind, group`` by start and then kind, in characters, ``end``
    exclusive. Certain kinds are always reported, weak kinds if linked. Spans of
    one ``group`` belong together: each is within the scope of the next.

    Null and empty texts have no spans. Rows are told apart by a number of
    their own, so repeated ids keep separate results.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.create_map(*[x for kind, (pattern, group, _, _) in _KINDS.items() for x in (F.lit(kind), _lengths(text, pattern, group))])
    work = new_run_dir(spark, "secrets")
    docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found")).write.parquet(f"{work}/matches")
    matches = spark.read.parquet(f"{work}/matches")
    _spans(matches).write.parquet(f"{work}/spans")
    spans = spark.read.parquet(f"{work}/spans")
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(_KINDS) for x in (kind, i)])
    reported = spans.where(F.col("kind").isin(*CERTAIN)).union(_linked(spans))
    span = F.struct("start", order[F.col("kind")].alias("place"), "end", "kind", "group")
    by_row = _stretches(reported, SCOPE + 1).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return matches.select("doc_id", "row").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    counts = [_count(kind) for kind in CERTAIN]
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(certain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.array_join(F.col("spans.group").cast("array<string>"), ",").alias("span_groups"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
