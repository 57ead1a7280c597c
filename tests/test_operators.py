from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dataward.operators import relational as rel
from dataward.operators.dedup import flag_winners, pick_winners
from dataward.operators.ids import with_increasing_ids
from dataward.operators.keys import insert_missing, upsert
from dataward.session import new_run_dir
from dataward.sources.versions import AppendLog, VersionedTable, load_table

ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),  # key, with a hot value and NULL
        st.one_of(st.none(), st.sampled_from(["a@b", "ab", ""])),
        st.one_of(st.none(), st.sampled_from(["5321234567", "12", "+90 532 123 45 67"])),
    ),
    min_size=1,
    max_size=40,
)


def brute_force_winners(rows):
    best = {}
    for seq, (key, email, phone) in enumerate(rows):
        rank = (email is not None and "@" in email, phone is not None and sum(ch.isdigit() for ch in phone) >= 10, seq)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, seq)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_winners_match_brute_force_whatever_the_partitioning(spark, rows, parts):
    data = [(seq, key, email, phone) for seq, (key, email, phone) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key int, email string, phone string").repartition(parts)
    prefs = [F.col("email").contains("@"), F.length(F.regexp_replace("phone", "[^0-9]", "")) >= 10]
    winners = pick_winners(df, ["key"], prefs, "seq")
    got = {r.key: r.winner for r in winners.collect()}
    assert got == brute_force_winners(rows)
    sizes = {r.key: r.group_rows for r in winners.collect()}
    assert sum(sizes.values()) == len(rows)
    flagged = flag_winners(df, winners, "seq").collect()
    assert sum(r.is_winner for r in flagged) == len(got)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(st.integers(0, 20), st.text(max_size=3), max_size=10),
    source=st.dictionaries(st.integers(0, 20), st.text(max_size=3), max_size=10),
)
def test_upsert_and_insert_missing_laws(spark, target, source):
    t = spark.createDataFrame(list(target.items()) or [], "k int, v string")
    s = spark.createDataFrame(list(source.items()) or [], "k int, v string")
    once = upsert(t, s, ["k"])
    assert dict(once.collect()) == {**target, **source}
    assert sorted(upsert(once, s, ["k"]).collect()) == sorted(once.collect())
    kept = insert_missing(t, s, ["k"])
    assert dict(kept.collect()) == {**source, **target}
    assert sorted(insert_missing(kept, s, ["k"]).collect()) == sorted(kept.collect())


def test_relational_helpers(spark):
    df = spark.createDataFrame(
        [(1, "x", 5.0), (1, "y", None), (2, "z", 1.0), (None, "w", 2.0), (2, "q", 3.0), (2, "q", 3.0)],
        "k int, s string, v double",
    )
    dup = {r.k: (r.row_count, r.surplus_total) for r in rel.duplicate_keys(df, ["k"]).collect()}
    assert dup == {1: (2, 3), 2: (3, 3)}
    counts = df.agg(*rel.count_where(big=F.col("v") > 2, none=F.col("v").isNull())).first()
    assert (counts.big, counts.none) == (3, 1)
    m = df.agg(*rel.measure_where(F.col("v"), F.col("k") == 2, "two")).first()
    assert (m.two_mean, m.two_total, m.two_share) == (7.0 / 3, 7.0, 50.0)
    firsts = {r.k: r.s for r in rel.distinct_on(df, ["k"], ["v", "s"], descending=True).collect()}
    assert firsts == {1: "x", 2: "q", None: "w"}
    ordered = [r.v for r in rel.sort_rows(df, "v").collect()]
    assert ordered[-1] is None and ordered[:-1] == sorted(ordered[:-1])
    assert [r.v for r in rel.sort_rows(df, "v", descending=True).collect()][0] is None
    assert [r.v for r in rel.top_k(df, [F.col("v").desc_nulls_last()], 2).collect()] == [5.0, 3.0]
    scalar = rel.attach_scalar(df, df.agg(F.max("v").alias("top"))).select("top").distinct().collect()
    assert scalar[0].top == 5.0


def test_ids_and_versions(spark):
    df = spark.range(0, 1000).repartition(7)
    ids = with_increasing_ids(df, 500, "rid")
    assert ids.select("rid").distinct().count() == 1000 and ids.agg(F.min("rid")).first()[0] >= 500
    root = new_run_dir(spark, "versions")
    declared = spark.createDataFrame([], "a long, b string").schema
    entry = load_table(spark, spark.createDataFrame([("7", 1)], "b string, a int"), root, declared)
    table = VersionedTable(spark, root)
    assert entry["version"] == 1 and table.read().dtypes == [("a", "bigint"), ("b", "string")]
    log = AppendLog(spark, new_run_dir(spark, "log"))
    log.append(spark.range(3)), log.append(spark.range(2))
    assert log.read().count() == 5 and [c["version"] for c in log.commits()] == [1, 2]


def test_arrival_order_follows_files_then_rows(spark):
    from dataward.sources.landing import stage_raw

    folder = new_run_dir(spark, "landing_order")
    for i, rows in enumerate([[(1, "a"), (2, None)], [(3, "c")], [(4, "d"), (4, "d"), (5, "e")]]):
        spark.createDataFrame(rows, "n int, s string").coalesce(1).write.parquet(f"{folder}/part={i}")
    feed = spark.read.parquet(f"{folder}/part=*")
    landed = stage_raw(feed, ["n", "s"]).orderBy("arrival_seq").collect()
    assert [(r.n, r.s) for r in landed] == [("1", "a"), ("2", None), ("3", "c"), ("4", "d"), ("4", "d"), ("5", "e")]
    assert len({r.arrival_seq for r in landed}) == 6
