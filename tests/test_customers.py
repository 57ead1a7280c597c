import datetime as dt

import pytest
from pyspark.sql import functions as F

from dataward.functions import cleanse
from dataward.operators.components import connected_components
from dataward.plans import customers as c
from dataward.session import new_run_dir
from dataward.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows

STAGING_SCHEMA = SCHEMAS["customer_staging"]


def staging_rows(spark, rows):
    """Build staging rows: (arrival_seq, batch_id, id, name, email, phone, birth, registered, gender, status)."""
    return spark.createDataFrame(rows, STAGING_SCHEMA)


# People, addresses and numbers made up for these tests.
SEED = [
    (1, 1, "401", "Selin  Aktaş", "selin@posta.com", "05367418529", "1984-09-30", "2017-02-11", "K", "aktif"),
    (2, 1, "401", "Selin Aktas", "s.aktas@posta.com", "05367418529", "1984-09-30", "2017-02-11", "K", "aktif"),
    (3, 1, "402", "defne ulusoy", "DEFNE@Posta.com", "+90 543 618 27 39", "07.11.1987", "2018/06/21", "Kadin", "Pasif"),
    (4, 1, "403", "Kerem Tunca", None, "5447203816", "1979/08/23", "soon", "m", "x"),
    (5, 1, "403", "Kerem Tunca", "kerem@posta.com", "77", "1979/08/23", "2015-10-05", "m", "aktif"),
    (6, 1, "404", "  ÜLKÜ  AKINCI ", "ulku-posta", "40 17", "1996-02-31", "2023.11.09", None, None),
    (7, 1, "404", "Ülkü Akıncı", None, "0546 802 93 15", "unknown", "2023.40.40", "k", "pasif"),
    (8, 1, None, "Without Id", "w@posta.com", "05361900001", None, None, None, None),
    (9, 1, "405", None, "v@posta.com", "05361900002", None, None, None, None),
    (10, 1, "406", "   ", "u@posta.com", "05361900003", None, None, None, None),
    (11, 1, "B77", "Letter Id", "t@posta.com", "05361900004", None, None, None, None),
    (12, 1, "09", "Nine Zero", "nine@posta.com", None, "09/17/1971", "22-03-2012", "Kadın", "aktif_uye"),
    (13, 1, " 9 ", "Nine Padded", None, None, None, None, "FEMALE", "PASIF"),
    (14, 1, "408", "İdil Ilgaz", " idil@posta.com", "905067391482", "1992-12-12", "2014-04-14", "f", "AKTIF"),
    (15, 1, "409", "anne-marie d'arc", "AM@posta.com\n", "(0547) 316-82-05 ext", "1992-12-12\n", "2014-04-14", "erkek", "aktif"),
    (19, 1, "420", "Early Mail", "early@posta.com", None, None, None, None, None),
    (20, 1, "420", "Early Mail", None, "05368812244", None, None, None, None),  # later, but no '@'
    (21, 1, "421", "Early Phone", None, "0536 404 17 26", None, None, None, None),
    (22, 1, "421", "Early Phone", "no-at-sign", "77", None, None, None, None),  # later, short phone
    (16, 2, "401", "Selin Aktaş", None, None, None, None, "k", "pasif"),
    (17, 2, "410", "Second Batch", "second@posta.com", "05361900005", "2001-07-08", "2022-09-10", "k", "aktif"),
    (18, 2, None, None, None, None, None, None, None, None),
]


def test_cleansing_rules(spark):
    df = staging_rows(spark, SEED)
    out = {
        r.arrival_seq: r
        for r in df.select(
            "arrival_seq",
            cleanse.clean_id(F.col("customer_id")).alias("id"),
            cleanse.clean_name(F.col("full_name")).alias("name"),
            cleanse.clean_email(F.col("email"), F.col("full_name")).alias("email"),
            cleanse.clean_phone(F.col("phone")).alias("phone"),
            cleanse.parse_date_any(F.col("birth_date"), "1900-01-01").alias("birth"),
            cleanse.parse_date_any(F.col("registered_on"), "2026-01-01").alias("reg"),
            cleanse.map_gender(F.col("gender")).alias("gender"),
            cleanse.map_status(F.col("status")).alias("status"),
        ).collect()
    }
    assert out[1].name == "Selin Aktaş" and out[1].phone == "+905367418529"
    assert out[3].email == "defne@posta.com" and out[3].phone == "+905436182739" and out[3].gender == "Kadın"
    assert out[3].birth == dt.date(1987, 11, 7) and out[3].reg == dt.date(2018, 6, 21)
    assert out[4].reg == dt.date(2026, 1, 1) and out[4].status == "Aktif" and out[4].phone == "+905447203816"
    assert out[6].name == "Ülkü Akinci" and out[6].phone == "+900000000000"
    assert out[6].email == "ulkuakinci@kutuphane.com"
    assert out[6].birth == dt.date(1900, 1, 1) and out[6].reg == dt.date(2026, 1, 1)
    assert (out[6].gender, out[6].status) == ("Erkek", "Aktif")
    assert out[7].birth == dt.date(1900, 1, 1) and out[7].reg == dt.date(2026, 1, 1)
    assert out[11].id is None and out[12].id == 9 and out[13].id == 9
    assert out[12].birth == dt.date(1971, 9, 17) and out[12].reg == dt.date(2012, 3, 22)
    assert (out[12].gender, out[12].status) == ("Kadın", "Aktif")
    assert (out[13].gender, out[13].status) == ("Kadın", "Pasif")
    assert out[14].email == "idililgaz@kutuphane.com" and out[14].phone == "+905067391482"
    assert out[15].name == "Anne-Marie D'Arc" and out[15].email == "anne-maried'arc@kutuphane.com"
    assert out[15].phone == "+905473168205" and out[15].birth == dt.date(1900, 1, 1)


def test_cleaning_is_idempotent(spark):
    df = staging_rows(spark, SEED).select(cleanse.clean_name(F.col("full_name")).alias("n"), "gender", "status")
    twice = df.select(
        "n",
        cleanse.clean_name(F.col("n")).alias("n2"),
        cleanse.map_gender(cleanse.map_gender(F.col("gender"))).alias("g2"),
        cleanse.map_gender(F.col("gender")).alias("g1"),
    ).collect()
    for r in twice:
        assert r.n == r.n2 and r.g1 == r.g2


def test_batch_classification(spark):
    df = staging_rows(spark, SEED).where("batch_id = 1")
    rows = {r.arrival_seq: r for r in c.classify(df).collect()}
    assert rows[2].is_winner and rows[1].discard_reason == c.REASON_DUPLICATE
    assert rows[5].is_winner and not rows[4].is_winner  # e-mail beats a later arrival
    assert rows[7].is_winner and not rows[6].is_winner  # phone decides when neither has '@'
    assert rows[8].discard_reason == c.REASON_MISSING_ID
    assert rows[11].discard_reason == c.REASON_MISSING_ID
    assert rows[9].discard_reason == c.REASON_MISSING_NAME and rows[10].discard_reason == c.REASON_MISSING_NAME
    assert rows[12].is_winner and rows[13].discard_reason == c.REASON_DUPLICATE  # '09' and ' 9 ' collide
    assert rows[19].is_winner and not rows[20].is_winner  # an earlier row wins on e-mail
    assert rows[21].is_winner and not rows[22].is_winner  # an earlier row wins on phone
    winners = sum(r.is_winner for r in rows.values())
    discards = sum(r.discard_reason is not None for r in rows.values())
    assert winners + discards == len(rows) == 19 and winners == 9


def test_loader_batches_replay_and_rebuild(spark):
    staging = staging_rows(spark, SEED)
    loader = c.CustomerLoader(spark, new_run_dir(spark, "test_loader"))
    loader.load(staging)
    table = {r.customer_id: r for r in loader.table.read().collect()}
    assert len(table) == 10
    assert table[401].email == "selinaktas@kutuphane.com" and table[401].status == "Pasif"  # later batch wins
    discards = loader.discards.read().collect()
    assert len(discards) == 10 + 1
    assert max(d.discard_id for d in discards if d.batch_id == 1) < min(d.discard_id for d in discards if d.batch_id == 2)
    # Replaying a done batch changes nothing.
    versions = len(loader.table.commits())
    loader.apply_batch(staging.where("batch_id = 2"), 2)
    assert len(loader.table.commits()) == versions and loader.discards.read().count() == 11
    rebuilt = sorted(tuple(r) for r in c.rebuild_customers(staging).collect())
    assert rebuilt == sorted(tuple(r) for r in loader.table.read().collect())
    report = loader.violations_of(loader.table.latest())
    expected = c.check_constraints(loader.table.read(), c.CUSTOMER_CONSTRAINTS).collect()
    assert sorted(tuple(r) for r in report.select("customer_id", "rule").collect()) == sorted(tuple(r) for r in expected)


def test_empty_batch_changes_nothing(spark):
    staging = staging_rows(spark, SEED)
    loader = c.CustomerLoader(spark, new_run_dir(spark, "empty_batch"))
    loader.load(staging, [1])
    before = sorted(tuple(r) for r in loader.table.read().collect())
    loader.apply_batch(staging.where("batch_id = 99"), 99)
    assert sorted(tuple(r) for r in loader.table.read().collect()) == before
    assert loader.discards.read().where("batch_id = 99").count() == 0


def test_loader_equals_rebuild_on_odd_rows(spark, odd):
    staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{odd}/customer_staging.parquet")
    loader = c.CustomerLoader(spark, new_run_dir(spark, "test_loader_odd"))
    loader.load(staging)
    got = sorted(tuple(r) for r in loader.table.read().collect())
    assert got == sorted(tuple(r) for r in c.rebuild_customers(staging).collect())
    per_batch = {r.batch_id: r["count"] for r in staging.groupBy("batch_id").count().collect()}
    discards = {r.batch_id: r["count"] for r in loader.discards.read().groupBy("batch_id").count().collect()}
    winners = {r.batch_id: r["count"] for r in c.classify(staging).where("is_winner").groupBy("batch_id").count().collect()}
    for b, n in per_batch.items():
        assert n == discards.get(b, 0) + winners.get(b, 0)


def test_initial_load_blocks_on_email_collision(spark):
    # Made-up namesakes without e-mail addresses.
    rows = [
        (1, 1, "1", "Ali Veli", None, None, None, None, None, None),
        (2, 1, "2", "Ali Veli", None, None, None, None, None, None),  # namesake: same generated e-mail
    ]
    loader = c.CustomerLoader(spark, new_run_dir(spark, "test_block"), block_on_email_collision=True)
    result = loader.apply_batch(staging_rows(spark, rows), 1)
    assert result.get("blocked") and loader.table.latest() is None
    assert loader.table.read_staged(result["folder"]).count() == 2


def test_batch_summary_law(spark, sf01):
    for r in c.customer_batch_summary(spark, sf01).collect():
        assert r.staged_rows == r.missing_id + r.missing_name + r.duplicates + r.inserted + r.updated


def test_constraints(spark):
    # Made-up customer rows breaking one or more rules.
    rows = [
        (1, "A", "a@x.com", "+905321234567", dt.date(2000, 1, 1), dt.date(2020, 1, 1), "Erkek", "Aktif"),
        (2, "B", "a@x.com", "+9053212345678901", None, dt.date(2020, 1, 1), "X", None),
        (2, "C", "c@x.com", "+905321234567", dt.date(2000, 1, 1), dt.date(2020, 1, 1), "Kadın", "Pasif"),
    ]
    df = spark.createDataFrame(rows, c.CUSTOMER_SCHEMA)
    got = sorted(tuple(r) for r in c.check_constraints(df, c.CUSTOMER_CONSTRAINTS).collect())
    assert got == sorted(
        [
            (1, "unique:email"),
            (2, "unique:email"),
            (2, "primary_key"),
            (2, "length:phone"),
            (2, "not_null:birth_date"),
            (2, "not_null:status"),
            (2, "check:gender"),
        ]
    )


@pytest.mark.parametrize(
    "name,sql",
    [
        ("customer_staging_profile", c.CUSTOMER_STAGING_PROFILE_SQL),
        ("customer_golden_records", c.CUSTOMER_GOLDEN_RECORDS_SQL),
        ("clean_customer_ids", c.CLEAN_CUSTOMER_IDS_SQL),
        ("clean_customer_emails", c.CLEAN_CUSTOMER_EMAILS_SQL),
        ("clean_customer_phones", c.CLEAN_CUSTOMER_PHONES_SQL),
        ("parse_customer_dates", c.PARSE_CUSTOMER_DATES_SQL),
        ("map_customer_categories", c.MAP_CUSTOMER_CATEGORIES_SQL),
        ("customer_batch_summary", c.CUSTOMER_BATCH_SUMMARY_SQL),
        ("clean_customer_names", c.CLEAN_CUSTOMER_NAMES_SQL),
        ("final_customers", c.CUSTOMER_TABLE_SQL),
        ("customer_initial_load", c.CUSTOMER_INITIAL_LOAD_SQL),
        ("customer_production_profile", c.CUSTOMER_PRODUCTION_PROFILE_SQL),
        ("customer_quality_comparison", c.CUSTOMER_QUALITY_COMPARISON_SQL),
        ("customer_first_rows", c.CUSTOMER_FIRST_ROWS_SQL),
        ("customer_constraint_violations", c.CUSTOMER_CONSTRAINT_VIOLATIONS_SQL),
    ],
)
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, name, sql, where):
    data_dir = request.getfixturevalue(where)
    assert_same_rows(getattr(c, name)(spark, data_dir), data_dir, sql)


def test_profiles_and_comparison(spark, sf01):
    comparison = {r.measure: r for r in c.customer_quality_comparison(spark, sf01).collect()}
    staged = spark.read.parquet(f"{sf01}/customer_staging.parquet")
    assert comparison["total_rows"].before_value == staged.count()
    final = c.final_customers(spark, sf01)
    assert comparison["total_rows"].after_value == final.count()
    assert comparison["surplus_duplicate_ids"].after_value == 0
    assert comparison["bad_phones"].after_value == 0


def test_first_rows_sorted(spark, sf01):
    ids = [r.customer_id for r in c.customer_first_rows(spark, sf01).collect()]
    assert ids == sorted(ids) and len(ids) == 5
    assert ids == [r.customer_id for r in c.final_customers(spark, sf01).orderBy("customer_id").limit(5).collect()]


def test_distinct_estimate_close(spark, sf01):
    staged = spark.read.parquet(f"{sf01}/customer_staging.parquet")
    exact = {
        r.batch_id: r
        for r in staged.groupBy("batch_id")
        .agg(
            F.count_distinct(cleanse.clean_id(F.col("customer_id"))).alias("ids"),
            F.count_distinct(F.when(cleanse.email_is_valid(F.col("email")), F.lower("email"))).alias("emails"),
        )
        .collect()
    }
    for r in c.customer_distinct_estimate(spark, sf01).collect():
        assert abs(r.distinct_ids - exact[r.batch_id].ids) <= 0.05 * exact[r.batch_id].ids
        assert abs(r.distinct_emails - exact[r.batch_id].emails) <= 0.05 * exact[r.batch_id].emails


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (10, "c"), (11, "d"), (12, "d"), (12, "e"), (4, "e"), (5, None)]
    df = spark.createDataFrame(edges, "node int, token string")
    got = {r.node: r.component for r in connected_components(df, "node", "token").collect()}
    token_nodes = {}
    for n, t in edges:
        if t is not None:
            token_nodes.setdefault(t, []).append(n)
    pairs = [(ns[0], n) for ns in token_nodes.values() for n in ns]
    assert got == _union_find(pairs)


def test_identity_clusters_brute_force(spark, odd):
    out = {r.customer_id: r.cluster_id for r in c.customer_identity_clusters(spark, odd).collect()}
    staged = spark.read.schema(STAGING_SCHEMA).parquet(f"{odd}/customer_staging.parquet")
    links = c.identity_links(staged).collect()
    ids = {r.parsed_id for r in c.with_parsed_id(staged).where("parsed_id is not null").select("parsed_id").collect()}
    first = {}
    pairs = [(i, i) for i in ids]
    for r in links:
        first.setdefault(r.token, r.customer_id)
        pairs.append((first[r.token], r.customer_id))
    assert out == _union_find(pairs)


def test_discard_log_values_and_ids(spark, sf01):
    log = c.customer_discard_log(spark, sf01)
    assert_same_rows(log.drop("discard_id"), sf01, c.CUSTOMER_DISCARD_VALUES_SQL)
    assert log.select("discard_id").distinct().count() == log.count()
    bounds = {r.batch_id: (r.lo, r.hi) for r in log.groupBy("batch_id").agg(F.min("discard_id").alias("lo"), F.max("discard_id").alias("hi")).collect()}
    ordered = [bounds[b] for b in sorted(bounds)]
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ordered, ordered[1:]))
    review = c.customer_discard_review(spark, sf01).collect()
    assert [r.discard_id for r in review] == sorted(r.discard_id for r in review)
    assert sum(r.is_latest for r in review) == 3 and all((r.discard_clock is not None) == r.is_latest for r in review)


def test_identity_clusters_brute_force_sf01(spark, sf01):
    out = {r.customer_id: r.cluster_id for r in c.customer_identity_clusters(spark, sf01).collect()}
    staged = spark.read.schema(STAGING_SCHEMA).parquet(f"{sf01}/customer_staging.parquet")
    ids = {r.parsed_id for r in c.with_parsed_id(staged).where("parsed_id is not null").select("parsed_id").collect()}
    first = {}
    pairs = [(i, i) for i in ids]
    for r in c.identity_links(staged).collect():
        first.setdefault(r.token, r.customer_id)
        pairs.append((first[r.token], r.customer_id))
    assert out == _union_find(pairs)


def test_email_collisions_brute_force(spark, sf01):
    got = sorted((r.email, r.customer_id, r.holders) for r in c.customer_email_collisions(spark, sf01).collect())
    table = c.final_customers(spark, sf01).select("email", "customer_id").collect()
    holders = {}
    for r in table:
        if r.email is not None:
            holders.setdefault(r.email, []).append(r.customer_id)
    want = sorted((e, i, len(ids)) for e, ids in holders.items() if len(ids) > 1 for i in ids)
    assert got == want
    sourced = c.rebuild_customers(spark.read.parquet(f"{sf01}/customer_staging.parquet"), with_source=True)
    assert sorted(tuple(r) for r in sourced.select(*c.CUSTOMER_COLUMNS).collect()) == sorted(
        tuple(r) for r in c.final_customers(spark, sf01).collect()
    )


def test_violation_history_matches_each_version(spark, odd):
    history = {(r.version, r.rule): r.violations for r in c.customer_violation_history(spark, odd).collect()}
    assert history and all(v > 0 for v in history.values())
    final_version = max(v for v, _ in history)
    final = c.check_constraints(c.final_customers(spark, odd), c.CUSTOMER_CONSTRAINTS)
    counts = {r.rule: r["count"] for r in final.groupBy("rule").count().collect()}
    assert {rule: n for (v, rule), n in history.items() if v == final_version} == counts


def test_merge_candidates_brute_force(spark, odd):
    got = {r.customer_id: r for r in c.customer_merge_candidates(spark, odd).collect()}
    clusters = {r.customer_id: r.cluster_id for r in c.customer_identity_clusters(spark, odd).collect()}
    names = {r.customer_id: r.full_name for r in c.final_customers(spark, odd).collect()}
    members = {}
    for cid, cl in clusters.items():
        if cid in names:
            members.setdefault(cl, []).append(cid)
    want = {}
    for cl, ids in members.items():
        if len(ids) < 2:
            continue
        counts = {}
        for i in ids:
            counts[names[i]] = counts.get(names[i], 0) + 1
        common = min(counts, key=lambda n: (-counts[n], n is None, n))
        for i in ids:
            want[i] = (cl, common, names[i] == common, len(ids))
    assert {i: (r.cluster_id, r.common_name, r.matches_common, r.cluster_ids) for i, r in got.items()} == want


@pytest.mark.parametrize("where", ["odd", "sf01"])
def test_incremental_reports_equal_full_checks(spark, request, where):
    data_dir = request.getfixturevalue(where)
    staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{data_dir}/customer_staging.parquet")
    loader = c.CustomerLoader(spark, new_run_dir(spark, "incremental_reports"))
    loader.load(staging)
    for entry in loader.table.commits():
        got = sorted(tuple(r) for r in loader.violations_of(entry).select("customer_id", "rule").collect())
        want = sorted(tuple(r) for r in c.check_constraints(loader.table.read(entry["version"]), c.CUSTOMER_CONSTRAINTS).collect())
        assert got == want, entry


def test_check_after_upsert_cases(spark):
    from dataward.operators.constraints import check_after_upsert
    from dataward.operators.keys import upsert

    def table(rows):
        return spark.createDataFrame(
            [(i, "N", e, "+905321234567", dt.date(2000, 1, 1), dt.date(2020, 1, 1), g, "Aktif") for i, e, g in rows],
            c.CUSTOMER_SCHEMA,
        )

    # Made-up customers: 1 and 2 share a@x, 3 and 4 share b@x, 5 has a bad gender.
    previous = table([(1, "a@x", "Erkek"), (2, "a@x", "Erkek"), (3, "b@x", "Kadın"), (4, "b@x", "Erkek"), (5, "c@x", "X")])
    previous_report = c.check_constraints(previous, c.CUSTOMER_CONSTRAINTS)
    # 2 moves away from a@x (resolving it), 6 joins b@x, 5 is fixed, 7 is new and unique.
    changes = table([(2, "z@x", "Erkek"), (6, "b@x", "Kadın"), (5, "c@x", "Kadın"), (7, "d@x", "Kadın")])
    merged = upsert(previous, changes, ["customer_id"])
    full = sorted(tuple(r) for r in c.check_constraints(merged, c.CUSTOMER_CONSTRAINTS).collect())
    got = check_after_upsert(previous, previous_report, changes, merged, c.CUSTOMER_CONSTRAINTS)
    assert sorted(tuple(r) for r in got.collect()) == full
    assert full == [(3, "unique:email"), (4, "unique:email"), (6, "unique:email")]


def test_buckets_follow_customers_not_staging(spark, sf001):
    staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{sf001}/customer_staging.parquet")
    few = c.buckets_for(spark, staging, rows_per_bucket=20)
    many_deliveries = staging
    for _ in range(3):
        many_deliveries = many_deliveries.unionByName(staging)
    assert c.buckets_for(spark, many_deliveries, rows_per_bucket=20) == few > spark.sparkContext.defaultParallelism
    assert c.buckets_for(spark, staging, rows_per_bucket=1, most=11) == 11


def test_a_delta_stores_only_the_parts_it_touches(spark):
    from dataward.plans.customer_records import load_delta
    from dataward.sources.versions import AppendLog, PartedTable

    # Customers made up for the test.
    root = new_run_dir(spark, "parted")
    day = dt.date(2000, 1, 1)
    known = [(i, f"Name {i}", f"n{i}@x.com", "+905321234567", day, day, "Erkek", "Aktif") for i in range(200)]
    table = PartedTable(spark, f"{root}/customers", c.CUSTOMER_SCHEMA, "customer_id", 40)
    table.upsert(spark.createDataFrame(known, c.CUSTOMER_SCHEMA))
    before = table.versions.latest()["parts"]
    rows = [(1, 3, "7", "name  7", "n7@x.com", "5321234567", "2000-01-01", "2000-01-01", "e", "aktif"), (2, 3, "8", "Other", None, None, None, None, None, None), (3, 3, "900", "New", None, None, None, None, None, None), (4, 3, "x", "Nobody", None, None, None, None, None, None)]
    delta = spark.createDataFrame(rows, STAGING_SCHEMA)
    discards = AppendLog(spark, f"{root}/discards", c.DISCARD_SCHEMA)
    report = {r.customer_id: r.change for r in load_delta(table, discards, delta, 9).collect()}
    assert report == {7: "same", 8: "updated", 900: "inserted"} and discards.read().count() == 1
    after = table.versions.latest()["parts"]
    assert 1 <= sum(after[p] != before.get(p) for p in after) <= 2
    found = {r.customer_id: r for r in table.read().collect()}
    assert len(found) == 201 and found[8].full_name == "Other" and tuple(found[3]) == known[3]
    assert {r.change for r in load_delta(table, discards, delta, 10).collect()} == {"same"}
