"""Corpus operators against brute-force versions, on small rows with odd cases."""

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from dataward.llm import decontamination, language, licenses, mixing, near_duplicates, quality, secret_links, token_files, toxicity

SPACED = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, doc string"


def sentence(seed, n):
    """Words made up for the test, the same for the same seed."""
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


LONG = sentence(1, 300)
NEAR = LONG.replace(LONG.split()[150], "changed", 1)
PASSAGE = sentence(2, 60)
TEXTS = {
    1: LONG,
    2: NEAR,
    3: LONG,
    4: sentence(3, 80) + " " + PASSAGE,
    5: sentence(4, 90) + " " + PASSAGE + " " + sentence(5, 40),
    6: None,
    7: "",
    8: " \n\t ",
    9: "one two",
    10: "One  two",
    11: "a b c d e f " * 40,
    12: "line one is here\nline one is here\n\nother ### line",
    13: sentence(6, 20_000),
}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row repeated, one without an id, and columns named like results."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i == 4 else f"s{i % 3}", 7, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, 7, "x")], SCHEMA)


def shingles(text):
    words = SPACED.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets, smallest = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: (len(sets[i]), smallest[i]) for i in texts}


def test_near_duplicates(spark, docs, sf001):
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(TEXTS)
    assert len(found) == len(TEXTS) + 1
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components({r.doc_id: r.text for r in table.collect()})
    kept = near_duplicates.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(set(ids)) == len(ids) == len(TEXTS) + 1 - 3
    assert len({1, 2, 3} & set(ids)) == len({9, 10} & set(ids)) == 1


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rows = spark.createDataFrame([(1, LONG), (1, PASSAGE), (2, LONG), (None, LONG), (None, "own words"), (None, "own words")], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(rows).collect()
    assert sorted(r.text for r in kept) == sorted([LONG, PASSAGE, "own words"])


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.drop_near_duplicates(docs.where("doc_id in (5, 6, 7, 12)")).count() == 4


def test_corpus_drops_copies_from_four_fifths_on(spark):
    words = LONG.split()
    for i in range(20, 300, 50):
        words[i] = "changed"
    first, second = shingles(LONG), shingles(" ".join(words))
    assert 0.8 <= len(first & second) / len(first | second) < 0.85
    rows = spark.createDataFrame([(1, LONG), (2, " ".join(words)), (3, PASSAGE)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, rows, "").collect()} in ({1, 3}, {2, 3})


def test_decontamination(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "One, two"), (2, None), (3, "...")], "item_id long, text string")
    hits = {r.doc.doc_id: r.hits for r in decontamination.find_benchmark_text(docs, items).collect()}
    assert hits[4].ranges == [80, 140] and hits[5].ranges == [90, 150] and hits[5]["items"] == ["1"]
    assert hits[9]["items"] == ["2"] and hits[6].n_words == 0 and not hits[1].ranges
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {None, *TEXTS} - {4, 5, 9, 10}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_decontamination_in_blocks(docs, spark, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in TEXTS.items()], "item_id long, text string")
    whole = decontamination.find_benchmark_text(docs, items).select("doc.doc_id", "hits").collect()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 60_000)
    assert sorted(map(str, decontamination.find_benchmark_text(docs, items).select("doc.doc_id", "hits").collect())) == sorted(map(str, whole))


def test_byte_coding_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.decompress(*token_files.compress(numbers[:n]))[:n].tolist() == numbers[:n].tolist()


def test_token_files(docs):
    from os import environ

    encoder = token_files.PieceEncoder(f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    odd = ["<|endoftext|> Hi", "H̱ello it's WE'LL 'tis b'reX", "ΟΔΟΣ σας", "a\xa0b C\x1cd", "x1y22,,..;'dog' don't", *TEXTS.values()]
    whole = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in odd], add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(odd))] == whole
    start = 0
    for r in sorted(token_files.token_corpus(docs).collect(), key=lambda r: r.start):
        text = TEXTS.get(r.doc_id, "no id here") or ""
        expected = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(expected), expected)
        start += r.n_tokens
    assert token_files.token_corpus(docs.limit(0)).count() == 0


def test_quality_counts(docs):
    for r in quality.judge_documents(docs).collect():
        text = r.doc.text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)} if len(set(windows)) < len(windows) else set()
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_mixing(spark, docs, sf01):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 300 and targets["c"] == 30 and targets[None] == 0 and targets["b"] == pytest.approx(780)
    plan = mixing.mixing_plan(spark, sf01).collect()
    assert all(r.taken <= 3 * r["size"] for r in plan)
    taken = Counter()
    for r in plan:
        taken[r.source_size, r.target] += r.taken
    longest = max(r["size"] for r in plan)
    assert all(abs(words - target) <= longest for (_, target), words in taken.items())
    assert sorted(plan) == sorted(mixing.mixing_plan(spark, sf01).collect())
    assert mixing.mix_sources(docs).columns == docs.columns


def test_secrets(spark):
    # Credentials made up for the test.
    key, random = "AKIA" + "Q7" * 10, "Zx9" * 8
    texts = [f"é token = 'abcdef12' {key}", f"login: maria {random} https://db.test/x", f"{random} alone", "login: maria", "token: token :abcdefgh", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secret_links.find_secrets(rows).collect()}
    assert found[0] == [("assign", "token = 'abcdef12"), ("access", key)]
    assert found[1] == [("account", "login: maria"), ("random", random), ("endpoint", "https://db.test/x")]
    assert all(found[i] == [] for i in range(2, 7))


def test_secrets_beside_long_ones(spark):
    # Credentials made up for the test.
    long = "Zx9" * 150
    texts = [f"{long} login: maria", f"login: maria {long}", f"https://db.test/x {long} login: maria", f"{long}{' ' * 201}login: maria", f"{long}{' ' * 200}login: maria"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_links.find_secrets(rows).collect()}
    assert found == {0: ["random", "account"], 1: ["account", "random"], 2: ["random", "account"], 3: [], 4: ["random", "account"]}


def test_licenses(spark):
    texts = ["Some text. Released under the MIT License.", "released under an old MIT license and MIT alone", "commit", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc.doc_id: r.notices for r in licenses.find_licenses(rows).collect()}
    assert [(n.license, n.coverage, n.start, n.end) for n in found[0]] == [("MIT", 1.0, 2, 7)]
    assert [n.license for n in found[1]] == ["MIT"] and not found[2] and not found[3] and not found[4]
    assert licenses.align(b"x a b c y".split(), b"a b q c".split()) == [(1, 0), (2, 1), (3, 3)]


def license_names(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: [n.license for n in r.notices] for r in licenses.find_licenses(rows).collect()}
    return [found[i] for i in range(len(texts))]


def test_license_families(spark):
    expected = {
        "Prose. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Released under the ISC License": ["ISC"],
        "released under the Unlicense": ["Unlicense"],
        "Licensed under MIT or Apache-2.0": ["MIT", "Apache-2.0"],
        "under construction near the MIT campus": [],
    }
    assert license_names(spark, expected) == list(expected.values())


def test_license_texts_and_versions(spark):
    text = {name: words for name, words, _ in licenses.TEXTS}
    named = {
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "The MIT License (MIT) Copyright 2020 A. Person " + text["MIT"]: "MIT",
        text["MIT"].replace("hereby", "").replace("publish", "print"): "MIT",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.": "BSD",
    }
    expected = [[x] for x in [*named.values(), *text]]
    assert license_names(spark, [*named, *(f"{PASSAGE} {words} {LONG}" for words in text.values())]) == expected


def test_held_out_language(spark, sf01):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    held_out = [r for r in language.document_languages(spark, sf01).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in held_out)
    assert np.mean([known[r.doc_id] == r.lang_pred for r in held_out]) > 0.95


def test_held_out_toxicity(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    models = toxicity.fit_chain(labelled.where("doc_id % 4 != 0"), ["quality", "toxic"])
    scored = [(r.probabilities[1] >= toxicity.TOXIC, r.doc.toxic) for r in toxicity.predict_chain(labelled.where("doc_id % 4 = 0"), models).collect()]
    assert np.mean([found for found, toxic in scored if toxic]) > 0.8
    assert np.mean([found for found, toxic in scored if not toxic]) < 0.02


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, t) for i, t in enumerate(["½ ² 7 _", "...", None, "", "der Hund"])]
    found = language.predict_language(spark.createDataFrame(rows, "doc_id long, text string"), {"en": b"the dog", "de": b"der hund"}).collect()
    assert [r.language.best for r in found] == [None, None, None, None, "de"]


def test_nothing_is_toxic_without_labels(spark, docs):
    labelled = spark.createDataFrame([], "text string, quality int, toxic int")
    for known in (labelled, spark.createDataFrame([("a b", 1, 0), (None, None, 1)], labelled.schema)):
        models = toxicity.fit_chain(known, ["quality", "toxic"])
        assert all(r.probabilities[1] < 0.01 for r in toxicity.predict_chain(docs, models).collect())


def test_classifiers_take_odd_rows(docs):
    found = language.predict_language(docs, {"en": b"the of and", "de": b"der die und"}).collect()
    assert all(r.language.best is None for r in found if r.doc.doc_id in (6, 7, 8))
    model = toxicity.LinearModel(np.zeros(1 << toxicity.FEATURE_BITS), np.zeros(0), 0.0)
    assert all(r.probabilities == [0.5] for r in toxicity.predict_chain(docs, [model]).collect())
