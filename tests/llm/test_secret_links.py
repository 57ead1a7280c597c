"""Which strings are linked to a credential, and the places of certain secrets."""

import hashlib
import re

from dataward.llm import secret_links

# Credentials made up for the tests.
RANDOM = "Zx9" * 8
OTHER = "Qw7" * 8
HEX = "0af3" * 8
FAR = " " * 201


def find(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.kind, s.group) for s in r.spans] for r in secret_links.find_secrets(rows).collect()}


def test_a_string_is_no_partner_of_its_own(spark):
    texts = [
        f"login: {RANDOM}",
        f"login: {RANDOM} {OTHER}",
        f"login: {HEX}",
        f"https://db.test/x login: {RANDOM}",
        f"https://db.test/x token: AKIA{'Q7' * 10}",
        f"https://db.test/?login=maria&key={RANDOM}",
    ]
    found = {i: [kind for kind, _ in spans] for i, spans in find(spark, texts).items()}
    assert found == {0: [], 1: ["account", "random"], 2: ["hex"], 3: [], 4: ["assign", "access"], 5: ["endpoint", "account", "random"]}


def test_groups_name_what_belongs_together(spark):
    pair = f"login: maria {RANDOM}"
    found = find(spark, [f"{pair}{FAR}{pair} https://db.test/x{FAR}{HEX}", None, ""])
    assert found == {0: [("account", 1), ("random", 1), ("account", 2), ("random", 2), ("endpoint", 2), ("hex", 3)], 1: [], 2: []}


def plain_spans(text):
    """Certain secrets by three searches with Python's own expressions."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(s for _, _, s in sorted(spans))


def test_certain_secrets_of_all_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    report = secret_links.secret_report(spark, odd).collect()
    assert len(report) == len(texts)
    assert {r.doc_id: r.base_sha256 for r in report} == {i: hashlib.sha256(plain_spans(t).encode()).hexdigest() for i, t in texts.items()}


def test_no_documents(spark):
    assert secret_links.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
