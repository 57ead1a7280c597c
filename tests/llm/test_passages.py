"""Repeated passages: planted ones, near ones, short phrases and odd rows."""

from pathlib import Path

import numpy as np
import pytest

from dataward.llm import passages
from dataward.session import shared_dir

SCHEMA = "doc_id long, text string, start string"
RNG = np.random.default_rng(5)


def prose(n):
    """Words made up for the test."""
    return [f"w{x}" for x in RNG.integers(0, 20_000, n)]


def found(spark, rows):
    return passages.repeated_passages(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()


@pytest.mark.parametrize("words, changed", [(50, 0), (50, 1), (70, 1)])
def test_near_passages_of_two_documents(spark, words, changed):
    rows, places = [], {}
    for i in range(0, 300, 2):
        passage = prose(words)
        for doc in (i, i + 1):
            before = prose(RNG.integers(0, 300))
            rows.append((doc, " ".join([*before, *passage, *prose(60)])))
            places[doc] = len(before)
            passage = [*passage[: words // 2], *["changed"] * changed, *passage[words // 2 + changed :]]
    result = found(spark, rows)
    hit = {r.doc_id for r in result if r.start <= places[r.doc_id] + 2 and r.end >= places[r.doc_id] + words - 2}
    assert len(hit) >= 0.95 * len(rows)
    assert all(r.same_as // 2 == r.doc_id // 2 for r in result)


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def alike(a, b):
    """Places in ``a`` of passages of fifty words that share 41 of 46 shingles with one in ``b``."""
    a, b = shingles(a), shingles(b)
    others = [set(b[j : j + 46]) for j in range(len(b) - 45)] if set(a) & set(b) else []
    return {i for i in range(len(a) - 45) if any(len(other.intersection(a[i : i + 46])) >= 41 for other in others)}


def edited(words):
    """The words with one changed, added or missing, or as they are."""
    at, kind = RNG.integers(1, len(words)), RNG.integers(4)
    return words if kind == 3 else [*words[:at], *prose(min(kind, 1)), *words[at + (kind != 1) :]]


@pytest.mark.parametrize("compared", [64, 1])
def test_no_link_is_left_out(spark, monkeypatch, compared):
    monkeypatch.setattr(passages, "COMPARED", compared)
    pieces = [prose(n) for n in (26, 30, 40, 50, 52, 60, 75)]
    texts = []
    for _ in range(30):
        chosen = [edited(pieces[i]) for i in RNG.permutation(len(pieces))[:2]]
        texts.append([*prose(RNG.integers(0, 30)), *chosen[0], *prose(RNG.integers(0, 2)), *chosen[1], *prose(RNG.integers(0, 30))])
    texts = [t for t in texts if len(t) >= 50]
    result = found(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    part = list(range(len(texts)))
    for r in result:
        old, new = part[r.doc_id], part[r.same_as]
        part = [new if p == old else p for p in part]
        assert 0 <= r.start < r.end <= len(texts[r.doc_id])
    covered = [{w for r in result if r.doc_id == i for w in range(r.start, r.end)} for i in range(len(texts))]
    rows = {(r.doc_id, r.same_as) for r in result}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            here, there = alike(a, b), alike(b, a)
            assert not here or part[i] == part[j]
            assert all(at + 25 in covered[i] for at in here) and all(at + 25 in covered[j] for at in there)
            assert bool(here) or not {(i, j), (j, i)} & rows


def test_partners_are_not_hidden_by_shorter_texts(spark):
    passage = prose(50)
    rows = [(1, [*passage[:40], *prose(10)]), (2, [*prose(10), *passage[10:]]), (3, [*passage, *prose(30)]), (4, [*prose(40), *passage])]
    assert {(r.doc_id, r.start, r.end, r.same_as, r.same_start) for r in found(spark, [(i, " ".join(w)) for i, w in rows])} == {
        (3, 0, 50, 3, 0), (4, 40, 90, 3, 0),
    }


def test_shared_phrases_are_no_passages(spark):
    phrases = [prose(8) for _ in range(40)]
    rows = [(i, " ".join(w for _ in range(12) for w in [*prose(20), *phrases[RNG.integers(40)]])) for i in range(300)]
    assert found(spark, rows) == []


def test_each_passage_names_its_own_partner(spark):
    first, second = prose(60), prose(60)
    rows = [(1, first), (5, second), (9, [*first, *second]), (12, [*prose(300), *second])]
    result = found(spark, [(i, " ".join(w)) for i, w in rows])
    assert {(r.doc_id, r.start, r.end, r.same_as, r.same_start) for r in result} >= {
        (1, 0, 60, 1, 0), (5, 0, 60, 5, 0), (9, 0, 60, 1, 0), (9, 60, 120, 5, 0), (12, 300, 360, 5, 0),
    }
    words = dict(rows)
    assert all(words[r.doc_id][r.start : r.end] == words[r.same_as][r.same_start :][: r.end - r.start] for r in result)


def test_odd_rows(spark):
    passage, long = " ".join(prose(55)), " ".join(prose(200_000))
    rows = [(1, passage), (1, passage), (1, f"other {passage}"), (None, f"{long} {passage.upper()}"), (2, None), (3, ""), (4, "a " * 5000), (5, "a b " * 30)]
    result = found(spark, rows)
    assert {(r.doc_id, r.end - r.start) for r in result} == {(1, 55), (None, 55)} and len(result) == 6
    assert found(spark, []) == []


def test_little_more_than_the_shingles_is_stored(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).glob("dataward/passages/*/*/*.parquet"))

    before, passage = stored(), prose(60)
    # Texts made up for the test, each with a long run of a word of its own.
    texts = [[*prose(8000), *prose(1) * 300, *passage] for _ in range(40)]
    assert len(found(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])) >= 40
    assert 0 < stored() - before < 3 * sum(map(len, texts))


def test_every_passage_has_a_compact_window():
    shingles = RNG.integers(0, 1 << 63, 1000).astype(np.uint64)
    assert passages.sliding_minimum(shingles, 46).tolist() == [shingles[i : i + 46].min() for i in range(955)]
    at = passages.compact_windows(shingles, 1)[1]
    assert len(at) < 80 and all(((at >= i) & (at < i + 46)).any() for i in range(955))
    assert len(passages.compact_windows(shingles[:45], 1)[1]) == 0 and len(passages.compact_windows(shingles[:46], 1)[1]) == 1
