"""Fingerprints and their links against brute force."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dataward.llm import simhash


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(numbers):
    """The smallest number reachable from each over links of at most four bits."""
    lowest = {x: x for x in numbers}
    for _ in numbers:
        for a in numbers:
            near = min(lowest[b] for b in numbers if (a ^ b).bit_count() <= 4)
            lowest[a] = min(lowest[a], near)
    return lowest


def test_fingerprints_and_components(spark):
    words = [f"w{x}" for x in np.random.default_rng(1).integers(0, 999, 3000)]
    long = " ".join(words)
    texts = [long, long.replace(words[40], "CHANGED", 1), long.upper(), None, "", " \n\t", "one", "One", "a b  c", "É é\tx\ny z", "x " * 300_000, " ".join(words[:50])]
    rows = [(i * 3 + 5, t, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = components({fingerprint(t) for _, t, _ in rows})
    lowest = {}
    for i, text, _ in rows:
        if i is not None:
            group = groups[fingerprint(text)]
            lowest[group] = min(i, lowest.get(group, i))
    expected = [(i, f"{fingerprint(t):016x}", lowest.get(groups[fingerprint(t)])) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, simhash.fingerprint_components(docs).collect()))) == sorted(map(str, expected))
    assert simhash.fingerprint_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_paired", [0, 3, 1000])
def test_no_link_is_lost_in_crowded_segments(spark, most_paired):
    rng = np.random.default_rng(2)
    numbers = set()
    for base in rng.integers(0, 1 << 63, 12).tolist():
        for flips in rng.integers(0, 8, 12):
            x = base
            for b in rng.choice(64, flips, replace=False).tolist():
                x ^= 1 << b
            numbers.add(x)
    signed = {x: x - (1 << 64) if x >> 63 else x for x in numbers}
    found = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long"), most_paired)
    found = {r.fingerprint: r.component for r in found.collect()}
    groups = {}
    for x, low in components(numbers).items():
        groups.setdefault(low, set()).add(signed[x])
    assert {x: found.get(x, x) for x in signed.values()} == {x: min(g) for g in groups.values() for x in g}
