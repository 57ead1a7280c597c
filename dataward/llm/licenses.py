"""License notices in texts, found by patience alignment with known wordings.

A notice is a license's name in a phrase that grants it. Names are read with the
words that tell variants and versions apart, and then stand as one word in their
text, so the same few phrases serve all licenses. Permission texts that do not
name their license are looked for around any of their rare words.

Words that occur once in both a passage and a phrase are safe anchors. The
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way, where further words have become unique. The share of the
phrase's words so matched is its coverage, which bears changed, missing and
added words.

Tasks hash all words of their texts with numpy and look only around words that
names hold, so texts without one cost a lookup, and each notice in a text is found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataward.llm.words import ALPHANUMERIC, LOWER, flat_bytes, text_chunks, word_hashes, word_spans

MIN_COVERAGE = 0.8

#: Family: its name in lower-case words, and its versions.
NAMES = {
    "MIT": (r"mit(?: style)?", ()),
    "Apache": (r"apache(?: software)?", ("1.0", "1.1", "2.0")),
    "GPL": (r"gnu general public|(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    "LGPL": (r"gnu (?:lesser|library)(?: general)? public|(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": (r"(?:gnu )?affero general public|(?:gnu )?agpl", ("1.0", "3.0")),
    "GFDL": (r"gnu free documentation|(?:gnu )?gfdl", ("1.1", "1.2", "1.3")),
    "BSD": (r"(?:(?:[0-4]|two|three|four) clause )?bsd(?: [0-4] clause)?(?: style)?", ()),
    "MPL": (r"mozilla public|mpl", ("1.0", "1.1", "2.0")),
    "EPL": (r"eclipse public|epl", ("1.0", "2.0")),
    "BSL": (r"boost software|bsl", ("1.0",)),
    "ISC": (r"isc", ()),
    "Zlib": (r"zlib(?: libpng)?", ()),
    "Unlicense": (r"unlicense", ()),
    "CC0": (r"cc0|cc zero|creative commons(?: cc0| zero)|creativecommons org publicdomain zero", ("1.0",)),
    "CC": (
        r"(?:cc|creative commons(?: cc)?|creativecommons org licenses) (?:by|attribution)"
        r"(?: nc| non ?commercial| sa| share ?alike| nd| no ?deriv[a-z]*(?: works)?)*|creative commons(?= licen[sc]e)",
        ("1.0", "2.0", "2.5", "3.0", "4.0"),
    ),
}
#: A word that each name holds.
KEYS = (
    "mit apache gnu gpl gplv1 gplv2 gplv3 gpl2 gpl3 lgpl lgplv2 lgplv3 lgpl2 lgpl3 agpl agplv3 agpl3 affero gfdl bsd mozilla mpl mplv2 mpl2 "
    "eclipse epl boost bsl isc zlib unlicense cc cc0 creative creativecommons apache2"
).split()
#: "mit" is also a common German word, so it counts only near one of these.
LICENSE_WORDS = "license licence licenses licences licensed licenced licensing".split()
#: Phrases that grant the license NAME, and how many words may be added on either side of it.
PHRASES = (
    ("The NAME Permission is hereby granted, free of charge, to any person obtaining a copy of this software", 3),
    ("Licensed under the NAME (the License); you may not use this file except in compliance with the License", 3),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the NAME", 3),
    ("Use of this source code is governed by a NAME", 3),
    ("subject to the terms of the NAME", 3),
    ("Released under the NAME", 3),
    ("Licensed under the NAME", 3),
    ("SPDX License Identifier NAME", 0),
    ("Licensed under NAME", 2),
    ("under NAME", 6),
    ("License NAME", 0),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
#: License: a permission text that need not name it, and the words without which it is another license's.
TEXTS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "associated sublicense",
    ),
    ("BSD-4-Clause", f"{_BSD} {_ADVERTISING} {_NO_ENDORSEMENT}", "advertising endorse promote"),
    ("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}", "endorse promote"),
    ("BSD-2-Clause", _BSD, "retain reproduce"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistribution binary",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies",
        "fee provided appear",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "fee granted",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software",
        "organization accompanying",
    ),
    (
        "Zlib",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose",
        "anyone purpose",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, "
        "or distribute this software",
        "unencumbered domain",
    ),
)
#: Rare words of these texts: each has several, so that one may be changed or missing.
TEXT_KEYS = (
    "hereby sublicense redistribution redistributions binary disclaimer endorse fee accompanying transmit unencumbered compile warranty liable"
).split()

_NUMBER = r"v?(\d)(?: (\d))?(?= )"
_BETWEEN = (
    r"(?: licen[sc]es?)?(?: [al]?gpl| mpl| epl| gfdl)?(?: as published by the free software foundation)?"
    r"(?: either| international| unported| version| ver| v)* ?"
)
_PATTERNS = {
    family: re.compile(
        rf"(?<= )(?:version (\d)(?: (\d))?(?: or later)? of the )?(?P<name>{name})(?:{_BETWEEN}{_NUMBER})?(?: international| unported)?(?: public)?(?: licen[sc]es?)?(?= )"
        if versions
        else rf"(?<= )(?P<name>{name})(?: public)?(?: licen[sc]es?)?(?= )"
    )
    for family, (name, versions) in NAMES.items()
}
#: What makes a name a license's and not that of a place, a firm or a person.
_CERTAIN = re.compile(r"licen|clause|\d|\b(?:cc|[al]?gpl|gfdl|mpl|creative)")
_NEAR = 40


def _words(text: str) -> list[bytes]:
    data, offsets = flat_bytes(pa.array([text]))
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
    return [data[s:e].tobytes() for s, e in zip(starts, ends)]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that rises in both places; ``pairs`` rises in the first."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        tops[k : k + 1] = [b]
        ends[k : k + 1] = [i]
        back.append(ends[k - 1] if k else -1)
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Places ``(in text, in template)`` of matched words, rising in both."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        seen, known = Counter(text[a0:a1]), Counter(template[b0:b1])
        place = {w: b for b, w in enumerate(template[b0:b1], b0) if known[w] == 1}
        anchors = _rising([(a, place[w]) for a, w in enumerate(text[a0:a1], a0) if seen[w] == 1 and w in place])
        if anchors:
            out += anchors
            borders = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(borders, borders[1:]) if c > a + 1 and d > b + 1]
    return sorted(out)


_GRANTS = [(_words(phrase), added) for phrase, added in PHRASES]
_NAME = b"name"
_PERMISSIONS = [(license_, _words(text), set(_words(marks))) for license_, text, marks in TEXTS]
_TEXT_KEYS = {key.encode() for key in TEXT_KEYS}
_REACH = max(len(text) for _, text, _ in _PERMISSIONS) * 9 // 8


def _label(family: str, found: re.Match) -> str:
    """The license's name with its variant and version, as far as the text tells them."""
    name, versions = found["name"], NAMES[family][1]
    if family == "BSD":
        clauses = re.search(r"([0-4]|two|three|four) clause", name)
        return f"BSD-{dict(two=2, three=3, four=4).get(clauses[1], clauses[1])}-Clause" if clauses else family
    if family == "CC" and re.search(" (by|attribution)", name):
        parts = (("NC", r" nc| non ?commercial"), ("SA", r" sa| share ?alike"), ("ND", r" nd| no ?deriv"))
        family = "-".join(["CC-BY", *[part for part, words in parts if re.search(rf"(?:{words})", name)]])
    if versions:
        numbers = found.groups()
        for major, minor in (numbers[:2], numbers[-2:]):
            # The second number may belong to what follows.
            for version in (f"{major}.{minor}", f"{major}.0"):
                if version in versions:
                    return f"{family}-{version}"
    return family


def find_names(words: list[bytes]) -> list[tuple[str, bool, int, int]]:
    """``(license, certain, start, end)`` of the license names in ``words``, in order."""
    text = f" {b' '.join(words).decode(errors='replace')} "
    found = [(m.start(), -m.end(), family, m) for family, pattern in _PATTERNS.items() for m in pattern.finditer(text)]
    out, reached = [], 0
    for start, end, family, m in sorted(found, key=lambda x: x[:2]):
        if start >= reached:
            reached = -end
            first = text.count(" ", 0, start) - 1
            out.append((_label(family, m), bool(_CERTAIN.search(m[0])), first, first + m[0].count(" ") + 1))
    return out


def find_permissions(words: list[bytes]) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of the permission texts in ``words``."""
    out: list[tuple[str, float, int, int]] = []
    for at in [i for i, w in enumerate(words) if w in _TEXT_KEYS]:
        if any(start <= at < end for *_, start, end in out):
            continue
        best = []
        for license_, template, marks in _PERMISSIONS:
            for k in [k for k, w in enumerate(template) if w == words[at]]:
                first = max(0, at - k - len(template) // 8)
                text = words[first : at + len(template) - k + len(template) // 8]
                known = Counter(template)
                if sum((known & Counter(text)).values()) < MIN_COVERAGE * len(template):
                    continue
                pairs = align(text, template)
                coverage = len(pairs) / len(template)
                if coverage >= MIN_COVERAGE and marks <= {template[b] for _, b in pairs}:
                    best.append((len(template), coverage, license_, first + pairs[0][0], first + pairs[-1][0] + 1))
        if best:
            _, coverage, license_, start, end = max(best)
            out.append((license_, coverage, start, end))
    return out


def find_notices(words: list[bytes]) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of each name that stands in a phrase that grants it."""
    names, tokens, places, at = find_names(words), [], [], 0
    # Names become one word each, which matches nothing but the phrase's own.
    for _, _, start, end in names:
        tokens += [*words[at:start], b""]
        places += [*zip(range(at, start), range(at + 1, start + 1)), (start, end)]
        at = end
    tokens += words[at:]
    places += zip(range(at, len(words)), range(at + 1, len(words) + 1))
    out, place = [], {start: i for i, (start, _) in enumerate(places)}
    for license_, certain, start, end in names:
        best, i = [], place[start]
        for phrase, added in _GRANTS:
            k = phrase.index(_NAME)
            if not certain and not any(w.startswith(b"licen") for w in phrase[:k]):
                continue
            # Added words may hold a phrase word again, so the nearest words are also tried alone.
            for more in {0, added if certain else min(added, 2)}:
                first = max(0, i - k - more)
                left = align(tokens[first:i], phrase[:k])
                right = align(tokens[i + 1 : i + len(phrase) - k + more], phrase[k + 1 :])
                coverage = (len(left) + 1 + len(right)) / len(phrase)
                if left and coverage >= MIN_COVERAGE:
                    last = places[i + 1 + right[-1][0]][1] if right else end
                    best.append((len(phrase), coverage, places[first + left[0][0]][0], last))
        if best:
            out.append((license_, *max(best)[1:]))
    return out


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = flat_bytes(pa.array(words))
    return word_hashes(data, offsets[:-1], offsets[1:])


_NOTICE = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def _notices(texts: pa.Array) -> pa.Array:
    keys, licensing, out = _hashes(KEYS + TEXT_KEYS), _hashes(LICENSE_WORDS), []
    for first, end, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets, ALPHANUMERIC)
        hashes = word_hashes(data, starts, ends)
        at, said = np.flatnonzero(np.isin(hashes, keys)), np.flatnonzero(np.isin(hashes, licensing))
        near_said = np.searchsorted(said, at - _NEAR) < np.searchsorted(said, at + _NEAR, "right")
        at = at[near_said | (hashes[at] != keys[KEYS.index("mit")])]
        row = np.searchsorted(before, at, "right") - 1
        rows: list[list[dict]] = [[] for _ in range(end - first)]
        # Key words near each other are searched together, so that each name is seen once and whole.
        for near in np.split(np.arange(len(at)), np.flatnonzero((np.diff(at) > 2 * _REACH) | (np.diff(row) > 0)) + 1):
            if len(near):
                r = int(row[near[0]])
                a, b = max(int(at[near[0]]) - _REACH, int(before[r])), min(int(at[near[-1]]) + _REACH + 1, int(before[r + 1]))
                words = [data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b])]
                shift = a - int(before[r])
                texts_found = find_permissions(words)
                # A title that leads into the text of its own license is one notice with it.
                named = [x for x in find_notices(words) if not any(x[0] == y[0] and x[2] < y[3] and y[2] < x[3] for y in texts_found)]
                found = sorted(named + texts_found, key=lambda x: x[2:])
                rows[r] += [dict(license=n, coverage=c, start=s + shift, end=e + shift) for n, c, s, e in found]
        out += rows
    return pa.array(out, pa.list_(_NOTICE))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns) and ``notices``
    with ``license``, ``coverage`` and place in the text (in words, ``end``
    exclusive). Null and empty texts have none."""
    scan = F.arrow_udf(_notices, "array<struct<license: string, coverage: double, start: long, end: long>>")
    return docs.select(F.struct(*docs.columns).alias("doc"), scan(F.col("text")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each license notice of each document."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), F.explode("notices").alias("notice")).select("doc_id", "notice.*")
