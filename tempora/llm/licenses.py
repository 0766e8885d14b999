"""Licence notices in texts, by patience alignment with known notices.

Words that occur once in both the text and the notice anchor the alignment;
their longest increasing subsequence is kept and the gaps between anchors are
aligned the same way.  A notice is present if most of its words are aligned,
those that tell licences apart, such as names and versions, among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import ship_package
from tempora.sources.tables import read_table

COVERAGE = 0.85
#: Words that may stand between those of a short notice, as in "under the terms of the".
SLACK = 4
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")

#: Licence names by SPDX identifier, as notices give them after "under".
NAMES = {
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
}
#: The GNU licences: short name, long name, versions.
GNU = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
#: The Creative Commons licences: short and long name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
#: Opening words of licences that are usually given in full.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Every notice has one of these words.
MARKERS = ("license", "licensed", "permission", "redistribution", "unencumbered", "spdx-license-identifier", "under")
#: Words besides those with digits that a notice must share with the text, and that make it another licence if added.
TELLING = frozenset(
    "apache mit isc bsd simplified new modified mozilla eclipse boost gnu gpl lgpl agpl lesser library affero cc "
    "attribution neither unencumbered".split()
) | {name.lower() for pair in CREATIVE_COMMONS.items() for name in pair}
OTHER = frozenset("lesser library affero".split())


def known_notices() -> list[tuple[str, str]]:
    """SPDX identifier and wording of all notices that are looked for."""
    names = {name: list(given) for name, given in NAMES.items()}
    tags = {name: [name] for name in [*NAMES, *GRANTS]}
    for short, long, versions in GNU:
        for version in versions:
            number = version.removesuffix(".0")
            name = f"{short}-{version}"
            names[name] = [f"GNU {long}, version {number}", f"GNU {long} v{number}", f"{short}v{number}", name]
            names[name] += [f"GNU {short} version {number}", f"GNU {long} v{version}", f"GNU {long} version {version}"]
            tags[name] = [name, f"{name}-only", f"{name}-or-later"]
    for short, long in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            name = f"CC-{short}-{version}"
            names[name] = [f"CC {short} {version}", name, f"Creative Commons {long} {version}"]
            tags[name] = [name]
    return (
        [(name, f"under {wording}") for name, given in names.items() for wording in dict.fromkeys(given)]
        + [(name, f"SPDX-License-Identifier: {tag}") for name, given in tags.items() for tag in given]
        + list(GRANTS.items())
    )


def words_of(text: str) -> list[str]:
    return ["license" if word == "licence" else word for word in WORD.findall(text.lower())]


def telling(word: str) -> bool:
    return word in TELLING or any(c.isdigit() for c in word)


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions where ``a`` and ``b`` agree, in increasing order of both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = increasing([(i, where[a[i]]) for i in range(a0, a1) if a[i] in where])
        if anchors:
            for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True):
                todo.append((i + 1, k, j + 1, m))
            pairs += anchors
    return sorted(pairs)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second numbers increase."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before[i] = last[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        last[pile : pile + 1] = [i]
    i, kept = (last[-1] if last else -1), []
    while i >= 0:
        kept.append(pairs[i])
        i = before[i]
    return kept[::-1]


def notices_in(text: str, notices: list[tuple[str, list[str]]]) -> list[tuple[str, float, int]]:
    """Licence, coverage and first word of the notices present; not those whose words another covers."""
    words = words_of(text)
    present = set(words)
    marks: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in MARKERS:
            marks.setdefault(word, []).append(i)
    found = []
    for name, notice in notices:
        needed = {word for word in notice if telling(word)}
        if not needed <= present:
            continue
        slack = max(SLACK, len(notice) // 5 + 1)
        # The rarest marker that the notice and the text share leads to every place worth aligning.
        marker = min((w for w in notice if w in MARKERS), key=lambda w: len(marks.get(w, ())))
        for start in [i - notice.index(marker) - slack for i in marks.get(marker, ())]:
            low = max(0, start)
            pairs = align(words[low : start + len(notice) + 2 * slack], notice)
            if len(pairs) < COVERAGE * len(notice) or not needed <= {notice[j] for _, j in pairs}:
                continue
            aligned = frozenset(low + i for i, _ in pairs)
            if OTHER.intersection(words[min(aligned) : max(aligned) + 1]) <= needed:
                found.append((len(pairs), len(pairs) / len(notice), -min(aligned), name, aligned))
    best: dict[str, tuple[str, float, int]] = {}
    covered: list[frozenset[int]] = []
    for _, coverage, first, name, aligned in sorted(found, key=lambda f: f[:4], reverse=True):
        if name not in best and not any(aligned < other for other in covered):
            best[name] = (name, coverage, -first)
            covered.append(aligned)
    return list(best.values())


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Columns ``doc_id``, ``license``, ``coverage`` and ``first_word``, a row for each licence noted in a text.

    ``notices`` are pairs of a licence and a wording, which needs a word of
    ``MARKERS``; by default ``known_notices``.  Texts without a notice, null
    and empty ones among them, have no row.
    """
    ship_package(docs.sparkSession)
    known = [(name, words_of(text)) for name, text in notices or known_notices()]
    # A text without such a word cannot hold the notice.
    asked = {next((w for w in notice if telling(w)), next(w for w in notice if w in MARKERS)) for _, notice in known}
    marked = docs.select("doc_id", "text").where(F.col("text").rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, sorted(asked)))})\b"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                for notice in notices_in(text.as_py(), known):
                    rows.append(i)
                    found.append(notice)
            names, shares, firsts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(shares, pa.float64()),
                    pa.array(firsts, pa.int32()),
                ],
                ["doc_id", "license", "coverage", "first_word"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, first_word int")


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
