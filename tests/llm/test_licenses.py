"""Licences named in texts; the texts are made up for the test."""

import pytest

from tempora.llm.licenses import find_notices, known_notices, notices_in, words_of

NOTICES = [(name, words_of(text)) for name, text in known_notices()]
CASES = {
    "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "Distributed under the terms of the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
    "released under the GPLv2 today": ["GPL-2.0"],
    "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
    "Licensed under the Apache License, Version 2.0": ["Apache-2.0"],
    "Licensed under the MIT License": ["MIT"],
    "distributed under the terms of the MIT licence": ["MIT"],
    "subject to the terms of the Mozilla Public License, v. 2.0, under": [],
    "made available under the Mozilla Public License, v. 2.0": ["MPL-2.0"],
    "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "under the MIT or Apache License, Version 2.0": ["Apache-2.0", "MIT"],
    "A license to drive under the bridge": [],
    "The GNU project; version 3 of the text; general public": [],
}


@pytest.mark.parametrize("text", CASES)
def test_each_notice_names_its_licence(text):
    assert sorted(n for n, _, _ in notices_in(f"Some words before. {text}\nand after", NOTICES)) == CASES[text]


def test_every_known_notice_is_found_in_itself():
    for name, text in known_notices():
        assert name in {n for n, _, _ in notices_in(f"first words {text} last words", NOTICES)}, text


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "licensed under the MIT license " * 2000), (None, "Licensed under the MIT License")]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "MIT"), (3, "MIT")]
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
