"""Text operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tempora.llm import bpe, language, leaks, licenses, repeats
from tempora.llm.components import connected_components
from tempora.llm.repeats import keyed_texts, remove_repeats, without_repeats
from tempora.llm.similar import first_of_similar, signatures, similar_components

SCHEMA = "doc_id long, text string, lang string, h string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, null, empty, blank, one letter repeated."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    say = lambda n: [draw.choice(words) for _ in range(n)]
    passage = say(60)
    out = [" ".join(say(draw.randint(1, 150))) for _ in range(30)]
    out += [" ".join(say(20) + passage + say(30)) for _ in range(12)]
    base = say(200)
    for i in range(12):
        changed = list(base)
        changed[i * 9] = "new"
        out.append(" ".join(changed))
    out += [out[0], out[40], out[40].upper(), None, None, "", "  \n", "x" * 900, "ab" * 400, "one two", "One  TWO"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clashes") for i, t in enumerate(texts)], SCHEMA)


def repeated(texts: list[bytes], size: int) -> list[bytearray]:
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    marks = [bytearray(len(t)) for t in texts]
    for t, mark in zip(texts, marks, strict=True):
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                mark[i : i + size] = b"\1" * size
    return marks


@pytest.mark.parametrize("crowd", [4096, 2])
def test_repeated_strings_equal_brute_force(docs, texts, crowd):
    keyed = keyed_texts(docs.select("doc_id", "text"))
    found = remove_repeats(keyed.select("h", "n", "text"), 100, crowd)
    got = {r.doc_id: r for r in keyed.join(found, ["h", "n"], "left").collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (text, mark) in enumerate(zip(raw, repeated(raw, 100), strict=True)):
        if not any(mark):
            assert got[i].kept is None
            continue
        assert bytes(got[i].kept) == bytes(b for b, m in zip(text, mark, strict=True) if not m)
        assert (got[i].n_removed, got[i].n_spans) == (sum(mark), len(re.findall(rb"\x01+", bytes(mark))))


def test_copies_of_one_text_are_searched_once(spark, monkeypatch):
    searched = []
    find = repeats._stretches
    monkeypatch.setattr(repeats, "_stretches", lambda texts, size: searched.append(texts) or find(texts, size))
    rows = [(i, "copied many times " * 9) for i in range(500)] + [(500, "".join(map(str, range(99))))]
    keyed = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    found = remove_repeats(keyed.select("h", "n", "text"), 100).collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in found] == [(b"", 162, 1)]
    assert searched[0].count() == 2


def test_documents_keep_rows_and_columns_without_repeats(docs):
    out = without_repeats(docs, 100)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert {(r.lang, r.h) for r in out.collect()} == {("en", "clashes")}


def test_user_columns_keep_their_values(spark, texts):
    names = ["doc_id", "text", "h", "n", "_h", "row", "hash", "id", "kept"]
    table = spark.createDataFrame([(i, t, *[f"{i}{c}" for c in names[2:]]) for i, t in enumerate(texts)], names)
    for out in (without_repeats(table, 100), first_of_similar(table)):
        assert out.columns == names
        for r in out.collect():
            assert list(r)[2:] == [f"{r.doc_id}{c}" for c in names[2:]]


def test_a_language_of_copies_is_learned(spark):
    # Made-up corpus: all German rows hold one text, which a sample by chance could miss.
    english = [(f"the cat number {i} sat on the mat and looked at the dog", "en") for i in range(60)]
    german = [("die katze sitzt auf der matte und sieht den hund an", "de")] * 40
    model = language.fit_languages(spark.createDataFrame(english + german, "text string, lang string"), 5)
    seen = spark.createDataFrame([(german[0][0],), ("the dog looked at the cat",)], "text string")
    assert [r.lang_pred for r in language.identify_languages(seen, model).collect()] == ["de", "en"]


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def components(texts, k: int, threshold: float) -> list[int]:
    sets = [shingles(t, k) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize(("k", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similar_texts_equal_brute_force(docs, texts, k, threshold):
    keyed = keyed_texts(docs.select("doc_id", "text"))
    found = keyed.join(similar_components(keyed.select("h", "n", "text"), k, threshold), ["h", "n"]).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.component if r.component is not None else f"alone {r.doc_id}"].add(r.doc_id)
    wanted = defaultdict(set)
    for i, root in enumerate(components(texts, k, threshold)):
        wanted[root].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


@pytest.mark.parametrize("threshold", [0.9, 0.8])
def test_sets_at_the_threshold_share_a_signature(threshold):
    draw = np.random.default_rng(5)
    for small in (*range(1, 51), 20_000):
        for large in range(small, int(small / threshold + 1e-9) + 1, max(1, small // 50)):
            both = int(np.ceil(threshold / (1 + threshold) * (small + large) - 1e-9))
            for _ in range(40):
                tokens = draw.integers(0, 1 << 64, small + large - both, dtype=np.uint64)
                a, b = np.sort(tokens[:small]), np.sort(tokens[small - both :])
                assert np.intersect1d(signatures(a, threshold), signatures(b, threshold)).size or both == small == large


def test_short_texts_link_with_one_word_appended(spark):
    rows = []
    for n in range(11, 31):
        words = [f"w{n}x{i}" for i in range(n)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join([*words, "more"]))]
    keyed = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    found = keyed.join(similar_components(keyed.select("h", "n", "text"), 3, 0.9), ["h", "n"]).collect()
    component = {r.doc_id: r.component for r in found}
    assert [n for n in range(11, 31) if component[2 * n] != component[2 * n + 1]] == []


def test_one_of_similar_stays(docs, texts):
    out = first_of_similar(docs)
    assert out.columns == docs.columns
    blank = {i for i, t in enumerate(texts) if not (t or "").split()}
    assert {r.doc_id for r in out.collect()} == set(components(texts, 5, 0.8)) | blank


def test_short_near_copies_go(spark):
    rows = []
    for n in range(8, 31):
        words = [f"w{n}x{i}" for i in range(n)]
        rows += [(2 * n, " ".join(words), "en", ""), (2 * n + 1, " ".join([*words, "more"]), "en", "")]
    kept = {r.doc_id for r in first_of_similar(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {2 * n for n in range(8, 31)}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_changed_benchmark_items_are_found(spark):
    item = [f"w{i}" for i in range(30)]
    changed = item[:7] + ["other"] + item[8:20] + item[21:]
    other = [f"v{i}" for i in range(90)]
    rows = [" ".join(other + item), " ".join(other[:9] + changed + other), " ".join(other), None, "", " ".join(item[:12])]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(rows)], SCHEMA)
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "yes"), (None, "a b c")], "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in leaks.find_leaks(docs, benchmark).collect()}
    assert got == {0: [(5, 0)], 1: [(5, 2)], 2: [], 3: [], 4: [], 5: []}
    assert leaks.find_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").isEmpty()


def test_notices_with_small_changes_are_found(spark):
    rows = ["Text. Released under the MIT License.\nMore", "released under the mit licence", "A license to drive", None,
            "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.find_notices(docs).collect())
    assert got == [(0, "MIT"), (1, "MIT"), (4, "Apache-2.0")]
    assert licenses.increasing([(0, 3), (1, 1), (2, 2), (3, 9), (4, 4)]) == [(1, 1), (2, 2), (4, 4)]


def test_languages_held_out(spark, sf001):
    got = language.document_languages(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id"
    )
    held = got.where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    model = language.LanguageModel(language.PairVote(("x",), np.zeros((0, 1))), {})
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_token_ids_equal_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    encoded = {r.doc_id: r.token_ids for r in bpe.encode_texts(docs, bpe.default_vocabulary()).collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(docs, bpe.default_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert encoded[i] == ids and digests[i].n_tokens == len(ids)
        decoded = known.decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_a_text_of_one_letter_has_few_marks(spark):
    rows = spark.createDataFrame([(1, 100_000, 1, "x" * 100_000)], "h long, n int, times int, text string")
    assert repeats._stretches(rows, 200).count() <= 3
