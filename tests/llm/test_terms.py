"""Source divergence and ranked search against brute force, on made-up rows with odd ones among them."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tempora.llm import search
from tempora.llm.divergence import source_divergence
from tempora.llm.search import search_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WITH_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text, pattern):
    return pattern.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents (id, text, lang, source): 40 sources, nulls, copies, a long text, sources without words."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aAbcÉé١٣", k=draw.randint(1, 3))) for _ in range(300)] + ["x1", "22", "ß"]
    weights = [1 / (i + 1) for i in range(len(words))]
    say = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, weights, k=n))
    out = [(say(draw.randint(0, 60)), draw.choice(["en", "fr", None]), f"s{draw.randint(0, 39)}") for _ in range(600)]
    out += [(out[0][0], "en", "s1")] * 5 + [(say(30_000), "en", None), (None, "en", "s2"), ("", "xx", "quiet"), ("12 !", "en", "mute")]
    return [(i, *row) for i, row in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1.5, "x") for r in rows], "doc_id long, text string, lang string, source string, n double, term string")


def divergence(rows, least, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        found = terms(text, LETTERS)
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        documents[lang].update(set(found))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [w for w, n in documents[lang].items() if n >= least]
        share = {}
        for s in (*names, None):
            total = sum(counts[lang, s][w] for w in kept)
            share[s] = {w: 1 + 10**9 * (counts[lang, s][w] + 2) // (total + 2 * len(kept)) for w in kept}
        for s in names:
            pairs = [(-sum(distance(share[s][w], share[o][w]) for w in kept), o.encode()) for o in names - {s}]
            own = [
                (-distance(share[s][w], share[None][w]), w.encode())
                for w in kept
                if counts[lang, s][w] and share[s][w] > share[None][w]
            ]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                yield from ((lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found))


def test_divergence_equals_brute_force(docs, rows):
    got = [tuple(r) for r in source_divergence(docs, 5, 4).collect()]
    assert sorted(got) == sorted(divergence(rows, 5, 4))
    assert {r[5] for r in got if r[:3] == ("en", "mute", "pair")} >= {1, 33}  # more sources than one tile holds


def test_divergence_of_an_empty_table(docs):
    assert source_divergence(docs.where("doc_id < 0")).count() == 0


def ranking(rows, items, top):
    counts = {r[0]: Counter(terms(r[1], WITH_DIGITS)) for r in rows}
    size = {i: c.total() for i, c in counts.items()}
    n, length = sum(s > 0 for s in size.values()), sum(size.values())
    holding = Counter(w for c in counts.values() for w in c)
    for item, text in items:
        asked, found = Counter(terms(text, WITH_DIGITS)).items(), []
        for doc, c in counts.items():
            m = 25 + 75 * size[doc] * n // length
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w, k in asked
                if w in c
            )
            found += [(-score, doc)] * (score > 0)
        yield from ((item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(found)[:top]))


@pytest.fixture(scope="module")
def items(rows):
    texts = [r[1] for r in rows[:40]] + [None, "", "a", "a A a", "never seen", "zz a", "b " * 2_000_000 + "a"]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4096, 20])
def test_search_equals_brute_force(spark, docs, rows, items, block, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    table = spark.createDataFrame([(*i, "x") for i in items + items[:3]], "item_id long, text string, item string")
    got = [tuple(r) for r in search_documents(docs, table, 7).select("item_id", "rank", "doc_id", "score").collect()]
    assert sorted(got) == sorted(ranking(rows, items, 7))


def test_search_without_documents_or_items(spark, docs):
    table = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.where("doc_id < 0"), table).count() == 0
    assert search_documents(docs, table.where("item_id < 0")).count() == 0
