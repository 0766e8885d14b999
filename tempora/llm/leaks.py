"""Benchmark items inside documents, allowing for some changed words.

A passage within ``e`` word edits of an item keeps one of ``e + 1`` pieces of
it whole, so only windows as long as the item, aligned on a shared piece, are
looked at.  The exact edit distance of each of them decides, so no passage
within the allowed edits is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.frames import text_chunks
from tempora.llm.repeats import _BASE, _mixed
from tempora.llm.similar import word_hashes
from tempora.session import ship_package
from tempora.sources.tables import read_table

MIN_WORDS = 5
SIMILARITY = 0.8
SLICE_BYTES = 16 << 20
AREA_WORDS = 1 << 18

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("edits", T.IntegerType()),
            T.StructField("first_word", T.IntegerType()),
        ]
    )
)


def word_edits(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits that turn each row of ``items`` into some part of its row of ``texts``, and where that begins."""
    edit = 1 << 32  # one edit outweighs any difference in the beginning, which the lower bits hold
    step = np.arange(texts.shape[1] + 1) * edit
    best = np.tile(np.arange(texts.shape[1] + 1), (len(texts), 1))
    for i in range(items.shape[1]):
        new = best + edit
        np.minimum(new[:, 1:], best[:, :-1] + (texts != items[:, i : i + 1]) * edit, out=new[:, 1:])
        best = np.minimum.accumulate(new - step, axis=1) + step
    found = best.min(axis=1)
    return found // edit, found % edit


@dataclass
class Items:
    """Hashed benchmark items with the pieces that lead to them."""

    ids: list[int]
    words: list[np.ndarray]

    def __post_init__(self) -> None:
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.allowed = ((1 - SIMILARITY) * self.length + 1e-9).astype(np.int64)
        self.piece = np.maximum(1, self.length // (self.allowed + 1))
        self.seeds = {}
        for size in np.unique(self.piece).tolist():
            found = [
                (h, i, j)
                for i in np.flatnonzero(self.piece == size).tolist()
                for j, h in enumerate(pieces(self.words[i], size).tolist())
            ]
            found.sort()
            hashes = np.array([f[0] for f in found], np.uint64)
            known = np.zeros(1 << 20, bool)
            known[hashes & np.uint64(0xFFFFF)] = True
            self.seeds[size] = (hashes, np.array([f[1:] for f in found], np.int64), known)

    def windows(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, item, start) of windows that share a piece with an item at the same place."""
        found = [np.zeros((0, 3), np.int64)]
        for size, (hashes, places, known) in self.seeds.items():
            own = pieces(words, size)
            at = np.flatnonzero(known[own & np.uint64(0xFFFFF)])
            low, high = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
            count = high - low
            at = np.repeat(at, count)
            seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))
            text = np.searchsorted(first, at, "right") - 1
            inside = at + size <= first[text + 1]
            at, text, place = at[inside], text[inside], places[seed[inside]]
            found.append(np.stack([text, place[:, 0], np.maximum(at - place[:, 1], first[text])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def find(self, words: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By text: item id, edits and first word of the closest passage of every item found."""
        windows = self.windows(words, first)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        lengths = self.length[windows[:, 1]]
        for length in np.unique(lengths).tolist():
            alike = windows[lengths == length]
            slack = int(self.allowed[alike[0, 1]])
            width = length + 2 * slack
            for part in np.array_split(alike, len(alike) * width // AREA_WORDS + 1):
                text, item, start = part.T
                begin = np.maximum(start - slack, first[text])
                at = begin[:, None] + np.arange(width)
                area = np.where(at < first[text + 1][:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
                edits, skipped = word_edits(np.stack([self.words[i] for i in item.tolist()]), area)
                near = np.flatnonzero(edits <= slack)
                for t, i, found in zip(
                    text[near].tolist(), item[near].tolist(),
                    zip(edits[near].tolist(), (begin + skipped)[near].tolist(), strict=True), strict=True,
                ):
                    best[t, i] = min(best.get((t, i), found), found)
        out: dict[int, list[tuple[int, int, int]]] = {}
        for (t, i), (edits, s) in sorted(best.items()):
            out.setdefault(t, []).append((self.ids[i], edits, int(s - first[t])))
        return out


def pieces(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + len(out)]
    return _mixed(out)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Append ``leaks``: the items of ``benchmark`` found in each whole ``text``.

    ``benchmark`` has ``item_id`` and ``text``.  An item is found if some
    passage has at least four fifths of its words, counting each changed,
    missing or added word; letters' case does not matter.  Items of fewer than
    ``MIN_WORDS`` words, which any text may hold by chance, and null texts match
    nothing.  Items travel to the workers in slices of
    bounded size, one pass over the documents for each slice.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-total // SLICE_BYTES)
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for turn in range(slices):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == turn)
        docs = _search(docs, [(r.item_id, r.text) for r in chosen.sort("item_id", "text").toLocalIterator()])
    return docs


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    hashed = [(i, word_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0]) for i, t in items]
    hashed = [(i, words) for i, words in hashed if len(words) >= MIN_WORDS]
    if not hashed:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(hashed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(*map(list, zip(*shared.value, strict=True)))
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                found = known.find(*word_hashes(data, offsets)) if len(data) else {}
                leaks = part.column(part.num_columns - 1)
                if found:
                    rows = leaks.to_pylist()
                    names = [f.name for f in LEAKS.elementType]
                    for t, leaked in found.items():
                        rows[t] = rows[t] + [dict(zip(names, leak, strict=True)) for leak in leaked]
                    leaks = pa.array(rows, leaks.type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], leaks], part.schema.names)

    return docs.mapInArrow(search, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: ids, word edits, and where the passage begins."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.inline("leaks"))
