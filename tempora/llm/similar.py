"""Near-duplicate texts by the Jaccard similarity of their word shingles.

1. Each text becomes its set of hashed shingles.  Equal sets are one set from
   then on.
2. Shingles are hashed into groups.  Two similar sets differ in few shingles,
   so some groups are the same in both; a hash of a group's content brings
   the two sets together in one bucket.
3. In each bucket the sets are points, their numbers of shingles by group, in
   an R-tree, which passes over pairs that cannot overlap enough.
4. The surviving pairs are verified on the full sets, and linked sets form
   components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.llm.frames import Clusters, group_starts, pair_blocks, text_chunks, whole_groups, written
from tempora.llm.repeats import _BASE, _BYTE_VALUES, _INVERSE, _mixed, _powers_of, keyed_texts
from tempora.llm.rtree import CountTree
from tempora.session import ship_package
from tempora.sources.tables import read_table

COUNT_GROUPS = 64
SIGNATURES = 48
MISSED = 1e-6
BUCKET_SETS = 1024
CLASS_SETS = 512

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    letter = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter & np.append(True, ~letter[:-1] | cut[1:-1]))
    ends = np.flatnonzero(letter & np.append(~letter[1:] | cut[1:-1], True)) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = _mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``k``-word shingles of each text, hashed.

    A text with fewer words has one shingle, all of them; one without words none.
    """
    words, first = word_hashes(data, offsets)
    shingles = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        shingles = shingles * np.uint64(_BASE) + words[i : i + len(shingles)]
    shingles = _mixed(shingles)
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= k:
            own = np.sort(shingles[a : b - k + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in words[a:b]:
                    whole = whole * np.uint64(_BASE) + word
            yield _mixed(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


@cache
def grouping(label: int, ratio: float, threshold: float) -> tuple[int, int]:
    """How many groups the sets of a size class are dealt into, and how many of them are signed.

    Holds for the pair of the class that is hardest to find: the most
    shingles in which similar sets differ, and the fewest that they share.
    The groups are as large as ``SIGNATURES`` allows at a chance of ``MISSED``.
    """
    largest = math.ceil(ratio ** (label + 1) - 1e-6) - 1
    differ = int((1 - threshold) / (1 + threshold) * 2 * largest + 1e-9)
    if not differ:
        return 1, 1
    common = math.ceil(threshold * ratio**label - 1e-6)
    best = (math.inf, 0)
    for groups in range(max(2, differ // 4), differ + 2):
        untouched = (1 - 1 / groups) ** differ * (1 - (1 - 1 / groups) ** common)
        best = min(best, (math.ceil(math.log(MISSED) / math.log1p(-untouched)), groups))
        if best[0] <= SIGNATURES:
            break
    return best[1], best[0]


def signatures(tokens: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of the contents of some shingle groups, equal in similar sets.

    The number of groups follows from the size class, so sets that may be
    similar use the same; a set near the edge of its class serves both
    classes.  Small sets are dealt anew in several turns.  Two sets at the
    threshold have no signature in common with a chance of at most ``MISSED``,
    whatever their size.
    """
    n = len(tokens)
    ratio = max(math.sqrt(2), 1 / threshold)
    own = int(math.log(n) / math.log(ratio) + 1e-9)
    classes = [own] + [own + 1] * (n / threshold >= ratio ** (own + 1) * (1 - 1e-9))
    found = []
    for label in classes:
        groups, signed = grouping(label, ratio, threshold)
        turn = np.arange(-(-signed // groups), dtype=np.uint64)[:, None]
        mixed = _mixed(_mixed(tokens ^ _mixed((turn + np.uint64(1)) * np.uint64(_BASE))))
        group = (mixed >> np.uint64(32)) % np.uint64(groups) + turn * np.uint64(groups)
        kept = group < signed
        sums = np.zeros(signed, np.uint64)
        np.add.at(sums, group[kept].astype(np.int64), mixed[kept])
        filled = np.flatnonzero(sums)
        name = np.uint64(label << 20) + filled.astype(np.uint64)
        found.append(_mixed(sums[filled] + name * np.uint64(_BASE)))
    return np.concatenate(found)


def _sets(docs: DataFrame, k: int, threshold: float) -> DataFrame:
    """One row per text: its set's name ``set_id``, ``size``, group ``counts`` and ``signs``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                names, sizes, counts, signs = [], [], [], []
                for tokens in shingle_sets(data, offsets, k):
                    names.append(int(_mixed(tokens).sum().view(np.int64)) if len(tokens) else None)
                    sizes.append(len(tokens))
                    counted = np.bincount((tokens >> np.uint64(58)).astype(np.int64), minlength=COUNT_GROUPS)
                    counts.append(counted.astype("<u4").tobytes())
                    signs.append(signatures(tokens, threshold).view(np.int64) if len(tokens) else np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, signs)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        pa.array(names, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(counts, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signs))),
                    ],
                    [*part.schema.names[:-1], "set_id", "size", "counts", "signs"],
                )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.select(*[c for c in docs.columns if c != "text"], "text").mapInArrow(
        build, f"{columns}, set_id long, size long, counts binary, signs array<long>"
    )


def _joined(table: pa.Table, key: list[str], share: float, sets: bool) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each group, as one edge from each set to the first of its cluster."""
    names = table.column("set_id").to_numpy()
    sizes = table.column("size").to_numpy()
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4").reshape(-1, COUNT_GROUPS).astype(np.int64)
    block = table.column("block").to_numpy()
    split = table.column("low").to_numpy() != table.column("high").to_numpy()
    tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()] if sets else None
    starts = group_starts(table, key)
    a, b = [], []
    for begin, end in zip(starts, starts[1:], strict=False):
        if end - begin < 2:
            continue
        own = slice(begin, end)
        clusters = Clusters(end - begin)
        for left, right in CountTree(counts[own], sizes[own]).pairs(share):
            for x, y in zip(left.tolist(), right.tolist(), strict=True):
                if split[begin] and block[begin + x] == block[begin + y] or clusters.root(x) == clusters.root(y):
                    continue
                if tokens is not None:
                    both = np.intersect1d(tokens[begin + x], tokens[begin + y], assume_unique=True).size
                    if both < share * (sizes[begin + x] + sizes[begin + y]) - 1e-6:
                        continue
                clusters.join(x, y)
        root = clusters.roots()
        linked = np.flatnonzero(root != np.arange(end - begin))
        a.append(names[own][root[linked]])
        b.append(names[own][linked])
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _links(dealt: DataFrame, key: list[str], threshold: float, sets: bool) -> DataFrame:
    share = threshold / (1 + threshold)  # of the summed sizes, at that Jaccard similarity
    key = [*key, "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key, 512 if sets else 8192):
            yield from _joined(table, key, share, sets)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "a long, b long")


def similar_components(docs: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """Columns ``h``, ``n``, ``size`` and ``component`` for every distinct text of ``docs``.

    ``docs`` has the columns of ``keyed_texts``.  Texts link if the Jaccard
    similarity of their sets of ``k``-word shingles is at least ``threshold``;
    ``component`` is the same for all texts that links connect, and null for
    texts without words.
    """
    ship_package(docs.sparkSession)
    texts = written(_sets(docs.select("h", "n", "text"), k, threshold), "shingle-sets")
    sets = written(
        texts.where("size > 0").groupBy("set_id").agg(F.min(F.struct("h", "n", "size", "counts", "signs")).alias("s"))
        .select("set_id", "s.*"),
        "distinct-sets",
    )
    signs = sets.select(F.explode("signs").alias("sign"), "set_id")
    shared = written(signs.groupBy("sign").agg(F.count("*").alias("group_size")).where("group_size > 1"), "shared-signs")
    met = pair_blocks(signs, ["sign"], F.col("set_id"), BUCKET_SETS, shared, "inner")
    possible = _links(met.join(sets.select("set_id", "size", "counts"), "set_id"), ["sign"], threshold, sets=False)
    classes = written(connected_components(possible), "similar-classes")

    members = sets.join(classes, sets["set_id"] == classes["node"]).select("h", "n", "set_id", "size", "counts", "root")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                tokens = pa.array([t.tobytes() for t in shingle_sets(data, offsets, k)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], [*part.schema.names[:-1], "tokens"])

    full = docs.select("h", "n", "text").dropDuplicates(["h", "n"]).join(members, ["h", "n"])
    full = full.select("set_id", "size", "counts", "root", "text").mapInArrow(
        tokenize, "set_id long, size long, counts binary, root long, tokens binary"
    )
    large = written(
        classes.groupBy("root").agg(F.count("*").alias("group_size")).where(F.col("group_size") > CLASS_SETS),
        "large-classes",
    )
    links = _links(pair_blocks(full, ["root"], F.col("set_id"), CLASS_SETS, large), ["root"], threshold, sets=True)
    linked = connected_components(links)
    return texts.join(linked, texts["set_id"] == linked["node"], "left").select(
        "h", "n", "size", F.coalesce("root", "set_id").alias("component")
    ).distinct()


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are nine tenths alike."""
    docs = keyed_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = written(similar_components(docs.select("h", "n", "text"), k=3, threshold=0.9), "similar-texts")
    named = written(docs.select("doc_id", "h", "n").join(found, ["h", "n"]), "similar-documents")
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    first = written(first, "first-documents")  # lets Spark split the join of a large component
    return named.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )


def first_of_similar(docs: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each component: the smallest ``doc_id``; all texts without words stay."""
    keyed = keyed_texts(docs.select("doc_id", "text"))
    found = written(similar_components(keyed.select("h", "n", "text"), k, threshold), "similar-texts")
    first = keyed.join(found.where("component is not null"), ["h", "n"]).groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "h", "n")).alias("first")
    )
    chosen = first.select("first.doc_id", "first.h", "first.n").unionByName(
        keyed.join(found.where("component is null"), ["h", "n"]).select("doc_id", "h", "n")
    ).distinct()
    # Columns of ``docs`` may be named like ours, so they travel as one.
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    same = whole["id"].eqNullSafe(chosen["doc_id"]) & (whole["hash"] == chosen["h"])
    return whole.join(chosen, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
