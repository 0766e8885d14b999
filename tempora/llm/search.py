"""Ranked search: the best documents for every item of a query set.

A document scores an item by the words they share: rare words weigh more, and
repeats in a document count less the longer it is.  Scores are whole numbers.
They are computed as products of dense tiles, documents by words times words
by items, in doubles; a tile of words is cut before any sum could reach 2^53,
so each product is exact, and the parts are added as 64-bit integers.

Items are taken in blocks of bounded size, each against all documents.  Texts
may be null, empty or very long and are read whole.  Repeated documents are
ranked each; items with the same id and text count once, and one id with several
texts is ranked for each.  Documents with equal
scores rank by id.  Other columns are ignored, and empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.frames import written
from tempora.llm.terms import LETTERS_AND_DIGITS, batch_terms, term_table
from tempora.session import ship_package
from tempora.sources.tables import read_table

TOP = 10
BLOCK_ITEMS = 4096
BLOCK_BYTES = 32 << 20  # of item texts on the driver at a time
TILE_DOCUMENTS = 1024
TILE_WORDS = 2048
TILE_ITEMS = 1024

FULL_IMPACT = 1_000_000  # no word of a document counts more
EXACT = 1 << 53


class Items:
    """The words of one block of items, as entries (word, item, count) sorted by word."""

    def __init__(self, ids: pa.Array, terms: list[list[bytes]]):
        self.ids = ids
        self.words: dict[bytes, int] = {}
        entries = [
            (self.words.setdefault(word, len(self.words)), item, n)
            for item, found in enumerate(terms)
            for word, n in Counter(found).items()
        ]
        self.word, self.item, self.count = np.array(sorted(entries), np.int64).reshape(-1, 3).T

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Cut the entries into tiles whose scores stay exact: its words, and each entry's row, item and count.

        A count too large for that is cut too, and its word is in several tiles.
        """
        share = np.maximum(EXACT // (4 * FULL_IMPACT * np.maximum(weights, 1)), 1)  # of a count, for one tile
        parts = -(-self.count // share[self.word])
        word, item = np.repeat(self.word, parts), np.repeat(self.item, parts)
        part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        count = np.minimum(np.repeat(self.count, parts) - part * share[word], share[word])
        slot, row = np.unique(np.stack([word, part]), axis=1, return_inverse=True)
        order = np.argsort(row.ravel(), kind="stable")
        row, item, count = row.ravel()[order], item[order], count[order]
        most = np.zeros(slot.shape[1], np.int64)
        np.maximum.at(most, row, count)
        most *= weights[slot[0]] * FULL_IMPACT
        start, total = 0, 0
        for end in range(1, len(most) + 1):
            total += int(most[end - 1])
            if end == len(most) or end - start == TILE_WORDS or total + int(most[end]) >= EXACT:
                a, b = np.searchsorted(row, [start, end])
                yield slot[0, start:end], row[a:b] - start, item[a:b], count[a:b]
                start, total = end, 0


def _postings(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Per document with terms: its id, number of terms, and the item words in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    table = term_table(LETTERS_AND_DIGITS)
    lists = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema[0], T.StructField("n", T.LongType()), T.StructField("words", lists), T.StructField("counts", lists)])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for terms in batch_terms(batch.column(1), table):
                counted = Counter(terms)
                both = counted.keys() & known.keys()
                found += map(known.__getitem__, both)
                counts += map(counted.__getitem__, both)
                sizes.append(len(terms))
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found, counts)]
            rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], schema.names)
            yield rows.filter(pc.greater(rows.column(1), 0))

    return docs.mapInArrow(post, schema)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by score, then by document id."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    kept = np.arange(len(item)) - first < top
    return item[kept], score[kept], doc[kept]


def _tile_scores(impacts: np.ndarray, tiles: list, items: int) -> Iterator[tuple[int, np.ndarray]]:
    """Exact scores of a tile of documents (rows of ``impacts``, by word) for one tile of items after another."""
    for first in range(0, items, TILE_ITEMS):
        width = min(TILE_ITEMS, items - first)
        scores = np.zeros((len(impacts), width), np.int64)
        for words, row, item, count in tiles:
            here = (item >= first) & (item < first + width)
            matrix = np.zeros((len(words), width))
            matrix[row[here], item[here] - first] = count[here]
            used = np.flatnonzero(matrix.any(axis=1) & impacts[:, words].any(axis=0))
            scores += (impacts[:, words[used]] @ matrix[used]).astype(np.int64)
        yield first, scores


def _search(postings: DataFrame, items: Items, top: int) -> DataFrame:
    """Each task's best documents per item, then the best of all."""
    spark = postings.sparkSession
    documents, length = postings.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(items.words), np.int64)
    holding = postings.select(F.explode("words").alias("word")).groupBy("word").count()
    for word, n in holding.collect():  # at most one row per word of the items
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    shared = spark.sparkContext.broadcast((list(items.tiles(weights)), weights, len(items.ids)))
    kind = postings.schema[0]
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("score", T.LongType()), kind])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, weights, n_items = shared.value
        best = None
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                ids, sizes, words, counts = batch.slice(start, TILE_DOCUMENTS).columns
                ids, long = ids.to_numpy(False), [25 + 75 * n * documents // length for n in sizes.to_pylist()]
                row = np.repeat(np.arange(len(ids)), words.value_lengths().to_numpy())
                word, count = words.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * np.array(long, np.int64)[row])
                impacts = np.zeros((len(ids), len(weights)))
                impacts[row, word] = weights[word] * impact
                for first, scores in _tile_scores(impacts, tiles, n_items):
                    # All ties at the last place stay until ids decide.
                    least = np.partition(scores, -top, axis=0)[-top] if len(ids) > top else 0
                    doc, item = np.nonzero((scores >= least) & (scores > 0))
                    found = item + first, scores[doc, item], ids[doc]
                    best = _best(*(found if best is None else map(np.concatenate, zip(best, found, strict=True))), top)
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), pa.array(best[2], ids_type)], schema.names)

    ids_type = pa.int64() if isinstance(kind.dataType, T.LongType) else pa.int32()
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), kind.name)
    return postings.mapInArrow(score, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``top`` documents for each item with scores above 0: item id, rank, document id, score.

    Document ids are whole numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(doc_id, text)
    items = items.select(item_id, text).where(F.col(text).isNotNull()).distinct()
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    blocks = max(1, -(-n // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_id, text), F.lit(blocks)) == block).toArrow()
        found = Items(rows.column(0), list(batch_terms(rows.column(1).combine_chunks(), term_table(LETTERS_AND_DIGITS))))
        best = _search(written(_postings(docs, found.words), "postings"), found, top)
        names = spark.createDataFrame(rows.select([item_id]).append_column("item", pa.array(range(len(rows)), pa.int64())))
        results.append(best.join(F.broadcast(names), "item").select(item_id, "rank", doc_id, "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` that are most like each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
