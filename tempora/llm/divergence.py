"""How differently the sources of a language use its words.

Words are counted per language and source.  A source's smoothed share of a
word depends only on the word's count there, its level.  Words are dealt into
blocks; in a block, every (source, level) is a column that holds 1 for the
words at that level, and the product of these columns with their transpose
tells for each pair of levels of two sources how many words have them.  These
joint tables are priced once per pair of levels instead of once per word.
Products count at most a block's words, so they are exact, as is all other
arithmetic, in whole numbers.

A null text, language or source counts as an empty string.  Texts are counted
whole, repeated rows each time; an empty table gives an empty result.  Other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.frames import written
from tempora.llm.terms import LETTERS, batch_terms, term_table
from tempora.session import ship_package
from tempora.sources.tables import read_table

SCALE = 1_000_000_000
MIN_DOCUMENTS = 10
TOP_TERMS = 10

HELD_TERMS = 200_000  # counts a task holds before it hands them on
SLICE_TERMS = 16_384  # words in one group of the matrix products
BLOCK_TERMS = 256  # words in one product
TILE_SOURCES = 32  # sources on one side of a product

GROUP = ["lang", "source"]


def _counted(docs: DataFrame) -> DataFrame:
    """Partial counts: lang, source, term, documents with it, occurrences.

    Each group also has rows with an empty term, so that groups without terms stay.
    """
    table = term_table(LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (documents, occurrences) in held.items():
                terms = [b"", *occurrences]
                n = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * n, pa.string()),
                        pa.array([source] * n, pa.string()),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array([0, *map(documents.__getitem__, terms[1:])], pa.int64()),
                        pa.array([0, *occurrences.values()], pa.int64()),
                    ],
                    ["lang", "source", "term", "documents", "occurrences"],
                )
            held.clear()

        for batch in batches:
            langs, sources, texts = batch.columns
            for lang, source, terms in zip(langs.to_pylist(), sources.to_pylist(), batch_terms(texts, table), strict=True):
                documents, occurrences = held[lang, source]
                documents.update(set(terms))
                occurrences.update(terms)
            if sum(len(c) for _, c in held.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]
    schema = "lang string, source string, term string, documents long, occurrences long"
    return docs.select(*named, "text").mapInArrow(count, schema)


def kept_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Counts of each language's words with at least ``min_documents`` of its documents.

    Columns lang, source, term, ``count`` in the source and ``total`` in the
    language; every group also has a row with an empty term and count 0.
    """
    partial = _counted(docs).repartition("lang", "term")  # the sums and the window below need no other shuffle
    sums = partial.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("count"))
    word = Window.partitionBy("lang", "term")
    sums = sums.withColumn("_in", F.sum("documents").over(word)).withColumn("total", F.sum("count").over(word))
    return sums.where((F.col("_in") >= min_documents) | (F.col("term") == "")).select(*GROUP, "term", "count", "total")


def _share(count: str, all_counts: str) -> Column:
    """A word's smoothed share of ``all_counts`` occurrences, in billionths; ``words`` is the number of words."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (F.col(count) + 2).cast("decimal(20,0)")
    whole = F.greatest(F.col(all_counts) + 2 * F.col("words"), F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


def _distance(p: str, q: str) -> Column:
    p, q = F.col(p), F.col(q)
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    rows = rows if top is None else rows.where(F.col("rank") <= top)
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")


def _level_products(shares: np.ndarray) -> np.ndarray:
    """Summed distances between all pairs of columns of ``shares`` (a row per word, a column per source)."""
    n, k = shares.shape
    levels, column = [], np.empty((n, k), np.int64)
    width = 0
    for i in range(k):
        found, at = np.unique(shares[:, i], return_inverse=True)
        column[:, i] = at + width
        levels.append(found)
        width += len(found)
    owner = np.repeat(np.arange(k), [*map(len, levels)])
    level = np.concatenate(levels)
    marks = np.zeros((n, width), np.float32)
    marks[np.arange(n)[:, None], column] = 1
    joint = marks.T @ marks
    a, b = np.nonzero(joint)
    distance = (level[a] - level[b]) ** 2 // (level[a] + level[b])
    # A distance is at most the larger share and shares add up to about 10^9, so the sums are exact in doubles.
    return np.bincount(owner[a] * k + owner[b], joint[a, b] * distance, k * k).astype(np.int64).reshape(k, k)


def _group_sums(key: tuple, rows: pa.Table) -> pa.Table:
    """Distances of all pairs of sources of two tiles over one slice of the language's words.

    The row without ``total`` lists the sources, with the share of a word they never use.
    """
    lang, low, high, _ = (k.as_py() for k in key)
    rows = rows.sort_by("total")  # nulls come last; words of like counts have few levels
    lists = [rows.column(c).combine_chunks() for c in ("sources", "shares")]
    sizes = lists[0].value_lengths().to_numpy()
    sources, shares = (v.flatten().to_numpy() for v in lists)
    n, listed = rows.num_rows - 1, sources[len(sources) - sizes[-1] :]
    order = np.argsort(listed)
    listed, base = listed[order], shares[len(shares) - sizes[-1] :][order]
    word = np.repeat(np.arange(n + 1), sizes)
    column = np.searchsorted(listed, sources)
    sums = np.zeros((len(listed), len(listed)), np.int64)
    for start in range(0, n, BLOCK_TERMS):
        end = min(start + BLOCK_TERMS, n)
        block = np.tile(base, (end - start, 1))
        a, b = np.searchsorted(word, [start, end])
        block[word[a:b] - start, column[a:b]] = shares[a:b]
        sums += _level_products(block)
    tile = listed // TILE_SOURCES
    a, b = np.nonzero((tile[:, None] != tile) if low != high else ~np.eye(len(listed), dtype=bool))
    return pa.table(
        {
            "lang": pa.array([lang] * len(a), pa.string()),
            "a": pa.array(listed[a], pa.int32()),
            "b": pa.array(listed[b], pa.int32()),
            "value": pa.array(sums[a, b], pa.int64()),
            "seen": pa.array(np.full(len(a), n), pa.int64()),
        }
    )


def _in_tiles(rows: DataFrame) -> DataFrame:
    """Copy rows with a source number to every pair of tiles that their source's tile is in."""
    tile = F.floor(F.col("number") / TILE_SOURCES).cast("int")
    last = F.floor((F.col("sources_in_lang") - 1) / TILE_SOURCES).cast("int")
    other = F.explode(F.sequence(F.lit(0), last))
    rows = rows.withColumn("_tile", tile).withColumn("_other", other)
    return rows.withColumn("low", F.least("_tile", "_other")).withColumn("high", F.greatest("_tile", "_other"))


def _pair_distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every source to every other of its language, summed over the language's words."""
    slices = F.greatest(F.ceil(F.col("words") / SLICE_TERMS), F.lit(1)).cast("int")
    listed = lambda: F.collect_list(F.struct("number", "share"))
    key = ["lang", "low", "high", "slice"]
    columns = [*key, "total", F.col("_cells.number").alias("sources"), F.col("_cells.share").alias("shares")]
    words = (
        _in_tiles(cells.withColumn("slice", F.pmod(F.xxhash64("term"), slices).cast("int")))
        .groupBy(*key, "term", "total")
        .agg(listed().alias("_cells"))
        .select(*columns)
    )
    sources = (
        _in_tiles(groups.withColumn("share", F.col("base")).withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))))
        .groupBy(*key)
        .agg(listed().alias("_cells"))
        .withColumn("total", F.lit(None).cast("long"))
        .select(*columns)
    )
    sums = (
        words.unionByName(sources)
        .groupBy(*key)
        .applyInArrow(_group_sums, "lang string, a int, b int, value long, seen long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    )
    one = groups.select("lang", "source", F.col("number").alias("a"), F.col("base").alias("p"), "words")
    two = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("base").alias("q"))
    unseen = (F.col("words") - F.col("seen")) * _distance("p", "q")  # words that neither tile uses
    return sums.join(one, ["lang", "a"]).join(two, ["lang", "b"]).withColumn("value", F.col("value") + unseen)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word shares of each (lang, source) with other sources and with the language.

    Rows of part ``pair`` rank all other sources of the language by distance;
    rows of part ``term`` rank the ``top`` words that the source uses more
    than its language does.  Equal values rank by ``item``.
    """
    ship_package(docs.sparkSession)
    counts = written(kept_counts(docs, min_documents), "word-counts")
    words = counts.where("term != ''").groupBy("lang", "term").agg(F.first("total").alias("total"))
    langs = words.groupBy("lang").agg(F.count("*").alias("words"), F.sum("total").alias("in_lang"))
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = (
        counts.groupBy(*GROUP)
        .agg(F.sum("count").alias("in_source"))
        .withColumn("number", F.row_number().over(by_source) - 1)
        .withColumn("sources_in_lang", F.count("*").over(Window.partitionBy("lang")))
        .join(langs, "lang", "left")
        .fillna(0, ["words", "in_lang"])
        .withColumn("_none", F.lit(0).cast("long"))
        .withColumn("base", _share("_none", "in_source"))
    )
    groups = written(groups.drop("_none"), "word-sources")
    cells = counts.where("term != ''").join(groups, GROUP).withColumn("share", _share("count", "in_source"))
    more = (
        cells.withColumn("usual", _share("total", "in_lang"))
        .where("count > 0 and share > usual")
        .select(*GROUP, F.col("term").alias("item"), _distance("share", "usual").alias("value"))
    )
    return _ranked(_pair_distances(cells, groups), "pair").unionByName(_ranked(more, "term", top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use of all sources in the documents of ``data_dir``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
