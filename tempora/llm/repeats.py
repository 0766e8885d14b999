"""Removal of long byte strings that occur more than once in a corpus.

1. Every string of ``min_bytes`` bytes is named after its anchor, the 32-byte
   piece in it with the smallest hash.  Equal strings have equal anchors, so
   one shuffle by anchor shows which stretches of text can repeat at all, and
   which are whole copies of another stretch.
2. Where copies begin or end within a stretch, the stretches that share an
   anchor are indexed together: a run-compressed Burrows-Wheeler transform
   whose run ends keep their text positions.  A match can only begin at a run
   end; the length of the match there gives that of all positions after it.
3. The marked bytes are taken out of each distinct text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.frames import text_chunks, whole_groups, written
from tempora.session import ship_package
from tempora.sources.tables import read_table

MIN_BYTES = 200
ANCHOR_BYTES = 32
CROWD = 4096
INDEX_ROWS = 1024

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        values = np.full(max(n, 1 << 22), base, np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
    return _powers[base][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring ``min_bytes``-byte strings that share their anchor.

    Gives each run's ``row``, ``start`` in the text, ``span`` (how many strings
    begin in it), ``anchor`` hash, and ``cover``, a hash of all its bytes.
    """
    k = min(ANCHOR_BYTES, min_bytes)
    width = min_bytes - k + 1
    n = len(data)
    if n < min_bytes:
        return {c: np.zeros(0, np.int64) for c in ("row", "start", "span", "anchor", "cover")}
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=sums[1:])
    back = _powers_of(_INVERSE, n)
    pieces = _mixed((sums[k:] - sums[:-k]) * back[: n - k + 1])
    # Hash above, position below: the minimum is the leftmost of the smallest hashes.
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    strings = n - min_bytes + 1
    least = np.minimum(least[:strings], least[width - reach : width - reach + strings])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:strings]
    inside = np.arange(strings) + min_bytes <= offsets[row + 1]
    new = np.ones(strings, bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    ends = np.ones(strings, bool)
    ends[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside)
    cover = _mixed((sums[last + min_bytes] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return {
        "row": row[first],
        "start": first - offsets[row[first]],
        "span": last - first + 1,
        "anchor": pieces[at[first]].view(np.int64),
        "cover": cover.view(np.int64),
    }


def long_matches(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start positions and lengths that cover all strings of ``min_bytes`` bytes occurring twice.

    Texts are cut at ``offsets``; no match crosses a cut.
    """
    longest = int(np.diff(offsets).max(initial=0))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[text + 1] - np.arange(len(data))
    suffixes = np.flatnonzero(left >= min_bytes)
    if len(suffixes) < 2:
        return
    padded = np.concatenate([data, np.zeros(longest, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, longest)[suffixes]
    rows[np.arange(longest) >= left[suffixes][:, None]] = 0
    order = np.argsort(rows.view(f"S{longest}").ravel(), kind="stable")
    # The transform: the byte before each suffix, in suffix order; a text's first suffix has none.
    position = suffixes[order]
    before = np.where(position == offsets[text[position]], -1, data[position - 1].astype(np.int64))
    run_ends = 1 + np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    for part in np.array_split(run_ends, len(run_ends) // 20_000 + 1):
        above, below = order[part - 1], order[part]
        close = (rows[above, :min_bytes] == rows[below, :min_bytes]).all(axis=1)
        above, below = above[close], below[close]
        differ = rows[above] != rows[below]
        length = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
        length = np.minimum(length, np.minimum(left[suffixes[above]], left[suffixes[below]]))
        yield suffixes[above], length
        yield suffixes[below], length


def _stretches(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Stretches of distinct ``texts``; ``times`` is 2 for a text that has copies, whose strings all repeat."""
    schema = "h long, n int, start int, span int, anchor long, cover long, weight int"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                found = anchored_stretches(data, offsets, min_bytes)
                h = part.column(0).to_numpy()[found["row"]]
                n = part.column(1).to_numpy()[found["row"]]
                # Copies that meet here are settled here: one of them stands for all.
                _, first, group = np.unique(found["cover"], return_index=True, return_inverse=True)
                count = np.bincount(group, weights=part.column(2).to_numpy()[found["row"]], minlength=len(first))
                weight = np.zeros(len(h), np.int32)
                weight[first] = np.minimum(count, 2)
                anchor = np.where(weight > 0, found["anchor"], h)
                # Copies side by side are one mark, or a text of one letter would have a mark for every byte.
                start, span = found["start"], found["span"]
                apart = np.ones(len(h), bool)
                apart[1:] = (weight[1:] > 0) | (weight[:-1] > 0) | (found["row"][1:] != found["row"][:-1])
                apart[1:] |= start[1:] != start[:-1] + span[:-1]
                begin = np.flatnonzero(apart)
                span = np.add.reduceat(span, begin) if len(begin) else span
                columns = (h[begin], n[begin], start[begin], span, anchor[begin], found["cover"][begin], weight[begin])
                types = (pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types, strict=True)],
                    ["h", "n", "start", "span", "anchor", "cover", "weight"],
                )

    return texts.select("h", "n", "times", "text").where(F.col("n") >= min_bytes).mapInArrow(find, schema)


def _matches_in(stretches: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated parts of ``bytes`` among the rows of one ``anchor``: ``h``, ``n``, ``start``, ``length``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], INDEX_ROWS):
            column = table.column("bytes").combine_chunks()
            column = column.cast(pa.large_binary())
            column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            h, n, start = (table.column(c).to_numpy() for c in ("h", "n", "start"))
            for at, length in long_matches(data, offsets, min_bytes):
                row = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(h[row]),
                        pa.array(n[row]),
                        pa.array((start[row] + at - offsets[row]).astype(np.int32)),
                        pa.array(length.astype(np.int32)),
                    ],
                    ["h", "n", "start", "length"],
                )

    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(match, "h long, n int, start int, length int")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = CROWD) -> DataFrame:
    """For each distinct text of ``docs``: its key, the ``kept`` bytes, ``n_removed`` and ``n_spans``.

    ``docs`` has the columns of ``keyed_texts``.  A byte goes if any string of
    ``min_bytes`` bytes over it also starts elsewhere, in the same text or
    another.  Texts without such a byte are left out of the result.  Anchors
    with over ``crowd`` stretches, such as the edge of a passage in a great
    part of the corpus, are not indexed together: their strings are counted
    one by one through an aggregate, with the same result.
    """
    ship_package(docs.sparkSession)
    texts = written(
        docs.groupBy("h", "n").agg(F.any_value("text").alias("text"), F.least(F.count("*"), F.lit(2)).alias("times")),
        "distinct-texts",
    )
    by_cover = Window.partitionBy("anchor").orderBy("cover")
    peers, everything = by_cover.rangeBetween(0, 0), by_cover.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seen = (
        _stretches(texts, min_bytes)
        .withColumn("copies", F.sum("weight").over(peers))
        .withColumn("total", F.sum("weight").over(everything))
        .withColumn("size", F.count("*").over(everything))
        .withColumn("mixed", F.min("cover").over(everything) != F.max("cover").over(everything))
        .withColumn("repeated", F.coalesce(F.lag("cover").over(by_cover) == F.col("cover"), F.lit(False)))
        .where("weight = 0 or total > 1")
        .withColumn("copied", F.expr("weight = 0 or copies > 1"))
        .withColumn("open", F.expr("weight > 0 and mixed and not repeated"))
        .select("h", "n", "start", "span", "anchor", "copied", "open", "size")
    )
    seen = written(seen, "stretches")

    asked = seen.where("open").groupBy("h", "n").agg(
        F.collect_list(F.struct("start", "span", "anchor", "size")).alias("asked")
    )
    cut = F.transform(
        "asked",
        lambda a: F.struct(
            a["start"].alias("start"),
            a["anchor"].alias("anchor"),
            a["size"].alias("size"),
            F.substring(F.col("text").cast("binary"), a["start"] + 1, a["span"] + (min_bytes - 1)).alias("bytes"),
        ),
    )
    stretches = asked.join(texts, ["h", "n"]).select("h", "n", F.inline(cut))
    indexed = _matches_in(stretches.where(F.col("size") <= crowd).drop("size"), min_bytes)
    marks = seen.where("copied").select("h", "n", "start", (F.col("span") + (min_bytes - 1)).alias("length"))
    marks = marks.unionByName(indexed)
    if not seen.where(F.col("open") & (F.col("size") > crowd)).isEmpty():
        marks = marks.unionByName(_counted(stretches.where(F.col("size") > crowd), min_bytes))

    spans = marks.groupBy("h", "n").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                rows = []
                for i, marked in enumerate(part.column(3)):
                    text = data[offsets[i] : offsets[i + 1]]
                    pairs = marked.values.flatten()
                    change = np.zeros(len(text) + 1, np.int32)
                    np.add.at(change, pairs[0].to_numpy(), 1)
                    np.add.at(change, pairs[0].to_numpy() + pairs[1].to_numpy(), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((text[~gone].tobytes(), int(gone.sum()), starts))
                kept, removed, starts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(kept, pa.binary()), pa.array(removed), pa.array(starts)],
                    ["h", "n", "kept", "n_removed", "n_spans"],
                )

    joined = texts.join(spans, ["h", "n"]).select("h", "n", "text", "spans")
    return joined.mapInArrow(remove, "h long, n int, kept binary, n_removed long, n_spans long")


def _counted(stretches: DataFrame, min_bytes: int) -> DataFrame:
    """The same matches from a count of every single string, for anchors too common to index."""
    strings = stretches.select(
        "h",
        "n",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.length("bytes") - (min_bytes - 1)),
                lambda i: F.xxhash64(F.substring("bytes", i, F.lit(min_bytes))),
            )
        ).alias("at", "string"),
        "start",
    )
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    return strings.join(twice, "string").select(
        "h", "n", (F.col("start") + F.col("at")).alias("start"), F.lit(min_bytes).alias("length")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Add ``h`` and ``n``, hash and length in bytes of ``text``, which together name a distinct text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text", text).withColumn("h", F.xxhash64("text")).withColumn("n", F.octet_length("text"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere too."""
    docs = keyed_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = remove_repeats(docs.select("h", "n", "text")).select(
        "h", "n", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept")
    )
    whole = docs.select("doc_id", "h", "n", F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    return whole.join(removed, ["h", "n"], "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; characters cut in two go whole."""
    keyed = keyed_texts(docs.select(F.struct("*").alias("row"), "text"))  # columns of ``docs`` may be named like ours
    readable = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    removed = remove_repeats(keyed.select("h", "n", "text"), min_bytes).select("h", "n", readable.alias("kept"))
    text = F.coalesce("kept", "text").alias("text")
    columns = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return keyed.join(removed, ["h", "n"], "left").select(*columns)
