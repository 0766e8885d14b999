"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors at random into eight dimensions and
decodes them to points of the E8 lattice, the densest packing there.  A vector
enters the cells of its nearest point in both halves of the lattice; vectors
that meet in a cell of any table are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.llm.frames import Clusters, group_starts, pair_blocks, whole_groups, written
from tempora.session import ship_package
from tempora.sources.tables import read_table

THRESHOLD = 0.93
TABLES = 12
SCALE = 1.2
CELL_ROWS = 1024
SEED = 11


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, then move the worst coordinate if the sum is odd."""
    rounded = np.rint(y)
    rest = y - rounded
    worst = np.abs(rest).argmax(axis=1)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    rounded[odd, worst[odd]] += np.where(rest[odd, worst[odd]] >= 0, 1, -1)
    return rounded


def lattice_cells(unit: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Hashes of the cells of each vector, two for every table."""
    plan = np.random.default_rng(SEED)
    mix = plan.integers(1, 1 << 63, 8, dtype=np.int64) | 1
    cells = np.empty((len(unit), 2 * tables), np.int64)
    for table in range(tables):
        y = unit @ plan.standard_normal((unit.shape[1], 8)) / scale
        for half in (0, 1):
            point = 2 * _nearest_even(y - 0.5 * half).astype(np.int64) + half
            cells[:, 2 * table + half] = ((point * mix).sum(axis=1) * 2 + half) * (2 * tables + 1) + table
    return cells


def _compare(table: pa.Table, key: list[str], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per vector and cell: how many vectors it links with here, and the first of its cluster."""
    ids, copies, at = (table.column(c).to_numpy() for c in ("uid", "copies", "at"))
    block = table.column("block").to_numpy()
    split = table.column("low").to_numpy() != table.column("high").to_numpy()
    vectors, cells = table.column("unit").to_pylist(), table.column("cells").to_pylist()
    starts = group_starts(table, key)
    out: list[list[np.ndarray]] = [[], [], []]
    for begin, end in zip(starts, starts[1:], strict=False):
        if end - begin < 2 or len({len(v) for v in vectors[begin:end]}) > 1:
            sizes = np.array([len(v) for v in vectors[begin:end]])
            groups = [begin + np.flatnonzero(sizes == s) for s in np.unique(sizes)] if end - begin > 1 else []
        else:
            groups = [np.arange(begin, end)]
        for rows in groups:
            x = np.frombuffer(b"".join(vectors[i] for i in rows), np.float64).reshape(len(rows), -1)
            own = np.frombuffer(b"".join(cells[i] for i in rows), np.int64).reshape(len(rows), -1)
            a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            if split[begin]:
                apart = block[rows[a]] != block[rows[b]]
                a, b = a[apart], b[apart]
            # Two vectors may share several cells; the first of them counts the pair.
            first = np.empty(len(a), np.int64)
            for part in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
                first[part] = (own[a[part]] == own[b[part]]).argmax(axis=1)
            counted = first == at[rows[0]]
            a, b = a[counted], b[counted]
            if not len(a):
                continue
            links = np.bincount(a, copies[rows[b]], len(rows)) + np.bincount(b, copies[rows[a]], len(rows))
            clusters = Clusters(len(rows))
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                clusters.join(i, j)
            linked = np.flatnonzero(links)
            for column, values in zip(out, (ids[rows], ids[rows[clusters.roots()]], links.astype(np.int64)), strict=True):
                column.append(values[linked])
    if out[0]:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["a", "b", "links"])


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each row's ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) link if their
    labels are equal and not null and their cosine is at least ``threshold``.
    Null and zero vectors, and those with null or non-finite components, link
    with nothing.  Repeated rows count as vectors of their own.  Equal vectors
    are compared once, whatever their number.
    """
    ship_package(vectors.sparkSession)
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("vector", F.when(F.col("usable"), F.col("embedding").cast("array<double>")))
    rows = rows.withColumn("uid", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    alike = rows.where("usable").groupBy("uid", "label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = np.diff(batch.column(3).offsets.to_numpy())
            for length in np.unique(lengths):
                part = table.take(np.flatnonzero(lengths == length)).combine_chunks().to_batches()[0]
                x = part.column(3).flatten().to_numpy().reshape(-1, length)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                cells = lattice_cells(x)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:3],
                        pa.array([r.tobytes() for r in x], pa.binary()),
                        pa.array([r.tobytes() for r in cells], pa.binary()),
                        pa.array(list(cells), pa.list_(pa.int64())),
                    ],
                    ["label", "uid", "copies", "unit", "cells", "cell_list"],
                )

    hashed = written(
        alike.select("label", "uid", "copies", "vector").mapInArrow(
            decode,
            f"label {vectors.schema['label'].dataType.simpleString()}, uid long, copies long, "
            "unit binary, cells binary, cell_list array<long>",
        ),
        "lattice-cells",
    )
    entries = hashed.select("label", "uid", F.posexplode("cell_list").alias("at", "cell"))
    key = ["label", "cell", "at"]
    met = written(entries.groupBy(*key).agg(F.count("*").alias("group_size")).where("group_size > 1"), "shared-cells")
    dealt = pair_blocks(entries, key, F.col("uid"), CELL_ROWS, met, "inner")
    dealt = dealt.join(hashed.drop("cell_list", "label"), "uid")
    whole = [*key, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, whole, 2048):
            yield from _compare(table, whole, threshold)

    links = written(
        dealt.repartition(*whole).sortWithinPartitions(*whole).mapInArrow(compare, "a long, b long, links long"),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("uid")).agg(F.sum("links").alias("links"))
    found = (
        alike.drop("label", "vector")
        .join(counts, "uid", "left")
        .join(connected_components(links), F.col("uid") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "uid"))
    )
    first = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = found.join(first, "root").select(
        "uid", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "uid", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
