"""Helpers that the corpus operators share: written tables, text batches, dealt groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import new_run_dir

CHUNK_BYTES = 4 << 20


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on one executor's
    disk, and Spark plans their joins from the table's measured size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(
    batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row slices of about ``size`` text bytes.

    Yields the slice, its texts as one UTF-8 byte array, and the offsets of
    the texts in it.  A null text counts as empty; a longer text is a slice
    of its own, never cut.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def pair_blocks(df: DataFrame, key: list[str], row_id: Column, limit: int, sizes: DataFrame, how: str = "left") -> DataFrame:
    """Deal rows so that any two rows of one ``key`` meet in a group of bounded size.

    ``sizes`` holds ``key`` and ``group_size`` for the keys with over ``limit``
    rows at least; with ``how="inner"``, rows of other keys are left out.
    Rows of such a key are spread over blocks by a hash of ``row_id``; every
    pair of blocks forms a group (``low``, ``high``), and ``block`` tells the
    two sides apart.  A pair of rows from different blocks meets exactly
    once; rows of one block meet in the group where ``low = high``.
    """
    blocks = F.ceil(F.coalesce("group_size", F.lit(1)) / limit).cast("int")
    dealt = (
        df.join(sizes, key, how)
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    return (
        dealt.withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_blocks", "_other", "group_size")
    )


def group_starts(table: pa.Table, key: list[str]) -> np.ndarray:
    """Row numbers where a new group of equal ``key`` begins, with the end appended."""
    changed = np.ones(table.num_rows, bool)
    if table.num_rows:
        changed[1:] = False
        for name in key:
            values = table.column(name).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), table.num_rows)


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str], rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never cut a group of equal ``key``.

    The input is sorted by ``key``; a table holds at most ``rows`` rows, or one
    group if that is larger.
    """
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count >= rows:
            table = pa.concat_tables(held)
            last = int(group_starts(table, key)[-2])
            yield from _pieces(table.slice(0, last), key, rows)
            held, count = [table.slice(last)], table.num_rows - last
    if held:
        yield from _pieces(pa.concat_tables(held), key, rows)


def _pieces(table: pa.Table, key: list[str], rows: int) -> Iterator[pa.Table]:
    starts, begin = group_starts(table, key), 0
    while begin < table.num_rows:
        end = int(starts[np.searchsorted(starts, begin + rows, "right") - 1])
        end = end if end > begin else int(starts[np.searchsorted(starts, begin, "right")])
        yield table.slice(begin, end - begin)
        begin = end


class Clusters:
    """Union-find over the rows 0 .. n-1; a cluster's root is its smallest row."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        if x != y:
            self.parent[max(x, y)] = min(x, y)

    def roots(self) -> np.ndarray:
        return np.array([self.root(x) for x in range(len(self.parent))], np.int64)
