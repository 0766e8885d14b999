"""Byte-level byte-pair encoding and decoding with a vocabulary of ranks.

A text is cut into words without a regular expression.  Every character gets
a class, and every class is a function from "what the last word may go on
with" to the same.  Such functions compose, and all their compositions are a
small table, so a scan over blocks of characters finds the state before each
of them with array look-ups.  The words, slices of the text's bytes, are then
merged pair by pair; each worker keeps the encodings it has made.  The byte
offsets of the tokens stay beside their ids, to cut or decode any part.

Texts may be null (they count as empty), empty or of any length: a long one is
encoded as a whole.  Repeated rows are encoded each; an empty table stays empty.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tempora.llm.frames import text_chunks
from tempora.session import ship_package
from tempora.sources.tables import read_table

KEPT_WORDS = 500_000
CHUNK_BYTES = 1 << 19  # arrays of this size are reused, larger ones are mapped anew each time

LETTER, NUMBER, OTHER, SHORT_END, LONG_END, SPACES, LAST_BLANK, LAST_SPACE = range(8)
"""Character classes; a contraction's apostrophe and a run's last space have their own."""

IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, OPEN, CLOSED, ONE_MORE, TWO_MORE = range(8)
"""What the last word may go on with; ``OPEN`` takes any character, ``CLOSED`` none."""

FIRST = 8  # added to the class of a text's first character

# Letters and numbers of Unicode 16, for Python versions that know an older one.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


def _character_classes() -> np.ndarray:
    """``LETTER``, ``NUMBER``, ``SPACES`` or ``OTHER`` for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for low, high in ranges:
            classes[low : high + 1] = kind
    for low, high in ((9, 13), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
                      (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)):
        classes[low : high + 1] = SPACES
    return classes


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a word starts at a character of class ``kind``."""
    if kind >= FIRST:
        return _step(CLOSED, kind - FIRST)[0], True
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if kind == LAST_BLANK:
        return OPEN, True
    if kind == LAST_SPACE:
        return CLOSED, True
    if kind in (SHORT_END, LONG_END) and state not in (IN_OTHERS, OPEN):
        return (ONE_MORE if kind == SHORT_END else TWO_MORE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACES: IN_SPACES}.get(kind, IN_OTHERS)
    return run, state not in (run, OPEN)


class WordCuts:
    """Finds where words start, by a scan over composed transition functions."""

    WIDTH = 512

    def __init__(self):
        self.classes = _character_classes()
        steps = [tuple(_step(s, k)[0] for s in range(8)) for k in range(2 * FIRST)]
        functions = list(dict.fromkeys([tuple(range(8)), *steps]))
        known = {f: i for i, f in enumerate(functions)}
        for f in functions:  # grows until no composition is new
            for g in steps:
                both = tuple(g[s] for s in f)
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
        self.function = np.array([known[f] for f in steps], np.uint16)
        self.then = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
        self.after = np.array(functions, np.uint8)
        self.starts = np.array([[_step(s, k)[1] for k in range(2 * FIRST)] for s in range(8)])

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """The composition of ``functions`` up to and with each position."""
        n = len(functions)
        if n <= 1:
            return functions
        width = min(self.WIDTH, n)
        blocks = np.zeros((-(-n // width), width), np.uint16)  # function 0 changes nothing
        blocks.ravel()[:n] = functions
        columns = np.ascontiguousarray(blocks.T)
        for i in range(1, width):
            columns[i] = self.then[columns[i - 1], columns[i]]
        if columns.shape[1] > 1:
            columns[:, 1:] = self.then[self._scan(columns[-1])[:-1], columns[:, 1:]]
        return columns.T.ravel()[:n]

    def _kinds(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Classes that also tell what follows, up to the end of the text."""
        kinds = self.classes[points]
        next_kind, last = np.append(kinds[1:], SPACES), np.zeros(len(points), bool)
        last[firsts[1:] - 1] = last[-1:] = True
        ends = (kinds == SPACES) & (next_kind != SPACES) & ~last
        marks = np.flatnonzero((points[:-1] == ord("'")) & ~last[:-1])
        one = points[marks + 1]
        kinds[marks[np.isin(one, [*map(ord, "stmd")])]] = SHORT_END
        marks, one = marks[marks + 2 < len(points)], one[marks + 2 < len(points)]
        marks, one = marks[~last[marks + 1]], one[~last[marks + 1]]
        two = points[marks + 2]
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((two == ord("l")) & (one == ord("l")))
        kinds[marks[long]] = LONG_END
        kinds[ends] = np.where(points[ends] == ord(" "), LAST_BLANK, LAST_SPACE)
        kinds[firsts] += FIRST
        return kinds

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions where words start in UTF-8 ``data``, whose texts start at ``offsets``."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int64 if len(data) >> 31 else np.int32)
        firsts = np.searchsorted(places, np.unique(offsets[offsets < len(data)]))
        kinds = self._kinds(points, firsts)
        states = self.after[self._scan(self.function[kinds]), CLOSED]
        return places[self.starts[np.append(np.uint8(CLOSED), states[:-1]), kinds]]


class ByteEncoder:
    """Encoder and decoder for ``ranks``, lines of a token in base64 and its rank."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [*map(len, self.tokens.values())]
        self.cuts = WordCuts()
        self.known: dict[bytes, bytes] = {}

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the leftmost pair of lowest rank until none has one, in n log n steps."""
        if word in self.ranks:
            return [self.ranks[word]]
        n, rank = len(word), self.ranks.get
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one side has been merged since
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := rank(word[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if (h := before[i]) >= 0 and (r := rank(word[h:end])) is not None:
                heapq.heappush(heap, (r, h, end))
        return [self.ranks[word[i:end]] for i, end in enumerate(after) if end >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the texts in ``data`` that start and end at ``offsets``.

        Returns all token ids, the byte position in ``data`` where each token
        ends, and the number of the first token of each text, with the end.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        raw, starts = data.tobytes(), self.cuts.find(data, offsets).tolist()
        words = [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)], strict=True)]
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self.encode_word(word), np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        ends = np.cumsum(self.sizes[ids])
        return ids, ends, np.searchsorted(ends, offsets, "right")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_encoders: dict[str, ByteEncoder] = {}


def _encoder(ranks: bytes) -> ByteEncoder:
    key = hashlib.md5(ranks).hexdigest()
    if key not in _encoders:
        _encoders[key] = ByteEncoder(ranks)
    return _encoders[key]


def _broadcast_ranks(spark: SparkSession, path: str):
    """The vocabulary, a megabyte or so whatever the corpus, for all workers."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_bytes(docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids", ends: str = "token_ends") -> DataFrame:
    """Append the token ids of each whole text and the byte offsets where its tokens end.

    ``ranks`` is a rank file on the driver.  Columns already named ``ids`` or
    ``ends`` are replaced; all others stay as they are.
    """
    shared = _broadcast_ranks(docs.sparkSession, ranks)
    docs = docs.drop(ids, ends)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part, data, offsets in text_chunks(batch, text, CHUNK_BYTES):
                found, places, first = encoder.encode(data, offsets)
                places = places - np.repeat(offsets[:-1], np.diff(first))
                first = pa.array(first.astype(np.int32))
                lists = [pa.ListArray.from_arrays(first, pa.array(v)) for v in (found, places)]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], [*part.schema.names, ids, ends])

    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(ends, T.ArrayType(T.LongType()))]
    return docs.mapInArrow(encode, T.StructType([*docs.schema, *added]))


def decode_bytes(rows: DataFrame, ranks: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Append the bytes that each list of token ids stands for (null: null)."""
    shared = _broadcast_ranks(rows.sparkSession, ranks)
    rows = rows.drop(data)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            found = [encoder.decode(v.values.to_numpy(False)) if v.is_valid else None for v in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, data])

    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(data, T.BinaryType())]))


def byte_token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text and return the counts and digests of both results."""
    shared = _broadcast_ranks(docs.sparkSession, ranks)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    kinds = [T.LongType(), T.StringType(), T.StringType()]
    schema = T.StructType([docs.schema["doc_id"], *map(T.StructField, names, kinds)])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
                ids, _, first = encoder.encode(data, offsets)
                rows = [ids[a:b] for a, b in zip(first, first[1:])]
                listed = [hashlib.sha256(" ".join(map(str, r.tolist())).encode()).hexdigest() for r in rows]
                decoded = [hashlib.sha256(encoder.decode(r)).hexdigest() for r in rows]
                columns = [pa.array(np.diff(first).astype(np.int64)), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def document_byte_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Round trip of all documents; the ranks default to the byte-level ones in ``TOKENIZER_DIR``."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_token_digests(read_table(spark, data_dir, "documents"), ranks)
