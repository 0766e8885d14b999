"""Byte-pair encoding and decoding with a given vocabulary.

Merges follow a segment tree over the ranks of adjacent pairs: its root names
the leftmost pair of lowest rank, and each merge updates three leaves in
logarithmic time, so even a word of a million letters is encoded in
n log n steps.  Words repeat, so each worker keeps the encodings it has made.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tempora.llm.frames import text_chunks
from tempora.session import ship_package
from tempora.sources.tables import read_table

NO_PAIR = 1 << 60
KEPT_WORDS = 500_000


class PairRanks:
    """Segment tree of minima over the ranks of a word's adjacent pairs."""

    def __init__(self, ranks: list[int]):
        self.size = size = 1 << max(1, len(ranks) - 1).bit_length()
        self.tree = tree = [NO_PAIR] * size + ranks + [NO_PAIR] * (size - len(ranks))
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right

    def lowest(self) -> int:
        """Position of the leftmost lowest rank, or -1 if no pair can be merged."""
        tree, size, low, i = self.tree, self.size, self.tree[1], 1
        if low == NO_PAIR:
            return -1
        while i < size:
            i *= 2
            if tree[i] != low:
                i += 1
        return i - size

    def set(self, position: int, rank: int) -> None:
        """Change one rank; stops at the first node whose minimum stays."""
        tree, i = self.tree, position + self.size
        while tree[i] != rank:
            tree[i] = rank
            if i == 1:
                break
            beside = tree[i ^ 1]
            if beside < rank:
                rank = beside
            i >>= 1


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, spare = {b: chr(b) for b in shown}, 256
    for b in range(256):
        if b not in letters:
            letters[b], spare = chr(spare), spare + 1
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encoder and decoder for a byte-level vocabulary with word-end marks.

    ``spec`` is the text of a ``tokenizer.json`` whose normaliser composes and
    lower-cases characters and whose pre-tokeniser is one split pattern.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.ranks: dict[int, int] = {}  # by both ids in one number
        self.merged: list[int] = []  # the id that each rank's merge makes
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"], regex.V1).findall
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.inner = [vocab[letter] for letter in _byte_letters()]
        self.last = [vocab[letter + self.end] for letter in _byte_letters()]
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        n, rank = len(ids), self.ranks.get
        if n == 1:
            return ids
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        pairs = PairRanks([rank(a << 32 | b, NO_PAIR) for a, b in zip(ids, ids[1:], strict=False)])
        while (i := pairs.lowest()) >= 0:
            j = after[i]
            ids[i] = made = self.merged[pairs.tree[1]]
            ids[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                pairs.set(j, NO_PAIR)
                pairs.set(i, rank(made << 32 | ids[k], NO_PAIR))
            else:
                pairs.set(i, NO_PAIR)
            if (h := before[i]) >= 0:
                pairs.set(h, rank(ids[h] << 32 | made, NO_PAIR))
        return [i for i in ids if i >= 0]

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # Letters are lower-cased one by one: a capital sigma has no final form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for part in self.cuts(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            words = self.words(self._normal(part))
            try:
                out.append(b"".join(map(known.__getitem__, words)))
            except KeyError:
                if len(known) > KEPT_WORDS:
                    known.clear()
                for word in {w for w in words if w not in known}:
                    known[word] = np.array(self.encode_word(word), "<u4").tobytes()
                out.append(b"".join(map(known.__getitem__, words)))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_encoders: dict[str, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    key = hashlib.md5(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def _read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append ``ids``, the token ids of each whole text (null text: no ids).

    ``vocabulary`` is a ``tokenizer.json`` on the driver; its text, a few
    megabytes whatever the corpus, is broadcast.  A column already named
    ``ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(_read_spec(vocabulary))
    docs = docs.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            for part, _, _ in text_chunks(batch, text):
                found = [encoder.encode(t or "") for t in part.column(part.schema.get_field_index(text)).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = pa.array(np.concatenate(found).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, ids])

    return docs.mapInArrow(encode, T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text and return the counts and digests of both results."""
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(_read_spec(vocabulary))
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                decoded = encoder.decode(ids)
                rows.append(
                    (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                )
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], schema.names
            )

    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Round trip of all documents; the vocabulary defaults to the word one in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
