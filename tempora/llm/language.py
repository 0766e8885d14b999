"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for each pair of classes,
over the frequencies of hashed three-byte sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.frames import text_chunks
from tempora.session import ship_package
from tempora.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 4096
SAMPLE = 500

#: Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}


def profile(text: np.ndarray) -> np.ndarray:
    """Unit vector of the square roots of the text's three-byte frequencies, in lower case."""
    b = text.astype(np.uint32)
    accented = np.zeros(len(b), bool)
    accented[1:] = (b[:-1] == 0xC3) & (b[1:] >= 0x80) & (b[1:] <= 0x9E)
    b += np.uint32(32) * (((b >= 65) & (b <= 90)) | accented)
    if len(b) < 3:
        b = np.pad(b, (0, 3 - len(b)), constant_values=32)
    hashed = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> 20
    counts = np.sqrt(np.bincount(hashed, minlength=BUCKETS).astype(np.float32))
    return counts / np.float32(np.sqrt(len(hashed)))


def _machine(
    x: np.ndarray, rows: np.ndarray, positive: np.ndarray, rounds: int = 30, cost: float = 10.0
) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss on some ``rows`` of ``x``, by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    w, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    square = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(rows):
            step = (1 - y[i] * (x[i] @ w) - alpha[i] * 0.5 / cost) / square[i]
            new = max(0.0, alpha[i] + step)
            w += np.float32((new - alpha[i]) * y[i]) * x[i]
            alpha[i] = new
    return w


@dataclass(frozen=True)
class PairVote:
    """One machine for every pair of classes; the most votes, then margins, win."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> PairVote:
        classes = tuple(sorted(set(labels[rows].tolist())))
        weights = []
        for a, b in combinations(classes, 2):
            both = rows[(labels[rows] == a) | (labels[rows] == b)]
            weights.append(_machine(x, both, labels == a))
        return PairVote(classes, np.array(weights).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winner, and its least chance against any other class."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        wins = np.zeros(len(self.classes))
        least = np.ones(len(self.classes))
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), self.weights @ x, strict=True):
            chance = 1 / (1 + np.exp(np.clip(-3 * margin, -30, 30)))
            wins[a] += (margin >= 0) + 1e-3 * chance
            wins[b] += (margin < 0) + 1e-3 * (1 - chance)
            least[a], least[b] = min(least[a], chance), min(least[b], 1 - chance)
        best = int(wins.argmax())
        return self.classes[best], float(least[best])


@dataclass(frozen=True)
class LanguageModel:
    families: PairVote
    languages: dict[str, PairVote]

    def predict(self, text: np.ndarray) -> tuple[str, float]:
        x = profile(text)
        family, sure = self.families.predict(x)
        language, surer = self.languages[family].predict(x)
        return language, sure * surer


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on up to ``sample`` different labelled texts per language, those with the smallest hashes.

    ``docs`` has ``text`` and ``lang``; rows where either is null, or the text
    has no letter, are left out.  The sample bounds what the driver gathers
    (16 KB for each text).  Returns None if nothing is labelled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    smallest = Window.partitionBy("lang").orderBy("hash")
    chosen = hashed.select("lang", "hash").distinct().withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") <= sample)
    # Copies of a text are one; a language always has its texts in the sample, however few they are.
    chosen = hashed.join(chosen.drop("_r"), ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.first("text").alias("text"))
    chosen = chosen.select("lang", "text")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                found = [profile(data[a:b]).tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["lang", "profile"])

    rows = chosen.mapInArrow(profiles, "lang string, profile binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.profile)))
    x = np.array([np.frombuffer(r.profile, np.float32) for r in rows])
    languages = np.array([r.lang for r in rows])
    families = np.array([family_of(r.lang) for r in rows])
    del rows
    within = {f: PairVote.fit(x, languages, np.flatnonzero(families == f)) for f in sorted(set(families.tolist()))}
    return LanguageModel(PairVote.fit(x, families, np.arange(len(x))), within)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if ``model`` is None.  Columns already named so are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType(
        [*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text"):
                lettered = part.column(part.num_columns - 1).to_pylist()
                found = [
                    model.predict(data[a:b]) if known and model else (UNKNOWN, 0.0)
                    for a, b, known in zip(offsets, offsets[1:], lettered, strict=False)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        pa.array([f[0] for f in found], pa.string()),
                        pa.array([f[1] for f in found], pa.float64()),
                    ],
                    schema.names,
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_lettered", lettered).mapInArrow(predict, schema)


def held_out() -> Column:
    """Whether a document is kept out of fitting, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a third of them is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    narrow = docs.select("doc_id", "text", held_out().alias("held_out"))
    return identify_languages(narrow, model).drop("text")
