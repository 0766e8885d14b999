"""From raw documents to token ids, in five stages.

Each stage reads what the one before has kept, works on all of it, and hands
on the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.bpe import default_vocabulary, encode_texts
from tempora.llm.frames import written
from tempora.llm.language import UNKNOWN, fit_languages, identify_languages
from tempora.llm.leaks import find_leaks
from tempora.llm.repeats import without_repeats
from tempora.llm.similar import first_of_similar
from tempora.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that have a language; null texts and those without letters go."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where(found["lang_pred"] != UNKNOWN).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, four fifths alike)."""
    return first_of_similar(docs, k=5, threshold=0.8)


def no_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 200 bytes that occur in several places; the documents stay."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("size(leaks) = 0").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_similar),
    ("long_repeats", no_long_repeats),
    ("benchmark", no_benchmark_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
