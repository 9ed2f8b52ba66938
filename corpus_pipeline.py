"""From raw documents to token files: language, near copies, test passages, source shares, token ids.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's
documents to the shared folder before the next one reads them, so a lost executor never sends
the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm import language, mixture, phrases, simhash
from agora.llm.queries import tokenized
from agora.session import new_run_dir
from agora.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those of no language that the marked documents teach."""
    return language.accepted(docs, language.train(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return simhash.first_of_each(docs, simhash.near_duplicates(docs, shingle=3, distance=3))


def without_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    index = phrases.build_index(docs)
    return phrases.without_matches(docs, phrases.find_phrases(index, read_table(spark, data_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their shares of words."""
    return mixture.mixed(docs, mixture.mixture(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the texts as token ids; one row per document with its place in the files."""
    # The workers go on to other stages, so they keep few words.
    return tokenized(spark, docs, cached_words=100_000)


STAGES = [
    ("languages", known_languages),
    ("near copies", without_near_copies),
    ("test passages", without_test_passages),
    ("sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one does."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
