"""Whole-table jobs of text preparation: each reads its tables from ``data_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import collocations, fertility, language, mixture, personal, phrases, repeats, simhash, token_codes, toxicity, vectors
from agora.session import new_run_dir
from agora.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from; so are rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to repeat or leave out so that sources reach their shares of words."""
    return mixture.mixture(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token ids and list the documents as the files have them."""
    return tokenized(spark, read_table(spark, data_dir, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame, cached_words: int = token_codes.CACHED_WORDS) -> DataFrame:
    """Write ``docs`` to a new token folder under the shared folder and read it back."""
    path = new_run_dir(spark, "token-ids")
    token_codes.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path, cached_words=cached_words)
    return token_codes.read_tokens(spark, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    index = phrases.build_index(read_table(spark, data_dir, "documents")).checkpoint()
    found = phrases.contamination(index, phrases.find_phrases(index, read_table(spark, data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also occurs elsewhere, and a digest of what is left of it."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document, as ``kind:start:end``; counts and digest cover the strict matches."""
    found = personal.personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal.KINDS))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.where(~held_out()), read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the marked languages of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repetition and symbols in each document, and whether it looks like ordinary text of its language."""
    found = fertility.judged(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "n_tokens", *fertility.MEASURES)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than apart."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
