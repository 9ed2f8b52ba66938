"""Quality rules from tokeniser fertility: how well the words of a text fit a public vocabulary.

A vocabulary made from ordinary text needs few pieces for ordinary words. Junk gives itself away
by few characters per token, by characters that only single bytes can spell, or by a spread of
tokens that is too even or too narrow. What is ordinary depends on the language and on the length
of the text, so each measure has its own band for every language and size of text, set from the
quartiles of all distinct measurements there.

Counts of repeated lines, repeated word windows and symbols come from the same pass.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from agora.llm.words import BASE, mixed, run_hashes, runs_within, small_batches, text_slices, word_hashes, word_spans, word_table

UNKNOWN = "und"
SYMBOLS = b"#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 5
#: Interquartile ranges beyond the quartiles at which a band ends.
REACH = 2.0
#: The least interquartile range taken for each measure, so that a group of copies sets no narrow band.
MEASURES = {"chars_per_token": 0.04, "byte_share": 0.005, "token_entropy": 0.02}
#: Words whose tokens a Python worker keeps, at about 200 bytes each.
CACHED_WORDS = 300_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def judged(docs: DataFrame, vocabulary: str, least_words: int = 10, most_repeated: int = 20, reach: float = REACH) -> DataFrame:
    """Counts, token measures and a verdict for every row of ``docs``.

    Needs ``doc_id, text, lang``; other columns are not read. ``vocabulary`` is a SentencePiece
    model that every executor can open. ``base_failed`` marks texts of fewer than ``least_words``
    words, null and empty ones included, and those with more than ``most_repeated`` per cent of
    their words in repeated windows. ``kept`` is false for these and for texts with a measure
    outside its band. Repeated rows are judged alike and count once in a band; rows without
    ``lang`` share one.
    """
    measures = measured(docs, vocabulary).checkpoint()
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = measures.withColumn("base_failed", failed).withColumn("size_class", size_class())
    limits = bands(rows.where("not base_failed"), reach)
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return rows.join(limits, ["lang", "size_class"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("size_class")


def size_class() -> Column:
    """Texts of one class have numbers of words within a factor of two."""
    return F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int")


def bands(rows: DataFrame, reach: float) -> DataFrame:
    """The lowest and highest accepted value of each measure, per ``lang`` and ``size_class``."""
    distinct = rows.select("lang", "size_class", *MEASURES).distinct()
    quartiles = distinct.groupBy("lang", "size_class").agg(
        *(F.percentile_approx(name, [0.25, 0.75], 10_000).alias(name) for name in MEASURES))
    limits = []
    for name, least in MEASURES.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reached = reach * F.greatest(high - low, F.lit(least))
        limits += [(low - reached).alias(f"{name}_low"), (high + reached).alias(f"{name}_high")]
    return quartiles.select("lang", "size_class", *limits)


def measured(docs: DataFrame, vocabulary: str, cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang``, the counts, and the three token measures (0 without words)."""
    small_batches(docs.sparkSession)
    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
            .mapInArrow(partial(_measured, vocabulary=vocabulary, cached_words=cached_words), schema))


@lru_cache(maxsize=1)
def _processor(vocabulary: str) -> tuple[SentencePieceProcessor, np.ndarray, dict[int, bytes]]:
    """The vocabulary, which of its ids stand for single bytes, and the ids of words seen before."""
    model = SentencePieceProcessor(model_file=vocabulary)
    return model, np.array([model.is_byte(k) for k in range(model.vocab_size())]), {}


def _measured(batches: Iterator[pa.RecordBatch], vocabulary: str, cached_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_slice_measures(data, offsets, vocabulary, cached_words) for _, _, data, offsets in text_slices(batch.column("text"))]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0)] * (len(COUNTS) + len(MEASURES))
        types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         names=["doc_id", "lang", *COUNTS, *MEASURES])


def _slice_measures(data: np.ndarray, offsets: np.ndarray, vocabulary: str, cached_words: int) -> list[np.ndarray]:
    """The counts and measures of each text of a slice."""
    texts = len(offsets) - 1
    starts, ends, first_words = word_spans(data, offsets, word_table())
    text_of = np.repeat(np.arange(texts), np.diff(first_words))
    hashes = word_hashes(data, starts, ends)

    def within(marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    letters = word_table()[data] & ((data & 0xC0) != 0x80)
    symbols = ~word_table(SYMBOLS)[data]
    counts = [np.diff(first_words), within(letters), within(symbols),
              _repeated_lines(data, offsets, starts), _repeated_words(hashes, first_words, text_of)]
    return counts + _token_measures(data, starts, ends, hashes, text_of, counts[1], vocabulary, cached_words)


def _own(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return mixed(hashes + (text_of.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    starts, ends, first_lines = word_spans(data, offsets, word_table(b"\n"))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first_lines))
    full = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, text_of = starts[full], ends[full], text_of[full]
    _, first = np.unique(_own(word_hashes(data, starts, ends), text_of), return_index=True)
    return np.bincount(text_of, minlength=len(offsets) - 1) - np.bincount(text_of[first], minlength=len(offsets) - 1)


def _repeated_words(hashes: np.ndarray, first_words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Per text, the words in windows that occur in it at least twice."""
    runs = run_hashes(hashes, WINDOW)
    begins = np.flatnonzero(runs_within(first_words, WINDOW)[:len(runs)])
    _, place, times = np.unique(_own(runs[begins], text_of[begins]), return_inverse=True, return_counts=True)
    again = begins[times[place] > 1]
    steps = np.bincount(again, minlength=len(hashes) + WINDOW) - np.bincount(again + WINDOW, minlength=len(hashes) + WINDOW)
    return np.bincount(text_of[np.cumsum(steps)[:len(hashes)] > 0], minlength=len(first_words) - 1)


def _token_measures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, text_of: np.ndarray,
                    letters: np.ndarray, vocabulary: str, cached_words: int) -> list[np.ndarray]:
    """Per text: tokens, characters per token, the share of single bytes, and the entropy of the tokens over its highest possible value."""
    model, is_byte, cache = _processor(vocabulary)
    distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
    keys = distinct.tolist()
    if len(cache) > cached_words:
        cache.clear()
    if new := [k for k, key in enumerate(keys) if key not in cache]:
        plain = data.tobytes()
        at = example[new]
        spelled = model.encode([plain[a:b].decode() for a, b in zip(starts[at], ends[at])], num_threads=1)
        cache.update((keys[k], array("I", ids).tobytes()) for k, ids in zip(new, spelled))
    coded = [cache[key] for key in keys]
    tokens = np.frombuffer(b"".join(coded), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    begins = np.cumsum(lengths) - lengths
    # The tokens of every word in turn, from those of the distinct words.
    own = lengths[place]
    own_end = np.cumsum(own)
    tokens = tokens[np.repeat(begins[place] - own_end + own, own) + np.arange(own_end[-1] if len(own) else 0)]
    text_of = np.repeat(text_of, own)
    texts = len(letters)
    total = np.bincount(text_of, minlength=texts)
    single = np.bincount(text_of[is_byte[tokens]], minlength=texts)
    kinds, times = np.unique(text_of * len(is_byte) + tokens, return_counts=True)
    spread = np.log2(np.maximum(total, 1)) - np.bincount(kinds // len(is_byte), times * np.log2(times), texts) / np.maximum(total, 1)
    highest = np.log2(np.clip(total, 2, len(is_byte)))
    return [total, letters / np.maximum(total, 1), single / np.maximum(total, 1), spread / highest]
