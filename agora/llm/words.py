"""Words of a whole text column as flat numpy arrays, without a Python object per word.

A column of texts arrives in a task as one Arrow buffer. The functions here mark where
words begin and end in it, hash every word and every run of consecutive words, and keep
the bounds of the documents, so that tasks handle millions of words with a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def small_batches(spark: SparkSession, rows: int = 2500, size: int = 8 << 20) -> None:
    """Let tasks receive at most so many texts, or about so many bytes, at once; Spark's own limits suit short rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > rows:
        spark.conf.set(name, rows)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, size)


def word_table(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """For each byte value, whether it is part of a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``most`` bytes; one longer text stands alone.

    Yields the first row, the row after the last, the UTF-8 bytes and the rows' offsets in
    them (one more than rows). A null text counts as an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[offsets] = inside[offsets]
    last = offsets[offsets > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0, 1, 2, ... and to 0, -1, -2, ..., modulo 2^64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + block, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _powers(max(block, high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * up[:high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mixed((sums[e] - sums[s]) * down[s])
        first = last
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    part, size, rest = words, 1, length
    while rest:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        if rest & 1:
            total = total * factor + part[done:done + count]
            done += size
        rest >>= 1
        if rest:
            part = part[:-size] * factor + part[size:]
            size *= 2
    return mixed(total)


def runs_within(first_words: np.ndarray, length: int) -> np.ndarray:
    """Which words start a run of ``length`` words that ends in the same text."""
    counts = np.diff(first_words)
    left = np.repeat(first_words[1:], counts) - np.arange(first_words[-1])
    return left >= length
