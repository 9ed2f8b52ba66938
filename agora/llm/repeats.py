"""Removing passages that occur more than once in a corpus.

A passage counts as repeated when a run of ``window`` consecutive words also starts at
another place, in the same document or elsewhere; every word under such a run goes.

The search works with fixed-block anchors. Each text is cut into non-overlapping blocks of
half a window, so every window holds one whole block. The blocks form the index, and every
rolling run of block length in the corpus probes it: only blocks found at a second place can
lie in a repeat. Each such anchor is then extended, one word at a time over all windows that
contain it, and the windows are matched by content, which leaves the maximal exact repeats.

Both lookups travel as packed arrays of hashes, dealt out by hash. A hash that occurs
several times in one slice of a task is sent as "twice", whatever its count, so a passage
that a third of all documents share costs no more in one place than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import run_hashes, runs_within, small_batches, text_slices, word_hashes, word_spans, word_table

SLICE = 1 << 23
PACKET = "bucket int, once binary, twice binary, asked binary, keys binary, places binary"
BUCKETS_PER_PARTITION = 2
Batches = Iterator[pa.RecordBatch]


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each document without the passages that occur elsewhere too.

    Needs ``doc_id`` and ``text``; further columns are not read. Returns one row per input
    row: ``doc_id, n_words, n_removed, kept_text`` (the kept words joined by one space).
    Null and empty texts have no words and keep an empty text. Rows repeated in the input
    are repeats of each other: with ``window`` words or more, all of their words go.
    """
    small_batches(docs.sparkSession)
    size = (window + 1) // 2
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    anchors = _ask(texts.mapInArrow(partial(_block_packets, size=size, buckets=buckets), PACKET), buckets, repeated=True)
    anchored = texts.join(_by_text(anchors, "anchors").hint("shuffle_hash"), "key", "left")
    packets = anchored.mapInArrow(partial(_window_packets, size=size, window=window, buckets=buckets), PACKET)
    single = _by_text(_ask(packets, buckets, repeated=False), "single").hint("shuffle_hash")
    return anchored.join(single, "key", "left").mapInArrow(
        partial(_without_repeats, size=size, window=window),
        "doc_id long, n_words long, n_removed long, kept_text string")


def _by_text(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("key").agg(F.collect_set("place").alias(name))


def _ask(packets: DataFrame, buckets: int, repeated: bool) -> DataFrame:
    """Of the hashes asked about, the places of those that are repeated, or of those that are not."""
    dealt = packets.repartition(buckets // BUCKETS_PER_PARTITION, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(partial(_answers, repeated=repeated), "key long, place int")


def _block_packets(batches: Batches, size: int, buckets: int) -> Batches:
    """All rolling runs of block length as probes; the aligned ones are asked about."""
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column("text"), SLICE):
            starts, ends, firsts = word_spans(data, offsets, word_table())
            runs = run_hashes(word_hashes(data, starts, ends), size)
            whole = runs_within(firsts, size)[:len(runs)]
            aligned = _place_in_text(firsts)[:len(runs)] % size == 0
            # Below the bucket 32 bits suffice: a false match only adds a window to compare in full.
            codes = ((runs >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (runs & np.uint64(0xFFFFFFFF))
            once, twice = _counted(codes[whole])
            places = np.flatnonzero(whole & aligned)
            yield _packets(keys[first:last], firsts, buckets, np.uint32, codes[places] >> np.uint64(32), codes[places],
                           places, once, twice)


def _window_packets(batches: Batches, size: int, window: int, buckets: int) -> Batches:
    """The windows around anchors; asked about unless their slice already repeats them."""
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column("text"), SLICE):
            starts, ends, firsts = word_spans(data, offsets, word_table())
            anchored = np.flatnonzero(_anchored(batch.column("anchors")[first:last], firsts, size, window))
            if not len(anchored):
                continue
            runs = run_hashes(word_hashes(data, starts, ends), window)[anchored]
            once, twice = _counted(runs)
            alone = np.isin(runs, once)
            runs, places = runs[alone], anchored[alone]
            bucket = (runs >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort((twice >> np.uint64(32)) % np.uint64(buckets), kind="stable")
            yield _packets(keys[first:last], firsts, buckets, np.uint64, bucket, runs, places,
                           np.empty(0, np.uint64), twice[order])


def _place_in_text(firsts: np.ndarray) -> np.ndarray:
    return np.arange(firsts[-1]) - np.repeat(firsts[:-1], np.diff(firsts))


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur once, and those that occur more often; both sorted, without copies."""
    values = np.sort(values)
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    alone = new[:-1] & new[1:]
    return values[alone], values[new[:-1] & ~alone]


def _packets(keys: np.ndarray, firsts: np.ndarray, buckets: int, kind: type, bucket: np.ndarray, asked: np.ndarray,
             places: np.ndarray, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    """One row per bucket. ``once`` and ``twice`` are in the order of their buckets."""
    order = np.argsort(bucket, kind="stable")
    edges = np.arange(buckets + 1, dtype=np.uint64)
    text = np.searchsorted(firsts, places, "right") - 1
    local = (places - firsts[text])[order]

    def cut(values: np.ndarray, of: np.ndarray, kind: type) -> list[bytes]:
        at = np.searchsorted(of, edges)
        values = values.astype(kind)
        return [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]

    def own(values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(32) if kind is np.uint32 else (values >> np.uint64(32)) % np.uint64(buckets)

    columns = [
        cut(once, own(once), kind), cut(twice, own(twice), kind), cut(asked[order], bucket[order], kind),
        cut(keys[text[order]], bucket[order], np.int64),
        cut(local, bucket[order], np.uint16 if local.max(initial=0) < 1 << 16 else np.uint32)]
    used = [k for k in range(buckets) if any(column[k] for column in columns[:3])]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), *(pa.array([column[k] for k in used], pa.binary()) for column in columns)],
        names=["bucket", "once", "twice", "asked", "keys", "places"])


def _answers(batches: Batches, repeated: bool) -> Batches:
    kind = np.uint32 if repeated else np.uint64

    def answer(rows: list[dict]) -> pa.RecordBatch:
        parts = [(np.frombuffer(r["once"], kind), np.frombuffer(r["twice"], kind), np.frombuffer(r["asked"], kind)) for r in rows]
        known = np.sort(np.concatenate([x for once, twice, asked in parts
                                        for x in (once, twice, twice, *([] if repeated else [asked]))]))
        keys, places = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for row, (_, _, asked) in zip(rows, parts):
            often = np.searchsorted(known, asked, "right") - np.searchsorted(known, asked) > 1
            if len(asked):
                keys.append(np.frombuffer(row["keys"], np.int64)[often == repeated])
                width = len(row["places"]) // len(asked)
                places.append(np.frombuffer(row["places"], f"<u{width}")[often == repeated].astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(places))], names=["key", "place"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["bucket"] != row["bucket"]:
                yield answer(held)
                held = []
            held.append(row)
    if held:
        yield answer(held)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the row of each."""
    counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), counts)


def _anchored(anchors: pa.Array, firsts: np.ndarray, size: int, window: int) -> np.ndarray:
    """Which words start a window that lies in one text and contains an anchor of it."""
    places, text = _flat(anchors)
    marks = np.zeros(firsts[-1] + 1, np.int32)
    np.add.at(marks, firsts[text] + np.maximum(places + size - window, 0), 1)
    np.add.at(marks, firsts[text] + places + 1, -1)
    return (np.cumsum(marks)[:-1] > 0) & runs_within(firsts, window)


def _without_repeats(batches: Batches, size: int, window: int) -> Batches:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text"), SLICE):
            _, _, firsts = word_spans(data, offsets, word_table())
            repeated = _anchored(batch.column("anchors")[first:last], firsts, size, window)
            places, text = _flat(batch.column("single")[first:last])
            repeated[firsts[text] + places] = False
            cover = np.zeros(len(repeated) + window, np.int32)
            cover[:len(repeated)] += repeated
            cover[window:] -= repeated
            keep = np.cumsum(cover)[:len(repeated)] == 0
            raw, kept = data.tobytes(), []
            for k in range(last - first):
                words = raw[offsets[k]:offsets[k + 1]].split()
                kept.append(b" ".join(compress(words, keep[firsts[k]:firsts[k + 1]])).decode())
            total = np.diff(firsts)
            left = np.diff(np.concatenate([[0], np.cumsum(keep)])[firsts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last].cast(pa.int64()), pa.array(total, pa.int64()), pa.array(total - left, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])
