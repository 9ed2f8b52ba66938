"""Finding test passages in a training corpus with a positional inverted index.

The index is distributed by documents. Each row is a segment: a few megabytes of whole texts
with the sorted terms in them and, for each term, the places where it stands. A search looks
up the terms of a test passage in every segment, starts from the places of the rarest one and
keeps those where the next terms stand at the right distance. Most passages end at a term
that the segment lacks.

Test passages reach the segments in blocks of bounded size, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import small_batches, text_slices, word_hashes, word_spans

#: What separates terms: ASCII without digits and lower-case letters. Capitals are lowered before.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
IS_TERM = np.ones(256, bool)
IS_TERM[list(SEPARATORS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE = 1 << 23
#: Words of test items that are searched at once.
BLOCK_WORDS = 1 << 18
SEGMENT = ("doc_ids array<long>, text_keys array<long>, firsts array<int>, terms binary, starts binary, places binary")


def build_index(docs: DataFrame) -> DataFrame:
    """Index the whole ``text`` of each row; write the result to keep it.

    Needs ``doc_id`` and ``text``. Null texts have no terms.
    """
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(_segments, SEGMENT)


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row per indexed row: ``doc_id, text_key, n_words``."""
    own, after = (F.slice("firsts", k, F.size("doc_ids")).alias(name) for k, name in ((1, "own"), (2, "after")))
    each = index.select(F.explode(F.arrays_zip("doc_ids", "text_keys", own, after)).alias("d"))
    return each.select(F.col("d.doc_ids").alias("doc_id"), F.col("d.text_keys").alias("text_key"),
                       (F.col("d.after") - F.col("d.own")).cast("long").alias("n_words"))


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Where passages of the test items stand in the indexed texts.

    ``items`` has ``item_id`` and ``text``. Every run of ``window`` words of an item is
    searched, and an item of fewer words as a whole; null items and items without words match
    nothing. With ``slop`` 0 a match is the exact phrase; otherwise each word may stand up to
    ``slop`` places from where the phrase has it. Returns ``doc_id, text_key, item_id,
    first_word, last_word``; matches of one item that touch are joined to one.
    """
    found = []
    schema = "doc_id long, text_key long, item_id string, first_word long, last_word long"
    for block in _blocks(items.select(F.col("item_id").cast("string"), "text"), window):
        sent = index.sparkSession.sparkContext.broadcast(block)
        found.append(index.mapInArrow(partial(_matches, sent=sent, slop=slop), schema).checkpoint())
        sent.unpersist()
    return reduce(DataFrame.unionAll, found) if found else index.sparkSession.createDataFrame([], schema)


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Per indexed row: ``doc_id, text_key, n_words, n_hit`` (words in matches) and ``item_ids``, sorted."""
    spans = F.array_sort(F.collect_set(F.struct("first_word", "last_word")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(-1).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a.end, s.last_word).alias("end"),
                              (a.n + F.greatest(s.last_word - F.greatest(a.end, s.first_word - 1), F.lit(0))).alias("n")),
        lambda a: a.n)
    hits = (matches.groupBy("doc_id", "text_key").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.alias("n_hit"), "item_ids"))
    docs = indexed_documents(index)
    return (docs.join(hits, docs.doc_id.eqNullSafe(hits.hit_id) & (docs.text_key == hits.hit_key), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def without_matches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item was found."""
    hit = matches.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    return docs.join(hit, docs.doc_id.eqNullSafe(hit.hit_id) & (F.xxhash64(docs.text) == hit.hit_key), "left_anti")


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_slices(column, SLICE):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, IS_TERM)
        yield first, last, word_hashes(data, starts, ends), firsts


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, firsts in _term_hashes(batch.column("text")):
            order = np.argsort(hashes)
            ordered = hashes[order]
            new = np.ones(len(ordered), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            # Within a term, places go up: sort (term's number, place) pairs as single integers.
            pairs = np.sort(np.cumsum(new).astype(np.uint64) << np.uint64(32) | order.astype(np.uint64))
            parts = [ordered[new], np.append(np.flatnonzero(new), len(ordered)).astype(np.uint32), pairs.astype(np.uint32)]
            one = np.array([0, last - first], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one, batch.column(k)[first:last]) for k in range(2)]
                + [pa.array([firsts.astype(np.int32)], pa.list_(pa.int32()))] + [pa.array([p.tobytes()], pa.binary()) for p in parts],
                names=["doc_ids", "text_keys", "firsts", "terms", "starts", "places"])


def _blocks(items: DataFrame, window: int) -> Iterator[dict]:
    """The test items in turn, packed a bounded number of words at a time."""
    held: list[tuple[str | None, str | None]] = []
    size = 0
    for row in items.toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text or "") // 2 + 1
        if size >= BLOCK_WORDS:
            yield _packed(held, window)
            held, size = [], 0
    if held:
        yield _packed(held, window)


def _packed(items: list[tuple[str | None, str | None]], window: int) -> dict:
    """Term hashes of the items, and for each window the numbers of its words and its item."""
    owners, words, windows, base = [], [np.empty(0, np.uint64)], [np.empty((0, window), np.int64)], 0
    for first, last, hashes, firsts in _term_hashes(pa.array([text for _, text in items], pa.string())):
        for k in np.flatnonzero(np.diff(firsts)):
            n = int(firsts[k + 1] - firsts[k])
            # A short item's last word fills its window up, which changes nothing.
            own = np.minimum(np.arange(window), n - 1)
            windows.append(base + firsts[k] + np.arange(max(1, n - window + 1))[:, None] + own)
            owners += [items[first + k][0]] * len(windows[-1])
        words.append(hashes)
        base += len(hashes)
    return {"words": np.concatenate(words), "windows": np.concatenate(windows), "owners": owners}


def _matches(batches: Iterator[pa.RecordBatch], sent: Broadcast, slop: int) -> Iterator[pa.RecordBatch]:
    words, windows, owners = (sent.value[k] for k in ("words", "windows", "owners"))
    for batch in batches:
        for k in range(batch.num_rows):
            terms, starts, places = (np.frombuffer(batch.column(c)[k].as_buffer(), kind)
                                     for c, kind in (("terms", np.uint64), ("starts", np.uint32), ("places", np.uint32)))
            if not len(terms) or not len(words):
                continue
            firsts = batch.column("firsts")[k].values.to_numpy()
            number = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            counts = np.where(terms[number] == words, np.diff(starts.astype(np.int64))[number], 0)
            found = []
            for w in np.flatnonzero(counts[windows].min(axis=1)):
                own = windows[w]
                lists = [places[starts[n]:starts[n + 1]].astype(np.int64) for n in number[own]]
                text, begin, end = _aligned(lists, own - own[0], firsts, slop)
                found += zip(text.tolist(), [owners[w]] * len(text), begin.tolist(), end.tolist())
            joined = _joined(found)
            text = [r[0] for r in joined]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c)[k].values.take(pa.array(text, pa.int64())) for c in ("doc_ids", "text_keys")]
                + [pa.array([r[1] for r in joined], pa.string())]
                + [pa.array([r[c] - int(firsts[r[0]]) for r in joined], pa.int64()) for c in (2, 3)],
                names=["doc_id", "text_key", "item_id", "first_word", "last_word"])


def _aligned(lists: list[np.ndarray], offsets: np.ndarray, firsts: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
    """Intersect the words' places, the rarest first: text, first and last word of each match.

    The first word fixes where the others belong; ``slop`` is how far they may be from there.
    """
    order = sorted(range(len(lists)), key=lambda j: len(lists[j]))
    base = (lists[order[0]] - offsets[order[0]])[:, None] + np.arange(-slop, slop + 1)
    base = np.unique(base[base >= 0])
    if slop:
        order = [0, *(j for j in order if j)]
    text = np.searchsorted(firsts, base, "right") - 1
    begin, end = base.copy(), base.copy()
    for j in order:
        reach, own = slop if j else 0, lists[j]
        wanted, last = base + offsets[j], firsts[np.minimum(text + 1, len(firsts) - 1)] - 1
        at = np.searchsorted(own, np.maximum(wanted - reach, firsts[text]))
        place = own[np.minimum(at, len(own) - 1)]
        fits = (at < len(own)) & (place <= np.minimum(wanted + reach, last))
        base, text, begin, end = base[fits], text[fits], np.minimum(begin, place)[fits], np.maximum(end, place)[fits]
        if not len(base):
            break
    return text, begin, end


def _joined(found: list[tuple]) -> list[list]:
    """Join matches of one item in one text that touch."""
    out: list[list] = []
    for text, item, begin, end in sorted(found, key=lambda r: (r[0], r[1] or "", r[2])):
        if out and out[-1][:2] == [text, item] and begin <= out[-1][3] + 1:
            out[-1][3] = max(out[-1][3], end)
        else:
            out.append([text, item, begin, end])
    return out
