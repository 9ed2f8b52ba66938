"""Word pairs and phrases that occur together more often than their parts, by prefix-free parsing.

Texts are cut where their content says so: at windows of three words whose hash is divisible by a
fixed number. Neighbouring chunks share that window. Repeated passages therefore give the same
chunks wherever they stand, and the corpus becomes a dictionary of distinct chunks with their
frequencies. Phrases are counted inside the distinct chunks and weighted; one that begins in the
shared window belongs to the later chunk alone.

Most phrases are rare, so they are first counted by a short hash: words and pairs, then longer
phrases whose pairs are all frequent. Frequent hashes fill two bit maps of fixed size, and only
phrases that pass them are counted as text. Hashes that collide let more phrases through to that
count, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.words import BASE, mixed, run_hashes, runs_within, small_batches, text_slices, word_hashes, word_spans, word_table

UNKNOWN = "und"
#: Words of the longest phrase; neighbouring chunks share one word less.
LONGEST = 4
SHARED = LONGEST - 1
#: A text is cut at one in so many different windows.
CUT_EVERY = 64
#: Bits of each map, 16 MB.
MAP_BITS = 1 << 27
#: Short hashes have 32 bits; phrases of one of the 1,024 ranges are counted together.
HASH_BITS, RANGE_BITS = 32, 22
#: Pieces end at punctuation and line ends, words also at blanks and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = PIECE_ENDS + b" \t"
SCORE = 2_000_000


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Needs ``text`` and ``lang``; other columns are not read. Returns ``lang, rank, phrase, a, l, r,
    n, score``: ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all
    words of the language, and the score is 2,000,000 a / (l + r), rounded down. Phrases need
    ``a >= least``; one that stands inside a longer such phrase in at least ``covered`` per cent of
    its places is left out. Letters A to Z count as small ones. Null and empty texts have no words,
    a null ``lang`` counts as ``und``, and repeated rows count as often as they occur. Equal scores
    go by ``a``, then by phrase.
    """
    chunks = parse(docs).checkpoint()
    counts = phrase_counts(chunks, least).checkpoint()
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return ranked(counts, totals, covered, top)


def ranked(counts: DataFrame, totals: DataFrame, covered: int, top: int) -> DataFrame:
    """Score the frequent phrases in ``counts`` (``lang, phrase, words, a``) and keep the best of each language."""
    words = F.split("phrase", " ")
    longer = counts.where("words > 2").select("lang", "a", words.alias("w"), "words")
    # All shorter phrases of at least two words in a longer one.
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), k -> array_join(slice(w, k, size), ' '))))")
    inside = (longer.select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    phrases = (counts.where("words > 1").join(inside, ["lang", "phrase"], "left")
               .where(~F.coalesce(100 * F.col("longer") >= covered * F.col("a"), F.lit(False))))
    cuts = (phrases.withColumn("w", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("rest")))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    scored = (cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"CAST({SCORE} AS DECIMAL(8,0)) * CAST(a AS DECIMAL(20,0)) div (CAST(l AS DECIMAL(20,0)) + r)")))
    weakest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of chunks: ``lang, own, chunk, times``; ``own`` is how many of its words belong to it alone."""
    small_batches(docs.sparkSession)
    found = (docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
             .mapInArrow(_chunks, "lang string, own int, chunk binary"))
    return found.groupBy("lang", "own", "chunk").agg(F.count("*").alias("times"))


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """Exact counts of all words and phrases that occur ``least`` times: ``lang, phrase, words, a``."""
    keyed = chunks.select("lang", F.xxhash64("lang").alias("lang_key"), "own", "times", "chunk")
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    maps: list[Broadcast] = []
    for _ in range(2):
        hashed = keyed.drop("lang").mapInArrow(partial(_hashed, maps=tuple(maps), least=least), "range int, steps binary, times binary")
        frequent = (hashed.repartition(tasks, "range").sortWithinPartitions("range")
                    .mapInArrow(partial(_frequent, least=least), "key long"))
        maps.append(_bit_map(frequent))
    return (keyed.mapInArrow(partial(_counted, maps=tuple(maps)), "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def _bit_map(keys: DataFrame) -> Broadcast:
    """A map of MAP_BITS bits with those of all ``keys`` set; it has one size for any number of keys."""
    bit = F.pmod("key", F.lit(MAP_BITS))
    words = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).toArrow())
    out = np.zeros(MAP_BITS // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(out)


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - HASH_BITS)) & np.uint64(MAP_BITS - 1)
    return (bits.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang")
        for first, _, data, offsets in text_slices(batch.column("text")):
            data = _lower(data)
            starts, ends, first_words = word_spans(data, offsets, word_table(WORD_ENDS))
            if not len(starts):
                continue
            windows = run_hashes(word_hashes(data, starts, ends), SHARED)
            cut = np.zeros(len(starts), bool)
            cut[:len(windows)] = windows % np.uint64(CUT_EVERY) == 0
            cut &= runs_within(first_words, SHARED)
            cut[first_words[:-1][np.diff(first_words) > 0]] = True
            begins = np.flatnonzero(cut)
            text_of = np.searchsorted(first_words, begins, "right") - 1
            stops = np.append(begins[1:], len(starts))
            last = np.minimum(stops + SHARED, first_words[text_of + 1]) - 1
            plain, edges = data.tobytes(), np.stack([starts[begins], ends[last]], axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(first + text_of)), pa.array((stops - begins).astype(np.int32)),
                 pa.array([plain[a:b] for a, b in edges], pa.binary())], names=["lang", "own", "chunk"])


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice of chunks: bytes, word spans, each word's chunk, hash and weight, and how many words after it stand in the same piece.

    The weight is 0 for words that belong to the next chunk. Hashes of words and phrases differ by language.
    """
    own, times, langs = (batch.column(c).to_numpy() for c in ("own", "times", "lang_key"))
    for first, last, data, offsets in text_slices(batch.column("chunk").cast(pa.large_binary()).view(pa.large_string())):
        starts, ends, first_words = word_spans(data, offsets, word_table(WORD_ENDS))
        chunk = np.repeat(np.arange(last - first), np.diff(first_words))
        number = np.arange(len(starts)) - first_words[chunk]
        weight = np.where(number < own[first + chunk], times[first + chunk], 0)
        breaks = np.concatenate([[0], np.cumsum(~word_table(PIECE_ENDS)[data])])
        # A word begins a piece if an end of one, or of a chunk, lies between it and the word before.
        begins = np.ones(len(starts) + 1, bool)
        begins[1:-1] = (breaks[starts[1:]] > breaks[ends[:-1]]) | (chunk[1:] != chunk[:-1])
        piece_ends = np.flatnonzero(begins)
        left = piece_ends[np.searchsorted(piece_ends, np.arange(len(starts)), "right")] - np.arange(len(starts)) if len(starts) else np.empty(0, int)
        yield data, starts, ends, first + chunk, mixed(word_hashes(data, starts, ends) ^ langs[first + chunk].view(np.uint64)), weight, left


def _by_size(hashes: np.ndarray, left: np.ndarray, pairs: np.ndarray | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two words and so on: at which words they begin, and their hashes.

    With a map of frequent ``pairs``, longer phrases begin only where all pairs in them pass.
    """
    def later(values: np.ndarray, steps: int) -> np.ndarray:
        return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))

    out, phrase = [(left > 0, hashes)], hashes
    for size in range(2, LONGEST + 1):
        phrase, begins = mixed(phrase * np.uint64(BASE) + later(hashes, size - 1)), left >= size
        if pairs is not None and size == 2:
            begins = linked = begins & _passes(phrase, pairs)
        elif pairs is not None:
            begins &= out[-1][0] & later(linked, size - 2)
        out.append((begins, phrase))
    return out


def _totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each, and the exact sum of its weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[edge], order[edge], np.add.reduceat(weights[order], edge) if len(edge) else np.empty(0, np.int64)


def _hashed(batches: Iterator[pa.RecordBatch], maps: tuple[Broadcast, ...], least: int) -> Iterator[pa.RecordBatch]:
    """Short hashes with their counts, in order, as steps from one to the next: of words and pairs, or with a map of these, of longer phrases."""
    for batch in batches:
        for _, _, _, _, hashes, weight, left in _phrases(batch):
            sizes = _by_size(hashes, left, maps[0].value)[2:] if maps else _by_size(hashes, left, None)[:2]
            used = [begins & (weight > 0) for begins, _ in sizes]
            keys, _, n = _totals(np.concatenate([phrase[use] for use, (_, phrase) in zip(used, sizes)]) >> np.uint64(64 - HASH_BITS),
                                 np.concatenate([weight[use] for use in used]))
            keys, n = keys.astype(np.int64), np.minimum(n, least).astype(np.int32)
            ranges, first = np.unique(keys >> RANGE_BITS, return_index=True)
            parts = list(zip(first, [*first[1:], len(keys)]))
            steps = np.diff(keys, prepend=0)
            steps[first] = keys[first] & ((1 << RANGE_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges.astype(np.int32)), pa.array([steps[a:b].astype(np.int32).tobytes() for a, b in parts], pa.binary()),
                 pa.array([n[a:b].tobytes() for a, b in parts], pa.binary())], names=["range", "steps", "times"])


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The short hashes with a count of at least ``least``, one range after the other."""
    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts >= least) + (current << RANGE_BITS))], names=["key"])

    counts, current = np.zeros(1 << RANGE_BITS, np.int64), None
    for batch in batches:
        for number, steps, times in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if number != current:
                if current is not None:
                    yield found()
                counts[:], current = 0, number
            counts[np.cumsum(np.frombuffer(steps, np.int32))] += np.frombuffer(times, np.int32)
    if current is not None:
        yield found()


def _counted(batches: Iterator[pa.RecordBatch], maps: tuple[Broadcast, ...]) -> Iterator[pa.RecordBatch]:
    """Counts, as text, of the words and phrases that pass the maps."""
    for batch in batches:
        for data, starts, ends, chunk, hashes, weight, left in _phrases(batch):
            plain = data.tobytes()
            for size, (begins, phrase) in enumerate(_by_size(hashes, left, maps[0].value), 1):
                at = np.flatnonzero(begins & (weight > 0))
                at = at[_passes(phrase[at], maps[size > 2].value)]
                _, place, n = _totals(phrase[at], weight[at])
                at = at[place]
                spans = [(starts[at + k].tolist(), ends[at + k].tolist()) for k in range(size)]
                texts = [[plain[a:b] for a, b in zip(*span)] for span in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(chunk[at])), pa.array([b" ".join(w).decode() for w in zip(*texts)], pa.string()),
                     pa.array(np.full(len(at), size, np.int32)), pa.array(n)], names=["lang", "phrase", "words", "n"])
