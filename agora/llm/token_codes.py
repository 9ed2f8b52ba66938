"""Token ids of a corpus in files that give any single token without decoding a block.

The ids use directly addressable codes. The lowest bits of every id lie in one packed array;
a bitmap marks the ids that go on, whose next bits lie in a second array, and so on. A rank
directory counts the marks before every 512 ids, so the place of a token's next chunk follows
from one directory entry and at most eight machine words of the bitmap.

A corpus is a folder of Parquet files. A row is one segment: whole documents in the order of
``doc_id``, with their ids and token counts, and the code of their tokens as binary columns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.words import small_batches

END_OF_TEXT = 2
#: Bits of the chunk levels; 32 in all.
LEVELS = (8, 8, 16)
RANK_STEP = 512
SEGMENT_TOKENS = 1 << 20
#: Texts encoded at once, and words whose ids a Python worker keeps, at about 200 bytes each.
TEXTS = 500
CACHED_WORDS = 1_200_000
#: Bytes of the words that stay when there are too many: frequent words are short.
SHORT = 6
CODE = [f"{name}_{k}" for k in range(len(LEVELS)) for name in ("chunks", "more", "ranks")]
SEGMENT = ("part int, segment int, first_id long, doc_ids array<long>, counts array<int>, n_tokens long, "
           + ", ".join(f"{c} binary" for c in CODE))


def write_tokens(docs: DataFrame, tokenizer: str, path: str, partitions: int | None = None,
                 cached_words: int = CACHED_WORDS) -> None:
    """Encode whole texts and write them to a new folder, in ascending order of ``doc_id``.

    ``tokenizer`` is a JSON file of the tokenizers library that every executor can open. Each
    document ends with id 2. A null text has that id alone; rows without ``doc_id`` come
    first, and repeated rows are written as often as they occur. The workers keep the ids of
    ``cached_words`` words between tasks; fewer take less memory and more calls of the tokenizer.
    """
    small_batches(docs.sparkSession)
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(partitions, "doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(partial(_segments, tokenizer=tokenizer, cached_words=cached_words), SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in a token folder: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the document's
    ids as little-endian unsigned 32-bit integers.
    """
    small_batches(spark)  # a segment has megabytes
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.sum("n").over(Window.orderBy("part")).alias("end"), "n").selectExpr("part", "end - n as part_start")
    order = Window.partitionBy("part").orderBy("segment")
    starts = (segments.select("part", "segment", "n_tokens").withColumn("end", F.sum("n_tokens").over(order))
              .join(before, "part").select("part", "segment", (F.col("part_start") + F.col("end") - F.col("n_tokens")).alias("start")))
    found = (segments.select("part", "segment", "doc_ids", "counts", *CODE)
             .mapInArrow(_documents, "part int, segment int, doc_id long, own_start long, n_tokens long, ids_crc32 long"))
    return (found.join(starts, ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32"))


def tokens_at(segment: dict, places: np.ndarray) -> np.ndarray:
    """The ids at any places of one segment, each found directly."""
    places = np.asarray(places, np.int64)
    ids, open_, shift = np.zeros(len(places), np.uint32), np.arange(len(places)), 0
    for k, bits in enumerate(LEVELS):
        chunks = np.frombuffer(segment[f"chunks_{k}"], f"<u{bits // 8}")
        ids[open_] |= chunks[places].astype(np.uint32) << np.uint32(shift)
        shift += bits
        if k == len(LEVELS) - 1 or not segment[f"more_{k}"]:
            break
        more = np.frombuffer(segment[f"more_{k}"], np.uint64)
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        goes_on = (more[word] >> bit & np.uint64(1)).astype(bool)
        open_, places, word, bit = open_[goes_on], places[goes_on], word[goes_on], bit[goes_on]
        rank = np.frombuffer(segment[f"ranks_{k}"], np.uint32)[places // RANK_STEP].astype(np.int64)
        first = places // RANK_STEP * (RANK_STEP // 64)
        for step in range(RANK_STEP // 64):
            full = first + step < word
            rank[full] += np.bitwise_count(more[first[full] + step])
        places = rank + np.bitwise_count(more[word] & ((np.uint64(1) << bit) - np.uint64(1)))
    return ids


def encode_ids(ids: np.ndarray) -> dict[str, bytes]:
    """The chunk levels of a run of ids, their bitmaps of ids that go on, and rank directories."""
    out, rest = {}, ids.astype(np.uint32)
    for k, bits in enumerate(LEVELS):
        out[f"chunks_{k}"] = (rest & np.uint32((1 << bits) - 1)).astype(f"<u{bits // 8}").tobytes()
        rest = rest >> np.uint32(bits) if k < len(LEVELS) - 1 else np.zeros(len(rest), np.uint32)
        goes_on = rest > 0
        if not goes_on.any():
            out[f"more_{k}"] = out[f"ranks_{k}"] = b""
            rest = rest[:0]
            continue
        marks = np.zeros(-(-len(rest) // RANK_STEP) * RANK_STEP, bool)
        marks[:len(rest)] = goes_on
        counts = marks.reshape(-1, RANK_STEP).sum(axis=1)
        out[f"more_{k}"] = np.packbits(marks, bitorder="little").tobytes()
        out[f"ranks_{k}"] = (np.cumsum(counts) - counts).astype(np.uint32).tobytes()
        rest = rest[goes_on]
    return out


def decode_all(segment: dict) -> np.ndarray:
    """All ids of a segment in order."""
    levels = [np.frombuffer(segment[f"chunks_{k}"], f"<u{bits // 8}").astype(np.uint32) for k, bits in enumerate(LEVELS)]
    for k in range(len(LEVELS) - 2, -1, -1):
        if segment[f"more_{k}"]:
            marks = np.unpackbits(np.frombuffer(segment[f"more_{k}"], np.uint8), bitorder="little", count=len(levels[k]))
            levels[k][marks.astype(bool)] |= levels[k + 1] << np.uint32(LEVELS[k])
    return levels[0]


class WordEncoder:
    """Encodes texts through a tokenizers file, keeping the ids of words seen before.

    It serves tokenizers that split at white space and drop it: there the ids of a text are
    those of its words, one after another. For other tokenizers each text is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._ids(["ab cd", " ab\ncd ", "ab", "cd"])
        self.by_word = self.by_word[0] == self.by_word[1] == self.by_word[2] + self.by_word[3]
        self.known: dict[bytes, bytes] = {}
        self.cached_words = CACHED_WORDS
        # Lower-case ASCII needs no normalizing; without it, encoding is a quarter faster.
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AZ az.,") == "az az.,"
        self.bare = Tokenizer.from_file(path) if self.lowers else self.tokenizer
        if self.lowers:
            self.bare.normalizer = Sequence([])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str], bare: bool = False) -> list[bytes]:
        encoded = (self.bare if bare else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _learn(self, words: set[bytes]) -> None:
        """Keep the ids of new words.

        Words of letters, alone or with a closing mark, split into one or two pieces that each
        end with a word-end id; many of them go to the tokenizer as one text.
        """
        pieces: dict[tuple[int, bool], list[bytes]] = {(n, plain): [] for n in (1, 2) for plain in (True, False)}
        for word in words:
            text = word.decode()
            if text.isalpha():
                pieces[1, self.lowers and text.isascii()].append(word)
            elif text[-1] in ".," and text[:-1].isalpha():
                pieces[2, self.lowers and text.isascii()].append(word)
        for (count, plain), own in pieces.items():
            for k in range(0, len(own), 500):
                part = own[k:k + 500]
                joined = b" ".join(part)
                raw = self._ids([(joined.lower() if plain else joined).decode()], bare=plain)[0]
                ends = (np.flatnonzero(self.last[np.frombuffer(raw, "<u4")]) * 4 + 4)[count - 1::count].tolist()
                if len(ends) == len(part) and ends[-1] == len(raw):
                    self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        other = list(words.difference(self.known))
        self.known.update(zip(other, self._ids([w.decode() for w in other])))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        if not self.by_word:
            return [np.frombuffer(x, "<u4") for x in self._ids([t.decode() for t in texts])]
        words = [text.split() for text in texts]
        missing = set().union(*words).difference(self.known)
        if len(self.known) + len(missing) > self.cached_words:
            self.known = {word: ids for word, ids in self.known.items() if len(word) <= SHORT}
            missing = set().union(*words).difference(self.known)
        self._learn(missing)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in words]


_ENCODERS: dict[str, WordEncoder] = {}


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, cached_words: int) -> Iterator[pa.RecordBatch]:
    encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
    encoder.cached_words = cached_words
    part, number = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    held: list[np.ndarray] = []
    end = np.array([END_OF_TEXT], "<u4")

    def segment() -> pa.RecordBatch:
        ids = np.concatenate(held)
        counts = [len(x) for x in held]
        row = {"part": part, "segment": number, "first_id": doc_ids[0], "doc_ids": list(doc_ids), "counts": counts,
               "n_tokens": len(ids)} | encode_ids(ids)
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()] + [pa.binary()] * len(CODE)
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    size = 0
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
        encoded = chain.from_iterable(encoder.encode(texts[k:k + TEXTS].to_pylist()) for k in range(0, len(texts), TEXTS))
        for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoded):
            ids = np.concatenate([own, end])
            if held and size + len(ids) > SEGMENT_TOKENS:
                yield segment()
                number, size = number + 1, 0
                doc_ids.clear()
                held.clear()
            doc_ids.append(doc_id)
            held.append(ids)
            size += len(ids)
    if held:
        yield segment()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            raw = memoryview(decode_all(row).astype("<u4").tobytes())
            counts = np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), row["counts"])]
            place = [pa.array(np.full(len(counts), row[name], np.int32)) for name in ("part", "segment")]
            yield pa.RecordBatch.from_arrays(
                [*place, pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                names=["part", "segment", "doc_id", "own_start", "n_tokens", "ids_crc32"])
