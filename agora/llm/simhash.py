"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

A fingerprint is cut into two segments more than the distance has bits, so two fingerprints
within the distance agree on at least two whole segments. Each pair of segments is indexed as
one variant; fingerprints that share a variant meet and are then compared over all 64 bits.

Copies with equal fingerprints are handled as one. Fingerprints that share a variant are
compared in blocks inside a task, which returns each one's link to the first of its group
instead of all pairs, so that a large group costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import components, local_components
from agora.llm.words import small_batches

BITS = 64
#: Shingles of a text hashed at once.
WORDS = 1 << 15
#: Fingerprints compared with each other at once.
BLOCK = 1024
#: The eight bits of each byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Needs ``doc_id`` and ``text``; further columns are not read. Returns one row per input
    row: ``doc_id, text_key`` (a hash of the text), ``fingerprint`` (long), ``component`` (the
    group's smallest fingerprint) and ``component_id``, the group's smallest ``doc_id``. Texts without words, null ones
    included, have fingerprint 0 and link like any other. A row without ``doc_id`` belongs
    to its group but never names it, unless the group has no id at all.
    """
    small_batches(docs.sparkSession)
    prints = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
              .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, text_key long, fingerprint long")
              .checkpoint())
    alone = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(links(alone.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = alone.join(found.hint("shuffle_hash"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    places = grouped.join(named.hint("shuffle_hash"), "component").select("fingerprint", "component", "component_id")
    return (prints.join(places.hint("shuffle_hash"), "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "component", "component_id"))


def first_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document that names it.

    Of repeated rows one stays. In a group without any ``doc_id``, one row stays.
    """
    chosen = (groups.where("doc_id <=> component_id").groupBy("doc_id", "component", "text_key").agg(F.count("*").alias("rows"))
              .groupBy("doc_id", "component").agg(F.min(F.struct("text_key", "rows")).alias("first"))
              .select(F.col("doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"), (F.col("first.rows") > 1).alias("repeated"))
              .checkpoint())

    def kept(rows: DataFrame) -> DataFrame:
        same = docs.doc_id.eqNullSafe(rows.kept_id) & (F.xxhash64(docs.text) == rows.kept_key)
        return docs.join(rows.hint("shuffle_hash"), same, "left_semi")

    # Only repeated rows need to be told apart; the others never wait in a sort with their texts.
    return kept(chosen.where("not repeated")).unionAll(kept(chosen.where("repeated")).dropDuplicates(["doc_id", "text"]))


def links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within ``distance`` bits."""
    variants = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(kept))) for k, kept in enumerate(_variants(distance))))
    # A small table has few partitions, and each fingerprint becomes many rows.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fingerprint"))
    indexed = spread.select("fingerprint", F.explode(variants).alias("key"))
    shared = (indexed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / block).cast("int").alias("blocks")).hint("shuffle_hash"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = (indexed.select("key", "fingerprint").join(shared, "key")
           .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint"))
    return (met.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")
            .mapInArrow(partial(_compared, distance=distance), "a long, b long"))


def _variants(distance: int) -> list[int]:
    """The bits that each variant keeps, as signed longs."""
    count = distance + 2
    edges = [BITS * k // count for k in range(count + 1)]
    segments = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:])]
    return [(a | b) - ((a | b) >> (BITS - 1) << BITS) for a, b in combinations(segments, 2)]


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is set if more than half of the shingles' hashes have it; a signed long."""
    words = text.lower().split()
    if not words:
        return 0
    size, digest, seen = min(shingle, len(words)), xxhash.xxh64_digest, np.zeros(2048, np.int64)
    for first in range(0, len(words) - size + 1, WORDS):
        part = words[first:first + WORDS + size - 1]
        plain = b" ".join(part)
        ends = list(accumulate(map(len, part), lambda at, n: at + n + 1))
        starts = [0, *(e + 1 for e in ends[:-1])]
        hashes = b"".join([digest(plain[a:b], 42) for a, b in zip(starts, ends[size - 1:])])
        seen += np.bincount((np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > len(words) - size + 1).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(found, pa.int64())],
                                         names=["doc_id", "text_key", "fingerprint"])
        pa.default_memory_pool().release_unused()


def _compared(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """For each run of rows with the same key and blocks, links that connect what is close."""
    def linked(prints: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        found = [np.empty((2, 0), np.int64)]
        for a, b in zip(edges[:-1], edges[1:]):
            own = np.sort(prints[a:b])
            first = local_components(np.bitwise_count(own[:, None].view(np.uint64) ^ own.view(np.uint64)) <= distance)
            later = np.flatnonzero(first != np.arange(len(own)))
            found.append(np.stack([own[first[later]], own[later]]))
        both = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    held = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)])
        held = np.concatenate([held, rows], axis=1)
        new = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
        if len(new):
            yield linked(held[3], np.concatenate([[0], new]))
            held = held[:, new[-1]:]
    if held.shape[1]:
        yield linked(held[3], np.array([0, held.shape[1]]))
