"""Finding damage between replicas of a web archive with Merkle trees.

Every record is hashed. The digests of the records in each range of file offsets are hashed
in order, then those of neighbouring ranges, up to one root per archive file. Two replicas
exchange roots; only where they differ are the branches below compared, down to the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the lowest ranges, and ranges joined to one of the next level.
RANGE_BYTES = 1 << 20
FANOUT = 16


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Web pages as WARC response records: ``archive, offset, record_id, record``.

    Needs ``page_id, url, html``. Pages of neighbouring ids share an archive file, in which
    their records follow each other. Null addresses and pages give empty fields; pages without
    id share an archive of their own.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                      F.octet_length(body), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    archive = F.format_string("pages-%08d.warc", F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)))
    order = Window.partitionBy("archive").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select(archive.alias("archive"), F.col("page_id").cast("long").alias("record_id"), record.alias("record"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(order), F.lit(0)).cast("long"))
            .select("archive", "offset", "record_id", "record"))


def digests(records: DataFrame) -> DataFrame:
    """The leaves of the trees: ``archive, offset, record_id, length, digest``; repeated rows count once."""
    return records.select("archive", "offset", "record_id", F.octet_length("record").cast("long").alias("length"),
                          F.sha2(F.col("record").cast("binary"), 256).alias("digest")).distinct().checkpoint()


def audit(leaves: DataFrame, others: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """The records in which two replicas differ, given the ``digests`` of each.

    Returns ``archive, offset, record_id, status, digest, other_digest``; status is ``changed``,
    or ``missing`` or ``added`` if only the first or the second replica has a record at that
    offset. Records with a null archive or offset form a range of their own.
    """
    height, reach = 0, leaves.unionByName(others).agg(F.max("offset")).first()[0] or 0
    while reach // (range_bytes * fanout ** height):
        height += 1
    mine, theirs = (_levels(side, range_bytes, fanout, height) for side in (leaves, others))
    bad = None
    for level in range(height, -1, -1):
        bad = _mismatches(*(_below(side[level], bad, F.floor(F.col("node") / fanout)) for side in (mine, theirs))).checkpoint()
    own, other = (_below(side, bad, F.floor(F.col("offset") / range_bytes)) for side in (leaves, others))
    own, other = own.alias("a"), other.alias("b")
    same_place = reduce(Column.__and__, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ("archive", "offset")))
    status = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added").otherwise("changed")
    return (own.join(other, same_place, "full").where("not a.digest <=> b.digest")
            .select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in ("archive", "offset", "record_id")), status.alias("status"),
                    F.col("a.digest").alias("digest"), F.col("b.digest").alias("other_digest")))


def _levels(leaves: DataFrame, range_bytes: int, fanout: int, height: int) -> list[DataFrame]:
    """The tree from its lowest ranges to the roots, each level as ``archive, node, digest``."""
    def hashed(*parts: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.struct(*parts)))
        return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", *(x[p].cast("string") for p in parts))), ","), 256).alias("digest")

    levels = [leaves.groupBy("archive", F.floor(F.col("offset") / range_bytes).alias("node")).agg(hashed("offset", "length", "digest")).checkpoint()]
    for _ in range(height):
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / fanout).alias("node")).agg(hashed("node", "digest")))
    return levels


def _below(rows: DataFrame, bad: DataFrame | None, parent: Column) -> DataFrame:
    if bad is None:
        return rows
    bad = bad.select(F.col("archive").alias("bad_archive"), F.col("node").alias("bad_node"))
    rows = rows.withColumn("parent", parent)
    return rows.join(bad, rows.archive.eqNullSafe(bad.bad_archive) & rows.parent.eqNullSafe(bad.bad_node), "left_semi").drop("parent")


def _mismatches(mine: DataFrame, theirs: DataFrame) -> DataFrame:
    """The nodes that one side lacks or hashes otherwise."""
    seen = mine.unionByName(theirs).groupBy("archive", "node").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return seen.where("n < 2 or low <> high").select("archive", "node")
