"""Shared building blocks over the product feed: decoded, moderated and accepted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import moderation as M
from agora.operators import products as P
from agora.sources.tables import read_table
from agora.sources.topics import once_per_position

POSITION = ["topic", "partition", "offset"]
MODERATION_INPUTS = ["category_str", "tag_strings", "name_str"]


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed")


def ban_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ban_rules")


def moderated(envelopes: DataFrame, bans: DataFrame, fields: list[str],
              keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Decoded positions with typed ``fields``, ``status`` and ``ban_reason``.

    Parsing and moderation are narrow (per row); the only shuffle is the
    position dedup, and it moves just the projected columns.
    """
    keep = keep if keep is not None else POSITION + ["timestamp"]
    names = list(dict.fromkeys(fields + MODERATION_INPUTS))
    typed = P.product_fields(P.decoded(envelopes), names, keep=keep)
    out = M.moderate(typed, bans).select(*keep, *fields, "status", "ban_reason")
    return once_per_position(out) if dedupe else out


def accepted(envelopes: DataFrame, bans: DataFrame, fields: list[str],
             keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Accepted positions with typed ``fields``.

    ``dedupe=False`` suits aggregates that ignore repeats (latest-by-position),
    and saves the dedup shuffle.
    """
    keep = keep if keep is not None else POSITION + ["timestamp"]
    names = list(dict.fromkeys(fields + MODERATION_INPUTS))
    typed = P.product_fields(P.decoded(envelopes), names, keep=keep)
    out = (M.moderate(typed, bans).where(F.col("status") == "accepted")
           .select(*keep, *fields))
    return once_per_position(out) if dedupe else out


def accepted_products(spark: SparkSession, data_dir: str, fields: list[str],
                      keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    return accepted(product_feed(spark, data_dir), ban_rules(spark, data_dir), fields,
                    keep=keep, dedupe=dedupe)
