"""Moderation: split decoded product messages into accepted and banned.

Rules come from a ban table ``(rule_type, name)`` where ``rule_type`` is
``category``, ``tag`` or ``name``.  Matching is exact (case, spaces and Unicode
matter) and a null never matches.  The first matching rule wins, in the order
category, tag, name.

A ban list is configuration kept by people, so its three sets travel as a
scalar subquery in batch jobs and streams alike: Spark evaluates it once and
ships the result with the tasks, and the check stays a per-row expression with
no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions import jsonfields as J

RULE_TYPES = ("category", "tag", "name")


def ban_list(bans: DataFrame) -> DataFrame:
    """The distinct rules, values kept exactly as stored."""
    return bans.select("rule_type", "name").where(F.col("rule_type").isin(*RULE_TYPES)).distinct()


def attach_rule_sets(df: DataFrame, bans: DataFrame) -> DataFrame:
    """Attach the rule sets as column ``_bans`` (a struct of three arrays), evaluated once."""
    sets = bans.agg(F.struct(*[
        F.collect_set(F.when(F.col("rule_type") == t, F.col("name"))).alias(t)
        for t in RULE_TYPES]).alias("sets")).scalar()
    return J.attach(df, _bans=sets)


def category_banned(category: Column, sets: dict[str, Column]) -> Column:
    return F.coalesce(F.array_contains(sets["category"], category), F.lit(False))


def tag_banned(tags: Column, sets: dict[str, Column]) -> Column:
    return F.coalesce(F.arrays_overlap(tags, sets["tag"]), F.lit(False))


def name_banned(name: Column, sets: dict[str, Column]) -> Column:
    return F.coalesce(F.array_contains(sets["name"], name), F.lit(False))


def reason_from_flags(cat: Column, tag: Column, name: Column) -> Column:
    return (F.when(cat, F.lit("category")).when(tag, F.lit("tag"))
            .when(name, F.lit("name")).otherwise(F.lit(None).cast("string")))


def _flags(df: DataFrame, bans: DataFrame, category: str, tags: str, name: str) -> DataFrame:
    staged = attach_rule_sets(df, bans)
    sets = {t: F.col("_bans")[t] for t in RULE_TYPES}
    return (staged.withColumn("_ban_category", category_banned(F.col(category), sets))
            .withColumn("_ban_tag", tag_banned(F.col(tags), sets))
            .withColumn("_ban_name", name_banned(F.col(name), sets))
            .drop("_bans"))


def moderate(df: DataFrame, bans: DataFrame, *, category: str = "category_str",
             tags: str = "tag_strings", name: str = "name_str") -> DataFrame:
    """Add ``ban_reason`` (category, tag, name or null) and ``status`` (banned or accepted).

    ``category`` and ``name`` are string columns, ``tags`` an array of strings.
    """
    flagged = _flags(df, bans, category, tags, name)
    reason = reason_from_flags(F.col("_ban_category"), F.col("_ban_tag"), F.col("_ban_name"))
    return (flagged.withColumn("ban_reason", reason)
            .withColumn("status", F.when(F.col("ban_reason").isNull(), F.lit("accepted"))
                        .otherwise(F.lit("banned")))
            .drop("_ban_category", "_ban_tag", "_ban_name"))


def flag_rule(df: DataFrame, bans: DataFrame, rule_type: str, column: str) -> DataFrame:
    """Add a never-null boolean ``banned`` for one rule type."""
    staged = attach_rule_sets(df, bans)
    sets = {t: F.col("_bans")[t] for t in RULE_TYPES}
    test = {"category": category_banned, "tag": tag_banned, "name": name_banned}[rule_type]
    return staged.withColumn("banned", test(F.col(column), sets)).drop("_bans")
