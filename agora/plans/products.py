"""Jobs over the product feed: parsing, moderation and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions import jsonfields as J

from agora.operators import moderation as M
from agora.operators import products as P
from agora.operators import stats as S
from agora.operators.lateness import late_messages
from agora.plans.feed import (POSITION, accepted_products, ban_rules, moderated,
                              product_feed)
from agora.sources.topics import once_per_position, read_positions

STAT_FIELDS = ["product_id", "category", "brand", "amount", "available"]


def read_product_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position of the product topic once, envelope unchanged."""
    return read_positions(product_feed(spark, data_dir))


def parse_products_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per_position(P.parse_products_lenient(product_feed(spark, data_dir)))


def decode_products_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per_position(P.decode_products(product_feed(spark, data_dir)))


def ban_list_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ban_list(ban_rules(spark, data_dir))


def _flag_job(spark: SparkSession, data_dir: str, rule_type: str, column: str) -> DataFrame:
    typed = P.product_fields(P.decoded(product_feed(spark, data_dir)), [column],
                             keep=POSITION)
    flagged = M.flag_rule(typed, ban_rules(spark, data_dir), rule_type, column)
    return once_per_position(flagged.select(*POSITION, "banned"))


def banned_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_job(spark, data_dir, "category", "category_str")


def banned_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_job(spark, data_dir, "tag", "tag_strings")


def banned_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_job(spark, data_dir, "name", "name_str")


def moderate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    df = moderated(product_feed(spark, data_dir), ban_rules(spark, data_dir), ["product_id"],
                   keep=POSITION)
    return df.select(*POSITION, "product_id", "status", "ban_reason")


def moderation_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: accepted, banned_<reason> or rejected, adding up to the input."""
    feed = P.with_body(product_feed(spark, data_dir))
    typed = feed.select(*POSITION, "timestamp", P.has_all_keys().alias("_decoded"),
                        *[P.field(n).alias(n) for n in M_INPUTS])
    modded = M.moderate(typed, ban_rules(spark, data_dir))
    outcome = (F.when(~F.col("_decoded"), F.lit("rejected"))
               .when(F.col("status") == "accepted", F.lit("accepted"))
               .otherwise(F.concat(F.lit("banned_"), F.col("ban_reason"))))
    rows = once_per_position(modded.select(*POSITION, J.utc_date(F.col("timestamp")).alias("day"),
                                           outcome.alias("outcome")))
    return rows.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("messages"))


M_INPUTS = ["category_str", "tag_strings", "name_str"]


def ban_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    df = moderated(product_feed(spark, data_dir), ban_rules(spark, data_dir), ["store_id_str"],
                   keep=POSITION).withColumnRenamed("store_id_str", "store_id")
    return df.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == "banned", 1)).alias("banned"),
    ).withColumn("ban_share", F.col("banned") / F.col("messages"))


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.category_popularity(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION))


def brand_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.brand_popularity(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION))


def price_segments(spark: SparkSession, data_dir: str, width: float = 1000) -> DataFrame:
    return S.price_segments(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION), width)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.category_stats(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION))


def premium_brands(spark: SparkSession, data_dir: str, threshold: float = 5000) -> DataFrame:
    return S.premium_brands(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION), threshold)


def _latest_input(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated positions are identical, and "latest by position" ignores
    # repeats, so these jobs skip the dedup shuffle.
    return accepted_products(spark, data_dir, ["product_id", "name", "category", "brand",
                                               "amount", "available"],
                             keep=POSITION, dedupe=False)


def low_stock_products(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return S.low_stock(_latest_input(spark, data_dir), threshold)


def low_stock_current(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return S.low_stock_current(_latest_input(spark, data_dir), threshold)


def upsert_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.current_products(_latest_input(spark, data_dir))


def recommendations_union(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    acc = accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION)
    now_col = F.lit(now).cast("timestamp") if now is not None else None
    return S.recommendation_records(S.category_popularity(acc), S.brand_popularity(acc), now_col)


def top_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return S.top_recommendations(accepted_products(spark, data_dir, STAT_FIELDS, keep=POSITION), k)


def approx_distinct_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counting ignores repeated positions, so no dedup shuffle.
    acc = accepted_products(spark, data_dir, ["product_id", "category"], keep=POSITION,
                            dedupe=False)
    return S.approx_distinct_products(acc)


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_price_quantiles(accepted_products(spark, data_dir, ["category", "amount"],
                                                      keep=POSITION))


def late_product_messages(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    """Per partition: messages later than ``delay_s`` behind the partition's running maximum time.

    Lateness is measured in offset order within each topic partition, which is
    inherently a per-partition sequence; the running maximum is a window over
    that partition.
    """
    feed = product_feed(spark, data_dir).select(*POSITION, "timestamp")
    return late_messages(once_per_position(feed), delay_s)
