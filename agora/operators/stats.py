"""Statistics over accepted product messages.

Counts are of messages, not distinct products: a resent product counts again
and its stock is summed again.  Every aggregate here is a plain ``groupBy``
with partial (map-side) aggregation, so a hot key (one product id may carry a
large share of all messages) is reduced to one row per map task before the
shuffle.  The same functions accept batch or streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_popularity(accepted: DataFrame) -> DataFrame:
    """Per category (null forms a row): message count with an id, mean price, total stock."""
    return accepted.groupBy("category").agg(
        F.count("product_id").alias("product_count"),
        F.avg("amount").alias("avg_price"),
        F.sum("available").alias("total_stock"))


def brand_popularity(accepted: DataFrame) -> DataFrame:
    """Per brand (empty and null each form a row): message count with an id and mean price."""
    return accepted.groupBy("brand").agg(
        F.count("product_id").alias("product_count"),
        F.avg("amount").alias("avg_price"))


def price_segments(accepted: DataFrame, width: float = 1000) -> DataFrame:
    """Per price segment (amount / width truncated toward zero; null forms a row)."""
    seg = (F.col("amount") / F.lit(float(width))).try_cast("int")
    return accepted.groupBy(seg.alias("price_segment_k")).agg(
        F.count("product_id").alias("product_count"),
        F.avg("amount").alias("avg_price"))


def category_stats(accepted: DataFrame) -> DataFrame:
    """The category view: per non-null category, all messages, mean price, total stock."""
    return (accepted.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("amount").alias("avg_price"),
        F.sum("available").alias("total_available_stock")))


def brand_price_stats(accepted: DataFrame) -> DataFrame:
    """Per non-null brand: the parts of its mean price, kept unfiltered so a view can retract."""
    return (accepted.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.sum("amount").alias("price_sum"),
        F.count("amount").alias("priced"),
        F.count(F.lit(1)).alias("product_count")))


def premium_from_stats(stats: DataFrame, threshold: float = 5000) -> DataFrame:
    """Brands whose mean price is strictly above the threshold."""
    avg = F.col("price_sum") / F.col("priced")
    return (stats.select("brand", F.when(F.col("priced") > 0, avg).alias("avg_price"),
                         "product_count")
            .where(F.col("avg_price") > F.lit(float(threshold))))


def premium_brands(accepted: DataFrame, threshold: float = 5000) -> DataFrame:
    return premium_from_stats(brand_price_stats(accepted), threshold)


def latest_non_null(col: str, order: Column) -> Column:
    """The value of ``col`` on the latest row (by ``order``) where it is not null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def latest_fields(df: DataFrame, key: str, cols: list[str], order: Column,
                  renames: dict[str, str] | None = None) -> DataFrame:
    """Per non-null key, each column's latest non-null value; one row may mix messages."""
    renames = renames or {}
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*[latest_non_null(c, order).alias(renames.get(c, c)) for c in cols]))


def position_order() -> Column:
    return F.struct("partition", "offset")


LOW_STOCK_COLUMNS = ["name", "category", "available", "amount"]
LOW_STOCK_NAMES = {"available": "available_stock", "amount": "price"}


def low_stock(accepted: DataFrame, threshold: int = 50) -> DataFrame:
    """Sticky low stock: only messages below the threshold count, so a restock removes nothing."""
    low = accepted.where(F.col("available") < F.lit(threshold))
    return latest_fields(low, "product_id", LOW_STOCK_COLUMNS, position_order(), LOW_STOCK_NAMES)


def low_stock_current(accepted: DataFrame, threshold: int = 50) -> DataFrame:
    """Products whose latest known stock is below the threshold."""
    latest = latest_fields(accepted, "product_id", LOW_STOCK_COLUMNS, position_order(),
                           LOW_STOCK_NAMES)
    return latest.where(F.col("available_stock") < F.lit(threshold))


def current_products(accepted: DataFrame) -> DataFrame:
    """Per non-null product id, the whole message with the greatest (partition, offset)."""
    row = F.struct("name", "category", "brand", "amount", "available", "partition", "offset")
    return (accepted.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.max_by(row, position_order()).alias("r"))
            .select("product_id", "r.*"))


def recommendation_records(category_stats_df: DataFrame, brand_stats_df: DataFrame,
                           now: Column | None = None) -> DataFrame:
    """Category and brand statistics as recommendation records, unioned without dedup."""
    now = now if now is not None else F.current_timestamp()

    def shape(df: DataFrame, key: str, kind: str) -> DataFrame:
        return df.select(F.col(key).alias("item_id"),
                         F.lit(kind).alias("recommendation_type"),
                         F.col("product_count").cast("double").alias("recommendation_score"),
                         F.col("product_count").cast("bigint").alias("product_count"),
                         F.col("avg_price").cast("double").alias("avg_price"),
                         now.cast("timestamp").alias("generated_at"))

    return shape(category_stats_df, "category", "top_category").unionByName(
        shape(brand_stats_df, "brand", "top_brand"))


def top_recommendations(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-count categories and brands, ties by item id."""
    recs = recommendation_records(
        category_popularity(accepted).where(F.col("category").isNotNull()),
        brand_popularity(accepted).where(F.col("brand").isNotNull()))
    w = Window.partitionBy("recommendation_type").orderBy(
        F.col("recommendation_score").desc(), F.col("item_id").asc())
    return (recs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("recommendation_type", "rank", "item_id",
                    F.col("recommendation_score").alias("score"), "product_count", "avg_price"))


def approx_distinct_products(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product ids per category (HyperLogLog++, mergeable across tasks)."""
    return accepted.groupBy("category").agg(
        F.approx_count_distinct("product_id", rsd).alias("products"))


def approx_price_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per non-null category (rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (accepted.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
