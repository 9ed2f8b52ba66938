"""Recommendation messages: typed decode and the latest-recommendation view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import jsonfields as J
from agora.operators.stats import latest_fields

REC_COLUMNS = ["recommendation_type", "score", "product_count", "avg_price", "generated_at"]


def typed_recommendations(envelopes: DataFrame) -> DataFrame:
    """Messages whose value is one JSON object, fields typed; wrong types are null."""
    body = J.with_parsed(envelopes, "value", "_v").where(J.is_object("_v"))
    b = "_v"
    return body.select(
        "topic", "partition", "offset",
        J.string_field(b, "$.item_id").alias("item_id"),
        J.string_field(b, "$.recommendation_type").alias("recommendation_type"),
        J.number_field(b, "$.recommendation_score").alias("recommendation_score"),
        J.integer_field(b, "$.product_count").alias("product_count"),
        J.number_field(b, "$.avg_price").alias("avg_price"),
        J.iso_timestamp(J.string_field(b, "$.generated_at")).alias("generated_at"),
        "timestamp")


def arrival_order() -> F.Column:
    """Recommendations are unkeyed across partitions: order by broker time, then position."""
    return F.struct("timestamp", "partition", "offset")


def latest_recommendations(typed: DataFrame) -> DataFrame:
    """Per non-null item id, each field's latest non-null value; one row may mix messages."""
    renamed = typed.withColumnRenamed("recommendation_score", "score")
    return latest_fields(renamed, "item_id", REC_COLUMNS, arrival_order())


def recommendations_by_type(view: DataFrame, requests: DataFrame, max_limit: int = 100) -> DataFrame:
    """Answer recommendation requests: rows of type ``top_<argument>`` by score, first ``limit``."""
    valid = requests.where((F.col("kind") == "recommendations")
                           & (F.col("limit").isNull() | F.col("limit").between(1, max_limit)))
    wanted = valid.select("request_id",
                          F.concat(F.lit("top_"), F.coalesce("argument", F.lit("category")))
                          .alias("recommendation_type"),
                          F.coalesce("limit", F.lit(10)).alias("k"))
    # Each type keeps at most max_limit rows before the join, so the join is small.
    w = Window.partitionBy("recommendation_type").orderBy(
        F.col("score").desc_nulls_last(), F.col("item_id").asc())
    ranked = (view.where(F.col("recommendation_type").isNotNull())
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_limit))
    return (wanted.join(ranked, "recommendation_type").where(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "item_id",
                    "recommendation_type", "score", "product_count", "avg_price"))
