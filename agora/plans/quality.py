"""Jobs that judge the shops' feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import catalog as C
from agora.operators import moderation as M
from agora.operators import products as P
from agora.operators import quality
from agora.plans.feed import MODERATION_INPUTS, POSITION, ban_rules, product_feed
from agora.sources.tables import read_table
from agora.sources.topics import once_per_position
def shop_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shops by how many of their messages are rejected, banned or sent again."""
    feeds = product_feed(spark, data_dir).unionByName(read_table(spark, data_dir, "import_feed"))
    typed = P.with_body(feeds).select(
        *POSITION, "key", P.has_all_keys().alias("decoded"), (F.size(C.reject_reasons()) > 0).alias("unfit"),
        *[P.field(n).alias(n) for n in ("store_id_str", "product_id_str", *MODERATION_INPUTS)])
    banned = F.col("decoded") & (F.col("status") == "banned")
    messages = M.moderate(typed, ban_rules(spark, data_dir)).select(
        *POSITION, "key", F.col("store_id_str").alias("store_id"), F.col("product_id_str").alias("product_id"),
        (~F.col("decoded") | (F.col("unfit") & ~banned)).alias("rejected"), banned.alias("banned"))
    return quality.shop_quality(once_per_position(messages))
