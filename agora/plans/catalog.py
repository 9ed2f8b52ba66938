"""Catalog jobs: typed catalog rows, public product shape, keyed publishing, mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import catalog as C
from agora.operators import moderation as M
from agora.operators import products as P
from agora.plans.feed import POSITION, ban_rules, product_feed
from agora.session import new_run_dir
from agora.sources import topics as T
from agora.sources.tables import read_table

RESPONSE_FIELDS = ["product_id_str", "name_str", "description_str", "category_str", "brand_str",
                   "sku_str", "store_id_str", "amount", "available", "tags"]


def accepted_bodies(envelopes: DataFrame, bans: DataFrame) -> DataFrame:
    """Accepted messages with their parsed body still attached (not yet deduplicated)."""
    d = P.decoded(envelopes)
    typed = d.select("*", P.field("category_str").alias("category_str"),
                     P.field("tag_strings").alias("tag_strings"),
                     P.field("name_str").alias("name_str"))
    return M.moderate(typed, bans).where(F.col("status") == "accepted")


def catalog_rows(envelopes: DataFrame, bans: DataFrame) -> DataFrame:
    """Typed catalog rows of accepted positions; rows failing a type are left out."""
    rows = C.catalog_fields(accepted_bodies(envelopes, bans))
    return rows.where(F.size("reject_reasons") == 0).drop("reject_reasons")


def build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = catalog_rows(product_feed(spark, data_dir), ban_rules(spark, data_dir))
    return T.once_per_position(rows.select(*C.CATALOG_COLUMNS))


def publish_lookup_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Build the product catalog and store it for ``product_by_id``."""
    C.write_lookup_table(build_product_catalog(spark, data_dir), path)


def product_by_id(spark: SparkSession, path: str, product_ids: list[str]) -> DataFrame:
    """The earliest catalog version of each of a few products; ids that are not in the catalog give no row."""
    return C.earliest_versions(C.rows_of_products(spark.read.parquet(path), product_ids))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted products of shops and of bulk imports that the catalog rejects, one row per reason."""
    feeds = product_feed(spark, data_dir).unionByName(read_table(spark, data_dir, "import_feed"))
    bodies = accepted_bodies(feeds, ban_rules(spark, data_dir))
    return T.once_per_position(bodies.select(*POSITION, F.explode(C.reject_reasons()).alias("reason")))


def catalog_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row that offers a product at a price, with broker time, once per position.

    Written once: its users read it several times, and parsing the messages is the costly part.
    """
    bodies = accepted_bodies(product_feed(spark, data_dir), ban_rules(spark, data_dir))
    offers = (bodies.where(F.size(C.reject_reasons()) == 0)
              .select(*POSITION, "timestamp", *[P.field(f"{n}_str").alias(n) for n in ("product_id", "category", "currency")], P.field("amount").alias("amount"))
              .where("product_id IS NOT NULL AND amount IS NOT NULL"))
    return T.once_per_position(offers).checkpoint()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each catalog product's price changed over time, as periods of one price."""
    return C.price_periods(catalog_offers(spark, data_dir))


def product_response(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted_bodies(product_feed(spark, data_dir), ban_rules(spark, data_dir))
    typed = acc.select(*POSITION, *[P.field(n).alias(n) for n in RESPONSE_FIELDS])
    return T.once_per_position(C.product_response(typed))


def publish_keyed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted messages to a new topic folder and return them with their positions."""
    publish_accepted_products(spark, data_dir, path=f"{new_run_dir(spark, 'accepted_products')}/accepted")
    return keyed_products(spark, data_dir)


def keyed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages keyed by product id; the value is the input JSON unchanged."""
    acc = accepted_bodies(product_feed(spark, data_dir), ban_rules(spark, data_dir))
    out = acc.select(*POSITION, P.field("product_id").alias("message_key"),
                     F.col("value").cast("string").alias("value"))
    return T.once_per_position(out)


def mirror_topics(spark: SparkSession, data_dir: str, pattern: str = ".*",
                  alias: str = "source") -> DataFrame:
    feeds = [read_table(spark, data_dir, n) for n in
             ("product_feed", "action_feed", "recommendation_feed")]
    union = feeds[0].unionByName(feeds[1]).unionByName(feeds[2])
    return T.mirror_topics(T.once_per_position(union.select(*T.ENVELOPE_COLUMNS)), pattern, alias)


def decode_typed_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed recommendation messages; both typed streams are registered as temp views.

    ``recommendations_stream`` and ``products_stream`` can then be queried with SQL.
    """
    from agora.streaming.jobs import declare_typed_streams
    recs, _ = declare_typed_streams(read_table(spark, data_dir, "recommendation_feed"),
                                    product_feed(spark, data_dir), ban_rules(spark, data_dir))
    return T.once_per_position(recs.drop("timestamp"))


def publish_accepted_products(spark: SparkSession, data_dir: str, *, path: str | None = None,
                              kafka: dict[str, str] | None = None,
                              topic: str = "shops_stock_accepted") -> None:
    """Write the accepted messages, unchanged and keyed by product id, to the accepted topic."""
    msgs = keyed_products(spark, data_dir).select(
        F.col("message_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    T.write_topic(msgs, path=path, kafka=kafka, topic=topic)
