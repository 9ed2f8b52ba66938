"""Stream drivers: moderation routing, catalog, statistics, views and mirroring.

Every driver takes a streaming DataFrame of topic envelopes (from Kafka or a
folder of envelope files), a checkpoint folder and an output folder, and
returns the started ``StreamingQuery``.  Restarting with the same checkpoint
resumes from the saved offsets and aggregate state.  File outputs are written
per micro-batch into folders named by batch id, so a replayed batch overwrites
its own output instead of duplicating it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST
from pyspark.sql.streaming import StreamingQuery

from agora.operators import catalog as C
from agora.operators import moderation as M
from agora.operators import products as P
from agora.operators import recommendations as RC
from agora.operators import stats as S
from agora.sources import topics as T
from agora.streaming import positions
from agora.streaming.views import KeyedView, read_if_exists

log = logging.getLogger(__name__)
POSITION = ["topic", "partition", "offset"]
WATERMARK = "10 minutes"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def once_per_position(envelopes: DataFrame, enabled: bool = True) -> DataFrame:
    """Drop redelivered positions of a stream of envelopes.

    A Kafka source never redelivers a position within one query, so ``enabled=False`` suits it.
    """
    return positions.once_per_position(envelopes) if enabled else envelopes


def moderated_stream(envelopes: DataFrame, bans: DataFrame, fields: list[str],
                     dedupe: bool = True) -> DataFrame:
    """Decoded, moderated product messages with typed ``fields`` (and key and value)."""
    names = list(dict.fromkeys(fields + ["category_str", "tag_strings", "name_str"]))
    typed = P.product_fields(P.decoded(once_per_position(envelopes, dedupe)), names,
                             keep=POSITION + ["timestamp", "key", "value"])
    return M.moderate(typed, bans).select(*POSITION, "timestamp", "key", "value", *fields,
                                          "status", "ban_reason")


def accepted_stream(envelopes: DataFrame, bans: DataFrame | None, fields: list[str],
                    dedupe: bool = True) -> DataFrame:
    """Accepted products with typed ``fields``. Without ``bans``, the messages are accepted ones already."""
    if bans is None:
        return P.product_fields(P.with_body(once_per_position(envelopes, dedupe)), fields,
                                keep=POSITION + ["timestamp", "key", "value"])
    return moderated_stream(envelopes, bans, fields, dedupe).where(F.col("status") == "accepted")


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={int(batch_id)}"


# ------------------------------------------------------------ moderation
def moderate_product_feed(envelopes: DataFrame, bans: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None, dedupe: bool = True,
                          kafka: dict[str, str] | None = None,
                          accepted_topic: str = "shops_stock_accepted",
                          banned_topic: str = "shops_stock_banned") -> StreamingQuery:
    """Route each decoded product to exactly one of the accepted and banned topics.

    Per micro-batch: messages that do not decode are counted, logged and kept
    in ``rejects``; the moderation outcome of every decoded position goes to
    ``outcomes``; accepted messages, unchanged and keyed by product id, go to the
    accepted topic and banned ones to the banned topic.
    """
    modded = M.moderate(P.decoded(once_per_position(envelopes, dedupe)).select(
        *POSITION, "timestamp", "key", "value",
        *[P.field(n).alias(n) for n in ["product_id", "category_str", "tag_strings", "name_str"]]),
        bans)
    rejected = P.with_body(envelopes).where(~P.has_all_keys()).select(
        *POSITION, P.reject_reason().alias("reject_reason"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(*POSITION, "product_id", "status", "ban_reason").write.mode(
                "overwrite").parquet(_batch_folder(f"{out_dir}/outcomes", batch_id))
            for status, topic in (("accepted", accepted_topic), ("banned", banned_topic)):
                msgs = batch.where(F.col("status") == status).select(
                    F.col("product_id").cast("binary").alias("key"), "value")
                if kafka is not None:
                    T.write_topic(msgs, kafka=kafka, topic=topic)
                else:
                    msgs.write.mode("overwrite").parquet(
                        _batch_folder(f"{out_dir}/{topic}", batch_id))
        finally:
            batch.unpersist()

    def record_rejects(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/rejects", batch_id))
        log.warning("batch %s: %s product messages did not decode", batch_id, batch.count())

    main = (_trigger(modded.writeStream.foreachBatch(route)
                     .option("checkpointLocation", f"{checkpoint}/route"), trigger).start())
    side = (_trigger(rejected.writeStream.foreachBatch(record_rejects)
                     .option("checkpointLocation", f"{checkpoint}/rejects"), trigger).start())
    main.side_query = side
    return main


# ------------------------------------------------- one moderation for all jobs
STAT_FIELDS = ["product_id", "category", "brand", "amount", "available", "name"]
ROUTED_SCHEMA = ST.StructType(list(T.ENVELOPE_SCHEMA) + [
    ST.StructField(P.BODY, ST.VariantType()),
    *[ST.StructField(n, {"amount": ST.DoubleType(), "available": ST.LongType()}.get(n, ST.StringType())) for n in STAT_FIELDS],
    ST.StructField("ban_reason", ST.StringType()), ST.StructField("status", ST.StringType())])


def route_products(envelopes: DataFrame, bans: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Write each decoded message once, keyed by product id, to the accepted or the banned topic.

    The topics are the folders ``status=accepted`` and ``status=banned`` of ``routed``; messages keep
    the position they came from, and are stored with their parsed body, so no reader parses them again,
    and with the fields of the statistics, which then read no bodies at all. The folder's file sink lists only whole batches, so jobs that read
    it never see a message twice, also after a stop, and need no state of their own against repeats.
    """
    names = [*STAT_FIELDS, "category_str", "tag_strings", "name_str"]
    typed = P.product_fields(P.decoded(once_per_position(envelopes, dedupe)), names, keep=POSITION + ["timestamp", "value", P.BODY])
    rows = M.moderate(typed, bans).select(
        "offset", "partition", "topic", F.col("product_id").cast("binary").alias("key"), "value", "timestamp",
        P.BODY, *STAT_FIELDS, "ban_reason", "status")
    return (_trigger(rows.writeStream.format("parquet").partitionBy("status")
                     .option("path", f"{out_dir}/routed").option("checkpointLocation", checkpoint), trigger).start())


def accepted_topic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted topic that ``route_products`` writes, as a stream of envelopes with their parsed body and ``STAT_FIELDS``."""
    return (spark.readStream.schema(ROUTED_SCHEMA).parquet(f"{out_dir}/routed")
            .where(F.col("status") == "accepted").select(*T.ENVELOPE_COLUMNS, P.BODY, *STAT_FIELDS))


def index_documents(accepted: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the search documents of accepted messages to ``documents``; unfit ones carry their reasons."""
    rows = C.search_documents(P.with_body(accepted)).withColumn("fit", F.size("reject_reasons") == 0)
    return (_trigger(rows.writeStream.format("parquet").partitionBy("fit").option("path", f"{out_dir}/documents")
                     .option("checkpointLocation", checkpoint), trigger).start())


def documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``index_documents`` wrote; ``fit`` is false for rejected documents."""
    return spark.read.schema(
        "topic string, partition int, offset bigint, product_id string, store_id string, "
        "images array<struct<url: string, alt: string>>, weight string, dimensions string, battery_life string, "
        "water_resistance string, reject_reasons array<string>, fit boolean").parquet(f"{out_dir}/documents")


# ------------------------------------------------------------- catalog
def build_product_catalog(envelopes: DataFrame, bans: DataFrame | None, out_dir: str, checkpoint: str,
                          trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Append typed accepted products to ``catalog``; rows failing a type go to ``catalog_rejects``.

    Without ``bans``, the messages are accepted ones already.
    """
    envelopes = once_per_position(envelopes, dedupe)
    if bans is None:
        accepted = P.with_body(envelopes)
    else:
        acc = P.decoded(envelopes.where(F.col("value").isNotNull()))
        staged = acc.select("*", P.field("category_str").alias("category_str"),
                            P.field("tag_strings").alias("tag_strings"),
                            P.field("name_str").alias("name_str"))
        accepted = M.moderate(staged, bans).where(F.col("status") == "accepted")
    rows = C.catalog_fields(accepted)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.size("reject_reasons") == 0).drop("reject_reasons")
             .write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/catalog", batch_id)))
            (batch.where(F.size("reject_reasons") > 0)
             .select(*POSITION, "reject_reasons")
             .write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/catalog_rejects", batch_id)))
        finally:
            batch.unpersist()

    return (_trigger(rows.writeStream.foreachBatch(append)
                     .option("checkpointLocation", checkpoint), trigger).start())


def upsert_current_products(envelopes: DataFrame, bans: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Merge accepted products into a keyed table holding each id's latest version.

    Each batch writes its own latest version per id; readers keep the greatest
    (partition, offset) per id, so no stream state is needed and replaying a
    batch changes nothing.
    """
    fields = ["product_id", "name", "category", "brand", "amount", "available"]
    acc = accepted_stream(envelopes, bans, fields, dedupe=False)
    view = KeyedView(f"{out_dir}/current_products", ["product_id"], order=["partition", "offset"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        view.write_batch(S.current_products(batch), batch_id)

    return (_trigger(acc.writeStream.foreachBatch(merge)
                     .option("checkpointLocation", checkpoint), trigger).start())


def current_products_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/current_products", ["product_id"], order=["partition", "offset"])


# --------------------------------------------------------------- views
def _materialize(agg: DataFrame, view: KeyedView, checkpoint: str,
                 trigger: dict | None) -> StreamingQuery:
    return (_trigger(agg.writeStream.outputMode("update").foreachBatch(view.write_batch)
                     .option("checkpointLocation", checkpoint), trigger).start())


def category_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/category_view", ["category"])


def low_stock_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/low_stock_view", ["product_id"])


def brand_stats_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/brand_price_view", ["brand"])


def recommendation_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/recommendation_view", ["item_id"])


def materialize_category_view(envelopes: DataFrame, bans: DataFrame, out_dir: str,
                              checkpoint: str, trigger: dict | None = None,
                              dedupe: bool = True) -> StreamingQuery:
    agg = S.category_stats(accepted_stream(envelopes, bans, STAT_FIELDS, dedupe))
    return _materialize(agg, category_view(out_dir), checkpoint, trigger)


def materialize_low_stock_view(envelopes: DataFrame, bans: DataFrame, out_dir: str,
                               checkpoint: str, trigger: dict | None = None,
                               threshold: int = 50) -> StreamingQuery:
    # "Latest by position" ignores repeated positions: no dedup state needed.
    agg = S.low_stock(accepted_stream(envelopes, bans, STAT_FIELDS, dedupe=False), threshold)
    return _materialize(agg, low_stock_view(out_dir), checkpoint, trigger)


def materialize_premium_brand_view(envelopes: DataFrame, bans: DataFrame, out_dir: str,
                                   checkpoint: str, trigger: dict | None = None,
                                   dedupe: bool = True) -> StreamingQuery:
    """Keep the unfiltered brand price statistics; the threshold is applied on read,
    so a brand whose average falls back is retracted."""
    agg = S.brand_price_stats(accepted_stream(envelopes, bans, STAT_FIELDS, dedupe))
    return _materialize(agg, brand_stats_view(out_dir), checkpoint, trigger)


def read_premium_brands(spark: SparkSession, out_dir: str, threshold: float = 5000) -> DataFrame:
    return S.premium_from_stats(brand_stats_view(out_dir).read(spark), threshold)


def materialize_recommendation_view(envelopes: DataFrame, out_dir: str, checkpoint: str,
                                    trigger: dict | None = None) -> StreamingQuery:
    agg = RC.latest_recommendations(RC.typed_recommendations(envelopes))
    return _materialize(agg, recommendation_view(out_dir), checkpoint, trigger)


def read_view(spark: SparkSession, out_dir: str, view: str, threshold: float = 5000) -> DataFrame:
    """Current rows of the ``category``, ``low_stock`` or ``premium`` view, public column names."""
    if view == "category":
        return category_view(out_dir).read(spark)
    if view == "low_stock":
        return low_stock_view(out_dir).read(spark)
    if view == "premium":
        return read_premium_brands(spark, out_dir, threshold)
    raise ValueError(f"unknown view {view!r}")


# ----------------------------------------------------- recommendations
def recommendation_updates(accepted: DataFrame) -> DataFrame:
    """Running category and brand statistics as one aggregate keyed by (type, item)."""
    items = accepted.select(F.explode(F.array(
        F.struct(F.lit("top_category").alias("recommendation_type"),
                 F.col("category").alias("item_id")),
        F.struct(F.lit("top_brand").alias("recommendation_type"),
                 F.col("brand").alias("item_id")))).alias("i"), "product_id", "amount")
    return (items.select("i.*", "product_id", "amount")
            .groupBy("recommendation_type", "item_id").agg(
                F.count("product_id").alias("product_count"), F.avg("amount").alias("avg_price")))


def stream_recommendations(envelopes: DataFrame, bans: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None, kafka: dict[str, str] | None = None,
                           topic: str = "product_recommendations",
                           snapshot: bool = False, dedupe: bool = True) -> StreamingQuery:
    """Publish changed recommendations as unkeyed JSON messages, each trigger.

    The watermark is set on broker time as the feed expects, but the grouping
    keys hold no time, so late messages are still counted.  With ``snapshot``, the
    complete aggregates are written to ``snapshots`` on every trigger.
    """
    acc = accepted_stream(once_per_position(envelopes, dedupe).withWatermark("timestamp", WATERMARK), bans,
                          ["product_id", "category", "brand", "amount"], dedupe=False)
    agg = recommendation_updates(acc)

    def publish(batch: DataFrame, batch_id: int) -> None:
        recs = batch.select("item_id", "recommendation_type",
                            F.col("product_count").cast("double").alias("recommendation_score"),
                            "product_count", "avg_price",
                            F.current_timestamp().alias("generated_at"))
        recs.persist()
        try:
            recommendations_view(out_dir).write_batch(recs, batch_id)
            msgs = T.keyed_json(recs, None)
            if kafka is not None:
                T.write_topic(msgs, kafka=kafka, topic=topic)
            else:
                msgs.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/{topic}", batch_id))
            if snapshot:
                # What changed, and the rest of the snapshot before: the cost does not grow with the number of batches.
                before = read_if_exists(batch.sparkSession, _batch_folder(f"{out_dir}/snapshots", batch_id - 1))
                key = ["recommendation_type", "item_id"]
                complete = recs if before is None else recs.unionByName(before.join(
                    recs.select(*[F.col(k).alias(f"new_{k}") for k in key]),
                    [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in key], "left_anti"))
                complete.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/snapshots", batch_id))
        finally:
            recs.unpersist()

    return (_trigger(agg.writeStream.outputMode("update").foreachBatch(publish)
                     .option("checkpointLocation", f"{checkpoint}/publish"), trigger).start())


def recommendations_view(out_dir: str) -> KeyedView:
    return KeyedView(f"{out_dir}/recommendations", ["recommendation_type", "item_id"])


# --------------------------------------------------------------- mirror
def mirror_topics(envelopes: DataFrame, out_dir: str, checkpoint: str, pattern: str = ".*",
                  alias: str = "source", trigger: dict | None = None,
                  kafka: dict[str, str] | None = None, dedupe: bool = True) -> StreamingQuery:
    """Copy matching topics to ``alias.topic``, keeping key, value, partition and time."""
    copies = T.mirror_topics(once_per_position(envelopes.select(*T.ENVELOPE_COLUMNS), dedupe),
                             pattern, alias)

    def write(batch: DataFrame, batch_id: int) -> None:
        if kafka is not None:
            # The Kafka sink takes the target topic from the ``topic`` column.
            batch.select("topic", "partition", "key", "value").write.format("kafka").options(**kafka).save()
        else:
            batch.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/mirror", batch_id))

    return (_trigger(copies.writeStream.foreachBatch(write)
                     .option("checkpointLocation", checkpoint), trigger).start())


def read_product_topic(envelopes: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None, dedupe: bool = True) -> StreamingQuery:
    """Land every position once, envelope unchanged."""
    rows = once_per_position(envelopes.select(*T.ENVELOPE_COLUMNS), dedupe)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/positions", batch_id))

    return (_trigger(rows.writeStream.foreachBatch(land)
                     .option("checkpointLocation", checkpoint), trigger).start())


# ------------------------------------------------------------ typed streams
# The fields the product stream declares: everything but tags, images,
# specifications and the index name.
PRODUCT_STREAM_FIELDS = ["product_id", "name", "description", "amount", "currency", "category",
                         "brand", "available", "reserved", "sku", "created_at", "updated_at",
                         "store_id"]


def declare_typed_streams(recommendation_envelopes: DataFrame, product_envelopes: DataFrame,
                          bans: DataFrame, names=("recommendations_stream", "products_stream")):
    """Register the typed recommendation stream and the accepted-product stream as views.

    Works for streaming and batch envelopes alike; later SQL reads them by name.
    """
    envelopes = recommendation_envelopes.select(*T.ENVELOPE_COLUMNS)
    recs = RC.typed_recommendations(once_per_position(envelopes) if envelopes.isStreaming else T.once_per_position(envelopes))
    dedupe = product_envelopes.isStreaming
    products = (accepted_stream(product_envelopes, bans, PRODUCT_STREAM_FIELDS, dedupe)
                if dedupe else _accepted_batch(product_envelopes, bans))
    products = products.select(*POSITION, "timestamp", "product_id", "name", "description",
                               F.struct("amount", "currency").alias("price"), "category", "brand",
                               F.struct("available", "reserved").alias("stock"), "sku",
                               "created_at", "updated_at", "store_id")
    recs.createOrReplaceTempView(names[0])
    products.createOrReplaceTempView(names[1])
    return recs, products


def _accepted_batch(envelopes: DataFrame, bans: DataFrame) -> DataFrame:
    from agora.plans.feed import accepted
    return accepted(envelopes, bans, PRODUCT_STREAM_FIELDS)


# ------------------------------------------------------------ generic sinks
def stream_watermark(stream: DataFrame, delay: str = WATERMARK, column: str = "timestamp") -> DataFrame:
    """Set a watermark on broker time.

    Aggregates whose keys hold no time keep their state and count late rows; the
    watermark only bounds state of time-keyed operators downstream.
    """
    return stream.withWatermark(column, delay)


def write_json_updates(agg: DataFrame, checkpoint: str, *, path: str | None = None,
                       kafka: dict[str, str] | None = None, topic: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish each changed row of an update-mode aggregate as one unkeyed JSON message."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = T.keyed_json(batch, None)
        if kafka is not None:
            T.write_topic(msgs, kafka=kafka, topic=topic)
        else:
            msgs.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    return (_trigger(agg.writeStream.outputMode("update").foreachBatch(publish)
                     .option("checkpointLocation", checkpoint), trigger).start())


def write_snapshot(agg: DataFrame, checkpoint: str, sink: str = "console", name: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Show the whole aggregate, untruncated, on every trigger (``console``, or ``memory`` as ``name``)."""
    writer = (agg.writeStream.outputMode("complete").format(sink).option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()
