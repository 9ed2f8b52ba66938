"""Topic envelopes: the broker's view of a message.

An envelope is ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``; (topic, partition, offset) is its
position.  A topic is read from Kafka in production, or from a folder of
Parquet envelopes (a topic dump, or the files a file sink wrote).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])
POSITION = ("topic", "partition", "offset")
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def kafka_options(bootstrap: str, topics: str | None = None, pattern: str | None = None,
                  protocol: str = "PLAINTEXT", sasl_mechanism: str | None = None,
                  jaas_config: str | None = None, truststore: str | None = None,
                  truststore_password: str | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: earliest offsets, tolerant of lost data.

    Security settings are added only for a protocol other than PLAINTEXT; the
    caller supplies every credential.
    """
    opts = {"kafka.bootstrap.servers": bootstrap, "startingOffsets": "earliest",
            "failOnDataLoss": "false"}
    if pattern:
        opts["subscribePattern"] = pattern
    elif topics:
        opts["subscribe"] = topics
    if protocol.upper() != "PLAINTEXT":
        opts["kafka.security.protocol"] = protocol
        if sasl_mechanism:
            opts["kafka.sasl.mechanism"] = sasl_mechanism
        if jaas_config:
            opts["kafka.sasl.jaas.config"] = jaas_config
        if truststore:
            opts["kafka.ssl.truststore.location"] = truststore
        if truststore_password:
            opts["kafka.ssl.truststore.password"] = truststore_password
    return opts


def read_topic(spark: SparkSession, path: str | None = None, *, stream: bool = False,
               kafka: dict[str, str] | None = None, file_name: str | None = None,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of a topic, from the earliest offset.

    With ``kafka`` options the Kafka source is used (``startingOffsets`` earliest,
    ``failOnDataLoss`` false).  Otherwise ``path`` is a Parquet folder or file of
    envelopes; ``file_name`` picks one file in a folder holding several tables.
    A stream goes on with what is left when old files were deleted before it read them.
    """
    if kafka is not None:
        reader = spark.readStream if stream else spark.read
        opts = dict(kafka)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
        df = reader.format("kafka").options(**opts).load()
        return df.select(*ENVELOPE_COLUMNS)
    if path is None:
        raise ValueError("read_topic needs a path or kafka options")
    full = f"{path.rstrip('/')}/{file_name}" if file_name else path
    if stream:
        spark.read.schema(ENVELOPE_SCHEMA).parquet(full)  # a missing table is an error, not an empty stream
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        # A file stream takes a folder; written as a pattern, a table's path may name a single file too.
        return reader.parquet(f"{full[:-1]}[{full[-1]}]" if file_name else full).select(*ENVELOPE_COLUMNS)
    return spark.read.parquet(full).select(*ENVELOPE_COLUMNS)


def once_per_position(df: DataFrame) -> DataFrame:
    """Keep each position once.

    Redelivered copies of a position are identical rows, so a plain
    ``distinct`` over the projected columns removes them.  It plans as a hash
    aggregate (``dropDuplicates`` on a key subset plans a sort aggregate), and
    callers project first so that only the needed columns are shuffled.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"position columns missing: {missing}")
    return df.distinct()


def read_positions(envelopes: DataFrame) -> DataFrame:
    """One envelope per distinct position, unchanged."""
    return once_per_position(envelopes.select(*ENVELOPE_COLUMNS))


def mirror_topics(envelopes: DataFrame, pattern: str = ".*", alias: str = "source") -> DataFrame:
    """Copies of every message whose topic matches ``pattern`` (anchored), renamed ``alias.topic``."""
    anchored = f"^(?:{pattern})$"
    return (envelopes.where(F.col("topic").rlike(anchored))
            .select(F.concat_ws(".", F.lit(alias), F.col("topic")).alias("topic"),
                    "partition", "offset", "key", "value", "timestamp"))


def keyed_json(df: DataFrame, key: Column | str | None, value_columns: list[str] | None = None,
               keep_nulls: bool = False) -> DataFrame:
    """Messages ``key binary, value binary`` with the value as a JSON object of the columns."""
    cols = value_columns or df.columns
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    key_col = F.lit(None).cast("binary") if key is None else F.col(key).cast("binary") if isinstance(key, str) else key.cast("binary")
    return df.select(key_col.alias("key"),
                     F.to_json(F.struct(*cols), opts).cast("binary").alias("value"))


def write_topic(messages: DataFrame, *, path: str | None = None, kafka: dict[str, str] | None = None,
                topic: str | None = None) -> None:
    """Write ``key, value`` messages to a Kafka topic, or append them as Parquet to a folder."""
    if kafka is not None:
        (messages.select("key", "value").write.format("kafka").options(**kafka)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("write_topic needs a path or kafka options")
    messages.write.mode("append").parquet(path)
