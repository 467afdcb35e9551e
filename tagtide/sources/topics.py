"""Sources and sinks for unkeyed UTF-8 message topics, backed by Kafka or a directory.

Plain topics are read with `schemas.TOPIC_SCHEMA` and envelope topics with
`schemas.ENVELOPES_SCHEMA`, so the output of one job can be the input of the next.
"""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    get,
    lit,
    sha2,
    struct,
    to_json,
    try_validate_utf8,
)

from tagtide import schemas
from tagtide.frames import explode_copies
from tagtide.functions.times import HOUR
from tagtide.sources.folders import BatchLog, read_parquet_stream
from tagtide.sources.offsets import OffsetTopic

KAFKA_SCHEME = "kafka://"
OFFSETS_SCHEME = "offsets:"
TEXT_SCHEME = "text:"
_MAX_KAFKA_PARTITIONS = 1 << 16
_TIME_HEADER = "timestamp_ms"
_ID_HEADER = "message_id"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing a batch is idempotent.

    Streams read at most `batch_limit` files per micro-batch.
    """

    path: str
    batch_limit: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the beginning of the topic."""
        return read_parquet_stream(
            spark, self.path, schemas.TOPIC_SCHEMA, self.batch_limit
        )

    def stream_envelopes(self, spark: SparkSession) -> DataFrame:
        """Stream envelopes from the beginning of the topic."""
        return read_parquet_stream(
            spark, self.path, schemas.ENVELOPES_SCHEMA, self.batch_limit
        )

    def publish(self, messages: DataFrame, batch_tag: str) -> None:
        """Publish the `line` column, using `record_id` and `sent_at` when present."""
        record_id = "record_id" if "record_id" in messages.columns else "NULL"
        sent_at = "sent_at" if "sent_at" in messages.columns else "current_timestamp()"
        records = messages.selectExpr(
            f"bigint({record_id}) AS record_id",
            f"{sent_at} AS arrived_at",
            "string(NULL) AS record_key",
            "line AS payload",
        )
        BatchLog(self.path).append(records, batch_tag)

    def publish_envelopes(self, envelopes: DataFrame, batch_tag: str) -> None:
        """Publish envelopes unchanged."""
        BatchLog(self.path).append(envelopes, batch_tag)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return BatchLog(self.path).read(spark, schemas.TOPIC_SCHEMA)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all payloads published so far as a `line` column."""
        return self.records(spark).select(col("payload").alias("line"))

    def envelopes(self, spark: SparkSession) -> DataFrame:
        """Read all envelopes published so far."""
        return BatchLog(self.path).read(spark, schemas.ENVELOPES_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which has at-least-once delivery.

    Each message therefore gets an ID that is stable across batch replays, and streams deduplicate
    on it within `replay_window` seconds. Streams read at most `batch_limit` messages per
    micro-batch. Without a checkpoint, they begin at the earliest offset, or at `start` if given:
    a timestamp, or an offset for a single-partition topic.
    """

    brokers: str
    name: str
    batch_limit: int | None = None
    start: int | datetime | None = None
    replay_window: int = HOUR

    def source_options(self) -> dict[str, str]:
        """Return the Kafka connector options for reading the topic."""
        options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        match self.start:
            case datetime():
                options["startingTimestamp"] = str(round(self.start.timestamp() * 1000))
                options["startingOffsetsByTimestampStrategy"] = "latest"
            case int():
                options["startingOffsets"] = json.dumps({self.name: {"0": self.start}})
            case None:
                options["startingOffsets"] = "earliest"
        return options | {"includeHeaders": "true"}

    def _subscribe(self, spark: SparkSession) -> DataFrame:
        messages = spark.readStream.load(format="kafka", **self.source_options())
        return deduplicate_messages(messages, self.replay_window)

    def _send(self, messages: DataFrame) -> None:
        writer = messages.write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        )
        writer.option("topic", self.name).mode("append").save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the configured start position."""
        return records_from_kafka(self._subscribe(spark))

    def stream_envelopes(self, spark: SparkSession) -> DataFrame:
        """Stream envelopes from the configured start position."""
        return envelopes_from_kafka(self._subscribe(spark))

    def publish(self, messages: DataFrame, batch_tag: str) -> None:
        """Publish the `line` column."""
        self._send(lines_to_kafka(messages, batch_tag))

    def publish_envelopes(self, envelopes: DataFrame, batch_tag: str) -> None:
        """Publish envelopes with their timestamp attribute as a header."""
        self._send(envelopes_to_kafka(envelopes, batch_tag))


@dataclass(frozen=True)
class TextFileSink:
    """A sink that writes each batch of lines to plain text files exactly once."""

    path: str

    def publish(self, messages: DataFrame, batch_tag: str) -> None:
        """Write the `line` column."""
        BatchLog(self.path).append(messages.select("line"), batch_tag, "text")


Topic = FolderTopic | KafkaTopic
LineSink = Topic | OffsetTopic | TextFileSink


def open_topic(
    address: str, batch_limit: int | None = None, start: int | datetime | None = None
) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, or a path as a `FolderTopic`."""
    if not address.startswith(KAFKA_SCHEME):
        if start is not None:
            raise ValueError(f"{address} has no offsets to start from")
        return FolderTopic(address, batch_limit)
    brokers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not topic_name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/name, got {address}")
    return KafkaTopic(brokers, topic_name, batch_limit, start)


def open_line_output(address: str) -> LineSink:
    """Open a `text:<path>` or `offsets:<path>` sink, falling back to `open_topic`."""
    if address.startswith(OFFSETS_SCHEME):
        return OffsetTopic(address.removeprefix(OFFSETS_SCHEME))
    if address.startswith(TEXT_SCHEME):
        return TextFileSink(address.removeprefix(TEXT_SCHEME))
    return open_topic(address)


def _kafka_position() -> Column:
    return col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")


def _build_header(key: str, value: Column) -> Column:
    return struct(lit(key).alias("key"), value.cast("binary").alias("value"))


def _get_header_value(key: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == key), 0)["value"]


def deduplicate_messages(messages: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Deduplicate a Kafka stream by message ID within `window_seconds`.

    Messages without an ID (from other producers) are always kept. The watermark uses processing
    time, so old or out-of-order messages are never dropped as late.
    """
    position = concat_ws(":", "partition", "offset").cast("binary")
    dedup_key_cols = {"identity": coalesce(_get_header_value(_ID_HEADER), position)}
    timestamped_df = messages.withColumns(
        dedup_key_cols | {"read_at": current_timestamp()}
    )
    watermarked_df = timestamped_df.withWatermark(
        "read_at", f"{window_seconds} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["identity"]).select(
        messages.columns
    )


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records. Invalid UTF-8 yields a null payload."""
    return messages.select(
        _kafka_position().alias("record_id"),
        col("timestamp").alias("arrived_at"),
        try_validate_utf8(col("key").cast("string")).alias("record_key"),
        try_validate_utf8(col("value").cast("string")).alias("payload"),
    )


def envelopes_from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to envelopes."""
    return messages.select(
        _kafka_position().alias("message_id"),
        col("timestamp").alias("published_at"),
        try_validate_utf8(col("value").cast("string")).alias("data_b64"),
        struct(
            _get_header_value(_TIME_HEADER).cast("string").alias("timestamp_ms")
        ).alias("attrs"),
    )


def _add_message_id(payloads: DataFrame, batch_tag: str) -> DataFrame:
    """Add an `id_header` hashed from the batch tag, row content and duplicate index.

    IDs are independent of row order and partitioning, and identical rows within a batch get
    distinct IDs.
    """
    payload_counts = payloads.groupBy(payloads.columns).agg(count("*").alias("copies"))
    digest = sha2(to_json(struct(lit(batch_tag), "*")), 256).substr(1, 32)
    return explode_copies(payload_counts).withColumn(
        "id_header", _build_header(_ID_HEADER, digest)
    )


def lines_to_kafka(messages: DataFrame, batch_tag: str) -> DataFrame:
    """Convert lines to Kafka sink rows."""
    return _add_message_id(messages.select("line"), batch_tag).select(
        col("line").cast("binary").alias("value"), array("id_header").alias("headers")
    )


def envelopes_to_kafka(envelopes: DataFrame, batch_tag: str) -> DataFrame:
    """Convert envelopes to Kafka sink rows."""
    return _add_message_id(
        envelopes.select("data_b64", "attrs.timestamp_ms"), batch_tag
    ).select(
        col("data_b64").cast("binary").alias("value"),
        array("id_header", _build_header(_TIME_HEADER, col("timestamp_ms"))).alias(
            "headers"
        ),
    )
