"""Parsing, decoding and filtering of feed messages."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagtide.frames import new_scratch_path, union_all
from tagtide.jobs import collectors, exports
from tagtide.operators import deliveries, tweets
from tagtide.plans.event import CONSUMER_PAUSE, REPLAY_START, EventDataset
from tagtide.sources.offsets import OffsetTopic
from tagtide.sources.topics import FolderTopic, open_topic
from tagtide.streaming.consumers import ConsumerGroup
from tagtide.streaming.job import LiveJob, Stage


def _drain_stream(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    job = LiveJob(spark, new_scratch_path(spark, "source"))
    log = job.log("rows")
    job.then(
        Stage("read", stream, lambda df, batch: log.append(df, batch.tag))
    ).catch_up()
    return log.read(spark, stream.schema.toNullable().toDDL())


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topic as a stream from its earliest record, dropping the unused record key."""
    topic = open_topic(EventDataset(spark, folder).path("tweet_topic"))
    return _drain_stream(topic.stream(spark).drop("record_key"))


def topic_consumer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Read a growing topic with two consumer groups: one resumes, one starts from a timestamp."""
    records = EventDataset(spark, folder).table("tweet_topic")
    work_dir = new_scratch_path(spark, "consumers")
    topic = OffsetTopic(f"{work_dir}/topic")

    def consume(group: str, run: int, start: datetime | None = None) -> DataFrame:
        output = FolderTopic(f"{work_dir}/{group}/run-{run}")
        state_dir = f"{work_dir}/{group}/state"
        build_copy_job = partial(
            collectors.copy_records, output=output, state_dir=state_dir
        )
        ConsumerGroup(spark, topic, state_dir, build_copy_job, start).catch_up()
        id_cols = lit(group).alias("consumer_group"), "record_id", lit(run).alias("run")
        return output.records(spark).select(*id_cols, "arrived_at", "payload")

    (pause_offset,) = (
        records.filter(col("arrived_at") >= CONSUMER_PAUSE)
        .agg(F.min("record_id"))
        .first()
    )
    topic.publish_records(
        records
        if pause_offset is None
        else records.filter(col("record_id") < pause_offset)
    )
    first_run = consume("live", 1)
    topic.publish_records(records.filter(col("record_id") >= pause_offset))
    return union_all(first_run, consume("replay", 1, REPLAY_START), consume("live", 2))


def envelope_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamed envelope's timestamp, payload and drift from the document timestamp."""
    envelopes = deliveries.parse_envelopes(
        EventDataset(spark, folder).stream("tweet_envelopes")
    )
    return _drain_stream(envelopes.select("message_id", "ts", "payload", "drift_ms"))


def delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded messages from all pull responses and push request bodies."""
    dataset = EventDataset(spark, folder)
    return deliveries.union_delivered_messages(
        dataset.table("pull_responses"), dataset.table("top_pushes")
    )


def parse_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each topic record into a typed tweet or a rejected record with its reason."""
    records = EventDataset(spark, folder).table("tweet_topic")
    return exports.validate_records(records, new_scratch_path(spark, "quarantine"))


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract mentions from the topic's tweets, excluding those in quoted tweets."""
    return tweets.occurrences(
        EventDataset(spark, folder).topic_tweets(), "record_id", source="mentions"
    )


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract hashtags from the topic's tweets, excluding those in quoted tweets."""
    return tweets.occurrences(
        EventDataset(spark, folder).topic_tweets(), "record_id", source="hashtags"
    )


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every hashtag and mention from the topic's tweets and the tweets they quote."""
    return tweets.extract_annotated_occurrences(
        EventDataset(spark, folder).topic_tweets(), "record_id"
    )


def with_total_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input to the all-time totals: occurrences plus a `total_tweets` row per tweet."""
    marked_tweets = tweets.with_total_marker(EventDataset(spark, folder).topic_tweets())
    return tweets.occurrences(marked_tweets, "record_id")


def track_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's tweets that have an entity on the track list."""
    dataset = EventDataset(spark, folder)
    tracked_tweets = tweets.filter_tracked_tweets(
        dataset.topic_tweets(), dataset.term_list("track")
    )
    return tracked_tweets.select("record_id", "ts", "tweet_id")


def topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the relay collector and return the messages it publishes for the tracked tweets."""
    dataset = EventDataset(spark, folder)
    work_dir = new_scratch_path(spark, "relay")
    output = FolderTopic(f"{work_dir}/tracked")
    feed = dataset.stream("tweet_topic")
    collectors.relay_tweets(
        feed, output, f"{work_dir}/state", dataset.term_list("track")
    ).catch_up()
    return output.records(spark).selectExpr(
        "record_id", "record_key AS message_key", "binary(payload) AS message_bytes"
    )


def envelope_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the envelope collector and return the envelopes it publishes for the tracked tweets."""
    dataset = EventDataset(spark, folder)
    work_dir = new_scratch_path(spark, "wrap")
    output = FolderTopic(f"{work_dir}/envelopes")
    feed = dataset.stream("tweet_topic")
    collectors.publish_envelopes(
        feed, output, f"{work_dir}/state", dataset.term_list("track")
    ).catch_up()
    return output.envelopes(spark).selectExpr(
        "message_id AS record_id", "data_b64", "attrs.timestamp_ms"
    )
