"""Collector jobs that filter a raw feed by the track list and publish the matching tweets."""

from pyspark.sql import DataFrame

from tagtide.functions.terms import UNSET, TermList
from tagtide.operators.deliveries import wrap_in_envelopes
from tagtide.operators.tweets import topic_tweets, filter_tracked_tweets
from tagtide.sources.topics import LineSink, Topic
from tagtide.streaming.job import Batch, LiveJob, Stage


def relay_tweets(
    feed: DataFrame, output: LineSink, state_dir: str, track: TermList = UNSET
) -> LiveJob:
    """Publish each tracked tweet unchanged, as an unkeyed message."""

    def publish_batch(records: DataFrame, batch: Batch) -> None:
        tweets = filter_tracked_tweets(topic_tweets(records), track)
        output.publish(tweets.selectExpr("record_id", "payload AS line"), batch.tag)

    return LiveJob(feed.sparkSession, state_dir).then(
        Stage("relay", feed, publish_batch)
    )


def publish_envelopes(
    feed: DataFrame, output: Topic, state_dir: str, track: TermList = UNSET
) -> LiveJob:
    """Publish each tracked tweet in an envelope that includes its timestamp."""

    def publish_batch(records: DataFrame, batch: Batch) -> None:
        tweets = filter_tracked_tweets(topic_tweets(records), track)
        output.publish_envelopes(wrap_in_envelopes(tweets), batch.tag)

    return LiveJob(feed.sparkSession, state_dir).then(
        Stage("wrap", feed, publish_batch)
    )


def copy_records(records: DataFrame, output: LineSink, state_dir: str) -> LiveJob:
    """Forward all records, even null or malformed ones, with offset and arrival time but no key."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        messages = batch_df.selectExpr(
            "record_id", "arrived_at AS sent_at", "payload AS line"
        )
        output.publish(messages, batch.tag)

    return LiveJob(records.sparkSession, state_dir).then(
        Stage("copy", records, publish_batch)
    )
