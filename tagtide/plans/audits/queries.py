"""Health checks for the feed, the loaders and the stored data."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import repartition_small_scan
from tagtide.operators import audits, feed_audits, loads, outages
from tagtide.operators.archive import flatten_messages
from tagtide.operators.deliveries import parse_envelopes, explode_pulled_messages
from tagtide.operators.tweets import occurrences, parse_tweets
from tagtide.plans.event import EventDataset


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic's records, rejects, duplicates and delays per ten-minute arrival window."""
    return feed_audits.feed_health(
        parse_tweets(
            repartition_small_scan(EventDataset(spark, folder).table("tweet_topic"))
        )
    )


def track_term_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tweets each tracked term matches, and how many would be lost without it."""
    dataset = EventDataset(spark, folder)
    return feed_audits.compute_term_yield(
        dataset.topic_tweets(), dataset.term_list("track")
    )


def track_term_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score each untracked entity by its relevance and the additional tweets it would match."""
    dataset = EventDataset(spark, folder)
    return feed_audits.score_term_candidates(
        dataset.topic_tweets(), dataset.term_list("track")
    )


def lateness_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the sliding-window counts would miss at several allowed-lateness values."""
    return feed_audits.compute_lateness_tradeoff(
        occurrences(EventDataset(spark, folder).topic_tweets(), "arrived_at")
    )


def reject_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted records and rejects by reason for each source of tweets or counts."""
    dataset = EventDataset(spark, folder)
    return feed_audits.count_by_status(
        topic=parse_tweets(dataset.table("tweet_topic")),
        envelope=parse_envelopes(dataset.table("tweet_envelopes")),
        pull=flatten_messages(explode_pulled_messages(dataset.table("pull_responses"))),
        archive=parse_tweets(dataset.table("tweet_archive"), "tweet_json"),
        count_line=loads.parse_count_lines(dataset.table("count_lines")),
    )


def archive_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the topic's tweets that are missing from the archive, per ten-minute window."""
    dataset = EventDataset(spark, folder)
    return audits.count_unarchived_tweets(
        dataset.topic_tweets(), dataset.table("tweet_archive")
    )


def archive_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the received, accepted and new messages in each pull."""
    dataset = EventDataset(spark, folder)
    return audits.audit_pulls(
        dataset.table("pull_responses"), dataset.table("tweet_archive")
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines each load received and accepted, and the stored rows it deletes."""
    dataset = EventDataset(spark, folder)
    return loads.audit_loads(
        dataset.table("count_lines"), dataset.table("entity_series")
    )


def series_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored series with archive counts to find the hours that need a backfill."""
    dataset = EventDataset(spark, folder)
    return audits.audit_series_drift(
        dataset.occurrences(), dataset.table("entity_series")
    )


def series_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report intervals with no stored points and the archived input available to backfill each."""
    dataset = EventDataset(spark, folder)
    return outages.summarize_outages(
        dataset.table("entity_series"), dataset.table("tweet_archive")
    )


def cache_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the dashboard cache with the stored series to find stale entries to purge."""
    dataset = EventDataset(spark, folder)
    return audits.audit_cache_staleness(
        dataset.table("series_snapshot"), dataset.table("entity_series")
    )
