"""Streaming jobs that detect activity signals and publish each one once as a JSON message.

`lateness` is the allowed lateness in seconds; with `None`, results are held until the job is
drained. Tweets that exceed the allowed lateness are never dropped silently.
"""

from functools import partial

from pyspark.sql import DataFrame

from tagtide.functions.lines import format_json_line
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import MINUTE, TEN_MINUTES
from tagtide.operators.tweets import IS_ENTITY, drop_stop_listed
from tagtide.sources.topics import LineSink
from tagtide.streaming import aggregates
from tagtide.streaming.intake import FeedIngestion, count_by_pane
from tagtide.streaming.job import Batch, BatchHandler, LiveJob, Stage
from tagtide.streaming.lateness import (
    OPEN_PANE_COUNTS_SCHEMA,
    open_tallies,
    quarantine_late_tweets,
)

ALERT_SCHEMA = "bucket_start timestamp, entity string, cnt bigint, baseline_cnt bigint"
EPISODE_SCHEMA = "entity string, first_seen timestamp, last_seen timestamp, cnt bigint"
PICKUP_SCHEMA = "tweet_id bigint, ts timestamp, retweets bigint, first_delay_ms bigint"

# Pickups are not windowed, so with zero allowed lateness any out-of-order tweet would be late.
PICKUP_LATENESS = MINUTE
_EPISODE_PANE_SECONDS = 10


def _make_json_publisher(output: LineSink) -> BatchHandler:
    return lambda batch_df, batch: output.publish(
        batch_df.select(format_json_line()), batch.tag
    )


def burst_alerts(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    stop: TermList = UNSET,
    lateness: int | None = 0,
) -> LiveJob:
    """Publish an alert when an entity's ten-minute count far exceeds its previous-hour baseline.

    Alerts follow `ALERT_SCHEMA`. A late tweet still counts toward the baselines of open buckets.
    Its dropped contributions are logged to `reports`.
    """
    job = LiveJob(feed.sparkSession, state_dir)
    preaggregate = partial(open_tallies, job, aggregates.BURST_WINDOWS, lateness)
    pane_counts = FeedIngestion(job, feed).feeds(
        "bursts", preaggregate, OPEN_PANE_COUNTS_SCHEMA
    )
    filtered_counts = job.watermarked(
        "bursts", drop_stop_listed(pane_counts, stop), "ts", lateness, IS_ENTITY
    )
    return job.then(
        Stage(
            "bursts", aggregates.bursts(filtered_counts), _make_json_publisher(output)
        )
    )


def entity_episodes(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    quiet: int = TEN_MINUTES,
    lateness: int | None = 0,
) -> LiveJob:
    """Publish an entity's episode (session window) after `quiet` seconds of inactivity.

    Episodes follow `EPISODE_SCHEMA`. A tweet whose own episode would already have been published
    is quarantined as `too_late`.
    """
    job = LiveJob(feed.sparkSession, state_dir)

    def preaggregate(tweets: DataFrame, batch: Batch) -> DataFrame:
        on_time_tweets = quarantine_late_tweets(
            job, tweets, batch, None if lateness is None else lateness + quiet
        )
        return count_by_pane(on_time_tweets, min(quiet, _EPISODE_PANE_SECONDS))

    pane_counts = FeedIngestion(job, feed).feeds("episodes", preaggregate)
    pane_bounds = job.watermarked(
        "episodes",
        aggregates.explode_pane_bounds(pane_counts),
        "ts",
        lateness,
        IS_ENTITY,
    )
    return job.then(
        Stage(
            "episodes",
            aggregates.episodes(pane_bounds, quiet),
            _make_json_publisher(output),
        )
    )


def retweet_pickups(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    within: int = TEN_MINUTES,
    lateness: int | None = PICKUP_LATENESS,
) -> LiveJob:
    """Publish a `PICKUP_SCHEMA` message for each tweet retweeted in its first `within` seconds.

    Originals and retweets that exceed the allowed `lateness` are quarantined as `too_late`.
    """
    job = LiveJob(feed.sparkSession, state_dir)

    def extract_observations(tweets: DataFrame, batch: Batch) -> DataFrame:
        return aggregates.extract_tweet_observations(
            quarantine_late_tweets(job, tweets, batch, lateness)
        )

    observations = FeedIngestion(job, feed, each_id_once=True).feeds(
        "pickups", extract_observations, aggregates.TWEET_OBSERVATIONS_SCHEMA
    )
    originals = job.watermarked(
        "pickups", observations, "ts", lateness, keep="NOT as_retweet"
    )
    retweets = job.watermarked(
        "pickups", observations, "ts", lateness, keep="as_retweet"
    )
    pickups = aggregates.pickups(originals, retweets, within)
    return job.then(Stage("pickups", pickups, _make_json_publisher(output)))
