"""Ingestion stage of a streaming job: parse the feed and pre-aggregate it for downstream stages.

Pre-aggregating each batch keeps the input to stateful stages small: even a hot entity yields one
row per pane or clock tick. JSON is parsed only once for all stages.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from tagtide.frames import cached, repartition_small_scan, union_all
from tagtide.functions.times import floor_time
from tagtide.operators.deliveries import parse_envelopes
from tagtide.operators.parsing import IS_OK, rejects
from tagtide.operators.tweets import occurrences, parse_tweets, with_total_marker
from tagtide.streaming.job import Batch, BatchHandler, LiveJob, Stage

PANE_COUNTS_SCHEMA = "entity string, first_ts timestamp, ts timestamp, cnt bigint"

_TWEET_COLUMNS = (
    "arrived_at",
    "record_id",
    "ts",
    "tweet_id",
    "original_id",
    "entities",
)
_TWEETS_SCHEMA = (
    "arrived_at timestamp, record_id bigint, ts timestamp, tweet_id bigint, original_id bigint,"
    " entities array<string>"
)

BatchAggregator = Callable[[DataFrame, Batch], DataFrame]


def limit_clock_skew(feed: DataFrame, max_skew_seconds: int) -> DataFrame:
    """Mark the feed so that jobs reject tweets dated more than `max_skew_seconds` after arrival.

    A single future-dated tweet could advance the watermark enough to drop all subsequent tweets.
    Rejected tweets get the status `from_the_future`.
    """
    return feed.withColumn("max_lead", lit(max_skew_seconds))


def parse_feed(feed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse topic records or envelopes into a common schema, preserving `passthrough_cols`.

    The raw `content` is retained only for rejected records.
    """
    if "data_b64" in feed.columns:
        renames = {
            "message_id": "record_id",
            "published_at": "arrived_at",
            "data_b64": "content",
        }
        parsed_df = parse_envelopes(feed).withColumnsRenamed(renames)
    else:
        parsed_df = parse_tweets(feed).withColumnRenamed("payload", "content")
    if "max_lead" in feed.columns:
        is_future = (
            f"{IS_OK} AND unix_seconds(ts) > unix_seconds(arrived_at) + max_lead"
        )
        parsed_df = parsed_df.withColumn(
            "status", expr(f"if({is_future}, 'from_the_future', status)")
        )
    content_expr = f"if({IS_OK}, NULL, content) AS content"
    return parsed_df.selectExpr(
        *_TWEET_COLUMNS, "status", content_expr, *passthrough_cols
    )


def count_by_pane(tweets: DataFrame, pane_seconds: int) -> DataFrame:
    """Count occurrences per entity and pane, with their earliest and latest event times.

    Tweets are also counted as `total_tweets`, so those without entities advance the watermark.
    """
    return (
        occurrences(with_total_marker(tweets))
        .groupBy("entity", floor_time("ts", pane_seconds).alias("pane"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
            count("*").alias("cnt"),
        )
        .drop("pane")
    )


def _deduplicate_by_id(tweets: DataFrame) -> DataFrame:
    """Keep the earliest arrival for each tweet ID, plus all tweets with a null ID."""
    first_arrival = F.min(struct(*_TWEET_COLUMNS)).alias("first")
    deduped_df = (
        tweets.filter("tweet_id IS NOT NULL").groupBy("tweet_id").agg(first_arrival)
    )
    null_id_df = tweets.filter("tweet_id IS NULL").select(*_TWEET_COLUMNS)
    return deduped_df.select("first.*").union(null_id_df)


class FeedIngestion:
    """Adds stages to a job that quarantine rejected records and pre-aggregate valid ones.

    With `each_id_once`, tweets are deduplicated by ID across all batches, keeping the first arrival.
    """

    def __init__(
        self, job: LiveJob, feed: DataFrame, each_id_once: bool = False
    ) -> None:
        self._job = job
        self._outlets: list[BatchHandler] = []

        def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(parse_feed(repartition_small_scan(batch_df))) as parsed_df:
                if each_id_once:
                    job.handover("distinct").append(
                        _deduplicate_by_id(parsed_df.filter(IS_OK)), batch
                    )
                else:
                    self._hand_on(parsed_df.filter(IS_OK), batch)
                job.log("quarantine").append(
                    rejects(parsed_df, "record_id", "content"), batch.tag
                )

        job.then(Stage("intake", feed, ingest_batch))
        if each_id_once:
            job.then(self._distinct_stage())

    def feeds(
        self,
        stage_name: str,
        aggregate: BatchAggregator,
        schema: str = PANE_COUNTS_SCHEMA,
    ) -> DataFrame:
        """Apply `aggregate` to each batch of tweets and stream the results to a downstream stage."""
        buffer = self._job.handover(stage_name)
        self._outlets.append(
            lambda tweets, batch: buffer.append(aggregate(tweets, batch), batch)
        )
        return buffer.stream(schema)

    def tallies(self, stage_name: str, pane_seconds: int) -> DataFrame:
        """Return a stream of each batch's `count_by_pane` results."""
        return self.feeds(
            stage_name, lambda tweets, _: count_by_pane(tweets, pane_seconds)
        )

    def _hand_on(self, tweets: DataFrame, batch: Batch) -> None:
        for handler in self._outlets:
            handler(tweets, batch)

    def _distinct_stage(self) -> Stage:
        """Build the cross-batch deduplication stage.

        Only IDs enter the state store, and they never expire. Full tweet rows bypass it.
        """
        tweets = self._job.handover("distinct").stream(_TWEETS_SCHEMA)
        new_ids = tweets.selectExpr("tweet_id AS new_id").dropna().dropDuplicates()

        def forward_new_tweets(df: DataFrame, batch: Batch) -> None:
            with cached(df):
                deduped_df = _deduplicate_by_id(df.filter("new_id IS NULL"))
                new_df = deduped_df.join(
                    df.selectExpr("new_id AS tweet_id"), "tweet_id", "left_semi"
                )
                with cached(
                    union_all(new_df, deduped_df.filter("tweet_id IS NULL"))
                ) as output_df:
                    self._hand_on(output_df, batch)

        return Stage("distinct", union_all(tweets, new_ids), forward_new_tweets)
