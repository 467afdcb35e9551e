"""Streaming jobs that maintain all-time totals per entity and for all tweets (`total_tweets`)."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import repartition_small_scan, sum_by
from tagtide.functions.lines import count_line
from tagtide.functions.times import HOUR, MINUTE
from tagtide.operators.archive import filter_new_rows
from tagtide.operators.counts import entity_counts
from tagtide.operators.parsing import IS_OK
from tagtide.operators.tweets import archived_tweets, occurrences, with_total_marker
from tagtide.sources.layouts import TableLayout
from tagtide.sources.stored import StoredTable
from tagtide.sources.topics import LineSink
from tagtide.streaming import aggregates, timers
from tagtide.streaming.intake import FeedIngestion, parse_feed
from tagtide.streaming.job import Batch, LiveJob, Stage

COUNTED_LAYOUT = TableLayout("id bigint, entity string", order=("id",), by_id=True)
TOTALS_LAYOUT = TableLayout(
    "entity string, archived bigint, tweets bigint", order=("entity",)
)
_BATCHES_PER_COMPACTION = 100


def build_totals_stage(ingestion: FeedIngestion, output: LineSink, every: int) -> Stage:
    """Build the stage that publishes `time,entity,count` for each updated total."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        output.publish(batch_df.select(count_line("as_of")), batch.tag)

    updated_totals = aggregates.totals(ingestion.tallies("totals", HOUR))
    return Stage("totals", updated_totals, publish_batch, "update", every)


def running_totals(
    feed: DataFrame, output: LineSink, state_dir: str, every: int = MINUTE
) -> LiveJob:
    """Publish updated totals at a trigger interval of `every` seconds. Totals never expire."""
    job = LiveJob(feed.sparkSession, state_dir)
    return job.then(build_totals_stage(FeedIngestion(job, feed), output, every))


def delayed_totals(
    feed: DataFrame, output: LineSink, state_dir: str, delay: int = MINUTE
) -> LiveJob:
    """Publish each total `delay` seconds after new data for it arrives, using per-entity timers."""
    job = LiveJob(feed.sparkSession, state_dir)
    arrivals = timers.build_arrival_stream(job, feed, delay)
    total_timers = timers.build_running_total_timers(arrivals, delay, output)
    return job.then(timers.build_timer_stage(job, arrivals, [total_timers]))


def _get_distinct_occurrences(tweets: DataFrame) -> DataFrame:
    tweets_with_id = with_total_marker(tweets.filter("tweet_id IS NOT NULL"))
    return (
        occurrences(tweets_with_id, "tweet_id")
        .selectExpr("tweet_id AS id", "entity")
        .distinct()
    )


def build_bootstrapped_totals_job(
    archive: DataFrame, feed: DataFrame, table_dir: str, state_dir: str
) -> LiveJob:
    """Maintain a table of distinct tweet counts per entity, bootstrapped once from the archive.

    The job records every `(id, entity)` pair it has counted, which deduplicates redeliveries,
    replays and overlap between the archive and the feed. Each batch appends only its increments.
    """
    job = LiveJob(feed.sparkSession, state_dir)
    dedup_table = StoredTable(job.spark, f"{state_dir}/counted", COUNTED_LAYOUT)
    totals_table = StoredTable(job.spark, table_dir, TOTALS_LAYOUT)
    commit_occurrences = job.committer("uses", dedup_table.append_stream)
    commit_increments = job.committer("increments", totals_table.append_stream)

    def compute_increments(occurrences_df: DataFrame, archived_expr: str) -> DataFrame:
        return entity_counts(occurrences_df).selectExpr(
            "entity", f"{archived_expr} AS archived", "cnt AS tweets"
        )

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        batch_occurrences = _get_distinct_occurrences(
            parse_feed(repartition_small_scan(batch_df)).filter(IS_OK)
        )
        new_occurrences = filter_new_rows(
            batch_occurrences, dedup_table.read_ids, ["id", "entity"]
        )
        # Commit increments first: once the occurrences are stored, a replay would filter them out.
        commit_increments(compute_increments(new_occurrences, "0L"), batch)
        commit_occurrences(new_occurrences, batch)
        if (batch.number + 1) % _BATCHES_PER_COMPACTION == 0:
            totals_table.rewrite(lambda df: sum_by(["entity"], df))

    dedup_table.append(_get_distinct_occurrences(archived_tweets(archive)), "archive")
    totals_table.append(
        compute_increments(dedup_table.read("writer = 'archive'"), "cnt"), "archive"
    )
    return job.then(Stage("totals", feed, update_totals, every=MINUTE))


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the `(entity, archived, tweets)` totals written by `build_bootstrapped_totals_job`."""
    return sum_by(["entity"], StoredTable(spark, table_dir, TOTALS_LAYOUT).read())
