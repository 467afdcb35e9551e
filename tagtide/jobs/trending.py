"""Streaming jobs that publish window counts as `window_end,entity,count` lines.

`feed` is a stream of topic records or envelopes. `lateness` is the number of seconds a window
stays open after event time passes its end; with `None`, it stays open until the job is drained.
Late data dropped from each batch is recorded in the job's `reports` log.
"""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.frames import cached, repartition_for_explode
from tagtide.functions.lines import count_line
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import MINUTE
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.jobs.totals import build_totals_stage
from tagtide.operators.leaderboards import board_lines, rank_counts
from tagtide.operators.tweets import IS_ENTITY
from tagtide.sources.topics import LineSink
from tagtide.streaming import timers
from tagtide.streaming.aggregates import window_counts
from tagtide.streaming.intake import FeedIngestion
from tagtide.streaming.job import Batch, LiveJob, Stage
from tagtide.streaming.lateness import OPEN_PANE_COUNTS_SCHEMA, open_tallies

RANKS_SCHEMA = "window_end timestamp, rank int, entity string, cnt bigint"
# Number of windows that share a state row when output latency does not matter.
HIGH_LATENCY_BUNDLE_SIZE = 20


def _publish_counts(output: LineSink, counts: DataFrame, batch: Batch) -> None:
    output.publish(counts.select(count_line("window_end")), batch.tag)


def _aggregate_closed_windows(
    job: LiveJob,
    ingestion: FeedIngestion,
    windows: Windows,
    lateness: int | None,
    bundle: int | None = None,
    time: str = "ts",
) -> DataFrame:
    def preaggregate(tweets: DataFrame, batch: Batch) -> DataFrame:
        return open_tallies(
            job, windows, lateness, tweets.withColumn("ts", col(time)), batch
        )

    pane_counts = ingestion.feeds("windows", preaggregate, OPEN_PANE_COUNTS_SCHEMA)
    # Partition panes by entity so overlapping windows are partially aggregated before the shuffle.
    pane_counts = repartition_for_explode(
        job.watermarked("windows", pane_counts, "ts", lateness, IS_ENTITY), "entity"
    )
    bundle = bundle or (HIGH_LATENCY_BUNDLE_SIZE if lateness is None else 1)
    bundle = int(job.pinned("bundle", min(bundle, windows.size // windows.slide)))
    return window_counts(pane_counts, windows, bundle)


def trending(
    feed: DataFrame,
    counts_output: LineSink | None,
    state_dir: str,
    top_output: LineSink | None = None,
    totals_output: LineSink | None = None,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    lateness: int | None = 0,
    totals_every: int = MINUTE,
    bundle: int | None = None,
) -> LiveJob:
    """Publish closed-window counts, leaderboards and updated totals to whichever sinks are set.

    The stop list applies only to leaderboards, which are also written to the job's `ranks` log as
    `RANKS_SCHEMA` rows. A window closes within a single batch, so per-batch ranking is exact.
    Each group of `bundle` windows shares state and is published when its last window closes;
    bundling does not affect the counts.
    """
    job = LiveJob(feed.sparkSession, state_dir)
    ingestion = FeedIngestion(job, feed)

    def publish_leaderboards(batch_df: DataFrame, batch: Batch) -> None:
        job.log("ranks").append(rank_counts(batch_df, stop), batch.tag)
        ranked = job.log("ranks").read_batch(job.spark, batch.tag, RANKS_SCHEMA)
        top_output.publish(board_lines(ranked), batch.tag)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) if counts_output and top_output else nullcontext():
            if counts_output:
                _publish_counts(counts_output, batch_df, batch)
            if top_output:
                publish_leaderboards(batch_df, batch)

    stages = []
    if counts_output or top_output:
        closed_windows = _aggregate_closed_windows(
            job, ingestion, windows, lateness, bundle
        )
        stages.append(
            Stage("windows", closed_windows, publish_batch, every=windows.slide)
        )
    if totals_output:
        stages.append(build_totals_stage(ingestion, totals_output, totals_every))
    return job.then(*stages)


def arrival_counts(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    size: int = 10,
    lateness: int | None = 0,
) -> LiveJob:
    """Count in tumbling windows over arrival time, which is unaffected by producer clock skew."""
    job = LiveJob(feed.sparkSession, state_dir)
    ingestion = FeedIngestion(job, feed)
    closed_windows = _aggregate_closed_windows(
        job, ingestion, Windows.fixed(size), lateness, time="arrived_at"
    )
    return job.then(
        Stage("windows", closed_windows, partial(_publish_counts, output), every=size)
    )


def distinct_tweet_counts(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    windows: Windows = TRENDING_WINDOWS,
    lateness: int | None = 0,
) -> LiveJob:
    """Publish counts deduplicated by tweet id, however often or late a tweet is redelivered."""
    job = LiveJob(feed.sparkSession, state_dir)
    closed_windows = _aggregate_closed_windows(
        job, FeedIngestion(job, feed, each_id_once=True), windows, lateness
    )
    return job.then(
        Stage(
            "windows",
            closed_windows,
            partial(_publish_counts, output),
            every=windows.slide,
        )
    )


def on_time_counts(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    windows: Windows = TRENDING_WINDOWS,
    bundle: int | None = None,
) -> LiveJob:
    """Publish window counts with zero allowed lateness.

    A tweet is excluded from exactly those windows that end at or before the maximum event time of
    earlier batches.
    """
    return trending(feed, output, state_dir, windows=windows, lateness=0, bundle=bundle)


def early_counts(
    feed: DataFrame,
    output: LineSink,
    state_dir: str,
    windows: Windows = TRENDING_WINDOWS,
    delay: int = MINUTE,
    memory: int | None = None,
) -> LiveJob:
    """Publish each count once, `delay` seconds after its first occurrence arrives.

    Window state is retained indefinitely to prevent duplicate output. If `memory` is set, windows
    older than that many seconds are evicted and their tweets are quarantined as `too_old`. When the
    job runs continuously, counts are published on time even if no more tweets arrive.
    """
    job = LiveJob(feed.sparkSession, state_dir)
    arrivals = timers.build_arrival_stream(job, feed, delay, windows, memory)
    count_timers = timers.early_counts(arrivals, windows, delay, memory, output)
    return job.then(timers.build_timer_stage(job, arrivals, [count_timers]))
