"""Batch jobs that recompute historical counts and repair the stored series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tagtide.frames import cached, checkpoint, repartition_small_scan
from tagtide.functions.lines import count_line
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import MINUTE, TimeRange
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators import counts
from tagtide.operators.archive import filter_created_between
from tagtide.operators.leaderboards import board_lines, rank_runs
from tagtide.operators.outages import recompute_missing_points
from tagtide.operators.parsing import IS_OK, rejects
from tagtide.operators.spans import explode_runs
from tagtide.operators.tweets import (
    archived_tweets,
    occurrences,
    parse_tweets,
    topic_tweets,
    drop_stop_listed,
)
from tagtide.sources.folders import BatchLog, Folder, new_batch_tag
from tagtide.sources.stored import StoredTable
from tagtide.sources.text import write_lines
from tagtide.sources.topics import LineSink


def recompute(
    archive: DataFrame,
    time_range: TimeRange,
    counts_path: str,
    top_path: str,
    quarantine_dir: str,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    sharded: bool = False,
) -> None:
    """Write count and leaderboard lines for archived tweets in a time range (bounds exclusive).

    Partial windows at both ends of the range are included. Each output is a single file unless
    `sharded` is set, which is recommended for large ranges.
    """
    if not counts_path or not top_path or counts_path == top_path:
        raise ValueError(
            "Recomputing needs one output path for counts and another for boards"
        )
    for path in (counts_path, top_path):
        if Folder(archive.sparkSession, path).exists():
            raise FileExistsError(path)

    parsed = parse_tweets(
        repartition_small_scan(filter_created_between(archive, time_range)),
        "tweet_json",
    ).selectExpr(
        "id", "status", "ts", "entities", f"if({IS_OK}, NULL, tweet_json) AS content"
    )
    with cached(parsed):
        runs = checkpoint(counts.count_runs(occurrences(parsed.filter(IS_OK)), windows))
        BatchLog(quarantine_dir).append(
            rejects(parsed, "id", "content"), new_batch_tag()
        )
    count_lines = explode_runs(runs, windows).select(count_line("window_end"))
    write_lines(count_lines, counts_path, single_file=not sharded)
    ranked = rank_runs(drop_stop_listed(runs, stop), "cnt", windows)
    write_lines(board_lines(ranked), top_path, single_file=not sharded)


def backfill(
    archive: DataFrame,
    time_range: TimeRange,
    cutoff: datetime,
    recovery_output: LineSink,
    table: StoredTable,
    windows: Windows = TRENDING_WINDOWS,
    keep_partial: bool = False,
) -> None:
    """Recompute a time range, then publish and upsert its counts from the cutoff onward.

    Windows that extend beyond the range would overwrite correct counts with undercounts, so they
    are excluded unless `keep_partial` is set.
    """
    tweets = archived_tweets(filter_created_between(archive, time_range))
    recomputed = counts.sliding_counts_from_cutoff(occurrences(tweets), cutoff, windows)
    if not keep_partial:
        window_end = recomputed["window_end"]
        after_warm_up = window_end > time_range.start + timedelta(seconds=windows.size)
        recomputed = recomputed.filter(after_warm_up & (window_end <= time_range.stop))
    with cached(
        recomputed.selectExpr("entity", "window_end AS ts", "cnt AS frequency")
    ) as points:
        recovery_output.publish(
            points.select(count_line("ts", count="frequency")), new_batch_tag()
        )
        table.upsert(points)


def repair_late_counts(
    records: DataFrame,
    recovery_output: LineSink,
    windows: Windows = TRENDING_WINDOWS,
    grace_period: int = MINUTE,
) -> DataFrame:
    """Publish and return corrected counts for windows that missed late-arriving tweets."""
    runs = counts.late_runs(
        occurrences(topic_tweets(records), "arrived_at"), windows, grace_period
    )
    corrections = explode_runs(checkpoint(runs), windows)
    recovery_output.publish(
        corrections.select(count_line("window_end")), new_batch_tag()
    )
    return corrections


def repair_outages(
    series: DataFrame,
    archive: DataFrame,
    recovery_output: LineSink,
    windows: Windows = TRENDING_WINDOWS,
) -> DataFrame:
    """Publish and return recomputed points for every gap in which the loader stored no data."""
    points = checkpoint(recompute_missing_points(series, archive, windows))
    recovery_output.publish(
        points.select(count_line("ts", count="frequency")), new_batch_tag()
    )
    return points
