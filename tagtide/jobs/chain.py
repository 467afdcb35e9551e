"""Pipelines that chain jobs from the raw feed to the dashboard's data."""

from pyspark.sql import DataFrame

from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.jobs import archiving, collectors, dashboard, loaders, trending
from tagtide.sources.folders import Folder
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.sources.topics import FolderTopic, Topic
from tagtide.streaming.intake import limit_clock_skew
from tagtide.streaming.job import LiveJob


def feed_to_series(
    feed: DataFrame,
    base_dir: str,
    track: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    lateness: int | None = 0,
    drain: bool = False,
    max_clock_skew: int | None = None,
) -> StoredTable:
    """Collect, archive, count and load the available feed data, and return the series table.

    Topics, tables and state are stored under `base_dir`. Each call resumes every job where it
    stopped, so it can run on a schedule; the last call should set `drain` to flush open windows.
    """
    spark = feed.sparkSession
    envelopes_topic, counts_topic = (
        FolderTopic(Folder(spark, f"{base_dir}/topics/{name}").create().path)
        for name in ("envelopes", "counts")
    )
    archive_table = StoredTable(spark, f"{base_dir}/archive", ARCHIVE_LAYOUT)
    series_table = StoredTable(spark, f"{base_dir}/series", SERIES_LAYOUT)
    state_dir = f"{base_dir}/state"

    collectors.publish_envelopes(
        feed, envelopes_topic, f"{state_dir}/collect", track
    ).catch_up()
    envelopes = envelopes_topic.stream_envelopes(spark)
    archiving.ingest(envelopes, archive_table, f"{state_dir}/archive").catch_up()
    if max_clock_skew is not None:
        envelopes = limit_clock_skew(envelopes, max_clock_skew)
    count_job = trending.trending(
        envelopes,
        counts_topic,
        f"{state_dir}/count",
        windows=windows,
        lateness=lateness,
    )
    if drain:
        count_job.drain()
    else:
        count_job.catch_up()
    loaders.append_lines(
        counts_topic.stream(spark), series_table, f"{state_dir}/load"
    ).catch_up()
    return series_table


def feed_to_board(
    feed: DataFrame,
    lines: Topic,
    table: StoredTable,
    document_dir: str,
    state_dir: str,
    stop: TermList = UNSET,
    windows: Windows = TRENDING_WINDOWS,
    lateness: int | None = 0,
) -> LiveJob:
    """Publish a leaderboard line per closed window, then store and serve the latest leaderboard.

    The last stage reads the published lines back as a stream. The dashboard's document is built
    only from the `LEADERBOARD_LAYOUT` table, and has no entries until the first window closes.
    """
    if isinstance(lines, FolderTopic):
        Folder(feed.sparkSession, lines.path).create()
    dashboard.serve_board(table, document_dir)
    job = trending.trending(feed, None, state_dir, lines, None, stop, windows, lateness)
    return job.then(
        dashboard.build_leaderboard_stage(
            job, lines.stream(job.spark), table, document_dir
        )
    )
