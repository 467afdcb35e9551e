"""Queries that load, repair and export the archive and the time series.

The source tables are never modified: jobs that write operate on a scratch copy.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import new_scratch_path, repartition_small_scan
from tagtide.functions.lines import count_line
from tagtide.jobs import archiving, exports, history, loaders
from tagtide.operators import archive, loads
from tagtide.operators.parsing import IS_OK
from tagtide.plans.event import (
    BACKFILL_CUTOFF,
    BACKFILL_RANGE,
    EVENT_RANGE,
    EventDataset,
)
from tagtide.sources.folders import new_batch_tag
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.sources.topics import FolderTopic


def _create_scratch_archive(spark: SparkSession) -> StoredTable:
    return StoredTable(spark, new_scratch_path(spark, "archive"), ARCHIVE_LAYOUT)


def _copy_series_table(event: EventDataset) -> StoredTable:
    table = StoredTable(
        event.spark, new_scratch_path(event.spark, "series"), SERIES_LAYOUT
    )
    return table.replace(event.table("entity_series"))


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive rows created within the event's time range, excluding both bounds."""
    return archive.filter_created_between(
        EventDataset(spark, folder).table("tweet_archive"), EVENT_RANGE
    )


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid topic record into an archive row."""
    flattened = archive.flatten_messages(
        repartition_small_scan(EventDataset(spark, folder).table("tweet_topic"))
    )
    return flattened.filter(IS_OK).select("record_id", *archive.ARCHIVE_COLUMNS)


def archive_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load an archive in the catalog, then reinitialise it to show idempotence."""
    table = _create_scratch_archive(spark)
    table_name = f"archive_{new_batch_tag()}"
    archiving.initialise_archive(table, table_name)
    table.append(EventDataset(spark, folder).table("tweet_archive"))
    archiving.initialise_archive(table, table_name)
    return spark.table(table_name)


def archive_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the whole topic to the archive, deduplicating by id, and return the inserted rows."""
    event = EventDataset(spark, folder)
    table = _create_scratch_archive(spark).replace(event.table("tweet_archive"))
    messages = repartition_small_scan(event.table("tweet_topic")).selectExpr(
        "record_id AS delivery_id", "1 AS entry_pos", "payload"
    )
    archiving.append_new_tweets(archive.flatten_messages(messages), table)
    return table.read_appended()


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all pull responses into the archive and return the inserted rows."""
    event = EventDataset(spark, folder)
    table = _create_scratch_archive(spark).replace(event.table("tweet_archive"))
    pulls = event.stream("pull_responses")
    archiving.ingest(pulls, table, new_scratch_path(spark, "state")).catch_up()
    return table.read_appended()


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive to one row per tweet and return each with its original copy count."""
    source_rows = EventDataset(spark, folder).table("tweet_archive")
    table = _create_scratch_archive(spark)
    archiving.compact(table, source_rows)
    return archive.with_copy_count(table.read(), source_rows)


def load_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse count lines into points, with a status explaining skipped lines and zeroed counts."""
    parsed_lines = loads.parse_count_lines(
        EventDataset(spark, folder).table("count_lines")
    )
    return parsed_lines.select("line_id", "status", *loads.POINT_COLUMNS)


def series_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the live count lines into the series table and return its contents."""
    event = EventDataset(spark, folder)
    table = _copy_series_table(event)
    lines = event.stream("count_lines").filter("channel = 'live'")
    loaders.append_lines(lines, table, new_scratch_path(spark, "state")).catch_up()
    return table.read()


def series_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the recovery count lines into the series table and return its contents."""
    event = EventDataset(spark, folder)
    table = _copy_series_table(event)
    lines = event.table("count_lines").filter("channel = 'recovery'")
    loaders.upsert_lines(lines, table, new_scratch_path(spark, "logs"))
    return table.read()


def series_live_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series after concurrent live appends and repairs."""
    event = EventDataset(spark, folder)
    table = StoredTable(
        spark, new_scratch_path(spark, "series"), loaders.SERIES_LINEAGE_LAYOUT
    )
    existing_points = event.table("entity_series")
    table.replace(
        existing_points.selectExpr("*", "'stored' AS origin", "bigint(NULL) AS load_id")
    )
    lines = event.stream("count_lines")
    loaders.append_and_repair(lines, table, new_scratch_path(spark, "state")).catch_up()
    return table.read().drop("load_id")


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one hour from the archive and return the updated series."""
    event = EventDataset(spark, folder)
    table = _copy_series_table(event)
    recovery_topic = FolderTopic(new_scratch_path(spark, "recovery"))
    history.backfill(
        event.table("tweet_archive"),
        BACKFILL_RANGE,
        BACKFILL_CUTOFF,
        recovery_topic,
        table,
    )
    return table.read()


def late_tweet_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected counts for only the sliding windows that missed late-arriving tweets."""
    recovery_topic = FolderTopic(new_scratch_path(spark, "recovery"))
    return history.repair_late_counts(
        EventDataset(spark, folder).table("tweet_topic"), recovery_topic
    )


def outage_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the series points missed during each outage from the archive."""
    event = EventDataset(spark, folder)
    recovery_topic = FolderTopic(new_scratch_path(spark, "recovery"))
    series = event.table("entity_series")
    tweets = event.table("tweet_archive")
    return history.repair_outages(series, tweets, recovery_topic)


def export_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the series as text in the loaders' count line format and return the lines."""
    points = EventDataset(spark, folder).table("entity_series")
    return exports.export_series(points, new_scratch_path(spark, "count-lines"))


def export_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export one leaderboard line per series timestamp as text and return the lines."""
    event = EventDataset(spark, folder)
    path = new_scratch_path(spark, "board-lines")
    return exports.export_boards(
        event.table("entity_series"), path, event.term_list("stop")
    )


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the series to a topic as count lines and read the messages back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    points = EventDataset(spark, folder).table("entity_series")
    topic.publish(points.select(count_line("ts", count="frequency")), new_batch_tag())
    return topic.records(spark).selectExpr(
        "record_key AS message_key", "binary(payload) AS message_bytes"
    )
