"""Entity counts and leaderboards from the archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import new_scratch_path
from tagtide.jobs import exports, history
from tagtide.operators import counts, leaderboards
from tagtide.operators.tweets import filter_by_lists, occurrences, with_total_marker
from tagtide.plans.event import BACKFILL_CUTOFF, EVENT_RANGE, EventDataset
from tagtide.sources.text import read_lines


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences per entity and also write the counts as text."""
    archive = EventDataset(spark, folder).table("tweet_archive")
    return exports.count_entities(
        archive, "tweet_json", new_scratch_path(spark, "entity-counts")
    )


def text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export `entity_counts` as `entity,count` lines and read them back."""
    path = new_scratch_path(spark, "entity-counts")
    exports.count_entities(
        EventDataset(spark, folder).table("tweet_archive"), "tweet_json", path
    )
    return read_lines(spark, path)


def filter_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Filter entity counts by each configured term list, as an allowlist and as a denylist."""
    event = EventDataset(spark, folder)
    return filter_by_lists(
        counts.entity_counts(event.occurrences()), event.table("term_lists")
    )


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each entity in ten-minute windows that slide by ten seconds."""
    return counts.sliding_counts(EventDataset(spark, folder).occurrences())


def window_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sliding counts starting at the backfill cutoff."""
    return counts.sliding_counts_from_cutoff(
        EventDataset(spark, folder).occurrences(), BACKFILL_CUTOFF
    )


def tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each entity in ten-second tumbling windows."""
    return counts.tumbling_counts(EventDataset(spark, folder).occurrences())


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-minute running totals for each entity and for all tweets."""
    tweets = EventDataset(spark, folder).archived_tweets()
    return counts.running_totals(occurrences(with_total_marker(tweets)))


def entity_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's peak window and its first and last occurrence."""
    return counts.entity_peaks(EventDataset(spark, folder).occurrences())


def entity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up counts by hour and type (hashtag or mention), with subtotals and a grand total."""
    return counts.hourly_rollup(EventDataset(spark, folder).occurrences())


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten entities per sliding window, excluding those on the stop list."""
    event = EventDataset(spark, folder)
    return leaderboards.top_entities(event.occurrences(), event.term_list("stop"))


def top_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which entities stayed in, entered or left the displayed top five in each window."""
    event = EventDataset(spark, folder)
    displayed_entities = leaderboards.top_entities(
        event.occurrences(), event.term_list("stop"), k=leaderboards.DISPLAY_SIZE
    )
    return leaderboards.compute_board_changes(displayed_entities)


def top_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's streaks of consecutive windows in the top ten."""
    return leaderboards.compute_board_streaks(top_entities(spark, folder))


def top_by_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each window's top ten by distinct authors, so one high-volume account cannot skew it."""
    event = EventDataset(spark, folder)
    return leaderboards.top_by_authors(event.occurrences(), event.term_list("stop"))


def rising_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten entities per window with the largest gain over the previous ten minutes."""
    event = EventDataset(spark, folder)
    return leaderboards.rising_entities(event.occurrences(), event.term_list("stop"))


def stop_list_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities that rank highly throughout the event, flagging those already stop-listed."""
    event = EventDataset(spark, folder)
    return leaderboards.find_stop_list_candidates(
        event.occurrences(), event.term_list("stop")
    )


def batch_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the event's count and leaderboard lines and read back the output files."""
    event = EventDataset(spark, folder)
    work_dir = new_scratch_path(spark, "recompute")
    history.recompute(
        event.table("tweet_archive"),
        EVENT_RANGE,
        counts_path=f"{work_dir}/counts",
        top_path=f"{work_dir}/top",
        quarantine_dir=f"{work_dir}/quarantine",
        stop=event.term_list("stop"),
        sharded=True,
    )
    count_lines = read_lines(spark, f"{work_dir}/counts").selectExpr(
        "'counts' AS target", "line"
    )
    return count_lines.union(
        read_lines(spark, f"{work_dir}/top").selectExpr("'top'", "line")
    )
