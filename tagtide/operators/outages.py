"""Detect and backfill gaps in which the series loader stored no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, least, lit

from tagtide.frames import broadcast_if_small, checkpoint, repartition_small_scan
from tagtide.functions.times import TEN_MINUTES, ceil_time, period_number, add_seconds
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.counts import count_runs
from tagtide.operators.ordering import with_preceding_max
from tagtide.operators.parsing import IS_OK
from tagtide.operators.spans import SWEEP_SLOTS, split_into_blocks, explode_runs
from tagtide.operators.tweets import occurrences, parse_tweets


def find_series_gaps(
    series: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Find gaps longer than one slide interval in which no entity has a point.

    Each gap lies between `gap_start` and `gap_end`, missing windows `first_slot` to `last_slot`.
    """
    slots = series.groupBy(period_number("ts", windows.slide).alias("slot")).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    return (
        with_preceding_max(slots, ["slot"], "last_ts", "gap_start")
        .filter(col("gap_end") > add_seconds("gap_start", windows.slide))
        .withColumn("next_window", ceil_time("gap_end", windows.slide))
        .selectExpr(
            "gap_start",
            "gap_end",
            f"{windows.slot_sql('gap_start')} + 1 AS first_slot",
            f"{windows.slot_sql('next_window')} - 1 AS last_slot",
        )
    )


def _join_gaps(
    archive: DataFrame, gaps: DataFrame, windows: Windows, how: str
) -> DataFrame:
    """Range join archive rows with the gaps whose backfill needs them, using ten-minute bins.

    Bins are clamped to the archive's time range, so an outlier timestamp adds no extra bins.
    """
    binned = archive.withColumn("bin", period_number("created_at", TEN_MINUTES))
    first_bin, last_bin = binned.selectExpr(
        "ifnull(min(bin), 0)", "ifnull(max(bin), 0)"
    ).first()
    gap_bins = (
        gaps.withColumn("read_from", add_seconds("gap_start", -windows.size))
        .withColumn(
            "low", greatest(period_number("read_from", TEN_MINUTES), lit(first_bin))
        )
        .withColumn("high", least(period_number("gap_end", TEN_MINUTES), lit(last_bin)))
        .filter("low <= high")
        .selectExpr(
            "gap_start",
            "gap_end",
            "read_from",
            "explode(sequence(low, high)) AS gap_bin",
        )
    )
    join_condition = expr(
        "bin = gap_bin AND created_at > read_from AND created_at < gap_end"
    )
    return binned.join(broadcast_if_small(gap_bins), join_condition, how)


def summarize_outages(
    series: DataFrame, archive: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Count each gap's `missing_windows` and the distinct `archived_tweets` its backfill needs."""
    gaps = checkpoint(find_series_gaps(series, windows))
    tweet_counts = (
        _join_gaps(archive, gaps, windows, "inner")
        .groupBy("gap_start")
        .agg(count_distinct("id").alias("tweets"))
    )
    return gaps.join(tweet_counts, "gap_start", "left").selectExpr(
        "gap_start",
        "gap_end",
        "last_slot - first_slot + 1 AS missing_windows",
        "coalesce(tweets, 0) AS archived_tweets",
    )


def recompute_missing_points(
    series: DataFrame, archive: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Recompute the points for all windows inside gaps, parsing only the tweets near a gap."""
    gaps = checkpoint(find_series_gaps(series, windows))
    gap_tweets = _join_gaps(repartition_small_scan(archive), gaps, windows, "left_semi")
    runs = count_runs(
        occurrences(parse_tweets(gap_tweets, "tweet_json").filter(IS_OK)), windows
    )
    gap_blocks = split_into_blocks(gaps, SWEEP_SLOTS).selectExpr(
        "block", "first_slot low", "last_slot high"
    )
    gap_runs = (
        split_into_blocks(runs, SWEEP_SLOTS)
        .join(broadcast_if_small(gap_blocks), "block")
        .filter("first_slot <= high AND last_slot >= low")
        .selectExpr(
            "entity",
            "cnt",
            "greatest(first_slot, low) AS first_slot",
            "least(last_slot, high) AS last_slot",
        )
    )
    return explode_runs(gap_runs, windows).selectExpr(
        "entity", "window_end AS ts", "cnt AS frequency"
    )
