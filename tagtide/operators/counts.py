"""Exact counts of occurrences `(ts, entity)`: overall, per window and as running totals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tagtide.frames import checkpoint
from tagtide.functions.terms import entity_kind
from tagtide.functions.times import HOUR, MINUTE, TEN_MINUTES, floor_time, add_seconds
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.spans import sum_spans, explode_runs


def entity_counts(occurrences: DataFrame) -> DataFrame:
    """Return `(entity, cnt)` counts over the whole input."""
    return occurrences.groupBy("entity").agg(count("*").alias("cnt"))


def bucket_counts(occurrences: DataFrame, seconds: int = TEN_MINUTES) -> DataFrame:
    """Return `(bucket_start, entity, cnt)` counts per fixed-size time bucket."""
    bucket_start = floor_time("ts", seconds).alias("bucket_start")
    return occurrences.groupBy(bucket_start, "entity").agg(count("*").alias("cnt"))


def tumbling_counts(occurrences: DataFrame, seconds: int = 10) -> DataFrame:
    """Return `(window_end, entity, cnt)` counts per tumbling window."""
    window_end = add_seconds("bucket_start", seconds).alias("window_end")
    return bucket_counts(occurrences, seconds).select(window_end, "entity", "cnt")


def count_runs(
    occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return run-length encoded sliding counts: runs of consecutive windows with the same `cnt`."""
    spans = occurrences.select("entity", *windows.span("ts"), lit(1).alias("cnt"))
    return sum_spans(spans, "cnt")


def sliding_counts(
    occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return `(window_end, entity, cnt)` for every sliding window in which an entity occurs."""
    return explode_runs(count_runs(occurrences, windows), windows)


def sliding_counts_from_cutoff(
    occurrences: DataFrame, cutoff: datetime, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return sliding counts for windows that end at or after the cutoff.

    Occurrences too old to fall in those windows are filtered out before the shuffle.
    """
    recent = occurrences.filter(col("ts") >= cutoff - timedelta(seconds=windows.size))
    return sliding_counts(recent, windows).filter(col("window_end") >= cutoff)


def author_runs(
    occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return runs of the exact number of distinct `authors` per entity and window.

    Each occurrence counts only in windows not covered by the author's previous occurrence, which
    turns the distinct count into a sum. Occurrences with a null `author` are skipped.
    """
    author_spans = occurrences.filter("author IS NOT NULL").select(
        "entity", "author", *windows.span("ts")
    )
    prev_last_slot_sql = "lag(last_slot) OVER (PARTITION BY entity, author ORDER BY first_slot, last_slot)"
    disjoint_spans = author_spans.distinct().selectExpr(
        "entity",
        f"greatest(first_slot, {prev_last_slot_sql} + 1) AS first_slot",
        "last_slot",
        "1 AS authors",
    )
    return sum_spans(disjoint_spans, "authors")


def gain_runs(occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS) -> DataFrame:
    """Return runs with a positive `gain`: `cnt` minus `previous_cnt` one window length earlier."""
    current_span = struct(*windows.span("ts"), lit(1).alias("cnt"))
    shifted_span = struct(*windows.span("ts", shift=windows.size), lit(0).alias("cnt"))
    spans = occurrences.select("entity", inline(array(current_span, shifted_span)))
    runs = sum_spans(
        spans.selectExpr("*", "1 - cnt AS previous_cnt"), "cnt", "previous_cnt"
    )
    return runs.selectExpr("*", "cnt - previous_cnt AS gain").filter("gain > 0")


def late_runs(
    occurrences: DataFrame,
    windows: Windows = TRENDING_WINDOWS,
    grace_seconds: int = MINUTE,
) -> DataFrame:
    """Return runs of windows affected by late data, with `on_time_cnt` and the complete `cnt`.

    An occurrence is late if `arrived_at` is at least `grace_seconds` after the window's end.
    """
    last_closed_slot_sql = windows.slot_sql("arrived_at", shift=-grace_seconds)
    late_span_sql = f"first_slot, least(last_slot, {last_closed_slot_sql}), 0"
    on_time_span_sql = f"greatest(first_slot, {last_closed_slot_sql} + 1), last_slot, 1"
    spans = occurrences.select("entity", "arrived_at", *windows.span("ts")).selectExpr(
        "entity",
        f"stack(2, {late_span_sql}, {on_time_span_sql}) AS (first_slot, last_slot, on_time_cnt)",
        "1 AS cnt",
    )
    return sum_spans(spans, "on_time_cnt", "cnt").filter("cnt > on_time_cnt")


def running_totals(occurrences: DataFrame) -> DataFrame:
    """Return each entity's `cnt` per active minute and its running `total` up to `minute_end`."""
    return tumbling_counts(occurrences, MINUTE).selectExpr(
        "entity",
        "window_end AS minute_end",
        "cnt",
        "sum(cnt) OVER (PARTITION BY entity ORDER BY window_end) AS total",
    )


def entity_peaks(
    occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Return each entity's earliest peak window, total count, and first and last seen times."""
    spans = checkpoint(
        occurrences.groupBy("entity", *windows.span("ts")).agg(
            count("*").alias("cnt"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    earliest_peak = expr("min(struct(-cnt AS negated, first_slot, cnt)) AS peak")
    peaks = sum_spans(spans, "cnt").groupBy("entity").agg(earliest_peak)
    entity_stats = spans.groupBy("entity").agg(
        F.sum("cnt").alias("total"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return peaks.select(
        "entity",
        windows.end("peak.first_slot").alias("peak_window_end"),
        col("peak.cnt").alias("peak_cnt"),
    ).join(entity_stats, "entity")


def hourly_rollup(occurrences: DataFrame) -> DataFrame:
    """Count occurrences, distinct entities and distinct tweets by hour and kind, with subtotals.

    Occurrences are pre-aggregated to the entities and tweet `id`s of each hour and kind before the
    grouping sets multiply the rows.
    """
    hour = floor_time("ts", HOUR)
    kind = entity_kind(col("entity"))
    entity_or_id = expr("stack(2, entity, NULL, 1, NULL, id, 0) AS (entity, id, cnt)")
    count_sum = F.sum("cnt").alias("cnt")
    keys = ["hour_start", "kind", "entity", "id"]
    grouping_sets = [
        [*dimensions, "entity", "id"]
        for dimensions in (keys[:2], ["hour_start"], ["kind"], [])
    ]
    return (
        occurrences.select(hour.alias("hour_start"), kind.alias("kind"), entity_or_id)
        .groupBy(*keys)
        .agg(count_sum)
        .groupingSets(grouping_sets, *keys)
        .agg(count_sum)
        .groupBy("hour_start", "kind")
        .agg(count_sum, count("entity").alias("entities"), count("id").alias("tweets"))
    )
