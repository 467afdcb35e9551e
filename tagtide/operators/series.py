"""Gap filling, downsampling and cache refresh for time series of `(entity, ts, frequency)`.

Points are deduplicated before any step that sorts an entity's rows, so that step processes at
most one row per second of the range, regardless of how many duplicates were stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, max_by, unix_seconds, when

from tagtide.frames import broadcast_if_small, checkpoint, repartition_for_explode
from tagtide.functions.times import (
    MICROS_PER_SECOND,
    TEN_MINUTES,
    TimeRange,
    ceil_time,
    add_seconds,
)

# Charts have a point every 10 s. The last 180 s are not zero-filled, to allow for late counts.
CHART_STEP = 10
OPEN_TAIL_SECONDS = 180
# A cached series is extended only if it is more than 30 s behind.
REFRESH_GUARD_SECONDS = 30

# Exact linear interpolation at second `t` between `(t0, c0)` and `(t1, c1)`. Falls back to
# decimal arithmetic only on overflow.
LINEAR_INTERPOLATION_SQL = (
    "coalesce(try_add(try_multiply(c0, t1 - t), try_multiply(c1, t - t0)) div (t1 - t0),"
    " (cast(c0 AS decimal(19)) * cast(t1 - t AS decimal(12))"
    " + cast(c1 AS decimal(19)) * cast(t - t0 AS decimal(12))) div (t1 - t0))"
)


def deduplicate_points(series: DataFrame) -> DataFrame:
    """Return one point per entity and timestamp, keeping the maximum frequency."""
    return series.groupBy("entity", "ts").agg(F.max("frequency").alias("frequency"))


def get_sorted_points(
    series: DataFrame, time_range: TimeRange, *entities: str
) -> DataFrame:
    """Return the points in range sorted by entity and time, optionally filtered to `entities`."""
    points = series.filter(time_range.holds("ts"))
    if entities:
        points = points.filter(col("entity").isin(*entities))
    return points.orderBy("entity", "ts", "frequency")


def _first_step(time_range: TimeRange, step: int) -> int:
    return int(time_range.start.timestamp()) // step * step + step


def _points_by_second(series: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the maximum frequency per entity and second; out-of-range points get a null second."""
    second = when(time_range.holds("ts"), unix_seconds("ts")).alias("second")
    points = series.groupBy("entity", second).agg(F.max("frequency").alias("frequency"))
    return repartition_for_explode(points, "entity")


def interpolate(
    series: DataFrame, time_range: TimeRange, step: int = CHART_STEP
) -> DataFrame:
    """Return the points in range, filling the gap before each by linear interpolation.

    Each series is interpolated from zero at the range's first step. Generated rows are flagged
    as `filled`. Values are computed exactly, then truncated toward zero.
    """
    over_clause = "OVER (PARTITION BY entity ORDER BY second)"
    origin = _first_step(time_range, step)
    gaps = _points_by_second(
        series.filter(time_range.holds("ts")), time_range
    ).selectExpr(
        "entity",
        "second AS t1",
        "frequency AS c1",
        f"lag(second, 1, {origin}) {over_clause} AS t0",
        f"lag(frequency, 1, 0) {over_clause} AS c0",
        f"coalesce(lag(second) {over_clause} + {step}, {origin}) AS first_filled",
    )
    filled_times = (
        f"if(first_filled < t1, sequence(first_filled, t1 - 1, {step}), array())"
    )
    return gaps.selectExpr(
        "*", f"explode(concat({filled_times}, array(t1))) AS t"
    ).selectExpr(
        "entity",
        "timestamp_seconds(t) AS ts",
        f"if(t = t1, c1, {LINEAR_INTERPOLATION_SQL}) AS frequency",
        "t != t1 AS filled",
    )


def zero_tail(
    series: DataFrame, time_range: TimeRange, step: int = CHART_STEP
) -> DataFrame:
    """Return the points in range, padded with trailing zeros flagged as `filled`.

    Padding excludes the last `OPEN_TAIL_SECONDS` of the range. An entity that has points only
    outside the range is zero-filled from the first step.
    """
    last_zero = int(time_range.stop.timestamp()) // step * step - OPEN_TAIL_SECONDS - 1
    points = _points_by_second(series, time_range)
    first_zero = (
        f"coalesce(max(second) + {step}, {_first_step(time_range, step)}) AS first_zero"
    )
    zeros = (
        points.groupBy("entity")
        .agg(expr(first_zero))
        .filter(f"first_zero <= {last_zero}")
        .selectExpr(
            "entity", f"explode(sequence(first_zero, {last_zero}, {step})) AS second"
        )
    )
    return (
        points.filter("second IS NOT NULL")
        .selectExpr("*", "false AS filled")
        .unionByName(zeros.selectExpr("*", "0L AS frequency", "true AS filled"))
        .selectExpr("entity", "timestamp_seconds(second) AS ts", "frequency", "filled")
    )


def downsample(series: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Aggregate each entity's deduplicated points into end-inclusive periods."""
    period_end = ceil_time("ts", period_seconds).alias("period_end")
    return (
        deduplicate_points(series)
        .groupBy("entity", period_end)
        .agg(
            count("*").alias("points"),
            F.min("frequency").alias("min_frequency"),
            F.max("frequency").alias("max_frequency"),
            avg("frequency").alias("mean_frequency"),
            max_by("frequency", "ts").alias("last_frequency"),
        )
    )


def refresh(
    snapshot: DataFrame, series: DataFrame, purged: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Incrementally refresh a cached snapshot of the series, labeling each point's `origin`.

    `cached` points are unchanged, even if the source was corrected since. Newer stored points are
    appended as `extended`. Entities that are `purged` or not cached are `reloaded` in full.
    """
    purged = broadcast_if_small(purged.select("entity").distinct())
    cached_points = snapshot.join(purged, "entity", "left_anti")
    high_water_marks = broadcast_if_small(
        cached_points.groupBy("entity").agg(F.max("ts").alias("cached_until"))
    )
    is_stale = add_seconds("cached_until", REFRESH_GUARD_SECONDS) < time_range.stop
    origin = when(
        col("cached_until").isNull() & time_range.holds("ts"), "reloaded"
    ).when(is_stale & expr("ts > cached_until"), "extended")
    fetched_points = (
        series.filter(col("ts") <= time_range.stop)
        .join(high_water_marks, "entity", "left")
        .select("entity", "ts", "frequency", origin.alias("origin"))
        .filter("origin IS NOT NULL")
    )
    return cached_points.selectExpr(
        "entity", "ts", "frequency", "'cached' AS origin"
    ).unionByName(fetched_points)


def correlate(
    series: DataFrame,
    anchors: DataFrame,
    time_range: TimeRange,
    period_seconds: int = TEN_MINUTES,
) -> DataFrame:
    """Compute the Pearson `correlation` of every entity with each of a chart's few anchors.

    A profile is a vector of an entity's maximum frequency per period, with 0 for missing periods.
    Only the anchors' profiles are made dense; all others stay sparse, as their zeros add nothing
    to the covariance. The correlation is null if either profile is constant.
    """
    start, stop = (
        int(bound.timestamp() * MICROS_PER_SECOND)
        for bound in (time_range.start, time_range.stop)
    )
    num_periods = -((start - stop) // (period_seconds * MICROS_PER_SECOND))
    period = expr(
        f"(unix_micros(ts) - {start} - 1) div {period_seconds * MICROS_PER_SECOND} AS period"
    )
    profiles = checkpoint(
        series.filter(time_range.holds("ts"))
        .groupBy("entity", period)
        .agg(expr("double(max(frequency)) AS level"))
    )
    # Sum of squared deviations of the stored levels, plus the contribution of the implicit zeros.
    sum_of_squares = f"count(*) * (var_pop(level) + pow(avg(level), 2) * ({num_periods} - count(*)) / {num_periods})"
    is_constant = (
        f"min(level) = max(level) AND (count(*) = {num_periods} OR max(level) = 0)"
    )
    norm = f"if({is_constant}, NULL, sqrt({sum_of_squares}))"
    unit_vectors = (
        profiles.join(anchors, "entity", "left_semi")
        .groupBy(col("entity").alias("anchor"))
        .agg(
            expr("map_from_entries(collect_list(struct(period, level))) AS levels"),
            expr(f"sum(level) / {num_periods} AS mean"),
            expr(f"{norm} AS length"),
        )
        .selectExpr("*", f"explode(sequence(0L, {num_periods - 1})) AS period")
        .selectExpr(
            "anchor",
            "period",
            "(coalesce(levels[period], 0) - mean) / length AS weight",
        )
    )
    return (
        profiles.join(unit_vectors, "period")
        .filter("anchor != entity")
        .groupBy("anchor", "entity")
        .agg(expr(f"round(sum(weight * level) / {norm}, 9) AS correlation"))
    )
