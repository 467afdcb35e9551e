"""As-of joins for looking up an entity's count at a point in time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.frames import broadcast_if_small
from tagtide.functions.times import HOUR, period_number
from tagtide.operators.series import deduplicate_points


def _group_points_by_hour(series: DataFrame) -> DataFrame:
    """Group `points` by entity and hour, adding the preceding point and the next non-empty hour."""
    over_clause = "OVER (PARTITION BY entity ORDER BY since)"
    return (
        deduplicate_points(series)
        .groupBy("entity", period_number("ts", HOUR).alias("since"))
        .agg(expr("collect_list(struct(ts, frequency)) AS points"))
        .selectExpr("*", f"lag(array_max(points)) {over_clause} AS before")
        .selectExpr("*", f"lead(since) {over_clause} AS until")
    )


def join_points_as_of(lookups: DataFrame, series: DataFrame, ts_col: str) -> DataFrame:
    """Add `ts` and `frequency` of the entity's latest point at or before each row's `ts_col`.

    Ties go to the highest frequency. Both columns are null if there is no such point. To avoid skew
    on popular entities, only the distinct lookup hours are joined by entity, not the lookups
    themselves. Each hour matches one hourly bucket of points, so an entity's cost is bounded by its
    number of hours, and each lookup searches a single bucket.
    """
    bucketed = lookups.withColumn("asked_hour", period_number(ts_col, HOUR))
    probes = broadcast_if_small(bucketed.select("entity", "asked_hour").distinct())
    in_range = "since <= asked_hour AND (until IS NULL OR asked_hour < until)"
    matches = (
        _group_points_by_hour(series)
        .join(probes, "entity")
        .filter(in_range)
        .drop("since", "until")
    )
    latest = f"coalesce(array_max(filter(points, point -> point.ts <= {ts_col})), before) AS latest"
    joined = bucketed.join(
        broadcast_if_small(matches), ["entity", "asked_hour"], "left"
    )
    return joined.selectExpr(*lookups.columns, latest).select(
        *lookups.columns, "latest.*"
    )
