"""Build render-ready charts over arbitrary time ranges, with optional gap and tail filling.

A chart is built as *fragments*, one per entity and hour, so no task or array holds more points
than a single fragment. A gap between two points in the same hour is filled within that hour's
fragment. A longer gap (a `bridge`) is defined by its two endpoints, so each hour it spans is
interpolated independently. Both are represented as *segments*: the point `(t0, c0)` repeated
`copies` times, plus the steps from `first` to `last`, linearly interpolated towards `(t1, c1)`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tagtide.frames import (
    broadcast_if_small,
    repartition_for_explode,
    union_all,
    with_column_once,
)
from tagtide.functions.times import HOUR, TimeRange, floor_time, hour_ending_sql
from tagtide.operators.documents import (
    POINT_SUM_SQL,
    assemble_documents,
    point_text,
    join_hourly_pages,
)
from tagtide.operators.lookups import in_range_sql
from tagtide.operators.series import (
    CHART_STEP,
    LINEAR_INTERPOLATION_SQL,
    OPEN_TAIL_SECONDS,
)

# Stay below Spark's 2 GiB limit per value, about fourteen years of gap-filled data for one entity.
MAX_VALUE_BYTES = 2_000_000_000
_HOURS_PER_CHUNK = 360


@dataclass(frozen=True)
class FillOptions:
    """Whether to linearly interpolate `gaps` and to zero-fill the `tail` after the last point."""

    gaps: bool = False
    tail: bool = False


def with_default_bounds(requests: DataFrame, default_range: TimeRange) -> DataFrame:
    """Fill null `start` and `stop` bounds from the default range."""
    bounds = {
        name: coalesce(name, lit(getattr(default_range, name)))
        for name in ("start", "stop")
    }
    return requests.withColumns(bounds)


def _get_hourly_knots(lookups: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Return the in-range points per lookup and hour as interpolation `knots`.

    Each knot has a time `t`, a count `c` and a number of `copies`. Empty hours are dropped.
    """
    in_range_points_sql = (
        f"filter(points, point -> {in_range_sql('point.ts', 'point.ts')})"
    )
    knot_sql = "struct(unix_seconds(point.ts) AS t, point.frequency AS c, point.copies)"
    knots = expr(f"sort_array(transform({in_range_points_sql}, point -> {knot_sql}))")
    pages = join_hourly_pages(lookups, series, key, with_text=False)
    pages = with_column_once(pages, "knots", knots)
    return pages.filter("size(knots) > 0").select(*lookups.columns, "hour", "knots")


def _build_gap_segments(
    lookups: DataFrame, knots: DataFrame, key: str, fill_options: FillOptions
) -> DataFrame:
    """Build the segments that fill gaps before, between and after each lookup's hourly knots."""
    endpoint_exprs = [
        "knots[0].t AS t1",
        "knots[0].c AS c1",
        "element_at(knots, -1) AS closing",
    ]
    prev_knot_sql = f"lag(closing) OVER (PARTITION BY {key}, entity ORDER BY hour NULLS LAST) AS before"
    end_sql = f"CASE WHEN t1 IS NULL AND {fill_options.tail} THEN tail_end WHEN {fill_options.gaps} THEN t1 END"
    return (
        # The lookup row has a null hour, so it sorts last and acts as a sentinel for the tail.
        union_all(knots.selectExpr("* EXCEPT (knots)", *endpoint_exprs), lookups)
        .withColumn(
            "origin", unix_seconds(floor_time("start", CHART_STEP)) + CHART_STEP
        )
        .withColumn(
            "tail_end", unix_seconds(floor_time("stop", CHART_STEP)) - OPEN_TAIL_SECONDS
        )
        .selectExpr(
            key, "entity", "t1", "c1", "origin", prev_knot_sql, f"{end_sql} - 1 AS last"
        )
        .selectExpr(
            "* EXCEPT (before, origin)",
            "coalesce(before.t, origin) AS t0",
            "coalesce(before.c, 0) AS c0",
            f"coalesce(before.t + {CHART_STEP}, origin) AS first",
        )
        .filter("first <= last")
    )


def _split_gaps_by_hour(gaps: DataFrame, key: str) -> DataFrame:
    """Split long gaps into one `(key, entity, hour, bridge)` row per hour they span."""
    first_hour_sql = hour_ending_sql("first")
    last_hour_sql = hour_ending_sql("last")
    hours_sql = (
        f"sequence(stretch, least(stretch + {_HOURS_PER_CHUNK - 1}, {last_hour_sql}))"
    )
    hour_start_sql = f"((hour - 1) * {HOUR} + 1)"
    first_step_sql = f"greatest(first, {hour_start_sql} + pmod(first - {hour_start_sql}, {CHART_STEP})) AS first"
    segment_sql = f"struct(t0, c0, t1, c1, {first_step_sql}, least(last, hour * {HOUR}) AS last, 0L AS copies)"
    return (
        gaps.selectExpr(
            "*",
            f"explode(sequence({first_hour_sql}, {last_hour_sql}, {_HOURS_PER_CHUNK}))",
        )
        .withColumnRenamed("col", "stretch")
        .selectExpr("*", f"explode({hours_sql}) AS hour")
        .selectExpr(key, "entity", "hour", f"{segment_sql} AS bridge")
    )


def chart_fragments(
    lookups: DataFrame, series: DataFrame, key: str, fill_options: FillOptions
) -> DataFrame:
    """Build hourly chart fragments for bounded lookups.

    Returns `(key, entity, hour_end, point_count, filled_count, count_sum, body)`, where `body` is a
    JSON array of points. Hours are end-inclusive, and hours without points are omitted. Timestamps
    are truncated to seconds and duplicates are kept. Gap filling starts from zero at the first step
    of the range. The tail stops shortly before the end of the range.
    """
    entity_lookups = lookups.filter("entity IS NOT NULL").select(
        key, "entity", "start", "stop"
    )
    knots = _get_hourly_knots(entity_lookups, series, key)
    t1, c1 = (f"get(knots, place + 1).{field}" for field in "tc")
    fill_bounds_sql = f"knot.t + {CHART_STEP} AS first, if({fill_options.gaps}, {t1} - 1, NULL) AS last"
    knot_segment_sql = f"struct(knot.t AS t0, knot.c AS c0, {t1} AS t1, {c1} AS c1, {fill_bounds_sql}, knot.copies)"
    segments_sql = f"coalesce(transform(knots, (knot, place) -> {knot_segment_sql}), array(bridge))"
    fill_times_sql = f"if(first <= last, sequence(first, last, {CHART_STEP}), array())"
    frequency_sql = f"CASE WHEN stored THEN c0 WHEN t1 IS NULL THEN 0 ELSE {LINEAR_INTERPOLATION_SQL} END"
    hourly_gaps = _split_gaps_by_hour(
        _build_gap_segments(entity_lookups, knots, key, fill_options), key
    )
    points = (
        repartition_for_explode(
            union_all(knots.drop("start", "stop"), hourly_gaps), key, "entity", "hour"
        )
        .selectExpr(key, "entity", "hour", f"inline({segments_sql})")
        .selectExpr(
            "*",
            f"explode(concat(if(copies > 0, array(t0), array()), {fill_times_sql})) AS t",
        )
        .selectExpr(
            "*", "copies > 0 AND t = t0 AS stored", "timestamp_seconds(t) AS ts"
        )
        .withColumns(
            {"frequency": expr(frequency_sql), "copies": expr("if(stored, copies, 1)")}
        )
        .withColumn("text", point_text())
    )
    sorted_text_sql = (
        "concat_ws('', sort_array(collect_list(struct(t, frequency, text))).text)"
    )
    return (
        points.groupBy(key, "entity", "hour")
        .agg(
            expr("sum(copies) AS point_count"),
            expr("count_if(NOT stored) AS filled_count"),
            expr(f"{POINT_SUM_SQL} AS count_sum"),
            expr(f"concat('[', trim(LEADING ',' FROM {sorted_text_sql}), ']') AS body"),
        )
        .withColumn("hour", timestamp_seconds(col("hour") * HOUR))
        .withColumnRenamed("hour", "hour_end")
    )


def _fits_size_limit(
    lookups: DataFrame, key: str, largest_fragment: int, largest_value: int
) -> bool:
    """Return whether all charts fit the size limit even if every hour has the largest fragment."""
    # Add two for the partial hours at the start and end of the range.
    max_hours_sql = (
        f"greatest(unix_seconds(stop) - unix_seconds(start), 0) div {HOUR} + 2"
    )
    hours_per_chart = lookups.groupBy(key).agg(expr(f"sum({max_hours_sql}) AS hours"))
    return hours_per_chart.filter(
        col("hours") > largest_value // max(largest_fragment, 1)
    ).isEmpty()


def build_documents_from_fragments(
    lookups: DataFrame,
    fragments: DataFrame,
    key: str,
    largest_value: int = MAX_VALUE_BYTES,
    largest_fragment: int | None = None,
) -> DataFrame:
    """Assemble stored fragments into one document for every key.

    Returns `(key, entity_count, point_count, filled_count, count_sum, body)`. `count_sum` is null
    on 64-bit overflow. `body` is null if the fragments exceed `largest_value` bytes; the full chart
    is then only available as fragments. If `largest_fragment` (in bytes) is given, the extra pass
    that measures chart sizes runs only when a chart could exceed the limit.
    """
    if largest_fragment is not None and _fits_size_limit(
        lookups, key, largest_fragment, largest_value
    ):
        flagged_fragments = fragments.withColumn("excess", lit(None).cast("bigint"))
    else:
        sizes = fragments.groupBy(key).agg(expr("sum(octet_length(body)) AS excess"))
        oversized = broadcast_if_small(sizes.filter(col("excess") > largest_value))
        flagged_fragments = fragments.join(oversized, key, "left")
    text = expr("if(excess IS NULL, trim(BOTH '[]' FROM body), NULL)")
    fragment_texts = flagged_fragments.withColumn("text", text).drop("body")
    series_lists = (
        repartition_for_explode(
            union_all(fragment_texts, lookups.select(key, "entity")), key
        )
        .groupBy(key, "entity")
        .agg(
            expr(
                "coalesce(listagg(text, ',') WITHIN GROUP (ORDER BY hour_end), '') AS text"
            ),
            F.sum("point_count").alias("size"),
            *(
                F.sum(name).alias(name)
                for name in ("filled_count", "count_sum", "excess")
            ),
        )
    )
    documents = assemble_documents(
        series_lists,
        key,
        expr("coalesce(sum(filled_count), 0) AS filled_count"),
        expr("try_cast(coalesce(sum(count_sum), 0) AS bigint) AS count_sum"),
        expr("max(excess) IS NULL AS fits"),
    )
    return documents.withColumn("body", when(col("fits"), col("body"))).drop("fits")
