"""The dashboard's series documents: `{"entities": {name: [{"time": ..., "count": ...}]}}`."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when

from tagtide.frames import (
    MAX_BROADCAST_BYTES,
    checkpoint_and_aggregate,
    repartition_for_explode,
    union_all,
)
from tagtide.functions.terms import is_entity_name
from tagtide.functions.times import TimeRange, format_utc_sql, hour_ending_sql
from tagtide.operators.joins import salted_join
from tagtide.operators.lookups import (
    in_range_sql,
    points_of,
    explode_requested_entities,
)
from tagtide.operators.parsing import IS_OK

# Error messages that the dashboard shows for rejected requests.
ERROR_MESSAGES = {
    "lone_bound": "Please provide both start and stop",
    "too_many": "Too many entities requested",
    "bad_time": "Time in format YYYY-mm-ddTHH:MM:SSZ",
}

# Sum `frequency * copies` as decimals, since the exact total may exceed 64 bits.
_WEIGHTED_FREQUENCY_SQL = (
    "cast({0}frequency AS decimal(19)) * cast({0}copies AS decimal(12))"
)
POINT_SUM_SQL = f"sum({_WEIGHTED_FREQUENCY_SQL.format('')})"

_LOOKUPS_PER_SALT_BUCKET = 200
_BYTES_PER_POINT = 64


def point_sql(time_sql: str, count_sql: str, copies_sql: str) -> str:
    """Return SQL that renders a point as a comma-prefixed JSON object, repeated once per copy."""
    json_sql = f"""concat(',{{"time":"', {format_utc_sql(time_sql)}, '","count":', {count_sql}, '}}')"""
    return f"repeat({json_sql}, int({copies_sql}))"


def point_text() -> Column:
    """Render a `(ts, frequency, copies)` row as comma-prefixed JSON text."""
    return expr(point_sql("ts", "frequency", "copies"))


def _build_hourly_pages(
    series: DataFrame, on: Sequence[str], with_text: bool
) -> DataFrame:
    """Group each series into hourly pages, sorted and rendered once for reuse across documents."""
    point_fields = (
        "ts, frequency, copies, text" if with_text else "ts, frequency, copies"
    )
    pages = (
        series.groupBy(*on, "ts", "frequency")
        .agg(count("*").alias("copies"))
        .withColumn("text", point_text())
        .groupBy(*on, expr(hour_ending_sql("unix_seconds(ts)")).alias("hour"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("copies").alias("page_size"),
            expr(f"{POINT_SUM_SQL} AS page_sum"),
            expr(f"sort_array(collect_list(struct({point_fields}))) AS points"),
        )
    )
    if with_text:
        return pages.selectExpr("*", "concat_ws('', points.text) AS page_text")
    return pages.drop("page_size", "page_sum")


def join_hourly_pages(
    lookups: DataFrame,
    series: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    on: Sequence[str] = ("entity",),
    with_text: bool = True,
) -> DataFrame:
    """Join each lookup to the hourly pages of `points` that overlap its time range.

    Every lookup appears at least once. `on` lists the join keys that identify a series. Callers
    that render points themselves can pass `with_text=False` to omit the text and page totals.
    """
    pages = _build_hourly_pages(points_of(lookups, series), on, with_text)
    overlap_sql = in_range_sql("first_ts", "last_ts")
    # Estimate 3x the text size: a page stores its text twice, plus timestamps and counts.
    page_bytes_sql = (
        "3L * octet_length(page_text)"
        if with_text
        else f"{_BYTES_PER_POINT}L * size(points)"
    )
    total_bytes_expr = expr(
        f"coalesce(sum({page_bytes_sql} + octet_length(entity)), 0)"
    )
    pages, estimated_bytes = checkpoint_and_aggregate(pages, total_bytes_expr)
    if estimated_bytes <= max_broadcast_bytes:
        # Broadcast the pages to assemble documents in the lookup partitions without shuffling text.
        broadcast_pages = broadcast(
            pages.withColumnsRenamed({name: f"stored_{name}" for name in on})
        )
        join_condition = " AND ".join(
            [*(f"{name} = stored_{name}" for name in on), overlap_sql]
        )
        return repartition_for_explode(lookups, key).join(
            broadcast_pages, expr(join_condition), "left"
        )
    matched = salted_join(lookups, pages, list(on), _LOOKUPS_PER_SALT_BUCKET)
    return union_all(matched.filter(overlap_sql), lookups)


def assemble_documents(
    series_lists: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Combine `(entity, text, size)` rows into one JSON document per key, plus any `extra_aggs`."""
    quoted_name_sql = "trim(BOTH '[]' FROM to_json(array(entity)))"
    member_sql = f"concat({quoted_name_sql}, ':[', trim(LEADING ',' FROM text), ']')"
    members_sql = (
        f"sort_array(collect_list({member_sql}) FILTER (WHERE entity IS NOT NULL))"
    )
    return series_lists.groupBy(key).agg(
        expr("int(count(entity)) AS entity_count"),
        expr("coalesce(sum(size), 0) AS point_count"),
        *extra_aggs,
        expr(
            f"""concat('{{"entities":{{', concat_ws(',', {members_sql}), '}}}}') AS body"""
        ),
    )


def render_series_lists(
    lookups: DataFrame,
    series: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    on: Sequence[str] = ("entity",),
) -> DataFrame:
    """Return `(key, entity, text, size, total)`: each lookup's rendered points, count and sum."""
    is_full_page_sql = "start IS NULL OR (first_ts > start AND last_ts <= stop)"
    in_range_points_sql = (
        f"filter(points, point -> {in_range_sql('point.ts', 'point.ts')})"
    )
    partial_sum_sql = f"aggregate(part, cast(0 AS decimal(38)), (a, b) -> a + {_WEIGHTED_FREQUENCY_SQL.format('b.')})"
    page_slices = (
        join_hourly_pages(lookups, series, key, max_broadcast_bytes, on)
        .selectExpr("*", f"if({is_full_page_sql}, NULL, {in_range_points_sql}) AS part")
        .selectExpr(
            key,
            "entity",
            "hour",
            "if(part IS NULL, page_text, concat_ws('', part.text)) AS text",
            "if(part IS NULL, page_size, aggregate(part.copies, 0L, (a, b) -> a + b)) AS size",
            f"if(part IS NULL, page_sum, {partial_sum_sql}) AS total",
        )
    )
    return page_slices.groupBy(key, "entity").agg(
        expr(
            "concat_ws('', sort_array(collect_list(struct(hour, text))).text) AS text"
        ),
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
    )


def build_series_documents(
    lookups: DataFrame,
    series: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Build `(key, entity_count, point_count, body)` from lookups `(key, entity, start, stop)`.

    Entities must be distinct per key. A null entity represents a document with no entities.
    """
    return assemble_documents(
        render_series_lists(lookups, series, key, max_broadcast_bytes), key
    )


def build_error_documents(requests: DataFrame) -> DataFrame:
    """Build a `(request_id, status, body)` error document for each request that is not `ok`."""
    error_body = coalesce(
        *[
            when(
                col("status") == status,
                json.dumps({"error": message}, separators=(",", ":")),
            )
            for status, message in ERROR_MESSAGES.items()
        ]
    )
    return requests.filter(f"NOT {IS_OK}").select(
        "request_id", "status", error_body.alias("body")
    )


def answer_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Return each validated request's `status` and `body`, either a series or an error document."""
    lookups = explode_requested_entities(requests.filter(IS_OK))
    responses = build_series_documents(lookups, series, "request_id").selectExpr(
        "request_id", "'ok' AS status", "entity_count", "point_count", "body"
    )
    return union_all(responses, build_error_documents(requests))


def build_chart_documents(
    groups: DataFrame, series: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Build a series document for every `group_name`, including groups with no members."""
    lookups = groups.select(
        "group_name",
        when(is_entity_name(col("entity")), col("entity")).alias("entity"),
        lit(time_range.start).alias("start"),
        lit(time_range.stop).alias("stop"),
    )
    return build_series_documents(
        lookups.distinct(), series.filter(time_range.holds("ts")), "group_name"
    )
