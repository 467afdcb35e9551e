"""Serve dashboard requests in batch by joining them with the stored time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
)

from tagtide.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    checkpoint,
    checkpoint_and_estimate_size,
    repartition_for_explode,
    repartition_small_scan,
    union_all,
)
from tagtide.functions.terms import is_entity_name
from tagtide.functions.times import HOUR, TimeRange, parse_iso_seconds, period_number
from tagtide.functions.words import extract_search_tokens
from tagtide.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    salted_join,
    salted_join_with_copies,
)
from tagtide.operators.parsing import IS_OK, first_failure

MAX_REQUESTED_ENTITIES = 10
_NAMES_PER_FILTER = 200


def validate_requests(
    requests: DataFrame,
    max_entities: int = MAX_REQUESTED_ENTITIES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Validate data requests, returning `(request_id, status, names, start, stop)`.

    The status is `lone_bound`, `too_many`, `bad_time` or `ok`. Only `ok` requests have `names`,
    and null bounds mean an unbounded time range. Columns in `carried` are passed through.
    """
    status = first_failure(
        lone_bound="has_start != has_stop",
        too_many=f"size(entities) > {max_entities}",
        bad_time="has_start AND (start IS NULL OR stop IS NULL)",
    )
    bounds = {
        "has_start": expr("coalesce(start_text, '') != ''"),
        "has_stop": expr("coalesce(stop_text, '') != ''"),
        "start": parse_iso_seconds(col("start_text")),
        "stop": parse_iso_seconds(col("stop_text")),
    }
    names_sql = f"if({IS_OK}, array_distinct(array_compact(entities)), NULL) AS names"
    validated = (
        requests.filter("kind = 'data'")
        .withColumns(bounds)
        .withColumn("status", status)
    )
    return validated.selectExpr(
        "request_id", "status", names_sql, "start", "stop", *carried
    )


def explode_requested_entities(validated: DataFrame) -> DataFrame:
    """Explode to one row per request and name. A request without names gets one null `entity`."""
    return validated.selectExpr("* EXCEPT (names)", "explode_outer(names) AS entity")


def explode_entities_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return `(request_id, requested_at, entity)` per distinct entity in each `kind` request."""
    entity = explode(array_distinct(array_compact("entities"))).alias("entity")
    return requests.filter(col("kind") == kind).select(
        "request_id", "requested_at", entity
    )


def get_distinct_entities(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct entities across all requests of the given kind, valid or not."""
    entities = requests.filter(col("kind") == kind).selectExpr(
        "explode(entities) AS entity"
    )
    return entities.filter("entity IS NOT NULL").distinct()


def extract_searched_entities(
    requests: DataFrame, normalize: bool = False
) -> DataFrame:
    """Return `(request_id, entity)` for each distinct token in each search request."""
    tokens = explode(extract_search_tokens("search_text", normalize)).alias("entity")
    return requests.filter("kind = 'search'").select("request_id", tokens)


def filter_chart_members(groups: DataFrame) -> DataFrame:
    """Keep the chart definition rows whose entity is a hashtag or a mention."""
    return groups.filter(is_entity_name(col("entity")))


def in_range_sql(first_ts: str, last_ts: str) -> str:
    """Build a SQL predicate that `[first_ts, last_ts]` overlaps a lookup's `(start, stop]`."""
    return f"(start IS NULL OR ({last_ts} > start AND {first_ts} <= stop))"


def points_of(wanted: DataFrame, series: DataFrame) -> DataFrame:
    """Filter `series` to the entities in `wanted`.

    A short entity list is pushed down as a scan filter, which skips most of the data in files
    sorted by entity. Longer lists fall back to a semi join.
    """
    entities = wanted.select("entity").dropna().distinct()
    filter_values = [row.entity for row in entities.take(_NAMES_PER_FILTER + 1)]
    if len(filter_values) <= _NAMES_PER_FILTER:
        return series.filter(col("entity").isin(filter_values))
    return series.join(broadcast_if_small(entities), "entity", "left_semi")


def _pack_hourly_points(series: DataFrame) -> DataFrame:
    """Batch `points` by entity and hour. A heavily duplicated point spans several batches."""
    point_sql = (
        f"struct(ts, frequency, least(copies - pack, {ROWS_PER_SALT_BUCKET}) AS copies)"
    )
    return (
        series.groupBy("entity", "ts", "frequency")
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {ROWS_PER_SALT_BUCKET})) AS pack"
        )
        .groupBy("entity", period_number("ts", HOUR).alias("hour"), "pack")
        .agg(
            *map(
                expr,
                [
                    "min(ts) first_ts",
                    "max(ts) last_ts",
                    f"collect_list({point_sql}) points",
                ],
            )
        )
    )


def fetch_ranges(
    wanted: DataFrame, series: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Fetch points per distinct `(entity, start, stop)` lookup, or one null point if none match.

    Lookups are joined with hourly batches of points, which spreads a hot entity over many tasks and
    avoids comparing a lookup with points far outside its range. The series is scanned and its size
    estimated only once.
    """
    batches, size_bytes = checkpoint_and_estimate_size(
        _pack_hourly_points(points_of(wanted, series))
    )
    if size_bytes <= max_broadcast_bytes:
        matched = wanted.join(broadcast(batches), "entity")
    else:
        matched = salted_join(wanted, batches, ["entity"])
    has_point_in_range = (
        f"exists(points, point -> {in_range_sql('point.ts', 'point.ts')})"
    )
    matched = matched.filter(
        f"{in_range_sql('first_ts', 'last_ts')} AND {has_point_in_range}"
    )
    points = (
        repartition_for_explode(matched, *wanted.columns, "hour", "pack")
        .selectExpr(*wanted.columns, "inline(points)")
        .filter(in_range_sql("ts", "ts"))
        .selectExpr("*", "explode(sequence(1L, copies))")
    )
    unmatched = wanted.subtract(matched.select(wanted.columns))
    return (
        union_all(points, unmatched)
        .select(*wanted.columns, "ts", "frequency")
        .drop("start", "stop")
    )


def fetch_series(
    wanted: DataFrame, series: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Fetch the points in `time_range` for each row's `entity`, or one null point if none match."""
    wanted = checkpoint(wanted)
    points = checkpoint(points_of(wanted, series.filter(time_range.holds("ts"))))
    return _with_empty_series(
        salted_join_with_copies(wanted, points, ["entity"]), wanted, points
    )


def fetch_chart_series(
    members: DataFrame, series: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Fetch points like `fetch_series`, but without salting, since a chart has few members."""
    points = checkpoint(points_of(members, series.filter(time_range.holds("ts"))))
    return _with_empty_series(members.join(points, "entity"), members, points)


def _with_empty_series(
    matched: DataFrame, wanted: DataFrame, points: DataFrame
) -> DataFrame:
    # An outer join could neither broadcast the lookups nor split a hot entity's points.
    unmatched = wanted.join(points.select("entity").distinct(), "entity", "left_anti")
    return union_all(matched, unmatched).select(*wanted.columns, "ts", "frequency")


def compute_search_demand(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Compute `searches`, `literal_misses` and `has_series` for each normalized search entity."""
    searches = repartition_small_scan(requests.filter("kind = 'search'"))
    normalized = searches.withColumn(
        "typed", extract_search_tokens("search_text")
    ).select(
        "typed",
        explode(extract_search_tokens("search_text", normalize=True)).alias("entity"),
    )
    demand = normalized.groupBy("entity").agg(
        count("*").alias("searches"),
        expr("count_if(NOT array_contains(typed, entity)) AS literal_misses"),
    )
    stored_entities = series.selectExpr("entity", "true AS has_series").distinct()
    return demand.join(stored_entities, "entity", "left").fillna({"has_series": False})
