"""Serve a batch of requests as if the series cache had processed them sequentially.

A request with explicit bounds is `forced`: it replaces its entities' cached points with those in
its range. Any other request is `guarded` during the refresh guard, a thirty-second cooldown after
a fetch. Outside the guard, an entity with no cached points is `loaded`, one more than thirty
seconds behind is `extended`, and the rest are `fresh`. A purge evicts an entity's points and clears
its guard. A fetch never returns points later than its request time.

To avoid skew, an entity's requests are never gathered into a single task. Forced requests and
purges reset its state, splitting its history into independent *cache lifetimes* (the `spell`
column). Within a lifetime, each fetch is the first request after the previous guard expires, which
matches the timer logic in `deadlines`. The cache holds a contiguous range of the series, so a small
`state` struct describes it, and each request uses the latest state. Its times are in microseconds:

    at, request_id, action   the request and action that produced the state
    since                    the lower bound of that request's fetch
    low, last                the cached range (low, last], empty if last is null
    guard                    when the refresh guard expires
    kept                     whether the range still starts with the points cached before this batch
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tagtide.frames import broadcast_if_small, checkpoint, union_all
from tagtide.functions.times import MICROS_PER_SECOND, TimeRange
from tagtide.operators.charts import with_default_bounds
from tagtide.operators.deadlines import compute_timer_deadlines
from tagtide.operators.documents import assemble_documents, render_series_lists
from tagtide.operators.lookups import (
    explode_entities_by_kind,
    explode_requested_entities,
)
from tagtide.operators.ordering import with_entity_running_max
from tagtide.operators.parsing import IS_OK
from tagtide.operators.series import REFRESH_GUARD_SECONDS

ACTION_SCHEMA = (
    "request_id bigint, entity string, action string, fetched bigint, point_count bigint,"
    " count_sum bigint"
)

_GUARD_MICROS = REFRESH_GUARD_SECONDS * MICROS_PER_SECOND
_MIN_TIME_SENTINEL = -(2**62)


class CacheBatchResult(NamedTuple):
    """The actions, response documents and cache updates produced by a batch of requests."""

    actions: DataFrame
    documents: DataFrame
    changed_entities: DataFrame
    their_cache_rows: DataFrame


def _state_sql(**overrides: str) -> str:
    null_fields = dict.fromkeys(("since", "low", "last", "guard"), "bigint(NULL)")
    defaults = {
        "at": "at",
        "request_id": "request_id",
        "action": "string(NULL)",
        **null_fields,
    }
    fields = (
        f"{expr} AS {name}"
        for name, expr in ({**defaults, "kept": "false"} | overrides).items()
    )
    return f"struct({', '.join(fields)})"


def extract_cache_events(
    requests: DataFrame, validated: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Return `(request_id, at, kind, entity, start, stop)` per entity in a purge or valid request.

    The kind is `purge`, `forced` or `default`. A request with no entities has a null `entity`.
    """
    kind = F.expr("if(start IS NULL, 'default', 'forced')")
    accepted = with_default_bounds(
        validated.filter(IS_OK).withColumn("kind", kind), time_range
    )
    purges = explode_entities_by_kind(requests, "purge").withColumn(
        "kind", lit("purge")
    )
    return union_all(explode_requested_entities(accepted), purges).selectExpr(
        "request_id",
        "unix_micros(requested_at) AS at",
        "kind",
        "entity",
        "unix_micros(start) AS start",
        "unix_micros(stop) AS stop",
    )


def _get_initial_states(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each entity's cached `last` and `guard` times and the range it may need to fetch."""
    requested = events.groupBy("entity").agg(
        F.expr("min(start) AS earliest"),
        F.expr("max(least(stop, at)) FILTER (WHERE kind != 'purge') AS needs_until"),
        F.expr("bool_or(kind != 'default') AS starts_over"),
    )
    cached = cache.groupBy("entity").agg(
        F.expr("unix_micros(max(ts)) AS last"),
        F.expr("unix_micros(max(guarded_until)) AS guard"),
    )
    lower_bound = F.expr(
        "if(starts_over, least(last, earliest), coalesce(last, earliest))"
    )
    joined = requested.join(cached, "entity", "left")
    return broadcast_if_small(joined.withColumn("needs_after", lower_bound))


def _with_latest_point_time(events: DataFrame, source_points: DataFrame) -> DataFrame:
    """Add `newest`, the timestamp of the latest point that each request could fetch."""
    times = source_points.selectExpr(
        "entity", "unix_micros(ts) AS until", "unix_micros(ts) AS stored"
    )
    combined = union_all(
        events.selectExpr("*", "least(stop, at) AS until"), times.distinct()
    )
    timeline = with_entity_running_max(combined, ["until"], "stored", "newest")
    return timeline.filter("stored IS NULL").drop("until", "stored")


def _get_cache_lifetime_starts(
    events: DataFrame, initial_states: DataFrame
) -> DataFrame:
    forced_sql = _state_sql(
        action="'forced'",
        since="start",
        low="start",
        last="if(newest > start, newest, NULL)",
        guard=f"at + {_GUARD_MICROS}",
    )
    initial_sql = _state_sql(
        at=f"{_MIN_TIME_SENTINEL}L",
        request_id="0L",
        last="last",
        guard="guard",
        kept="last IS NOT NULL",
    )
    resets = events.filter("kind != 'default'")
    resets = resets.selectExpr(
        "entity", f"if(kind = 'forced', {forced_sql}, {_state_sql()}) AS state"
    )
    return resets.union(initial_states.selectExpr("entity", initial_sql))


def _compute_fetch_states(events: DataFrame, lifetime_starts: DataFrame) -> DataFrame:
    """Return `(entity, state)` after each default request that loads or extends its entity."""
    requests = _with_latest_state(events.filter("kind = 'default'"), lifetime_starts)
    requests = checkpoint(
        requests.selectExpr("*", "struct(entity, state.at, state.request_id) spell")
    )
    guards = (
        requests.selectExpr("spell AS entity", "state.guard AS due").dropna().distinct()
    )
    arrivals = requests.selectExpr("spell AS entity", "at AS arrival").distinct()
    deadlines = compute_timer_deadlines(arrivals, guards, _GUARD_MICROS).toDF(
        "spell", "due"
    )
    fetch_sql = _state_sql(
        action="if(before IS NULL, 'loaded', 'extended')",
        since="coalesce(before, start)",
        low="if(state.last IS NULL, start, state.low)",
        last="last",
        guard=f"at + {_GUARD_MICROS}",
        kept="state.kept",
    )
    return (
        requests.filter("state.guard IS NULL OR at >= state.guard")
        .join(
            deadlines.selectExpr("spell", f"due - {_GUARD_MICROS} AS at"),
            ["spell", "at"],
        )
        .groupBy("entity", "state", "at", "start", "stop", "newest")
        .agg(F.min("request_id").alias("request_id"))
        .selectExpr(
            "*", "if(newest > coalesce(state.last, start), newest, state.last) AS last"
        )
        .selectExpr(
            "*", "lag(last) OVER (PARTITION BY entity, state ORDER BY at) AS before"
        )
        .withColumn("before", coalesce("before", "state.last"))
        # Once an entity is fresh, it stays fresh for the rest of its cache lifetime.
        .filter(f"before IS NULL OR stop > before + {_GUARD_MICROS}")
        .selectExpr("entity", f"{fetch_sql} AS state")
    )


def _with_latest_state(events: DataFrame, states: DataFrame) -> DataFrame:
    updates = states.selectExpr(
        "entity", "state.at", "state.request_id", "state AS mark"
    )
    timeline = with_entity_running_max(
        union_all(events, updates), ["at", "request_id"], "mark", "state"
    )
    return timeline.filter("mark IS NULL").drop("mark")


def _build_lookups(served: DataFrame) -> DataFrame:
    """Build the response range and, if any, the fetch range for each request and entity."""

    def select_ranges(
        df: DataFrame, is_fetch: bool, start: str, stop: str
    ) -> DataFrame:
        return df.selectExpr(
            f"struct(request_id, {is_fetch} AS is_fetch) AS lookup",
            "entity",
            "state.kept",
            f"timestamp_micros({start}) AS start",
            f"timestamp_micros(if(state.last IS NULL, {start}, {stop})) AS stop",
        )

    responses = select_ranges(
        served, False, "greatest(start, state.low)", "least(stop, state.last)"
    )
    return responses.union(
        select_ranges(served.filter("fetches"), True, "state.since", "state.last")
    )


def _with_actions(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Add each request's `state`, `action` and `fetches` flag."""
    is_fetch = (
        "state.action IS NOT NULL AND state.at = at AND state.request_id = request_id"
    )
    action = "if(fetches, state.action, if(at < state.guard, 'guarded', 'fresh'))"
    with_state = _with_latest_state(requests, states).withColumn(
        "fetches", F.expr(is_fetch)
    )
    return checkpoint(with_state.withColumn("action", F.expr(action)))


def _union_series_versions(cache: DataFrame, source_points: DataFrame) -> DataFrame:
    """Union the source points (`kept` false) with the cached plus newer points (`kept` true)."""
    cached_points = cache.filter("ts IS NOT NULL").select("entity", "ts", "frequency")
    extended = cached_points.union(
        source_points.filter("unix_micros(ts) > last").drop("last")
    )
    reloaded = source_points.drop("last").withColumn("kept", lit(False))
    return reloaded.union(extended.withColumn("kept", lit(True)))


def _with_sizes(served: DataFrame, series_lists: DataFrame) -> DataFrame:
    response_sum = "coalesce(sum(total) FILTER (WHERE NOT is_fetch), 0)"
    sizes = series_lists.groupBy("request_id", "entity").agg(
        F.expr("coalesce(sum(size) FILTER (WHERE is_fetch), 0) AS fetched"),
        F.expr("coalesce(sum(size) FILTER (WHERE NOT is_fetch), 0) AS point_count"),
        F.expr(f"try_cast({response_sum} AS bigint) AS count_sum"),
    )
    return served.select("request_id", "entity", "action").join(
        sizes, ["request_id", "entity"]
    )


def _build_cache_rows(final_states: DataFrame, points: DataFrame) -> DataFrame:
    in_range = "unix_micros(ts) <= last AND (low IS NULL OR unix_micros(ts) > low)"
    return union_all(
        points.join(final_states, ["entity", "kept"])
        .filter(in_range)
        .select("entity", "ts", "frequency"),
        final_states.selectExpr(
            "entity", "timestamp_micros(guard) AS guarded_until"
        ).dropna(),
    )


def serve(events: DataFrame, cache: DataFrame, series: DataFrame) -> CacheBatchResult:
    """Replay checkpointed `extract_cache_events` output against the cache, in time and id order.

    The cache stores each entity's points, plus a separate row with its guard expiry in
    `guarded_until`. The series is filtered to the range that each entity may need to fetch.
    """
    entity_events = events.filter("entity IS NOT NULL")
    initial_states = _get_initial_states(entity_events, cache)
    in_fetch_range = "unix_micros(ts) > needs_after AND unix_micros(ts) <= needs_until"
    source_points = series.join(initial_states, "entity").filter(in_fetch_range)
    source_points = checkpoint(
        source_points.select("entity", "ts", "frequency", "last")
    )

    entity_events = checkpoint(_with_latest_point_time(entity_events, source_points))
    lifetime_starts = _get_cache_lifetime_starts(entity_events, initial_states)
    states = checkpoint(
        lifetime_starts.union(_compute_fetch_states(entity_events, lifetime_starts))
    )
    served = _with_actions(entity_events.filter("kind != 'purge'"), states)
    final_states = (
        states.groupBy("entity")
        .agg(F.max("state").alias("state"))
        .select("entity", "state.*")
    )
    final_states = broadcast_if_small(
        final_states.filter(f"at != {_MIN_TIME_SENTINEL}")
    )

    points = _union_series_versions(cache, source_points)
    series_lists = render_series_lists(
        _build_lookups(served), points, "lookup", on=("entity", "kept")
    )
    series_lists = series_lists.select("lookup.*", "*").drop("lookup")
    empty_requests = events.filter("entity IS NULL").select("request_id")
    return CacheBatchResult(
        _with_sizes(served, series_lists),
        assemble_documents(
            union_all(series_lists.filter("NOT is_fetch"), empty_requests), "request_id"
        ),
        final_states.select("entity"),
        _build_cache_rows(final_states, points),
    )
