"""Batch computation of timers that fire a fixed delay after an arrival.

`arrivals` are rows `(entity, arrival, cnt)`. All times and delays are in microseconds. Arrivals
are only filtered, joined to deadlines and summed, so even a heavily skewed entity's arrivals are
never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tagtide.frames import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_aggregate,
    union_all,
)
from tagtide.functions.times import floor_div_sql
from tagtide.operators.leaderboards import top_k

# Per-entity limits for one pass: the number of delay-length periods, and arrivals kept per period.
PERIODS_PER_PASS = 1024
ARRIVALS_PER_PERIOD = 128

# Fold ascending arrivals into deadlines, stopping where truncation may have dropped the next one.
_ADVANCE_DEADLINES_SQL = """aggregate(
    leads, named_struct('dues', array(due), 'stopped', false),
    (walk, lead) -> CASE
        WHEN walk.stopped THEN walk
        WHEN lead.arrival >= walk.dues[0]
            THEN named_struct('dues', array_prepend(walk.dues, lead.next_due), 'stopped', false)
        ELSE named_struct('dues', walk.dues, 'stopped', lead.known_from > walk.dues[0])
    END) AS walk"""


def get_earliest_arrivals(
    arrivals: DataFrame,
    deadlines: DataFrame,
    delay: int,
    per_period: int = ARRIVALS_PER_PERIOD,
) -> DataFrame:
    """Collect each entity's earliest arrivals per delay-length period from `due` on, as `leads`.

    Under heavy traffic each timer starts just after the previous one fires, so only these arrivals
    can start one. Arrivals between a collected one and its `known_from` may have been dropped.
    """
    period_sql = f"least((arrival - due) div {delay}, {PERIODS_PER_PASS}) AS period"
    candidates = (
        arrivals.join(deadlines, "entity")
        .filter("arrival >= due")
        .selectExpr("*", period_sql)
    )
    known_from_sql = (
        f"if(rank = {per_period}, due + (period + 1) * {delay}, arrival) AS known_from"
    )
    arrival_struct_sql = (
        f"struct(arrival, arrival + {delay} AS next_due, {known_from_sql})"
    )
    return (
        top_k(candidates, "entity, period", "arrival", per_period)
        .groupBy(*deadlines.columns)
        .agg(expr(f"sort_array(collect_list({arrival_struct_sql})) AS leads"))
    )


def compute_timer_deadlines(
    arrivals: DataFrame,
    pending_timers: DataFrame,
    delay: int,
    per_period: int = ARRIVALS_PER_PERIOD,
) -> DataFrame:
    """Return `(entity, due)` for timers started by the first arrival after the previous one fires.

    An entity's first timer comes from `pending_timers`, or else starts at its first arrival. A
    batch shorter than the delay needs at most one pass; a backlog of several hours needs a few.
    """
    initial_timers = (
        union_all(
            arrivals.select("entity", "arrival"), pending_timers.select("entity", "due")
        )
        .groupBy("entity")
        .agg(
            expr(f"coalesce(min(due), min(arrival) + {delay}) due"),
            expr("max(arrival) last"),
        )
    )
    active_count_expr = expr("count_if(place = 0 AND due <= last)")
    latest_timers, active_count = checkpoint_and_aggregate(
        initial_timers.withColumn("place", lit(0)), active_count_expr
    )
    pass_results = [latest_timers]
    while active_count:
        active_timers = broadcast_if_small(
            latest_timers.filter("place = 0 AND due <= last").drop("place")
        )
        if len(pass_results) == 2:
            # Only the busiest entities need more than one pass. Prune the rest to avoid rescans.
            remaining_arrivals = arrivals.join(active_timers, "entity").filter(
                "arrival >= due"
            )
            arrivals = checkpoint(remaining_arrivals.select("entity", "arrival"))
        advanced_timers = get_earliest_arrivals(
            arrivals, active_timers, delay, per_period
        ).selectExpr("*", _ADVANCE_DEADLINES_SQL)
        new_deadlines_sql = "posexplode(array_remove(walk.dues, due)) AS (place, due)"
        new_timers = advanced_timers.selectExpr("entity", "last", new_deadlines_sql)
        latest_timers, active_count = checkpoint_and_aggregate(
            new_timers, active_count_expr
        )
        pass_results.append(latest_timers)
    return union_all(*pass_results).select("entity", "due")


def count_arrivals_from_deadlines(
    arrivals: DataFrame, deadlines: DataFrame, delay: int
) -> DataFrame:
    """Count the occurrences that arrived at or after each deadline, as `(entity, due, later)`.

    An entity's deadlines are at least `delay` apart, so a period of that length has at most one.
    """
    deadline_periods = deadlines.selectExpr(
        "entity", "due", f"{floor_div_sql('due', delay)} AS period"
    )
    interval_counts = (
        arrivals.selectExpr(
            "entity", "arrival", "cnt", f"{floor_div_sql('arrival', delay)} period"
        )
        .join(broadcast_if_small(deadline_periods), ["entity", "period"], "left")
        .groupBy("entity", expr(f"if(arrival >= due, due, period * {delay}) AS since"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    reverse_cumsum_sql = "zeroifnull(sum(cnt) OVER (PARTITION BY entity ORDER BY coalesce(since, due) DESC))"
    cumulative_counts = union_all(interval_counts, deadlines).selectExpr(
        "entity", "due", f"{reverse_cumsum_sql} AS later"
    )
    return cumulative_counts.filter("due IS NOT NULL")
