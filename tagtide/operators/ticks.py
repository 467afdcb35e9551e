"""Per-tick throughput and backlog metrics for a timer job.

A tick covers `[end - tick_seconds, end)` and is identified by its index. Timestamps are in
microseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tagtide.frames import sum_by, union_all
from tagtide.functions.times import MICROS_PER_SECOND, floor_div_sql

RECORDS_PER_TICK_SCHEMA = "tick bigint, records bigint"
_METRIC_FIELDS = (
    "records bigint, counts_fired bigint, totals_fired bigint, pending bigint"
)
TICK_SUMS_SCHEMA = f"tick bigint, {_METRIC_FIELDS}"
TICK_REPORT_SCHEMA = f"tick_end timestamp, {_METRIC_FIELDS}"


def get_tick_index(time_micros: int, tick_seconds: int) -> int:
    """Return the index of the tick that contains `time_micros`."""
    return time_micros // (tick_seconds * MICROS_PER_SECOND)


def _tick_sql(time_expr: str, tick_seconds: int) -> str:
    return floor_div_sql(time_expr, tick_seconds * MICROS_PER_SECOND)


def count_records_per_tick(records: DataFrame, tick_seconds: int) -> DataFrame:
    """Count the records in each tick by `arrival` time."""
    tick = expr(_tick_sql("arrival", tick_seconds)).alias("tick")
    return records.groupBy(tick).agg(count("*").alias("records"))


def update_tick_sums(
    existing_sums: DataFrame,
    timers: dict[str, DataFrame],
    previous_time: int,
    now: int,
    tick_seconds: int,
    delay: int,
) -> DataFrame:
    """Add the timer activity between `previous_time` and `now` to the existing per-tick sums.

    A timer is `pending` at the end of each tick from its start tick to the tick before it fires.
    Pending counts are added only for ticks that ended in this interval. All timers pending in
    those ticks are still available, so no running sum over all ticks is needed.
    """
    spans = [
        timer_df.selectExpr(
            f"{_tick_sql(f'due - {delay * MICROS_PER_SECOND}', tick_seconds)} AS started",
            f"{_tick_sql('due', tick_seconds)} AS tick",
            f"int(due <= {now}) AS {name}_fired",
            "1 AS pending",
        )
        for name, timer_df in timers.items()
    ]
    span_counts = sum_by(["started", "tick"], *spans)
    first_tick = f"greatest(started, {get_tick_index(previous_time, tick_seconds)})"
    last_tick = f"least(tick, {get_tick_index(now, tick_seconds)}) - 1"
    pending_ticks = (
        f"if({first_tick} <= {last_tick}, sequence({first_tick}, {last_tick}), array())"
    )
    # Derive fired and pending counts from the same rows so the timers are scanned only once.
    increments = span_counts.selectExpr(
        "*", f"explode(array_append({pending_ticks}, tick)) AS at"
    ).selectExpr(
        "at AS tick",
        *(f"if(at = tick, {name}_fired, 0) AS {name}_fired" for name in timers),
        "if(at < tick, pending, 0) AS pending",
    )
    sums = sum_by(["tick"], union_all(existing_sums, increments))
    return sums.filter("records + counts_fired + totals_fired + pending > 0")


def with_tick_end(sums: DataFrame, tick_seconds: int) -> DataFrame:
    """Replace the `tick` index with its `tick_end` timestamp."""
    tick_end = f"timestamp_seconds((tick + 1) * {tick_seconds}) AS tick_end"
    return sums.selectExpr(tick_end, "* EXCEPT (tick)")
