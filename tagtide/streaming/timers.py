"""Timers that publish counts a fixed delay after new data arrives, driven by the feed's `clock`.

Long-lived state (each entity's total and each window's first arrival) is held in ordinary streaming
aggregations. Arrivals are unioned with the aggregation updates, so each batch sees both.
The few timers that have not fired yet are written to a table for the next batch.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, timestamp_micros

from tagtide.frames import (
    broadcast_if_small,
    cached,
    checkpoint_and_aggregate,
    sum_by,
    union_all,
)
from tagtide.functions.lines import count_line
from tagtide.functions.times import MICROS_PER_SECOND
from tagtide.functions.windows import Windows
from tagtide.operators.deadlines import (
    count_arrivals_from_deadlines,
    compute_timer_deadlines,
)
from tagtide.operators.parsing import IS_OK
from tagtide.operators.spans import split_into_blocks
from tagtide.operators.ticks import RECORDS_PER_TICK_SCHEMA, count_records_per_tick
from tagtide.operators.tweets import IS_ENTITY, occurrences, with_total_marker
from tagtide.sources.topics import LineSink
from tagtide.streaming.clock import add_clocked_ingestion
from tagtide.streaming.job import Batch, LiveJob, Stage
from tagtide.streaming.lateness import quarantine_late_tweets

_STAGE_NAME = "timers"
_ARRIVALS_SCHEMA = (
    "entity string, arrival bigint, cnt bigint, first_slot bigint, last_slot bigint"
)
_TIMERS_SCHEMA = "entity string, due bigint, cnt bigint"
_NO_DEADLINE = 2**62
# Number of consecutive windows of an entity that share one state row.
_BLOCK_SLOTS = 20
_MAX_TRIGGER_INTERVAL = 10

# Called with the batch's rows, all timers (fired or pending) by spec name, the previous and current
# clock values, and the batch.
TimerObserver = Callable[[DataFrame, dict[str, DataFrame], int, int, Batch], None]


@dataclass(frozen=True)
class TimerSpec:
    """Defines one type of timer.

    `state` is the stream of updates to its aggregation. `advance` takes a batch and the pending
    timers and returns all timers, with the columns of `schema`. A fired timer is published to
    `output` at its due time, as a count line timestamped with `line_time`.
    """

    name: str
    state: DataFrame
    advance: Callable[[DataFrame, DataFrame], DataFrame]
    schema: str
    line_time: Column
    output: LineSink

    def publish(self, fired_df: DataFrame, batch: Batch) -> None:
        """Publish the fired timers as count lines."""
        output_df = fired_df.withColumns(
            {"time": self.line_time, "sent_at": timestamp_micros("due")}
        )
        self.output.publish(output_df.select(count_line("time"), "sent_at"), batch.tag)


def build_arrival_stream(
    job: LiveJob,
    feed_df: DataFrame,
    delay: int,
    windows: Windows | None = None,
    retention: int | None = None,
    tick: int | None = None,
) -> DataFrame:
    """Build a stream of per-batch occurrence counts by entity, arrival and optional window span.

    Tweets older than `retention` seconds are quarantined. If `tick` is set, the stream also
    includes the record count per tick.
    """

    def aggregate_arrivals(records_df: DataFrame, batch: Batch) -> DataFrame:
        tweets_df = quarantine_late_tweets(
            job, records_df.filter(IS_OK), batch, retention, "too_old"
        )
        keys = ["entity", "arrival", *(windows.span("ts") if windows else [])]
        occurrences_df = occurrences(with_total_marker(tweets_df), "arrival")
        arrivals_df = occurrences_df.groupBy(*keys).agg(count("*").alias("cnt"))
        return (
            union_all(arrivals_df, count_records_per_tick(records_df, tick))
            if tick
            else arrivals_df
        )

    trigger_interval = max(1, min(delay // 2, _MAX_TRIGGER_INTERVAL))
    return add_clocked_ingestion(
        job,
        feed_df,
        _STAGE_NAME,
        aggregate_arrivals,
        f"{_ARRIVALS_SCHEMA}, {RECORDS_PER_TICK_SCHEMA}",
        trigger_interval,
    )


def build_timer_stage(
    job: LiveJob,
    arrivals_df: DataFrame,
    specs: Sequence[TimerSpec],
    observer: TimerObserver | None = None,
) -> Stage:
    """Build the stage that fires the timers of one or more specs on a shared clock."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        clock_sql = f"coalesce(max(if(ended, {_NO_DEADLINE}, clock)), {-_NO_DEADLINE})"
        batch_stats = expr(f"struct({clock_sql}, count(arrival))")
        batch_df, (clock, arrival_count) = checkpoint_and_aggregate(
            batch_df, batch_stats
        )
        previous_clock = (
            job.greatest_before("fired_until", batch, clock) or -_NO_DEADLINE
        )
        timers_by_name = {}
        with ExitStack() as stack:
            for spec in specs:
                pending_log = job.log(f"pending/{spec.name}")
                timers_df = pending_log.read_batch(
                    batch_df.sparkSession, str(batch.number - 1), spec.schema
                )
                if arrival_count:
                    timers_df = stack.enter_context(
                        cached(spec.advance(batch_df, timers_df))
                    )
                pending_log.append(
                    timers_df.filter(f"due > {clock}"), str(batch.number)
                )
                timers_by_name[spec.name], fired_df = timers_df, timers_df.filter(
                    f"due <= {clock}"
                )
                if arrival_count or not fired_df.isEmpty():
                    spec.publish(fired_df, batch)
            if observer:
                observer(batch_df, timers_by_name, previous_clock, clock, batch)

    end_marker_df = job.ending(_STAGE_NAME).selectExpr("true AS ended")
    input_df = union_all(arrivals_df, *(spec.state for spec in specs), end_marker_df)
    return Stage(_STAGE_NAME, input_df, process_batch, output_mode="update", every=1)


def build_running_total_timers(
    arrivals_df: DataFrame, delay: int, output: LineSink
) -> TimerSpec:
    """Build timers that publish a running total `delay` seconds after its oldest unsent update."""
    totals_df = (
        arrivals_df.filter("arrival IS NOT NULL")
        .groupBy("entity")
        .agg(expr("sum(cnt) total"))
    )

    def advance(batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        new_arrivals_df = batch_df.filter("arrival IS NOT NULL").select(
            "entity", "arrival", "cnt"
        )
        updated_totals_df = batch_df.filter("total IS NOT NULL").select(
            "entity", "total"
        )
        latest_totals_df = (
            updated_totals_df.union(pending_df.select("entity", "cnt"))
            .groupBy("entity")
            .max("total")
        )
        deadlines_df = compute_timer_deadlines(
            new_arrivals_df, pending_df, delay * MICROS_PER_SECOND
        )
        return (
            count_arrivals_from_deadlines(
                new_arrivals_df, deadlines_df, delay * MICROS_PER_SECOND
            )
            .join(latest_totals_df.toDF("entity", "total"), "entity")
            .selectExpr("entity", "due", "total - later AS cnt")
        )

    return TimerSpec(
        "totals", totals_df, advance, _TIMERS_SCHEMA, timestamp_micros("due"), output
    )


def early_counts(
    spans_df: DataFrame,
    windows: Windows,
    delay: int,
    retention: int | None,
    output: LineSink,
) -> TimerSpec:
    """Build timers that publish a window's count once, `delay` seconds after its first arrival.

    Window state is kept indefinitely unless `retention` is set, in which case it must match the
    value passed to `build_arrival_stream`.
    """
    blocks_df = split_into_blocks(spans_df.filter(IS_ENTITY), _BLOCK_SLOTS)
    blocks_df = blocks_df.withColumn(
        "block_time", windows.end(f"block * {_BLOCK_SLOTS}")
    )
    if retention is not None:
        margin = windows.size + _BLOCK_SLOTS * windows.slide
        blocks_df = blocks_df.withWatermark(
            "block_time", f"{retention + margin} seconds"
        )

    covers_window = f"block * {_BLOCK_SLOTS} + {{0}} BETWEEN first_slot AND last_slot"

    def aggregate_per_window(aggregate: str, alias: str) -> Column:
        """Return an array with one aggregate per window in a block, over the rows that cover it."""
        template = f"{aggregate} FILTER (WHERE {covers_window})"
        return expr(
            f"array({', '.join(map(template.format, range(_BLOCK_SLOTS)))}) AS {alias}"
        )

    def advance(batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        new_arrivals_df = batch_df.filter(
            f"arrival IS NOT NULL AND {IS_ENTITY}"
        ).select(*spans_df.columns)
        deadlines_df = batch_df.filter("dues IS NOT NULL").select(
            "entity", "block", "dues"
        )
        # Treat a pending count as an arrival in its single window, just before it is due. The sums
        # are then complete per block, so the many timers exploded from them need no shuffle.
        pending_arrivals_df = pending_df.selectExpr(
            "entity",
            "due",
            "due - 1 AS arrival",
            "cnt",
            "slot AS first_slot",
            "slot AS last_slot",
        )
        matches_deadline = (
            f"due IS NULL OR due = dues[first_slot - block * {_BLOCK_SLOTS}]"
        )
        with_deadlines_df = (
            split_into_blocks(
                union_all(new_arrivals_df, pending_arrivals_df), _BLOCK_SLOTS
            )
            .join(broadcast_if_small(deadlines_df), ["entity", "block"], "left")
            .withColumn(
                "dues",
                expr(
                    f"if({matches_deadline}, dues, array_repeat(due, {_BLOCK_SLOTS}))"
                ),
            )
        )
        on_time_count = f"if({covers_window} AND arrival < dues[{{0}}], cnt, 0)"
        counts = {
            f"cnt_{offset}": expr(on_time_count.format(offset))
            for offset in range(_BLOCK_SLOTS)
        }
        keys = ["entity", "block", "dues"]
        return (
            sum_by(keys, with_deadlines_df.withColumns(counts).select(*keys, *counts))
            .selectExpr(
                *keys, f"posexplode(array({', '.join(counts)})) AS (place, cnt)"
            )
            .filter("cnt > 0")
            .selectExpr(
                "entity",
                "dues[place] due",
                f"block * {_BLOCK_SLOTS} + place slot",
                "cnt",
            )
        )

    due_times = aggregate_per_window(
        f"min(arrival + {delay * MICROS_PER_SECOND})", "dues"
    )
    state_df = (
        blocks_df.groupBy("entity", "block", "block_time")
        .agg(due_times)
        .drop("block_time")
    )
    return TimerSpec(
        "counts",
        state_df,
        advance,
        f"{_TIMERS_SCHEMA}, slot bigint",
        windows.end("slot"),
        output,
    )
