"""Logical clock for timers, driven by arrival times, or by wall-clock time when the feed is idle.

A batch with a newer arrival time advances the clock to it, so a replay or backlog fires the same
timers as the live run. In follow mode, a heartbeat from Spark's rate source also triggers
ingestion and advances the clock by the wall-clock time since it was last set, minus a small lag
for in-flight records. Each batch's clock state is persisted so that a restart recovers it.
"""

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, greatest, lit, unix_micros

from tagtide.frames import cached, repartition_small_scan, union_all
from tagtide.functions.times import MICROS_PER_SECOND
from tagtide.operators.parsing import rejects
from tagtide.streaming.intake import parse_feed
from tagtide.streaming.job import Batch, LiveJob, Stage

CLOCK_LAG_MICROS = 2 * MICROS_PER_SECOND


class Reading(NamedTuple):
    """Logical clock state, in microseconds.

    `now` is the logical time and `behind` is its lag from the wall clock when a record last set it.
    """

    now: int | None = None
    behind: int | None = None

    def after(
        self, max_arrival: int | None, heartbeat: int | None, wall_time: int
    ) -> "Reading":
        """Return the next state from a batch's latest arrival, heartbeat and wall-clock times."""
        if max_arrival is not None and (self.now is None or max_arrival > self.now):
            return Reading(max_arrival, wall_time - max_arrival)
        if heartbeat is None or self.now is None:
            return self
        return Reading(
            max(self.now, heartbeat - self.behind - CLOCK_LAG_MICROS), self.behind
        )


def _heartbeat_stream(job: LiveJob, interval: int) -> DataFrame:
    """Return a stream that emits a `beat` every `interval` seconds, in follow mode only."""
    buffer = job.handover("beats")
    rate_stream = job.spark.readStream.format("rate").load()

    def emit_heartbeat(_: DataFrame, batch: Batch) -> None:
        buffer.append(job.spark.range(0, 1, 1, 1), batch)

    job.while_following(Stage("heartbeat", rate_stream, emit_heartbeat, every=interval))
    # Use the time the consuming batch polled for records, not the rate source's timestamp.
    return buffer.stream("id bigint").select(
        unix_micros(current_timestamp()).alias("beat")
    )


def add_clocked_ingestion(
    job: LiveJob,
    feed: DataFrame,
    stage_name: str,
    aggregate: Callable[[DataFrame, Batch], DataFrame],
    schema: str,
    interval: int,
) -> DataFrame:
    """Add an ingestion stage that maintains the logical clock, and return its output stream.

    `aggregate` receives all parsed records, including rejects, with `arrival` in microseconds.
    For late records, `arrival` is clamped to the clock value at the start of the batch. Each
    output batch also contains one row with only `clock` set.
    """
    buffer = job.handover(stage_name)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Cache heartbeats with the records, since querying them separately would rescan the feed.
        with cached(
            parse_feed(repartition_small_scan(batch_df), "beat")
        ) as received_df:
            parsed_df = received_df.filter("beat IS NULL").drop("beat")
            stats_exprs = [
                "max(unix_micros(arrived_at))",
                "max(beat)",
                "count_if(beat IS NULL)",
            ]
            max_arrival, heartbeat, record_count = received_df.selectExpr(
                *stats_exprs
            ).first()

            def advance(state: list | None) -> Reading:
                return Reading(*state or ()).after(
                    max_arrival, heartbeat, time.time_ns() // 1000
                )

            before, after = (
                Reading(*pair or ()) for pair in job.carried("clock", batch, advance)
            )
            arrival = greatest(unix_micros("arrived_at"), lit(before.now))
            clock = job.spark.range(0, 1, 1, 1).select(
                lit(after.now).cast("long").alias("clock")
            )
            summary = aggregate(parsed_df.withColumn("arrival", arrival), batch)
            buffer.append(union_all(summary, clock), batch)
            if record_count:
                job.log("quarantine").append(
                    rejects(parsed_df, "record_id", "content"), batch.tag
                )

    job.then(
        Stage(
            "intake",
            union_all(feed, _heartbeat_stream(job, interval)),
            ingest_batch,
            every=interval,
        )
    )
    return buffer.stream(f"{schema}, clock bigint")
