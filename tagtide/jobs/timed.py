"""Streaming job that publishes early counts and totals on a shared clock, with per-tick reports."""

from pyspark.sql import DataFrame

from tagtide.frames import cached, union_all
from tagtide.functions.times import MINUTE
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators import ticks
from tagtide.sources.topics import LineSink
from tagtide.streaming import timers
from tagtide.streaming.job import Batch, LiveJob


def timed_publishing(
    feed: DataFrame,
    counts_output: LineSink,
    totals_output: LineSink,
    state_dir: str,
    windows: Windows = TRENDING_WINDOWS,
    delay: int = MINUTE,
    memory: int | None = None,
) -> LiveJob:
    """Publish sliding counts once and totals repeatedly, `delay` seconds after new data arrives.

    The feed is parsed once for both outputs. When the job runs continuously, timers fire even if
    no more records arrive. The tick interval equals the window slide. Each completed tick with
    arrivals, fired timers or pending timers adds a `ticks.TICK_REPORT_SCHEMA` row to the job's
    `reports` log. The job also records batch progress metrics.
    """
    job = LiveJob(feed.sparkSession, state_dir).keep_pace()
    tick_seconds = windows.slide
    pending_log = job.log("pending/ticks")

    def report_ticks(
        batch_arrivals: DataFrame,
        active_timers: dict,
        previous_time: int,
        now: int,
        batch: Batch,
    ) -> None:
        previous_sums = pending_log.read_batch(
            batch_arrivals.sparkSession, str(batch.number - 1), ticks.TICK_SUMS_SCHEMA
        )
        partial_sums = union_all(
            previous_sums, batch_arrivals.select("tick", "records").dropna()
        )
        with cached(
            ticks.update_tick_sums(
                partial_sums, active_timers, previous_time, now, tick_seconds, delay
            )
        ) as sums:
            is_complete = sums["tick"] < ticks.get_tick_index(now, tick_seconds)
            pending_log.append(sums.filter(~is_complete), str(batch.number))
            job.log("reports").append(
                ticks.with_tick_end(sums.filter(is_complete), tick_seconds), batch.tag
            )

    arrivals = timers.build_arrival_stream(
        job, feed, delay, windows, memory, tick_seconds
    )
    count_timers = timers.early_counts(arrivals, windows, delay, memory, counts_output)
    total_timers = timers.build_running_total_timers(arrivals, delay, totals_output)
    return job.then(
        timers.build_timer_stage(
            job, arrivals, [count_timers, total_timers], report_ticks
        )
    )
