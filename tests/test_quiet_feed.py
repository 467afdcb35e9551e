"""Tests for timers on an idle feed, tick reports and streaming latency metrics."""

import time
from datetime import UTC, datetime
from functools import partial

import pytest

from tagtide.functions.times import MICROS_PER_SECOND
from tagtide.functions.windows import Windows
from tagtide.jobs import archiving, timed, totals, trending
from tagtide.operators.ticks import TICK_REPORT_SCHEMA
from tagtide.sources.layouts import ARCHIVE_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.clock import CLOCK_LAG_MICROS, Reading
from tagtide.streaming.job import LiveJob, Stage
from tagtide.streaming.pace import BATCH_METRICS_SCHEMA, build_latency_report
from tests.builders import (
    StreamInputFolder,
    at,
    column,
    make_df,
    line_time,
    rows,
    tweet,
)

WINDOWS = Windows(20, 10)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


def both_kinds(feed, output, state_dir, delay):
    """Build the job that publishes both window counts and totals.

    The totals topic is nested under the counts topic so a test can read both at once.
    """
    totals_topic = FolderTopic(f"{output.path}/totals")
    return timed.timed_publishing(feed, output, totals_topic, state_dir, WINDOWS, delay)


def test_clock_syncs_to_new_records_and_advances_with_wall_time():
    assert Reading().after(None, 999, 999) == Reading()
    first = Reading().after(100, None, 50 * MICROS_PER_SECOND)
    assert first.now == 100 and first.after(None, None, 99 * MICROS_PER_SECOND) == first
    assert first.after(None, 51 * MICROS_PER_SECOND, 0).now == 100
    idle = first.after(None, 80 * MICROS_PER_SECOND, 0)
    assert idle.now == 100 + 30 * MICROS_PER_SECOND - CLOCK_LAG_MICROS
    assert (
        idle.after(200, 90 * MICROS_PER_SECOND, 0).now
        == idle.now + 10 * MICROS_PER_SECOND
    )
    assert idle.after(
        70 * MICROS_PER_SECOND, 999 * MICROS_PER_SECOND, 95 * MICROS_PER_SECOND
    ) == Reading(70 * MICROS_PER_SECOND, 25 * MICROS_PER_SECOND)


COUNTS = [f"{line_time(10)},#a,1", f"{line_time(20)},#a,1"]
TOTALS = [f"{line_time(4)},#a,1", f"{line_time(4)},total_tweets,1"]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (partial(trending.early_counts, windows=WINDOWS), COUNTS),
        (totals.delayed_totals, TOTALS),
        (both_kinds, TOTALS + COUNTS),
    ],
    ids=["counts", "totals", "both"],
)
def test_idle_feed_publishes_after_delay_and_matches_replay(
    spark, inbox, tmp_path, job, expected
):
    live_topic = FolderTopic(str(tmp_path / "live"))
    replay_topic = FolderTopic(str(tmp_path / "replayed"))
    inbox.send((1, tweet(1, "#a")))
    start_time = time.monotonic()

    def is_done():
        return (
            live_topic.lines(spark).count() == len(expected)
            or time.monotonic() > start_time + 120
        )

    live_job = job(inbox.stream(), live_topic, str(tmp_path / "state"), delay=3).follow(
        until=is_done
    )
    assert (
        time.monotonic() > start_time + 3
        and column(live_topic.lines(spark)) == expected
    )
    live_job.drain()
    job(inbox.stream(), replay_topic, str(tmp_path / "other"), delay=3).drain()
    assert rows(live_topic.records(spark)) == rows(replay_topic.records(spark))


def test_tick_is_reported_after_clock_passes_it(spark, inbox, tmp_path):
    def run_and_collect_report(*arrivals, mode=LiveJob.catch_up):
        inbox.send(*arrivals)
        job = both_kinds(
            inbox.stream(), FolderTopic(f"{tmp_path}/out"), f"{tmp_path}/state", 25
        )
        return rows(mode(job).log("reports").read(spark, TICK_REPORT_SCHEMA))

    expected = [(10, 2, 0, 0, 4), (20, 0, 0, 0, 4)]
    assert run_and_collect_report((1, tweet(1, "#a")), (2, None), (26, "{")) == expected
    expected += [(30, 2, 2, 2, 1), (40, 0, 0, 0, 1), (50, 0, 0, 0, 1)]
    expected += [(60, 0, 0, 1, 0), (510, 1, 0, 0, 0)]
    assert (
        run_and_collect_report((26, tweet(2)), (500, "{"), mode=LiveJob.drain)
        == expected
    )


def test_each_batch_records_lag_duration_and_state_size(spark, inbox, tmp_path):
    for event_time in (1, 2):
        inbox.add((event_time, datetime.now(UTC), None, tweet(event_time, "#a")))
        job = trending.trending(
            inbox.stream(), FolderTopic(f"{tmp_path}/out"), f"{tmp_path}/state"
        )
        job.keep_pace().catch_up()
    batches = job.pace().filter("input_rows > 0")
    assert column(batches.select("stage")) == ["intake", "intake", "windows", "windows"]
    assert (
        batches.filter(
            "stage = 'intake' AND lag_ms BETWEEN duration_ms AND 120000"
        ).count()
        == 2
    )
    batches_with_lag = batches.filter("lag_ms BETWEEN duration_ms AND 120000")
    batches_with_state = batches.filter("state_updates = 60 AND state_bytes > 0")
    assert column(batches_with_lag.select("stage")) == ["intake"] * 2
    assert column(batches_with_state.select("stage")) == ["windows"] * 2
    assert column(build_latency_report(batches, 120).select("keeps_pace")) == [
        True,
        True,
    ]


def test_loader_and_sink_report_metrics_while_running(spark, inbox, tmp_path):
    inbox.send((0, tweet(0, id=1)))
    table = StoredTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT)
    job = archiving.ingest(inbox.stream(), table, str(tmp_path / "state")).keep_pace()
    deadline = time.monotonic() + 120
    job.follow(until=lambda: job.pace().count() == 2 or time.monotonic() > deadline)
    assert time.monotonic() < deadline
    assert column(job.pace().select("stage")) == ["archive", "store"]


def test_latency_report_flags_stage_slower_than_slide_interval(spark, inbox, tmp_path):
    inbox.send((0, None))
    slow_stage = Stage(
        "slow", inbox.stream().select("payload"), lambda *_: time.sleep(1.2), every=1
    )
    job = (
        LiveJob(spark, str(tmp_path / "state")).keep_pace().then(slow_stage).catch_up()
    )
    assert rows(build_latency_report(job.pace(), 1)["slow_batches", "keeps_pace"]) == [
        (1, False)
    ]


def test_latency_report_uses_recent_batch_durations_and_lag(spark):
    stage_histories = {
        "behind": (10, [(5, 5), (5, 21)]),
        "recovered": (10, [(99, 99), (11, 20), (9, None)]),
        "unhurried": (60, [(50, None)]),
        "worsening": (10, [(1, 1), (10, 10), (11, 11)]),
    }
    batches = [
        (
            stage,
            batch_id,
            at(0),
            1,
            1000 * duration,
            1000 * trigger_interval,
            lag and 1000 * lag,
        )
        for stage, (trigger_interval, history) in stage_histories.items()
        for batch_id, (duration, lag) in enumerate(history)
    ]
    report = build_latency_report(
        make_df(spark, BATCH_METRICS_SCHEMA, batches), slide=10, recent=2
    )
    assert column(report.filter("keeps_pace").select("stage")) == [
        "recovered",
        "unhurried",
    ]
