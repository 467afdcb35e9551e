"""Tests for when streaming jobs publish results and how they handle late tweets."""

import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.functions.lines import parse_count_line_fields
from tagtide.functions.windows import Windows
from tagtide.jobs import signals, totals, trending
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.intake import limit_clock_skew
from tagtide.streaming.job import StageBuffer
from tagtide.streaming.lateness import LATE_REPORT_SCHEMA
from tests.builders import (
    StreamInputFolder,
    column,
    line_time,
    rows,
    tweet,
    window_ends,
)

SHORT_WINDOWS = Windows(20, 10)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return FolderTopic(str(tmp_path / "output"))


@pytest.fixture
def start(inbox, output, tmp_path):
    """Return a factory for jobs that share the test's input, output and state directory."""
    return lambda job, **options: job(
        inbox.stream(), output, str(tmp_path / "state"), **options
    )


def collect_published_counts(spark, topic):
    return rows(topic.lines(spark).select(parse_count_line_fields("time")))


def collect_json_messages(spark, topic, schema):
    return rows(
        topic.lines(spark).selectExpr(f"inline(array(from_json(line, '{schema}')))")
    )


def test_late_tweet_is_counted_only_in_open_windows(spark, inbox, output, start):
    def send_batches():
        yield inbox.send((1, tweet(1, "#a")), (2, tweet(2, "#a")))
        yield inbox.send((20, tweet(20)))
        yield inbox.send((21, tweet(15, "#late")), (21, tweet(4, "#lost")))

    job = start(trending.on_time_counts, windows=SHORT_WINDOWS).replay(send_batches())
    assert collect_published_counts(spark, output) == [
        (10, "#a", 2),
        (20, "#a", 2),
        (30, "#late", 1),
    ]
    assert rows(job.log("reports").read(spark, LATE_REPORT_SCHEMA)) == [
        (0, None, 2, 0, 0, 0),
        (1, 2, 0, 0, 0, 0),
        (2, 20, 2, 2, 1, 3),
    ]


@pytest.mark.parametrize(
    "job", [trending.on_time_counts, partial(trending.trending, bundle=2)]
)
def test_crash_does_not_change_late_report_or_counts(
    spark, inbox, output, start, monkeypatch, job
):
    def append_then_crash(buffer, counts_df, batch_id):
        original_append(buffer, counts_df, batch_id)
        raise ConnectionError("simulated crash")

    original_append = StageBuffer.append
    inbox.send((30, tweet(30, "#a")))
    start(job, windows=SHORT_WINDOWS).catch_up()
    inbox.send(*[(31, tweet(1, "#lost"))] * 500, (31, tweet(25, "#a")), (99, tweet(99)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StageBuffer, "append", append_then_crash)
        start(job, windows=SHORT_WINDOWS).catch_up()
    reports = (
        start(job, windows=SHORT_WINDOWS)
        .drain()
        .log("reports")
        .read(spark, LATE_REPORT_SCHEMA)
    )
    assert rows(reports) == [(0, None, 1, 0, 0, 0), (1, 30, 501, 501, 500, 1001)]
    assert collect_published_counts(spark, output) == [(40, "#a", 2), (50, "#a", 1)]


def test_stage_buffer_listing_stays_bounded_across_batches(spark, inbox, output, start):
    listing_sizes = []
    for time in range(5):
        inbox.send((time, tweet(time)))
        job = start(totals.running_totals).catch_up()
        listing_sizes.append(len((job.handover("totals").folder / "waiting").names()))
    assert listing_sizes == [1, 2, 2, 2, 2]
    assert [count for *_, count in collect_published_counts(spark, output)] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_deduplication_state_stores_only_ids(spark, inbox, output, start, tmp_path):
    inbox.send(
        (0, tweet(0, "#a", id=7)),
        (1, tweet(0, "#b", id=7)),
        (2, tweet(0, "#c")),
        (3, "{"),
    )
    start(trending.distinct_tweet_counts, windows=Windows.fixed(10)).drain()
    assert collect_published_counts(spark, output) == [(10, "#a", 1), (10, "#c", 1)]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "state/checkpoints/distinct")
    )
    assert [tuple(row) for row in state_df.select("key.*", "value.*").collect()] == [
        (7, None)
    ]


def test_tweet_without_entities_closes_windows(spark, inbox, output, start, tmp_path):
    top_topic = FolderTopic(str(tmp_path / "top"))
    inbox.send((1, tweet(1, "#b", "#a", "#b")), (19, tweet(19)))
    start(
        trending.trending, top_output=top_topic, windows=SHORT_WINDOWS, lateness=5
    ).catch_up()
    assert collect_published_counts(spark, output) == [(10, "#a", 1), (10, "#b", 2)]
    assert column(top_topic.lines(spark)) == [f"{line_time(10)},#b,2,#a,1"]


def test_future_dated_tweet_does_not_make_other_tweets_late(
    spark, inbox, output, start
):
    def trending_with_skew_limit(feed, *args):
        return trending.trending(
            limit_clock_skew(feed, 300), *args, windows=SHORT_WINDOWS
        )

    inbox.send((1, tweet(1_000_000, "#a")))
    start(trending_with_skew_limit).catch_up()
    inbox.send((2, tweet(2, "#b")))
    job = start(trending_with_skew_limit).drain()
    assert collect_published_counts(spark, output) == [(10, "#b", 1), (20, "#b", 1)]
    assert column(job.quarantined().select("reason")) == ["from_the_future"]


def test_follow_mode_publishes_while_running(spark, inbox, output, start):
    inbox.send((1, tweet(1, "#a")), (5, tweet(5, "#b")))
    start(trending.trending, windows=Windows.fixed(1)).follow(
        until=lambda: collect_published_counts(spark, output) != []
    )
    assert collect_published_counts(spark, output) == [(2, "#a", 1)]
    assert not spark.streams.active


def test_only_changed_totals_are_republished(spark, inbox, output, start):
    for arrival in [(1, tweet(1, "#a", "#b")), (2, tweet(-9999, "#a"))]:
        inbox.send(arrival)
        start(totals.running_totals).catch_up()
    assert [line[1:] for line in collect_published_counts(spark, output)] == [
        *[("#a", 1), ("#a", 2), ("#b", 1)],
        *[("total_tweets", 1), ("total_tweets", 2)],
    ]


def test_early_count_fires_once_after_one_minute_delay(spark, inbox, output, start):
    options = {"windows": Windows.fixed(10)}
    inbox.send((0, tweet(0, "#a")), (59, tweet(1, "#a")))
    start(trending.early_counts, **options).catch_up()
    assert collect_published_counts(spark, output) == []
    inbox.send((61, tweet(61)))
    start(trending.early_counts, **options).catch_up()
    assert collect_published_counts(spark, output) == [(10, "#a", 2)]
    inbox.send((61, tweet(2, "#a")), (62, tweet(-108_000, "#b")))
    start(trending.early_counts, **options).drain()
    assert collect_published_counts(spark, output) == [
        (-107_990, "#b", 1),
        (10, "#a", 2),
    ]


def test_early_counts_in_uneven_windows_match_brute_force(spark, inbox, output, start):
    rng, windows = random.Random(7), Windows(25, 10)
    arrivals = [
        (arrived_at, rng.randrange(11_000), rng.choice("ab"))
        for arrived_at in range(40)
    ]
    arrivals += [
        (arrived_at, arrived_at - rng.randrange(90), "a")
        for arrived_at in range(40, 400)
    ]
    for chunk in (arrivals[:200], arrivals[200:]):
        inbox.send(
            *[
                (arrived_at, tweet(event_time, f"#{tag}"))
                for arrived_at, event_time, tag in chunk
            ]
        )
        job = start(trending.early_counts, windows=windows, delay=20).catch_up()
    job.drain()
    arrivals_by_key = defaultdict(list)
    for arrived_at, event_time, tag in arrivals:
        for window_end in window_ends(event_time, windows):
            arrivals_by_key[window_end, f"#{tag}"].append(arrived_at)
    expected = [
        (*key, sum(ts < times[0] + 20 for ts in times))
        for key, times in arrivals_by_key.items()
    ]
    assert collect_published_counts(spark, output) == sorted(expected)


def test_tweet_in_expired_window_is_quarantined(spark, inbox, output, start):
    for arrival in [
        (0, tweet(0, "#a")),
        (50_000, tweet(50_000)),
        (50_001, tweet(1, "#a")),
    ]:
        inbox.send(arrival)
        job = start(
            trending.early_counts, windows=Windows.fixed(10), memory=60
        ).catch_up()
    assert rows(job.drain().quarantined().drop("content")) == [(2, "too_old")]
    assert collect_published_counts(spark, output) == [(10, "#a", 1)]


def test_delayed_total_fires_again_and_includes_late_records(
    spark, inbox, output, start
):
    inbox.send(*[(arrived_at, tweet(0)) for arrived_at in (0, 59, 61)])
    start(totals.delayed_totals).catch_up()
    assert collect_published_counts(spark, output) == [(60, "total_tweets", 2)]
    inbox.send((30, tweet(0)))
    start(totals.delayed_totals).drain()
    assert collect_published_counts(spark, output) == [
        (60, "total_tweets", 2),
        (121, "total_tweets", 4),
    ]


def test_out_of_order_tweet_merges_two_episodes(spark, inbox, output, start):
    inbox.send(*[(time, tweet(time, "#a")) for time in (0, 1200, 1800.001)])
    start(signals.entity_episodes, lateness=3600).catch_up()
    inbox.send((1900, tweet(600, "#a")))
    start(signals.entity_episodes, lateness=3600).drain()
    assert collect_json_messages(spark, output, signals.EPISODE_SCHEMA) == [
        ("#a", 0, 1200, 3),
        ("#a", 1800.001, 1800.001, 1),
    ]


def test_retweets_within_ten_minutes_count_even_if_original_arrives_later(
    spark, inbox, output, start
):
    retweets = enumerate([-0.001, 0, 600, 600, 600.001], 2)
    inbox.send(
        *[
            (0, tweet(ts, id=tweet_id, retweeted_status={"id": 1}))
            for tweet_id, ts in retweets
        ]
    )
    start(signals.retweet_pickups, lateness=3600).catch_up()
    inbox.send((1, tweet(0, id=1)), (2, tweet(300, id=1)), (3, tweet(9000, id=9)))
    start(signals.retweet_pickups, lateness=3600).catch_up()
    assert collect_json_messages(spark, output, signals.PICKUP_SCHEMA) == [(1, 0, 3, 0)]


def test_late_tweets_in_closed_bucket_are_reported_and_counted_in_later_baselines(
    spark, inbox, output, start
):
    inbox.send(*[(600, tweet(600, "#a"))] * 3)
    start(signals.burst_alerts).catch_up()
    inbox.send(*[(601, tweet(599, "#a"))] * 4, (601, tweet(-3601, "#a")))
    reports = (
        start(signals.burst_alerts)
        .drain()
        .log("reports")
        .read(spark, LATE_REPORT_SCHEMA)
    )
    assert rows(reports) == [(0, None, 3, 0, 0, 0), (1, 600, 5, 5, 1, 11)]
    assert collect_json_messages(spark, output, signals.ALERT_SCHEMA) == [
        (600, "#a", 3, 4)
    ]


def test_tweet_is_either_assigned_to_episode_or_quarantined(
    spark, inbox, output, start
):
    inbox.send((0, tweet(0, "#a")), (2000, tweet(2000.5)))
    start(signals.entity_episodes, lateness=100).catch_up()
    inbox.send((2001, tweet(1300.5, "#lost")), (2001, tweet(1300.501, "#kept")))
    job = start(signals.entity_episodes, lateness=100).drain()
    assert rows(job.quarantined().drop("content")) == [(2, "too_late")]
    assert collect_json_messages(spark, output, signals.EPISODE_SCHEMA) == [
        ("#a", 0, 0, 1),
        ("#kept", 1300.501, 1300.501, 1),
    ]


def test_retweet_is_either_counted_or_quarantined(spark, inbox, output, start):
    inbox.send((0, tweet(0, id=1)), (100, tweet(100.5, id=2)))
    start(signals.retweet_pickups, lateness=60).catch_up()
    retweets = enumerate([40.5, 40.501], 3)
    inbox.send(
        *[
            (101, tweet(ts, id=tweet_id, retweeted_status={"id": 1}))
            for tweet_id, ts in retweets
        ]
    )
    job = start(signals.retweet_pickups, lateness=60).drain()
    assert rows(job.quarantined().drop("content")) == [(2, "too_late")]
    assert collect_json_messages(spark, output, signals.PICKUP_SCHEMA) == [
        (1, 0, 1, 40_501)
    ]
