"""Tests for topics: Kafka message format, replays, offsets and consumer groups."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import schemas
from tagtide.functions.windows import Windows
from tagtide.jobs import collectors, loaders, totals, trending
from tagtide.sources import topics
from tagtide.sources.folders import BatchLog, Folder
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.offsets import OffsetTopic, Segments
from tagtide.sources.stored import StoredTable
from tagtide.streaming.consumers import ConsumerGroup
from tests.builders import at, column, make_df, line_time, rows, tweet
from tests.crashes import CrashingTopic


def test_open_topic_selects_topic_type_from_uri():
    assert topics.open_topic("kafka://a:1,b:2/tweets") == topics.KafkaTopic(
        "a:1,b:2", "tweets"
    )
    assert topics.open_topic("hdfs:///tweets") == topics.FolderTopic("hdfs:///tweets")
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:1")


def to_kafka_source_rows(messages_df, offset=2, time=5):
    """Return the rows that the Kafka source would produce for these messages."""
    position_exprs = [
        "1 AS partition",
        f"{offset} + monotonically_increasing_id() AS offset",
    ]
    timestamp_expr = f"timestamp'{line_time(time)}' AS timestamp"
    return messages_df.coalesce(1).selectExpr(
        "*", "binary(NULL) AS key", *position_exprs, timestamp_expr
    )


def test_lines_round_trip_through_kafka_format(spark):
    sent_df = topics.lines_to_kafka(make_df(spark, "line string", [("é,😀",)]), "tag")
    assert rows(topics.records_from_kafka(to_kafka_source_rows(sent_df))) == [
        (131073, 5, None, "é,😀")
    ]


def test_envelopes_round_trip_through_kafka_format(spark):
    sent_df = topics.envelopes_to_kafka(
        make_df(spark, schemas.ENVELOPES_SCHEMA, [(1, at(0), "QQ==", ("12",))]), "tag"
    )
    received_df = topics.envelopes_from_kafka(to_kafka_source_rows(sent_df))
    assert rows(received_df.select("data_b64", "attrs.timestamp_ms")) == [
        ("QQ==", "12")
    ]


def test_deduplicates_replayed_kafka_batches_but_keeps_source_duplicates(
    spark, tmp_path
):
    lines_df = make_df(
        spark, "line string", [(f"{line_time(0)},#{name},1",) for name in "aab"]
    )
    headerless_df = topics.lines_to_kafka(lines_df, "").selectExpr(
        "value", "slice(headers, 1, 0) headers"
    )
    first_df, second_df = (
        topics.lines_to_kafka(lines_df, tag) for tag in ("first", "second")
    )
    replayed_df = topics.lines_to_kafka(lines_df.repartition(3), "first")
    batches = [
        first_df.limit(2),
        replayed_df,
        second_df.union(headerless_df).union(first_df),
    ]
    broker = BatchLog(str(tmp_path / "broker"))
    table = StoredTable(spark, str(tmp_path / "series"), SERIES_LAYOUT)
    snapshots = []
    for batch_id, batch_df in enumerate(batches):
        source_df = to_kafka_source_rows(
            batch_df, offset=100 * batch_id, time=-86_400 * batch_id
        )
        broker.append(source_df, str(batch_id))
        stream_df = topics.deduplicate_messages(
            broker.stream(spark, source_df.schema.toNullable().toDDL())
        )
        received_df = topics.records_from_kafka(stream_df)
        loaders.append_lines(received_df, table, str(tmp_path / "state")).catch_up()
        snapshots.append("".join(column(table.read().select("entity"))))
    assert snapshots[1:] == ["#a#a#b", "#a" * 6 + "#b" * 3]


def test_kafka_source_options_set_start_position():
    def get_source_options(start):
        return topics.open_topic("kafka://a:1/tweets", start=start).source_options()

    assert get_source_options(None)["startingOffsets"] == "earliest"
    assert get_source_options(7)["startingOffsets"] == '{"tweets": {"0": 7}}'
    assert get_source_options(at(0.5))["startingTimestamp"] == "1729375200500"


def records(spark, *arrivals):
    """Build a DataFrame of topic records from `(offset, arrival time)` pairs."""
    return make_df(
        spark,
        schemas.TOPIC_SCHEMA,
        [(offset, at(time), "key") for offset, time in arrivals],
    )


@pytest.fixture
def topic(spark, tmp_path):
    """Create a three-segment topic with offset gaps and out-of-order arrival times."""
    topic = OffsetTopic(str(tmp_path / "topic"))
    for segment in (
        [(-5, 10), (3, 50), (4, 20)],
        [(10, 30), (11, 40)],
        [(20, 45), (21, 60)],
    ):
        topic.publish_records(records(spark, *segment))
    return topic


@pytest.fixture
def consume(spark, topic, tmp_path):
    """Return a function that catches a consumer group up and lists all offsets it has received."""

    def run_consumer_group(group_name, start=None, output=None, **options):
        output = output or topics.FolderTopic(str(tmp_path / group_name))
        state_dir = str(tmp_path / f"{group_name}-state")
        copy_job = partial(collectors.copy_records, output=output, state_dir=state_dir)
        ConsumerGroup(spark, topic, state_dir, copy_job, start, **options).catch_up()
        return column(output.records(spark).select("record_id"))

    return run_consumer_group


@pytest.mark.parametrize(
    ("start", "first"),
    [(None, -5), (4, 4), (5, 10), (at(35), 3), (at(60), 21), (at(61), 22), (31, 31)],
)
def test_consumer_group_uses_start_then_resumes_from_saved_offset(
    spark, topic, consume, start, first
):
    offsets = [-5, 3, 4, 10, 11, 20, 21, 30, 31]
    assert consume("group", start, batch_limit=2) == [
        offset for offset in offsets[:-2] if offset >= first
    ]
    topic.publish_records(records(spark, (30, 0), (31, 70)))
    assert consume("group", start=0) == [
        offset for offset in offsets if offset >= first
    ]


def test_consumer_group_recovers_without_data_loss_or_duplicates(
    spark, topic, consume, tmp_path
):
    output = CrashingTopic(str(tmp_path / "crashing"))
    with pytest.raises(StreamingQueryException):
        consume("stopped", 20, output)
    topic.publish_records(records(spark, (30, 0)))
    assert consume("other", 21) == [21, 30]
    assert consume("stopped", output=output) == [20, 21, 30]
    # Simulate a crash after the job commits but before the consumer offset is saved.
    (tmp_path / "stopped-state/positions/31").rmdir()
    assert consume("stopped", output=output) == [20, 21, 30]


def test_republished_records_are_delivered_once(spark, topic, consume):
    topic.publish_records(records(spark, (10, 30), (11, 40)))
    topic.publish_records(records(spark, (21, 60), (22, 0)))
    assert consume("group", 10) == [10, 11, 20, 21, 22]
    for offset in (12, None):
        with pytest.raises(ValueError):
            topic.publish_records(records(spark, (offset, 0), (99, 0)))


def test_concurrent_and_retried_publishes_yield_unique_increasing_offsets(
    spark, topic, consume
):
    lines_df = spark.range(0, 5, 1, 2).selectExpr("string(id) AS line")
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(partial(topic.publish, lines_df), "abc"))
    topic.publish(lines_df, "a")
    offsets = consume("group", 22)
    assert len(offsets) == len(set(offsets)) == 15 and offsets[-1] < 42


def test_startup_and_polling_avoid_scanning_all_segments(
    spark, topic, consume, tmp_path, monkeypatch
):
    for index in range(3, 2000):
        segment_dir = (
            tmp_path / f"topic/{index:012d}/{index + 100}_{index + 100}_{2**61}_tag"
        )
        segment_dir.mkdir(parents=True)
        # Intentionally corrupt: reading any of these files would fail the job.
        (segment_dir / "part.parquet").write_text("not Parquet")
    topic.publish_records(records(spark, (5000, 0)))
    init_calls, original_init = [], Folder.__init__
    monkeypatch.setattr(
        Folder, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    assert consume("late", 4000) == consume("late") == [5000]
    assert len(init_calls) < 200 and len(Segments(spark, topic.path)) == 2001


def test_consumer_group_follows_and_drains_with_streaming_job(spark, tmp_path):
    topic = OffsetTopic(f"{tmp_path}/topic")
    output = topics.FolderTopic(f"{tmp_path}/counts")
    state_dir = str(tmp_path / "state")
    pending_times = [1, 15]

    def publish_next_and_check_output():
        if pending_times:
            time = pending_times.pop(0)
            topic.publish(
                make_df(spark, "line string", [(tweet(time, "#a"),)]), str(time)
            )
        return not output.lines(spark).isEmpty()

    def build_trending_job(feed):
        return trending.trending(feed, output, state_dir, windows=Windows.fixed(10))

    group = ConsumerGroup(spark, topic, state_dir, build_trending_job).follow(
        until=publish_next_and_check_output
    )
    assert column(output.lines(spark)) == [f"{line_time(10)},#a,1"]
    group.drain()
    assert column(output.lines(spark)) == [f"{line_time(end)},#a,1" for end in (10, 20)]


def test_timers_fire_while_followed_topic_is_idle(spark, tmp_path):
    topic = OffsetTopic(f"{tmp_path}/topic")
    output = topics.FolderTopic(f"{tmp_path}/totals")
    topic.publish_records(
        make_df(spark, schemas.TOPIC_SCHEMA, [(7, at(0), None, tweet(0))])
    )
    state_dir = str(tmp_path / "state")
    deadline = monotonic() + 120
    job = partial(totals.delayed_totals, output=output, state_dir=state_dir, delay=2)
    group = ConsumerGroup(spark, topic, state_dir, job)
    group.follow(
        until=lambda: not output.lines(spark).isEmpty() or monotonic() > deadline
    )
    assert column(output.lines(spark)) == [f"{line_time(2)},total_tweets,1"]
