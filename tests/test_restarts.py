"""Tests that streaming job output is unaffected by chunked input, restarts and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, inline

from tagtide.functions.lines import parse_count_line_fields
from tagtide.jobs import collectors, dashboard, loaders, signals, totals, trending
from tagtide.jobs.chain import feed_to_board, feed_to_series
from tagtide.jobs.timed import timed_publishing
from tagtide.operators import boards, lookups
from tagtide.operators.ticks import TICK_REPORT_SCHEMA
from tagtide.plans.event import EVENT_RANGE
from tagtide.plans.statements import load_sql_statements
from tagtide.sources.dataset import TABLE_SCHEMAS, Dataset
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.sources.text import read_document
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.job import StageBuffer
from tests.awkward import generate_edge_case_tables
from tests.builders import StreamInputFolder, write_dataset
from tests.comparison import assert_matches_sql, run_sql
from tests.crashes import CrashingTopic, crashing_after

TABLES = generate_edge_case_tables(seed=2)
SQL_STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("awkward"), TABLES))


def feed_in_chunks(inbox, table_name, order):
    """Write a table's sorted rows to the input folder in three chunks, yielding after each."""
    sorted_rows = sorted(
        TABLES[table_name], key=lambda row: [row[index] for index in order]
    )
    chunk_size = -(-len(sorted_rows) // 3)
    for start in range(0, len(sorted_rows), chunk_size):
        inbox.add(*sorted_rows[start : start + chunk_size])
        yield


def run_with_restarts(spark, base_dir, table_name, build_job):
    inbox = StreamInputFolder(spark, base_dir / "inbox", TABLE_SCHEMAS[table_name])
    chunks = feed_in_chunks(inbox, table_name, (1, 0))
    state_dir = str(base_dir / "state")
    next(chunks)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        build_job(inbox.stream(), state_dir=state_dir).catch_up()
    next(chunks)
    build_job(inbox.stream(), state_dir=state_dir).catch_up()
    next(chunks)
    return build_job(inbox.stream(), state_dir=state_dir).drain()


def assert_matches_reference(name, result_df, dataset):
    assert assert_matches_sql(result_df, SQL_STATEMENTS[name], dataset.folder) > 0


def window_counts(records):
    return records.select(parse_count_line_fields("window_end", "payload"))


def early_counts(records):
    return records.select(
        *parse_count_line_fields("window_end", "payload"), expr("arrived_at fired_at")
    )


def total_updates(records):
    return early_counts(records).select("entity", "fired_at", "cnt")


def last_totals(records):
    aggregations = [F.max("cnt").alias("cnt"), F.max("window_end").alias("as_of")]
    return window_counts(records).groupBy("entity").agg(*aggregations)


def make_json_parser(schema):
    return lambda records: records.select(inline(array(from_json("payload", schema))))


def without_lateness_limit(job):
    return partial(job, lateness=None)


FEED_JOBS = {
    "stream_arrival_counts": (
        without_lateness_limit(trending.arrival_counts),
        window_counts,
    ),
    "stream_dedup_counts": (
        without_lateness_limit(trending.distinct_tweet_counts),
        window_counts,
    ),
    "stream_early_pane": (trending.early_counts, early_counts),
    "stream_running_totals": (totals.running_totals, last_totals),
    "stream_totals_updates": (totals.delayed_totals, total_updates),
    "stream_entity_episodes": (
        without_lateness_limit(signals.entity_episodes),
        make_json_parser(signals.EPISODE_SCHEMA),
    ),
    "stream_retweet_pickup": (
        without_lateness_limit(signals.retweet_pickups),
        make_json_parser(signals.PICKUP_SCHEMA),
    ),
}


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_reference_after_restarts(spark, dataset, tmp_path, name):
    (job, parse_output), output = FEED_JOBS[name], CrashingTopic(
        str(tmp_path / "output")
    )
    finished_job = run_with_restarts(
        spark, tmp_path, "tweet_topic", partial(job, output=output)
    )
    assert_matches_reference(name, parse_output(output.records(spark)), dataset)
    statuses = run_sql(SQL_STATEMENTS["parse_tweets"], dataset.folder)[
        "status"
    ].to_pylist()
    assert finished_job.quarantined().count() == len(statuses) - statuses.count("ok")


def test_timed_counts_totals_and_tick_report_survive_restarts(spark, dataset, tmp_path):
    counts_topic = FolderTopic(f"{tmp_path}/counts")
    totals_topic = CrashingTopic(f"{tmp_path}/totals")
    job = partial(
        timed_publishing, counts_output=counts_topic, totals_output=totals_topic
    )
    finished_job = run_with_restarts(spark, tmp_path, "tweet_topic", job)
    assert_matches_reference(
        "quiet_feed_publishing",
        finished_job.log("reports").read(spark, TICK_REPORT_SCHEMA),
        dataset,
    )
    assert_matches_reference(
        "stream_early_pane", early_counts(counts_topic.records(spark)), dataset
    )
    assert_matches_reference(
        "stream_totals_updates", total_updates(totals_topic.records(spark)), dataset
    )


def test_burst_alerts(spark, dataset, tmp_path):
    output = CrashingTopic(str(tmp_path / "output"))
    job = partial(
        without_lateness_limit(signals.burst_alerts),
        output=output,
        stop=dataset.term_list("stop"),
    )
    run_with_restarts(spark, tmp_path, "tweet_topic", job)
    assert_matches_reference(
        "stream_burst_alerts",
        make_json_parser(signals.ALERT_SCHEMA)(output.records(spark)),
        dataset,
    )


def test_recovers_from_crash_between_count_and_leaderboard_writes(
    spark, dataset, tmp_path
):
    counts_topic = CrashingTopic(str(tmp_path / "counts"))
    top_topic = FolderTopic(str(tmp_path / "top"))
    options = {
        "counts_output": counts_topic,
        "top_output": top_topic,
        "stop": dataset.term_list("stop"),
    }
    totals_topic = FolderTopic(str(tmp_path / "totals"))
    job = partial(
        without_lateness_limit(trending.trending), totals_output=totals_topic, **options
    )
    run_with_restarts(spark, tmp_path, "tweet_envelopes", job)
    totals_clause = f"FROM ({SQL_STATEMENTS['live_trending']}) WHERE branch = 'totals'"
    expected_sql = f"SELECT entity, cnt, ts AS as_of {totals_clause}"
    assert_matches_sql(
        last_totals(totals_topic.records(spark)), expected_sql, dataset.folder
    )
    assert_matches_reference("stream_final_counts", counts_topic.lines(spark), dataset)
    top_lines = top_topic.lines(spark).selectExpr(
        "timestamp(left(line, 24)) AS window_end", "line"
    )
    assert_matches_reference("stream_top_entities", top_lines, dataset)


def test_leaderboard_pipeline(spark, dataset, tmp_path):
    lines_topic = CrashingTopic(str(tmp_path / "lines"))
    document_dir = str(tmp_path / "served")
    table = StoredTable(spark, str(tmp_path / "board"), dashboard.LEADERBOARD_LAYOUT)
    sinks = {"lines": lines_topic, "table": table, "document_dir": document_dir}
    job = partial(
        without_lateness_limit(feed_to_board), stop=dataset.term_list("stop"), **sinks
    )
    run_with_restarts(spark, tmp_path, "tweet_envelopes", job)
    documents = boards.build_published_documents(
        lines_topic.records(spark), table.read()
    )
    assert_matches_reference("live_leaderboard_serving", documents, dataset)
    assert (
        read_document(spark, document_dir, "top")
        == documents.filter("is_current").first().body
    )


def test_relay(spark, dataset, tmp_path):
    output = CrashingTopic(str(tmp_path / "output"))
    job = partial(
        collectors.relay_tweets, output=output, track=dataset.term_list("track")
    )
    run_with_restarts(spark, tmp_path, "tweet_topic", job)
    message_columns = [
        "record_id",
        "record_key AS message_key",
        "binary(payload) AS message_bytes",
    ]
    assert_matches_reference(
        "topic_relay", output.records(spark).selectExpr(*message_columns), dataset
    )


def load_with_restarts(
    dataset, base_dir, source_table, job, layout, seed_table=None, order=(1, 0)
):
    """Load the source in three chunks. After each of the first two, delete every query's latest
    checkpoint commit to simulate a crash just after the batch was written."""
    table = StoredTable(dataset.spark, str(base_dir / "table"), layout)
    state_dir = base_dir / "state"
    if seed_table:
        table.replace(dataset.table(seed_table))
    inbox = StreamInputFolder(
        dataset.spark, base_dir / "inbox", TABLE_SCHEMAS[source_table]
    )
    for chunk_index, _ in enumerate(feed_in_chunks(inbox, source_table, order)):
        last_commits = list(state_dir.glob(f"checkpoints/*/commits/{chunk_index - 1}"))
        assert last_commits or not chunk_index
        for commit in last_commits:
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink()
        finished_job = job(
            inbox.stream(), table=table, state_dir=str(state_dir)
        ).drain()
    return table, finished_job


def with_channel_filter(channel, job):
    return lambda lines, **options: job(
        lines.filter(col("channel") == channel), **options
    )


def test_append_loader(spark, dataset, tmp_path):
    append_job = with_channel_filter("live", loaders.append_lines)
    table, job = load_with_restarts(
        dataset, tmp_path, "count_lines", append_job, SERIES_LAYOUT, "entity_series"
    )
    assert_matches_reference("series_append", table.read(), dataset)
    reports = job.log("reports").read(spark, loaders.APPEND_REPORT_SCHEMA)
    assert (
        job.quarantined().count()
        == reports.selectExpr("sum(received - inserted)").first()[0]
    )


def test_upsert_loader(dataset, tmp_path):
    upsert_job = with_channel_filter("recovery", loaders.upsert_line_stream)
    table, _ = load_with_restarts(
        dataset, tmp_path, "count_lines", upsert_job, SERIES_LAYOUT, "entity_series"
    )
    assert_matches_reference("series_upsert", table.read(), dataset)


def test_append_and_repair_handles_out_of_order_loads(spark, dataset, tmp_path):
    lineage_columns = ["*", "'stored' AS origin", "bigint(NULL) AS load_id"]
    stored_df = dataset.table("entity_series").selectExpr(*lineage_columns)
    job = loaders.append_and_repair
    layout = loaders.SERIES_LINEAGE_LAYOUT
    StoredTable(spark, str(tmp_path / "table"), layout).replace(stored_df)
    table, _ = load_with_restarts(
        dataset, tmp_path, "count_lines", job, layout, order=(0,)
    )
    assert_matches_reference(
        "series_live_repair", table.read().drop("load_id"), dataset
    )


def test_current_leaderboard_is_independent_of_push_order(dataset, tmp_path):
    job = dashboard.keep_current_board
    layout = dashboard.LEADERBOARD_LAYOUT
    table, _ = load_with_restarts(
        dataset, tmp_path, "top_pushes", job, layout, order=(0,)
    )
    entries = boards.explode_board_entries(table.read())
    assert_matches_reference(
        "stream_latest_top",
        entries["push_id", "board_time", "rank", "entity", "cnt"],
        dataset,
    )


def test_resumed_totals_are_idempotent_on_full_topic_replay(spark, dataset, tmp_path):
    inbox = StreamInputFolder(spark, tmp_path / "inbox")
    table_path = str(tmp_path / "totals")
    for records in (TABLES["tweet_topic"][:100], TABLES["tweet_topic"]):
        inbox.add(*records)
        archive = dataset.table("tweet_archive")
        job = totals.build_bootstrapped_totals_job(
            archive, inbox.stream(), table_path, str(tmp_path / "state")
        )
        with crashing_after(StageBuffer, "append"), pytest.raises(
            StreamingQueryException
        ):
            job.catch_up()
        job.catch_up()
    assert_matches_reference(
        "stream_totals_resume", totals.read_totals(spark, table_path), dataset
    )


def test_end_to_end_pipeline(spark, dataset, tmp_path):
    inbox = StreamInputFolder(spark, tmp_path / "inbox")
    track_terms = dataset.term_list("track")
    for records, is_last in (
        (TABLES["tweet_topic"][:100], False),
        (TABLES["tweet_topic"][100:], True),
    ):
        inbox.add(*records)
        series_table = feed_to_series(
            inbox.stream(),
            str(tmp_path / "chain"),
            track_terms,
            lateness=None,
            drain=is_last,
        )
    members = lookups.filter_chart_members(dataset.table("entity_groups"))
    assert_matches_reference(
        "feed_to_dashboard",
        lookups.fetch_chart_series(members, series_table.read(), EVENT_RANGE),
        dataset,
    )
    archive = StoredTable(spark, str(tmp_path / "chain/archive"), ARCHIVE_LAYOUT).read()
    assert 0 < archive.count() == archive.select("id").distinct().count()
