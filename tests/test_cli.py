"""End-to-end tests that run every CLI subcommand on a small dataset."""

import json
from pathlib import Path

import pytest

from tagtide import cli, schemas
from tagtide.jobs.serving import open_cache
from tagtide.plans.statements import load_sql_statements
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.sources.text import read_document, read_lines
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    StreamInputFolder,
    make_archive_df,
    at,
    column,
    make_df,
    line_time,
    rows,
    make_series_df,
    tweet,
    write_dataset,
)
from tests.comparison import run_sql

_FEED_ARGS = "--input {data}/tweet_topic.parquet"
_STREAM_ARGS = "--state {work}/state --mode drain"
_OTHER_STREAM_ARGS = "--state {work}/other --mode drain"
_SERIES_ARGS = "--series {data}/entity_series.parquet"
_INDEX_ARGS = "--index {work}/index"
_ARCHIVE_ARGS = "--archive {data}/tweet_archive.parquet"
_REQUESTS_ARGS = "--requests {data}/dashboard_requests.parquet"
_RANGE_ARGS = "--start 2024-10-19T22:00:00 --stop 2024-10-20T06:00:00"

# Commands that end with an output option. The test appends the output path.
WRITING_COMMANDS = [
    f"relay {_FEED_ARGS} {_STREAM_ARGS} --track-list #hot --output",
    f"publish-envelopes {_FEED_ARGS} {_STREAM_ARGS} --output",
    f"trends --input {{data}}/tweet_envelopes.parquet {_STREAM_ARGS} --output {{work}}/counts"
    " --totals-output {work}/totals --stop-list #hot --lateness 600 --bundle 5 --top-output",
    f"early-counts {_FEED_ARGS} {_STREAM_ARGS} --output",
    f"timed-publishing {_FEED_ARGS} {_STREAM_ARGS} --delay 30 --output {{work}}/counts --totals-output",
    f"serve-requests --input {{data}}/dashboard_requests.parquet {_SERIES_ARGS} {_RANGE_ARGS} {_STREAM_ARGS}"
    " --cache {work}/cache --buckets 3 --output",
    f"arrival-counts {_FEED_ARGS} {_STREAM_ARGS} --window-size 60 --output",
    f"on-time-counts {_FEED_ARGS} {_STREAM_ARGS} --window-size 20 --output",
    f"distinct-counts {_FEED_ARGS} {_STREAM_ARGS} --lateness unlimited --output",
    f"running-totals {_FEED_ARGS} {_STREAM_ARGS} --output",
    f"delayed-totals {_FEED_ARGS} {_STREAM_ARGS} --output",
    f"resume-totals {_FEED_ARGS} {_STREAM_ARGS} {_ARCHIVE_ARGS} --table",
    f"bursts {_FEED_ARGS} {_STREAM_ARGS} --max-clock-lead 300 --output",
    f"episodes {_FEED_ARGS} {_STREAM_ARGS} --output",
    f"pickups {_FEED_ARGS} {_STREAM_ARGS} --within 9000 --output",
    f"archive-ingest {_FEED_ARGS} --input-format records {_STREAM_ARGS} --archive",
    f"series-append --input {{data}}/count_lines.parquet --input-format loads {_STREAM_ARGS} --series",
    f"series-load --input {{data}}/count_lines.parquet {_STREAM_ARGS} --series",
    f"keep-board --input {{data}}/top_pushes.parquet {_STREAM_ARGS} --table",
    f"archive-compact {_ARCHIVE_ARGS} --output",
    f"repair-late {_FEED_ARGS} --recovery-output",
    f"repair-outages {_SERIES_ARGS} {_ARCHIVE_ARGS} --recovery-output",
    f"validate {_FEED_ARGS} --quarantine {{work}}/rejects --output",
    f"downsample {_SERIES_ARGS} --output",
    "load-boards --input {data}/top_pushes.parquet --quarantine {work}/rejects --output",
    f"refresh-cache {_SERIES_ARGS} {_REQUESTS_ARGS} {_RANGE_ARGS} --force --cache",
    "analyse top_entities --dataset {data} --output",
    f"export-boards {_SERIES_ARGS} --output",
    f"answer-requests {_REQUESTS_ARGS} {_SERIES_ARGS} --output",
    f"publish-charts --groups {{data}}/entity_groups.parquet {_SERIES_ARGS} {_RANGE_ARGS} --output",
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def run(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.format(data=data, work=tmp_path).split())


def collect_lines(spark, folder):
    return column(read_lines(spark, str(folder)))


@pytest.mark.parametrize(
    "command", WRITING_COMMANDS, ids=lambda command: command.split()[0]
)
def test_command_writes_rows(spark, run, tmp_path, command):
    run(command + " {work}/out")
    suffix = next(Path(tmp_path, "out").rglob("part-*")).suffix
    reader = spark.read.format("text" if suffix == ".txt" else "parquet")
    assert reader.load(str(tmp_path / "out"), recursiveFileLookup=True).count() > 0


@pytest.mark.parametrize("job", ["arrival-counts", "on-time-counts"])
def test_drain_mode_processes_all_rate_limited_batches_and_writes_text(
    spark, run, tmp_path, job
):
    stream_input = StreamInputFolder(spark, tmp_path / "inbox")
    for time in (1, 2, 3):
        stream_input.send((time, tweet(time, "#a")))
    options = "--batch-limit 1 --window-size 10 --output text:{work}/out"
    run(f"{job} --input {{work}}/inbox {_STREAM_ARGS} {options}")
    assert collect_lines(spark, tmp_path / "out") == [f"{line_time(10)},#a,3"]


def test_feed_to_series_populates_series_table(spark, run, tmp_path):
    run(
        f"feed-to-series {_FEED_ARGS} --window-size 20 --max-clock-lead 60 --drain --folder {{work}}"
    )
    assert (
        StoredTable(spark, str(tmp_path / "series"), SERIES_LAYOUT).read().count() > 0
    )


def test_archive_init_preserves_existing_rows_unless_forced(spark, run, tmp_path):
    table = StoredTable(spark, str(tmp_path), ARCHIVE_LAYOUT)
    run(
        "import-table --input {data}/tweet_archive.parquet --kind archive --table {work}"
    )
    run("consolidate --kind archive --table {work}")
    run("archive-init --archive {work}")
    assert table.read().count() == len(generate_edge_case_tables()["tweet_archive"])
    run("archive-init --archive {work} --force")
    assert table.read().count() == 0


def test_archive_deduplicates_redelivered_tweets_regardless_of_timestamp(
    spark, run, tmp_path
):
    stream_input = StreamInputFolder(spark, tmp_path / "inbox")
    for time, ids in ((0, [1, 2]), (9000, [2, 3])):
        stream_input.send(*[(time, tweet(time, id=tweet_id)) for tweet_id in ids])
        input_args = "--input {work}/inbox --input-format records"
        run(f"archive-ingest {input_args} {_STREAM_ARGS} --archive {{work}}/archive")
    archive = StoredTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT)
    assert column(archive.read().select("id")) == [1, 2, 3]
    archive.append(archive.read())
    run("archive-compact --archive {work}/archive")
    assert column(archive.read().select("id")) == [1, 2, 3]


def test_feed_to_board_serves_leaderboard_from_tweet_text_files(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    command = (
        "feed-to-board --input {work}/in --input-format tweets --state {work}/state"
    )
    command += (
        " --top-output {work}/lines --table {work}/board --documents {work}/served"
    )
    expected = json.dumps(
        {"entities": ["#b", "#a"], "time": line_time(10)}, separators=(",", ":")
    )
    for filename, lines, expected_document in [
        ("first", [tweet(1, "#a", "#b", "#b"), "not a tweet"], '{"entities":[]}'),
        ("second", [tweet(12, "#c")], expected),
    ]:
        (tmp_path / "in" / filename).write_text("\n".join(lines))
        run(command + " --window-size 10 --mode catch-up")
        assert (
            read_document(spark, str(tmp_path / "served"), "top") == expected_document
        )
    run(
        f"keep-board --input {{work}}/lines --input-format records {_OTHER_STREAM_ARGS} --table {{work}}/copy"
    )
    run("serve-board --table {work}/copy --output {work}/again")
    assert read_document(spark, str(tmp_path / "again"), "top") == expected


@pytest.mark.parametrize(
    ("options", "points"),
    [
        ("--names #a", [(30, 4), (60, 1)]),
        (
            "--search the,#a! --fill-gaps",
            [(10, 0), (20, 2), (30, 4), (40, 3), (50, 2), (60, 1)],
        ),
        (
            "--group top --groups {work}/groups --zero-tail",
            [(30, 4), (60, 1), (70, 0), (80, 0)],
        ),
    ],
)
def test_chart_applies_time_range_and_fill_options(
    spark, run, tmp_path, options, points
):
    stored_points = [
        ("#a", 0, 9),
        ("#a", 30, 4),
        ("#a", 60, 1),
        ("#a", 280, 9),
        ("#b", 30, 9),
    ]
    make_series_df(spark, stored_points).write.parquet(str(tmp_path / "series"))
    make_df(spark, schemas.GROUPS_SCHEMA, [("top", 1, "#a")]).write.parquet(
        str(tmp_path / "groups")
    )
    range_args = "--start 2024-10-19T22:00:00 --stop 2024-10-19T22:04:35"
    run(f"chart {options} --series {{work}}/series {range_args} --output {{work}}/out")
    (line,) = collect_lines(spark, tmp_path / "out/answers")
    expected_points = [
        {"time": line_time(time), "count": count} for time, count in points
    ]
    assert json.loads(line)["body"] == {"entities": {"#a": expected_points}}


def test_invalid_chart_requests_return_errors_without_blocking_valid_ones(
    spark, run, tmp_path
):
    bounds = [
        (None, None),
        ("soon", None),
        ("2024-02-30T00:00:00Z", "2024-10-20T00:00:00Z"),
    ]
    requests = [
        (request_id, None, "data", ["#a"], *pair)
        for request_id, pair in enumerate(bounds)
    ]
    make_df(spark, schemas.REQUESTS_SCHEMA, requests).write.parquet(
        str(tmp_path / "requests")
    )
    options = f"{_SERIES_ARGS} {_RANGE_ARGS} --zero-tail --output {{work}}/out"
    run(f"chart-requests --requests {{work}}/requests {options}")
    responses = [
        json.loads(line)
        for line in collect_lines(spark, tmp_path / "out/{answers,refused}")
    ]
    assert [response.get("status") for response in responses] == [
        None,
        "lone_bound",
        "bad_time",
    ]
    assert [list(response["body"]) for response in responses] == [
        ["entities"],
        ["error"],
        ["error"],
    ]


@pytest.mark.parametrize(
    ("force", "kept"), [("", (1, "cached")), ("--force", (2, "reloaded"))]
)
def test_refresh_cache_overwrites_cached_point_only_when_forced(
    spark, run, tmp_path, force, kept
):
    cache = open_cache(spark, str(tmp_path / "cache"))
    cache.replace(
        make_series_df(spark, [("#old", 10, 1)]).selectExpr("*", "'cached' AS origin")
    )
    make_series_df(spark, [("#old", 10, 2)]).write.parquet(str(tmp_path / "series"))
    table_args = "--series {work}/series --cache {work}/cache"
    run(f"refresh-cache {table_args} {_REQUESTS_ARGS} {_RANGE_ARGS} {force}")
    assert rows(cache.read()["entity", "ts", "frequency", "origin"]) == [
        ("#old", 10, *kept)
    ]


def test_chart_fragments_reads_published_fragments(spark, run, tmp_path):
    make_series_df(spark, [("#a", 3590, 0), ("#a", 3620, 3)]).write.parquet(
        str(tmp_path / "series")
    )
    publish_command = (
        "publish-fragments --series {work}/series --fragments {work}/store"
    )
    run(f"{publish_command} --only 2024-10-19T22:10:00 2024-10-19T22:20:00")
    run(publish_command)
    range_args = "--start 2024-10-19T22:59:40 --stop 2030-01-01T00:00:00"
    path_args = "--fragments {work}/store --output {work}/out"
    run(f"chart-fragments --names #a {path_args} {range_args} --fill-gaps")
    bodies = [
        json.loads(line)["body"] for line in collect_lines(spark, tmp_path / "out")
    ]
    assert [[point["count"] for point in body] for body in bodies] == [[0, 1], [2, 3]]


def test_index_serves_lookups_and_requests(spark, run, tmp_path):
    for mode, count in (("build", 1), ("upsert", 2)):
        make_series_df(spark, [("#a", 10, count)]).write.parquet(str(tmp_path / mode))
        run(
            f"index-series --series {{work}}/{mode} {_INDEX_ARGS} --buckets 2 --mode {mode}"
        )
    schema = "entity string, start timestamp, stop timestamp"
    make_df(spark, schema, [("#a", at(0), at(20))]).write.parquet(
        str(tmp_path / "lookups")
    )
    for name, option in (("ranges", ""), ("moments", "--as-of stop")):
        run(
            f"look-up {_INDEX_ARGS} --input {{work}}/lookups {option} --output {{work}}/{name}"
        )
        assert rows(spark.read.parquet(str(tmp_path / name))["ts", "frequency"]) == [
            (10, 2)
        ]
    StreamInputFolder(spark, tmp_path / "requests", schemas.REQUESTS_SCHEMA).add(
        (1, at(20), "data", ["#a"])
    )
    table_args = "--series {work}/index --indexed --cache {work}/cache --output text:{work}/answers"
    run(
        f"serve-requests --input {{work}}/requests {table_args} {_RANGE_ARGS} {_STREAM_ARGS}"
    )
    (response,) = map(json.loads, collect_lines(spark, tmp_path / "answers"))
    assert response["body"] == {
        "entities": {"#a": [{"time": line_time(10), "count": 2}]}
    }


def test_keep_index_applies_loads_to_new_index_and_fragments(
    spark, run, tmp_path, capsys
):
    line = (1, 1, "live", at(10), f"{line_time(10)},#a,7")
    StreamInputFolder(spark, tmp_path / "loads", schemas.COUNT_LINES_SCHEMA).add(line)
    fragment_args = "--fragments {work}/fragments"
    run(
        f"keep-index --input {{work}}/loads {_INDEX_ARGS} --buckets 2 {fragment_args} {_STREAM_ARGS}"
    )
    run(
        f"chart-fragments --names #a {fragment_args} {_RANGE_ARGS} --output {{work}}/chart"
    )
    (fragment,) = map(json.loads, collect_lines(spark, tmp_path / "chart"))
    assert fragment["body"] == [{"time": line_time(10), "count": 7}]
    run(f"consolidate-index {_INDEX_ARGS}")
    assert str(tmp_path / "index") in capsys.readouterr().out


def test_consumer_group_reads_published_records_and_reports_progress(
    spark, run, tmp_path, capsys
):
    StreamInputFolder(spark, tmp_path / "records").send(
        (0, "early"), (10, "late"), (5, "later")
    )
    run("publish-records --input {work}/records --topic {work}/topic")
    input_args = "--input offsets:{work}/topic --begin 2024-10-19T22:00:10"
    run(f"consume {input_args} {_STREAM_ARGS} --output offsets:{{work}}/copy")
    run(
        f"consume --input offsets:{{work}}/copy {_OTHER_STREAM_ARGS} --output text:{{work}}/out"
    )
    assert collect_lines(spark, tmp_path / "out") == ["late", "later"]
    run("pace --state {work}/state")
    assert "copy|" in capsys.readouterr().out


def test_recompute_uses_exclusive_bounds_and_quarantines_invalid_records(
    spark, run, tmp_path
):
    tweets = [(time, tweet(time, "#a", "#stop")) for time in (0, 5, 28800)] + [
        (6, "{"),
        (-1, "{"),
    ]
    make_archive_df(spark, tweets).write.parquet(str(tmp_path / "archive"))
    command = f"recompute --archive {{work}}/archive {_RANGE_ARGS} --window-size 10 --stop-list #stop"
    command += " --quarantine {work}/rejects --counts-output {work}/counts"
    with pytest.raises(SystemExit):
        run(command)
    run(command + " --top-output {work}/top")
    assert collect_lines(spark, tmp_path / "counts") == [
        f"{line_time(10)},#a,1",
        f"{line_time(10)},#stop,1",
    ]
    assert collect_lines(spark, tmp_path / "top") == [f"{line_time(10)},#a,1"]
    assert len(list(tmp_path.glob("counts/part-*"))) == 1
    assert rows(spark.read.parquet(str(tmp_path / "rejects/*"))) == [
        (4, "{", "bad_json")
    ]


@pytest.mark.parametrize(
    ("option", "ends"), [("", [30, 40]), ("--keep-partial", [20, 30, 40, 50])]
)
def test_backfill_excludes_partial_windows_unless_requested(
    spark, run, tmp_path, option, ends
):
    tweets = [(time, tweet(time, "#a")) for time in (5, 15, 25, 35)]
    make_archive_df(spark, tweets).write.parquet(str(tmp_path / "archive"))
    run(
        "backfill --archive {work}/archive --series {work}/series --recovery-output {work}/lines"
        " --start 2024-10-19T22:00:00 --stop 2024-10-19T22:00:40 --cutoff 2024-10-19T22:00:20"
        f" --window-size 20 {option}"
    )
    series_df = StoredTable(spark, str(tmp_path / "series"), SERIES_LAYOUT).read()
    assert column(series_df.select("ts")) == ends
    run(f"series-upsert --input {{work}}/lines --series {{work}}/copy {_STREAM_ARGS}")
    assert rows(
        StoredTable(spark, str(tmp_path / "copy"), SERIES_LAYOUT).read()
    ) == rows(series_df)


def test_series_round_trips_through_text_export(spark, run, tmp_path):
    points = [("#A", 0, -1), ("#é", 10, 2**63 - 1), ("#é", 10, 2**63 - 1)]
    make_series_df(spark, points).write.parquet(str(tmp_path / "series"))
    run("export-series --series {work}/series --output {work}/lines --single-file")
    run(
        f"series-append --input {{work}}/lines --input-format text --series {{work}}/copy {_STREAM_ARGS}"
    )
    assert (
        rows(StoredTable(spark, str(tmp_path / "copy"), SERIES_LAYOUT).read()) == points
    )


def test_counts_entities_in_text_files(spark, run, tmp_path):
    quoted = json.loads(tweet(0, "#Gala", "@Host"))
    documents = [
        tweet(0, "#Gala"),
        "not a tweet",
        tweet(1, "#GALA", quoted_status=quoted),
    ]
    (tmp_path / "tweets.json").write_text("\r\n".join(documents))
    run("count-entities --input {work}/tweets.json --output {work}/out")
    assert collect_lines(spark, tmp_path / "out") == ["#gala,3", "@host,1"]


def test_count_words_reports_blank_lines(spark, run, tmp_path, capsys):
    (tmp_path / "poem.txt").write_text("row row\n\nrow your boat\n \n")
    run("count-words --input {work}/poem.txt --output {work}/out")
    assert collect_lines(spark, tmp_path / "out") == ["boat: 1", "row: 3", "your: 1"]
    assert "Blank lines: 2" in capsys.readouterr().out


def test_publish_board_matches_latest_leaderboard_from_sql(spark, run, data, tmp_path):
    run("publish-board --input {data}/top_pushes.parquet --output {work}")
    latest_board_sql = (
        f"SELECT arg_max(body, board_time) FROM ({load_sql_statements()['top_json']})"
    )
    assert (
        read_document(spark, str(tmp_path), "top")
        == run_sql(latest_board_sql, data)[0][0].as_py()
    )
