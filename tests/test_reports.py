"""Tests for reports and audits, using inputs small enough to verify by hand."""

import pytest

from tagtide import schemas
from tagtide.functions.terms import TermList
from tagtide.functions.times import TimeRange
from tagtide.functions.windows import Windows
from tagtide.jobs import loaders
from tagtide.operators import audits, counts, feed_audits, leaderboards, outages, series
from tagtide.plans.insights.queries import trend_keywords
from tagtide.sources.folders import BatchLog
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tests.builders import (
    StreamInputFolder,
    make_archive_df,
    at,
    make_df,
    line_time,
    make_occurrence_df,
    rows,
    make_series_df,
    tweet,
    write_dataset,
)

FIXED = Windows.fixed(10)


@pytest.fixture(scope="module")
def ranked(spark):
    entries = [(10, 1, "#a", 5), (10, 2, "#b", 1), (20, 1, "#c", 9), (20, 2, "#a", 7)]
    entries.append((40, 1, "#a", 2))
    schema = "window_end timestamp, rank int, entity string, cnt bigint"
    return make_df(
        spark, schema, [(at(window_end), *entry) for window_end, *entry in entries]
    )


def count_lines(*entries):
    """Build count line rows from `(load_id, channel, entity, count)`, all with one timestamp."""
    return [
        (line_id, load_id, channel, at(0), f"{line_time(10)},{entity},{count}")
        for line_id, (load_id, channel, entity, count) in enumerate(entries)
    ]


def test_board_changes(ranked):
    assert rows(leaderboards.compute_board_changes(ranked)) == [
        *[(10, "#a", "entered", 1, None), (10, "#b", "entered", 2, None)],
        *[
            (20, "#a", "kept", 2, 1),
            (20, "#b", "dropped", None, 2),
            (20, "#c", "entered", 1, None),
        ],
        (40, "#a", "entered", 1, None),
    ]


def test_board_streaks(ranked):
    assert rows(leaderboards.compute_board_streaks(ranked)) == [
        *[("#a", 10, 20, 2, 1, 7), ("#a", 40, 40, 1, 1, 2)],
        *[("#b", 10, 10, 1, 2, 1), ("#c", 20, 20, 1, 1, 9)],
    ]


def test_rollup_subtotals_count_distinct_entities_and_tweets(spark):
    occurrences = [
        (1, at(0), "#a"),
        (1, at(0), "#a"),
        (1, at(0), "@b"),
        (2, at(3600), "#a"),
    ]
    rollup = counts.hourly_rollup(
        make_df(spark, "id bigint, ts timestamp, entity string", occurrences)
    )
    assert rows(rollup) == [
        *[(0, "hashtag", 2, 1, 1), (0, "mention", 1, 1, 1), (0, None, 3, 2, 1)],
        *[(3600, "hashtag", 1, 1, 1), (3600, None, 1, 1, 1)],
        *[
            (None, "hashtag", 3, 1, 2),
            (None, "mention", 1, 1, 1),
            (None, None, 4, 2, 2),
        ],
    ]


def test_correlation_treats_missing_periods_as_zero(spark):
    profiles = {
        "#a": [1, 2, 3],
        "#with": [2, 4, 6],
        "#against": [2, 1],
        "#flat": [5, 5, 5],
    }
    points = [
        (entity, 600 * i, cnt)
        for entity, values in profiles.items()
        for i, cnt in enumerate(values, 1)
    ]
    anchors, time_range = make_df(spark, "entity string", [("#a",)]), TimeRange(
        at(0), at(1800)
    )
    result_df = series.correlate(make_series_df(spark, points), anchors, time_range)
    assert rows(result_df) == [
        ("#a", "#against", -1),
        ("#a", "#flat", None),
        ("#a", "#with", 1),
    ]


def test_downsample_includes_bucket_end_and_keeps_max_of_duplicates(spark):
    points = make_series_df(
        spark, [("#a", 10, 8), ("#a", 300, 1), ("#a", 300, 2), ("#a", 301, 5)]
    )
    result_df = series.downsample(points)
    assert rows(result_df) == [("#a", 300, 2, 2, 8, 5, 2), ("#a", 600, 1, 5, 5, 5, 5)]


def test_drift_audit_assigns_each_key_to_one_category(spark):
    occurrences = make_occurrence_df(
        spark, [(0, "#same"), (0, "#other"), (0, "#lost"), (20, "#lost")]
    )
    stored_df = make_series_df(
        spark, [*[("#same", 10, 1)] * 2, ("#other", 10, 5), ("#extra", 10, 1)]
    )
    assert rows(audits.audit_series_drift(occurrences, stored_df, FIXED)) == [
        (0, 1, 1, 2, 1, 1)
    ]


def test_keywords_are_distinctive_and_occur_at_least_twice(spark, tmp_path):
    texts = [
        ("#a", "the Gold medal once"),
        ("#a", "the gold medal #tag"),
        ("#b", "the medal"),
    ]
    archive = [(1, at(0), "", False, False, text, tweet(0, tag)) for tag, text in texts]
    archive.append((9, at(0), "", False, False, "the", tweet(0)))
    result_df = trend_keywords(
        spark, write_dataset(tmp_path, {"tweet_archive": archive})
    )
    assert rows(result_df) == [("#a", 1, "gold", 2), ("#a", 2, "medal", 2)]


def test_outage_backfill_is_limited_to_gap(spark):
    stored_df = make_series_df(spark, [("#a", 10, 1), ("#b", 40, 1)])
    archive = make_archive_df(
        spark, [(time, tweet(time, "#a")) for time in (5, 15, 16, 25, 35)]
    )
    assert rows(outages.recompute_missing_points(stored_df, archive, FIXED)) == [
        ("#a", 20, 2),
        ("#a", 30, 1),
    ]


def test_staleness_audit_ignores_points_newer_than_cache(spark):
    cached_df = make_series_df(
        spark, [("#a", 10, 1), ("#a", 30, 1), ("#a", 40, 1), ("#b", 10, 1)]
    )
    stored_rows = [
        ("#a", 10, 2),
        ("#a", 20, 1),
        ("#a", 40, 1),
        ("#b", 10, 1),
        ("#b", 20, 1),
    ]
    result_df = audits.audit_cache_staleness(
        cached_df, make_series_df(spark, stored_rows)
    )
    assert rows(result_df) == [("#a", 3, 1, 1, 1, True), ("#b", 1, 0, 0, 0, False)]


def test_longer_allowed_lateness_drops_fewer_occurrences(spark):
    arrivals = [(at(5), at(arrived_at)) for arrived_at in (6, 9, 10, 25)]
    occurrences = make_df(spark, "ts timestamp, arrived_at timestamp", arrivals)
    result_df = feed_audits.compute_lateness_tradeoff(
        occurrences, Windows(20, 10), (0, 10, 60)
    )
    assert rows(result_df) == [
        (0, 4, 2, 1, 3 / 8),
        (10, 4, 1, 0, 1 / 8),
        (60, 4, 0, 0, 0),
    ]


def test_status_shares_are_computed_per_source(spark):
    statuses = make_df(spark, "status string", [("ok",)] * 3 + [("bad",)])
    result_df = feed_audits.count_by_status(
        all=statuses, good=statuses.filter("status = 'ok'")
    )
    assert rows(result_df) == [
        ("all", "bad", 1, 0.25),
        ("all", "ok", 3, 0.75),
        ("good", "ok", 3, 1),
    ]


def test_candidate_term_gain_counts_untracked_tweets(spark):
    entity_lists = [(["#show", "#a", "#b"],), (["#a", "#a"],), (["#c"],)]
    tweets = make_df(spark, "entities array<string>", entity_lists)
    result_df = feed_audits.score_term_candidates(tweets, TermList("#show"))
    assert rows(result_df) == [("#a", 1, 0.5), ("#c", 1, 0)]


def test_upsert_reports_deleted_rows_per_load(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "series"), SERIES_LAYOUT)
    table.replace(make_series_df(spark, [("#a", 10, 1)] * 3))
    entries = [(1, "#a", 4), (1, "#a", 5), (1, "#b", 6), (2, "#a", 2), (2, "#x,y", 1)]
    lines = count_lines(*[(load_id, "recovery", *point) for load_id, *point in entries])
    loaders.upsert_lines(
        make_df(spark, schemas.COUNT_LINES_SCHEMA, lines), table, str(tmp_path)
    )
    reports = BatchLog(str(tmp_path / "reports")).read(
        spark, loaders.UPSERT_REPORT_SCHEMA
    )
    assert rows(reports) == [(1, 3, 3, 3, 2, "OK"), (2, 2, 1, 1, 1, "!!")]
    assert rows(table.read()) == [("#a", 10, 2), ("#b", 10, 6)]


def test_repair_supersedes_older_live_load_that_arrives_later(spark, tmp_path):
    inbox = StreamInputFolder(spark, tmp_path / "inbox", schemas.COUNT_LINES_SCHEMA)
    table_path = str(tmp_path / "series")
    state_dir = str(tmp_path / "state")
    StoredTable(spark, table_path, SERIES_LAYOUT).replace(
        make_series_df(spark, [("#a", 10, 1)] * 2)
    )
    table = StoredTable(spark, table_path, loaders.SERIES_LINEAGE_LAYOUT)
    for entries in (
        [(2, "recovery", "#a", 2), (3, "recovery", "#a", 3), (3, "live", "#a", 4)],
        [(1, "live", "#a", 5), (1, "live", "#x,y", 6)],
    ):
        inbox.add(*count_lines(*entries))
        job = loaders.append_and_repair(inbox.stream(), table, state_dir).catch_up()
    assert rows(table.read()) == [
        ("#a", 10, 3, "recovery", 3),
        ("#a", 10, 4, "live", 3),
    ]
    assert rows(
        job.log("reports").read(
            spark, f"channel string, {loaders.UPSERT_REPORT_SCHEMA}"
        )
    ) == [
        *[("live", 1, 2, 1, 0, 1, "!!"), ("live", 3, 1, 1, 0, 1, "OK")],
        *[("recovery", 2, 1, 1, 2, 1, "OK"), ("recovery", 3, 1, 1, 1, 1, "OK")],
    ]
