"""Tests for gap-filled charts of any length and the hourly fragment store against plain Python."""

import json
import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from tagtide import schemas
from tagtide.functions.times import HOUR, TimeRange
from tagtide.jobs import dashboard
from tagtide.jobs.fragments import (
    FRAGMENT_LAYOUT,
    export_chart_fragments,
    publish_fragments,
)
from tagtide.operators import charts, documents
from tagtide.operators.charts import FillOptions
from tagtide.plans.event import EVENT_RANGE
from tagtide.sources.stored import StoredTable
from tests.builders import at, make_df, line_time, rows, make_series_df
from tests.crashes import crashing_after
from tests.inspection import with_read_counter, list_data_files

DAY = 24 * HOUR
FILL_GAPS_AND_TAIL = FillOptions(gaps=True, tail=True)
LOOKUPS_SCHEMA = "number int, entity string, start timestamp, stop timestamp"


def reference_chart(points, entity, start, stop, fill_options):
    """Return an entity's sorted `(second, count)` points and the number of stored points."""
    stored = sorted(
        (math.floor(t), c)
        for key, t, c in points
        if key == entity and start < t <= stop
    )
    origin = math.floor(start) // 10 * 10 + 10
    chart = stored
    if fill_options.gaps and stored:
        knots = [(origin, 0)] * (stored[0][0] > origin) + stored
        chart = []
        for (t0, c0), (t1, c1) in pairwise(knots):
            slope = Fraction(c1 - c0, t1 - t0 or 1)
            chart += [
                (t0, c0),
                *((t, int(c0 + slope * (t - t0))) for t in range(t0 + 10, t1, 10)),
            ]
        chart.append(knots[-1])
    tail_times = range(
        stored[-1][0] + 10 if stored else origin, math.floor(stop) // 10 * 10 - 180, 10
    )
    return chart + [(t, 0) for t in tail_times if fill_options.tail], len(stored)


def as_json(chart):
    return (
        "["
        + ",".join(f'{{"time":"{line_time(t)}","count":{c}}}' for t, c in chart)
        + "]"
    )


@pytest.mark.parametrize(
    "filling",
    [FillOptions(), FillOptions(gaps=True), FillOptions(tail=True), FILL_GAPS_AND_TAIL],
)
def test_ordered_fragments_match_reference_chart(spark, filling):
    rng = random.Random(3)

    def random_time():
        return rng.randrange(-1, 6) * HOUR + rng.choice(
            [0, 0, 0.5, -0.5, 1, -7, 10, 13, 1800]
        )

    points = [
        (f"#{rng.choice('aab')}", random_time(), rng.randrange(-9, 99))
        for _ in range(30)
    ]
    points += points[:5]
    lookups = [
        (lookup_id, f"#{rng.choice('abc')}", random_time(), random_time())
        for lookup_id in range(80)
    ]
    lookups_df = make_df(
        spark, LOOKUPS_SCHEMA, [(*row[:2], *map(at, row[2:])) for row in lookups]
    )
    actual = rows(
        charts.chart_fragments(
            lookups_df, make_series_df(spark, points), "number", filling
        )
    )
    for lookup_id, *lookup in lookups:
        chart, stored_count = reference_chart(points, *lookup, filling)
        fragments = [row for row in actual if row[0] == lookup_id]
        hour_ends = sorted({math.ceil(t / HOUR) * HOUR for t, _ in chart})
        hourly_buckets = [
            [point for point in chart if end - HOUR < point[0] <= end]
            for end in hour_ends
        ]
        assert [(row[2], row[3], row[5], row[6]) for row in fragments] == [
            (end, len(bucket), sum(c for _, c in bucket), as_json(bucket))
            for end, bucket in zip(hour_ends, hourly_buckets)
        ]
        assert sum(row[4] for row in fragments) == len(chart) - stored_count


def test_exports_documents_for_month_and_year_long_requests(spark, tmp_path):
    points = [("#a", 30, 4), ("#a", 20 * DAY + 3, 10**6), ("#b", -5, 1)]
    cases = [
        (["#a", "#b"], 32 * DAY),
        ([], 32 * DAY),
        (["#a"], 365 * DAY),
        (None, 3000 * DAY),
    ]
    requests = [
        (
            request_id,
            at(0),
            "data",
            entities,
            *(f"{at(bound):%Y-%m-%dT%H:%M:%SZ}" for bound in (0, stop)),
        )
        for request_id, (entities, stop) in enumerate(cases)
    ]
    requests = make_df(spark, schemas.REQUESTS_SCHEMA, requests)
    path = str(tmp_path)
    dashboard.export_filled_charts(
        requests, make_series_df(spark, points), EVENT_RANGE, FILL_GAPS_AND_TAIL, path
    )
    responses = rows(
        dashboard.read_responses(spark, f"{path}/answers", dashboard.CHART_SCHEMA)
    )
    for response, (entities, stop) in zip(responses, cases, strict=True):
        expected = {
            entity: reference_chart(points, entity, 0, stop, FILL_GAPS_AND_TAIL)
            for entity in entities or []
        }
        counts = [count for chart, _ in expected.values() for _, count in chart]
        stored_count = sum(size for _, size in expected.values())
        assert response[1:5] == (
            len(expected),
            len(counts),
            len(counts) - stored_count,
            sum(counts),
        )
        members = ",".join(
            f'"{entity}":{as_json(chart)}' for entity, (chart, _) in expected.items()
        )
        matches_expected = response[5] == f'{{"entities":{{{members}}}}}'
        assert matches_expected
    assert (
        spark.read.parquet(f"{path}/fragments")
        .selectExpr("max(point_count)")
        .first()[0]
        == 360
    )


def test_oversized_chart_gets_null_document_without_affecting_others(spark):
    lookups_df = make_df(
        spark, LOOKUPS_SCHEMA, [(1, "#a", at(0), at(200)), (2, "#a", at(0), at(DAY))]
    )
    fragments = charts.chart_fragments(
        lookups_df, make_series_df(spark, []), "number", FILL_GAPS_AND_TAIL
    )
    assert rows(
        charts.build_documents_from_fragments(
            lookups_df, fragments, "number", largest_value=1000
        )
    ) == [
        (1, 1, 1, 1, 0, f'{{"entities":{{"#a":{as_json([(10, 0)])}}}}}'),
        (2, 1, 8621, 8621, 0, None),
    ]


@pytest.mark.parametrize(("largest_value", "passes"), [(10**6, 1), (30_000, 2)])
def test_fragment_sizes_are_scanned_only_if_chart_may_exceed_limit(
    spark, largest_value, passes
):
    # Cover a duplicate key, a null key, a null entity and a range that ends before it starts.
    edge_cases = [
        (2, "#a", 0, HOUR),
        (2, "#a", 0, HOUR),
        (None, "#a", 0, 200),
        (3, None, 0, 9),
    ]
    lookups = [(1, "#a", HOUR - 5, 3 * HOUR + 5), *edge_cases, (4, "#a", DAY, 0)]
    lookups_df = make_df(
        spark, LOOKUPS_SCHEMA, [(*row[:2], *map(at, row[2:])) for row in lookups]
    )
    series = make_series_df(spark, [("#a", 30, 4), ("#a", 30, 4), ("#a", HOUR, 1)])
    fragments = charts.chart_fragments(
        lookups_df, series, "number", FILL_GAPS_AND_TAIL
    ).checkpoint()
    max_fragment_bytes, fragment_count = fragments.selectExpr(
        "max(octet_length(body))", "count(*)"
    ).first()
    tracked_df, read_counter = with_read_counter(fragments)
    actual = rows(
        charts.build_documents_from_fragments(
            lookups_df, tracked_df, "number", largest_value, max_fragment_bytes
        )
    )
    assert read_counter.value == passes * fragment_count
    assert actual == rows(
        charts.build_documents_from_fragments(
            lookups_df, fragments, "number", largest_value
        )
    )
    assert any(row[5] is None for row in actual) == (passes == 2)


def test_export_without_fragments_writes_empty_responses(spark, tmp_path):
    request_rows = [(1, at(0), "data", None), (2, at(0), "data", [None])]
    requests = make_df(spark, schemas.REQUESTS_SCHEMA, request_rows)
    dashboard.export_filled_charts(
        requests,
        make_series_df(spark, []),
        EVENT_RANGE,
        FILL_GAPS_AND_TAIL,
        str(tmp_path),
    )
    responses = dashboard.read_responses(
        spark, f"{tmp_path}/answers", dashboard.CHART_SCHEMA
    )
    assert rows(responses) == [
        (request_id, 0, 0, 0, 0, '{"entities":{}}') for request_id in (1, 2)
    ]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_pages_without_text_preserve_points(spark, max_bytes):
    lookups_df = make_df(spark, LOOKUPS_SCHEMA, [(1, "#a", at(0), at(DAY))])
    series = make_series_df(spark, [("#a", 30, 4), ("#a", 30, 4), ("#a", 10, 1)])
    pages = documents.join_hourly_pages(
        lookups_df, series, "number", max_bytes, with_text=False
    )
    assert "text" not in pages.schema.simpleString()
    assert rows(pages.selectExpr("inline(points)")) == [(10, 1, 1), (30, 4, 2)]


@pytest.fixture
def store(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "store"), FRAGMENT_LAYOUT)


def collect_statuses(published_df):
    return rows(published_df.select("entity", "hour_end", "status"))


INITIAL_POINTS = [
    ("#a", 0, 1),
    ("#a", 0.000001, 2),
    ("#a", HOUR, 3),
    ("#b", 10, 1),
    ("#c", 10, 1),
]
UPDATED_POINTS = [
    *INITIAL_POINTS[:3],
    ("#a", HOUR + 1, 5),
    ("#b", 10, 1),
    ("#b", 10, 1),
]
EXPECTED_STATUSES = [
    ("#a", 0, "kept"),
    ("#a", HOUR, "kept"),
    ("#a", 2 * HOUR, "new"),
    ("#b", HOUR, "changed"),
]


def test_publish_writes_only_changed_fragments(spark, store, tmp_path):
    initial_df = publish_fragments(make_series_df(spark, INITIAL_POINTS), store)
    assert {row[2] for row in collect_statuses(initial_df)} == {"new"}
    initial_files = list_data_files(tmp_path)
    assert (
        collect_statuses(
            publish_fragments(make_series_df(spark, UPDATED_POINTS), store)
        )
        == EXPECTED_STATUSES
    )
    written_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path) - initial_files)
    )
    assert collect_statuses(written_df) == [
        *EXPECTED_STATUSES[2:],
        ("#c", HOUR, "withdrawn"),
    ]
    paths_before_rerun = set(tmp_path.rglob("*"))
    rerun_df = publish_fragments(make_series_df(spark, UPDATED_POINTS[::-1]), store)
    assert {row[2] for row in collect_statuses(rerun_df)} == {"kept"}
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert ("#c", HOUR, "new") in collect_statuses(
        publish_fragments(make_series_df(spark, INITIAL_POINTS), store)
    )


def test_publish_with_time_range_leaves_other_hours_unchanged(spark, store):
    publish_fragments(make_series_df(spark, INITIAL_POINTS), store)
    time_range = TimeRange(at(HOUR + 50), at(HOUR + 60))
    assert (
        collect_statuses(
            publish_fragments(make_series_df(spark, UPDATED_POINTS), store, time_range)
        )
        == EXPECTED_STATUSES[2:3]
    )
    assert store.read().count() == 5


def test_interrupted_publish_completes_on_retry(spark, store):
    publish_fragments(make_series_df(spark, INITIAL_POINTS), store)
    with crashing_after(StoredTable, "append"), pytest.raises(ConnectionError):
        publish_fragments(make_series_df(spark, UPDATED_POINTS), store)
    published_df = publish_fragments(make_series_df(spark, UPDATED_POINTS), store)
    assert [row[3] for row in rows(published_df)] == [1, 2, 1, 2]


def test_exports_multi_month_chart_in_order_from_stored_fragments(
    spark, store, tmp_path
):
    points = [
        *[("#a", 13, 7)] * 2,
        ("#a", HOUR + 0.5, 1),
        ("#a", HOUR, 2),
        ("#b", 9 * DAY, 5),
    ]
    publish_fragments(make_series_df(spark, [*points, ("#c", 20, 1)]), store)
    entities_df, bounds = make_df(
        spark, "entity string", zip(["#b", "#a", "#a", None])
    ), (5, 40 * DAY)
    export_chart_fragments(
        entities_df,
        store,
        TimeRange(*map(at, bounds)),
        FILL_GAPS_AND_TAIL,
        str(tmp_path / "chart"),
    )
    files = sorted(tmp_path.glob("chart/part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1 and records[0]["hour_end"] == line_time(HOUR)
    actual = [
        (record["entity"], *point.values())
        for record in records
        for point in record["body"]
    ]
    matches_expected = actual == [
        (entity, line_time(second), count)
        for entity in ("#a", "#b")
        for second, count in reference_chart(
            points, entity, *bounds, FILL_GAPS_AND_TAIL
        )[0]
    ]
    assert matches_expected
