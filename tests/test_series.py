"""Tests for time series lookups, gap filling and cache refresh."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from tagtide.functions.times import TimeRange
from tagtide.operators import documents, lookups, series
from tagtide.operators.joins import salted_join, salted_join_with_copies
from tagtide.operators.ordering import with_preceding_max
from tests.builders import at, column, make_df, rows, make_series_df

LOOKUPS_SCHEMA = "number int, entity string, start timestamp, stop timestamp"


def span(start, stop):
    return TimeRange(at(start), at(stop))


def test_time_range_excludes_start_and_includes_stop(spark):
    points = make_series_df(
        spark, [("#a", 0, 1), ("#a", 10, 2), ("#A", 10, 3), ("#a", 11, 4)]
    )
    assert rows(series.get_sorted_points(points, span(0, 10), "#a")) == [("#a", 10, 2)]


def test_interpolation_starts_from_zero_and_truncates_values(spark):
    points = make_series_df(spark, [("#a", 30, 10), ("#a", 60, 3)])
    filled_rows = rows(series.interpolate(points, span(0, 275)))
    assert [point[1:3] for point in filled_rows] == list(
        zip(range(10, 61, 10), [0, 5, 10, 7, 5, 3])
    )


def test_trailing_zero_fill_skips_most_recent_windows(spark):
    points = make_series_df(spark, [("#a", 60, 3)])
    assert rows(series.zero_tail(points, span(0, 275))) == [
        ("#a", 60, 3, False),
        ("#a", 70, 0, True),
        ("#a", 80, 0, True),
    ]


def test_cached_series_is_extended_only_when_lag_exceeds_thirty_seconds(spark):
    snapshot_df = make_series_df(
        spark, [("#fresh", 70, 1), ("#stale", 69, 1), ("#purged", 70, 1)]
    )
    stored_df = make_series_df(
        spark, [(entity, 80, 2) for entity in ("#fresh", "#stale", "#purged", "#new")]
    )
    purged_df = make_df(spark, "entity string", [("#purged",), (None,)])
    assert rows(
        series.refresh(snapshot_df, stored_df, purged_df, span(0, 100)).drop(
            "frequency"
        )
    ) == [
        ("#fresh", 70, "cached"),
        ("#new", 80, "reloaded"),
        ("#purged", 80, "reloaded"),
        ("#stale", 69, "cached"),
        ("#stale", 80, "extended"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_unmatched_lookup_returns_exactly_one_null_row(spark, broadcast_bytes):
    points = make_series_df(
        spark, [("#a", 10, 1), *[("#a", 50, 2)] * 2500, ("#a", 4000, 3)]
    )
    gap_bounds = (at(20), at(30))
    reversed_bounds = (at(4000), at(10))
    wide_bounds = (at(10), at(4000))
    requests = [
        (1, "#a", *gap_bounds),
        (2, "#a", *reversed_bounds),
        (3, "#a", *wide_bounds),
        (4, "#b", None, None),
    ]
    assert rows(
        lookups.fetch_ranges(
            make_df(spark, LOOKUPS_SCHEMA, requests), points, broadcast_bytes
        )
    ) == [
        (1, "#a", None, None),
        (2, "#a", None, None),
        *[(3, "#a", 50, 2)] * 2500,
        (3, "#a", 4000, 3),
        (4, "#b", None, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_documents_escape_names_and_keep_duplicate_points_in_order(
    spark, broadcast_bytes
):
    entity = '#"\n]'
    points = make_series_df(
        spark, [(entity, 3600, 1), (entity, 0, 10), (entity, 0, 9), (entity, 0, 9)]
    )
    requests = make_df(
        spark, LOOKUPS_SCHEMA, [(1, entity, None, None), (1, "#none", None, None)]
    )
    documents_df = documents.build_series_documents(
        requests, points, "number", broadcast_bytes
    )
    [(_, entity_count, point_count, body)] = rows(documents_df)
    points_by_entity = json.loads(body)["entities"]
    assert (entity_count, point_count, points_by_entity["#none"]) == (2, 4, [])
    assert [point["count"] for point in points_by_entity[entity]] == [9, 9, 10, 1]


def test_search_is_literal_unless_normalised(spark):
    requests = make_df(
        spark,
        "request_id int, kind string, search_text string",
        [(1, "search", "#Tag, @a_b x")],
    )
    assert column(lookups.extract_searched_entities(requests).select("entity")) == [
        "#Tag",
        "@a",
    ]
    assert column(
        lookups.extract_searched_entities(requests, True).select("entity")
    ) == ["#tag", "@a_b"]


@pytest.mark.parametrize("join", [salted_join, salted_join_with_copies])
def test_salted_join_matches_unsalted_join(spark, join):
    left = spark.range(300).selectExpr(
        "if(id < 200, 0, id % 7) AS key", "id % 150 AS a"
    )
    right = spark.range(200).selectExpr(
        "nullif(id % 8, 3) AS key", "least(id, 20) AS b"
    )
    assert rows(join(left, right, ["key"], rows_per_lane=10)) == rows(
        left.join(right, "key")
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    # Use a computed join key because the optimizer would constant-fold a literal out of the join.
    duplicates_df = spark.range(60_000).selectExpr(
        "id div 60000 AS id", "'same' AS value"
    )
    joined_df = salted_join_with_copies(spark.range(1), duplicates_df, ["id"])
    partition_sizes = column(
        joined_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_running_max_carries_across_partitions(spark):
    values = [None, 3, 1, None, 8, 2, 2, 5, None, 1, 9, 0]
    indexed_df = make_df(spark, "number int, value int", enumerate(values))
    expected = [
        (
            index,
            max((value for value in values[:index] if value is not None), default=None),
        )
        for index in range(len(values))
    ]
    assert (
        rows(with_preceding_max(indexed_df, ["number"], "value", "best").drop("value"))
        == expected
    )
