"""Tests for the series index: lookup results, updates, bucket pruning and shuffle avoidance."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tagtide.jobs.indexing import lookup_counts_as_of, lookup_points_in_ranges
from tagtide.operators.series import deduplicate_points
from tagtide.session import temporary_settings
from tagtide.sources.buckets import entity_bucket
from tagtide.sources.series_index import SeriesIndex, write_time
from tests.builders import at, make_df, rows, make_series_df
from tests.inspection import list_data_files, sum_scan_metric

RNG = random.Random(0)
NAMES = [*["#0", "#1"] * 1000, *(f"#{RNG.randrange(2000)}" for _ in range(1000))]
POINTS = [(name, RNG.randrange(-40, 40) * 900, RNG.randrange(-2, 5)) for name in NAMES]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    return SeriesIndex(spark, path, buckets=8).build(make_series_df(spark, POINTS))


def names(spark, *entities):
    return make_df(spark, "entity string", zip(entities))


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_as_of_lookup_matches_full_scan(spark, index):
    times = [-(10**8), -3600.001, -3600, 0, 0.000001, 899.999, 7200, 10**8]
    requests = [
        (f"#{suffix}", time) for suffix in [*range(300), "A", " 1"] for time in times
    ]
    lookups = make_df(
        spark, "entity string, asked timestamp", [(key, at(t)) for key, t in requests]
    )
    expected = [
        (name, time, *max(prior_points, default=(None, None)))
        for name, time in sorted(requests)
        for prior_points in [
            [(t, c) for key, t, c in POINTS if key == name and t <= time]
        ]
    ]
    assert rows(lookup_counts_as_of(index, lookups, "asked")) == expected


def test_range_lookup_preserves_duplicate_points(spark, index):
    lookups = names(spark, "#0").withColumns(
        {"start": lit(at(0)), "stop": lit(at(3600))}
    )
    expected = sorted(
        point for point in POINTS if point[0] == "#0" and 0 < point[1] <= 3600
    )
    assert (
        rows(lookup_points_in_ranges(index, lookups))
        == expected
        != sorted(set(expected))
    )


def test_small_lookup_prunes_buckets_without_shuffle(spark, index):
    plan = get_final_plan(
        deduplicate_points(index.counted_points_of(names(spark, "#0")))
    )
    assert "SelectedBucketsCount: 1 out of 8" in plan and "Exchange" not in plan


def test_large_lookup_scans_only_matching_buckets(spark, index):
    keys_df = (
        spark.range(5000)
        .selectExpr("concat('#', id) AS entity")
        .filter(entity_bucket(8) < 2)
    )
    assert (
        keys_df.count() > 1000
        and sum_scan_metric(index.points_of(keys_df), "numFiles") == 2
    )


def test_sort_merge_join_shuffles_only_lookup_keys(spark, index):
    keys_df = spark.range(5000).selectExpr("concat('#', id) AS entity")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            deduplicate_points(index.counted_points_of(keys_df)).join(keys_df, "entity")
        )
    (shuffle,) = re.finditer("Exchange hashpartitioning", plan)
    assert "SortMergeJoin" in plan and "FileScan" not in plan[shuffle.end() :]


def test_updates_only_add_files_and_are_visible_to_other_sessions(spark, tmp_path):
    path, initial = str(tmp_path), [
        ("#a", 10, 1),
        ("#a", 10, 1),
        ("#a", 20, 2),
        ("#b", 10, 3),
    ]
    with pytest.raises(FileNotFoundError):
        SeriesIndex(spark, path).points_of(names(spark, "#a"))
    index = SeriesIndex(spark, path, buckets=4).build(make_series_df(spark, initial))
    files = list_data_files(tmp_path)
    index.upsert(make_series_df(spark, [("#a", 10, 7), ("#a", 10, 0)]))
    index.append(make_series_df(spark, [("#a", 10, 4), ("#c", 0, 1)]))
    assert (
        files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path) - files) <= 3
    )
    with pytest.raises(FileExistsError):
        index.build(make_series_df(spark, initial))

    spark.sql(f"DROP TABLE {index.table_name()}")
    result_df = SeriesIndex(spark, path, buckets=99).points_of(
        names(spark, "#a", "#b", "#c")
    )
    assert rows(result_df) == [("#a", 10, 4), ("#a", 10, 7), *initial[2:], ("#c", 0, 1)]


def test_update_is_idempotent_after_partial_write(spark, tmp_path):
    index = SeriesIndex(spark, str(tmp_path), buckets=2).build(
        make_series_df(spark, [("#a", 10, 1)])
    )
    schema = (
        "entity string, ts timestamp, frequency bigint, copies bigint, replaces boolean"
    )
    updates = [
        ("#a", at(10), 5, 1, True),
        ("#a", at(10), 5, 1, False),
        ("#b", at(0), 2, 2, False),
    ]
    changes = make_df(spark, schema, updates)
    written_at = write_time()
    index.update(changes.filter("entity = '#b'"), written_at).consolidate().update(
        changes, written_at
    )
    assert rows(index.points_of(changes)) == [*[("#a", 10, 5)] * 2, *[("#b", 0, 2)] * 2]


def test_consolidate_writes_one_file_per_bucket_and_ignores_aborted_attempt(
    spark, tmp_path
):
    index, keys_df = SeriesIndex(spark, str(tmp_path), buckets=2), names(spark, "#a")
    index.build(make_series_df(spark, [("#a", 10, 1), ("#a", 20, 2)]))
    (initial_dir,) = tmp_path.glob("edition-*")
    (aborted_dir := tmp_path / "edition-0000000002").mkdir()
    index.upsert(make_series_df(spark, [("#a", 10, 3)])).append(
        make_series_df(spark, [("#a", 20, 2)])
    )
    before = index.points_of(keys_df)
    assert sum_scan_metric(before, "numFiles") == 3 and index.superseded_paths() == []

    after = index.consolidate().points_of(keys_df)
    assert rows(after) == rows(before) == [("#a", 10, 3), ("#a", 20, 2), ("#a", 20, 2)]
    assert sum_scan_metric(after, "numFiles") == 1
    assert index.superseded_paths() == [str(initial_dir), str(aborted_dir)]


def test_write_time_increases_when_clock_is_behind():
    future = write_time() + 10**12
    assert write_time(future) == future + 1
