"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tagtide.frames import broadcast_if_small, repartition_small_scan
from tagtide.plans.catalog import analyses
from tagtide.session import temporary_settings
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tests.builders import rows, make_series_df

ANALYSES = analyses()
TWEET_ANALYSES = [
    *[
        "top_entities",
        "top_by_authors",
        "rising_entities",
        "sliding_counts",
        "running_totals",
    ],
    *[
        "extract_entities",
        "feed_health",
        "entity_drivers",
        "group_share_of_voice",
        "entity_peaks",
    ],
    *[
        "series_drift_audit",
        "trend_keywords",
        "entity_cooccurrence",
        "hashtag_suggestion",
    ],
]


@pytest.fixture
def final_plan(spark, capsys, monkeypatch):
    """Return a function that executes a DataFrame and returns its final physical plan,
    preceded by the final plans of any earlier checkpoints."""
    plans = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def capture_plan(executed_df):
        executed_df.explain()
        plans.append(capsys.readouterr().out.split("== Initial Plan ==")[0])

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        capture_plan(df)
        return checkpointed_df

    def execute_and_explain(df):
        df.toArrow()
        capture_plan(df)
        return "\n".join(plans)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return execute_and_explain


@pytest.mark.parametrize("name", TWEET_ANALYSES)
def test_json_is_parsed_once_and_rows_stay_in_jvm(spark, recorded, final_plan, name):
    plan = final_plan(ANALYSES[name](spark, recorded))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_sliding_counts_prune_columns_and_explode_windows_after_last_shuffle(
    spark, recorded, final_plan
):
    plan = final_plan(ANALYSES["sliding_counts"](spark, recorded))
    assert "ReadSchema: struct<tweet_json:string>" in plan
    assert plan.index("explode(sequence(first_slot") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["series_lookup", "search_series", "group_series"])
def test_lookups_scan_series_once(spark, recorded, final_plan, name):
    plan = final_plan(ANALYSES[name](spark, recorded))
    assert plan.count("ReadSchema: struct<entity:string,ts:timestamp") == 1


@pytest.mark.parametrize("name", ["group_series", "latest_top_series"])
def test_chart_entity_filter_is_pushed_down(spark, recorded, final_plan, name):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(ANALYSES[name](spark, recorded))
    assert re.search(r"PushedFilters: \[.*In\(entity", plan)


def test_cutoff_filter_is_applied_before_shuffles(spark, recorded, final_plan):
    plan = final_plan(ANALYSES["window_cutoff"](spark, recorded))
    assert re.search(
        r"Filter .* >= 2024-10-19", plan[plan.rindex("hashpartitioning") :]
    )


def test_rollup_aggregates_before_expanding_rows(spark, recorded, final_plan):
    plan = final_plan(ANALYSES["entity_rollup"](spark, recorded))
    assert plan.count("Expand") == 1 and plan.index("Expand") < plan.rindex(
        "HashAggregate"
    )


def test_leaderboard_limit_is_applied_before_shuffle(spark, recorded, final_plan):
    assert "row_number(), 10, Partial" in final_plan(
        ANALYSES["top_entities"](spark, recorded)
    )


def test_time_range_filter_is_pushed_down(spark, recorded, final_plan):
    plan = final_plan(ANALYSES["archive_scan"](spark, recorded))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(created_at", plan)


def test_upserted_rows_are_not_broadcast_even_when_files_are_small(
    spark, final_plan, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SERIES_LAYOUT)
    table.replace(make_series_df(spark, [("#a", 10, 1), ("#b", 10, 2)]))
    table.upsert(make_series_df(spark, [("#a", 10, 9)]))
    assert "Broadcast" not in final_plan(table.read())
    assert rows(table.read()) == [("#a", 10, 9), ("#b", 10, 2)]


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, final_plan, size, is_broadcast
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(size), max_bytes=160), "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


def test_nested_values_count_toward_broadcast_size(spark, final_plan):
    nested_df = spark.range(1).selectExpr(
        "id", "array(map(1, struct(repeat('x', 999)))) AS heavy"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(nested_df, max_bytes=999), "id"
        )
        assert "BroadcastHashJoin" not in final_plan(joined_df)


def test_scan_with_enough_partitions_is_not_shuffled(spark, final_plan):
    assert "Exchange" not in final_plan(
        repartition_small_scan(spark.range(0, 100, 1, 64))
    )
