"""Tests that timer jobs avoid redundant scans while producing correct counts."""

from tagtide.functions.times import MICROS_PER_SECOND
from tagtide.functions.windows import Windows
from tagtide.jobs import timed
from tagtide.operators import deadlines, ticks
from tagtide.sources.topics import FolderTopic
from tagtide.streaming import timers
from tests.builders import StreamInputFolder, at, column, make_df, rows, tweet
from tests.inspection import with_read_counter, get_physical_plan

ARRIVALS_SCHEMA = (
    "entity string, arrival bigint, cnt bigint, first_slot bigint, last_slot bigint"
)
PENDING_SCHEMA = "entity string, due bigint, cnt bigint, slot bigint"


def test_feed_is_read_once_and_counts_duplicate_and_malformed_records(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox")
    # Synthetic records: a duplicate tweet with the same ID, a null payload and malformed JSON.
    payloads = [tweet(1, "#a"), tweet(1, "#a"), None, "{"]
    source.add(*[(7, at(1), None, payload) for payload in payloads])
    outputs = [FolderTopic(str(tmp_path / name)) for name in ("counts", "totals")]
    state_dir = str(tmp_path / "state")
    job = timed.timed_publishing(
        source.stream(), *outputs, state_dir, Windows(20, 10), 10
    ).drain()
    assert rows(job.log("reports").read(spark, ticks.TICK_REPORT_SCHEMA)) == [
        (10, 4, 0, 0, 4),
        (20, 0, 2, 2, 0),
    ]
    assert job.quarantined().count() == 2
    assert column(
        job.pace().filter("stage = 'intake'").selectExpr("sum(input_rows)")
    ) == [4]


def test_pending_counts_are_merged_before_blocks_are_exploded(spark):
    arrivals = make_df(
        spark, ARRIVALS_SCHEMA, [*[("#a", 5, 1, -2, -1)] * 2, ("#a", 9, 7, -2, -2)]
    )
    state = [("#a", -1, [None] * 17 + [8, 9, 15])]
    state = make_df(spark, "entity string, block bigint, dues array<bigint>", state)
    # Covers an updated window, another in the same block, a separate deadline and an idle entity.
    pending = [
        ("#a", 9, 10, -2),
        ("#a", 8, 20, -3),
        ("#a", 30, 40, -1),
        ("#b", 6, 3, 0),
    ]
    timer_kind = timers.early_counts(
        arrivals, Windows(20, 10), 10, None, FolderTopic("unused")
    )
    updates_df = arrivals.unionByName(state, allowMissingColumns=True)
    result_df = timer_kind.advance(updates_df, make_df(spark, PENDING_SCHEMA, pending))
    plan = get_physical_plan(result_df)
    assert rows(result_df.select("entity", "slot", "due", "cnt")) == [
        ("#a", -3, 8, 20),
        ("#a", -2, 9, 12),
        ("#a", -1, 15, 2),
        ("#a", -1, 30, 40),
        ("#b", 0, 6, 3),
    ]
    assert "Exchange" not in plan[: plan.index("posexplode")]


def test_tick_sums_read_each_timer_once(spark):
    deadlines_df = make_df(
        spark,
        "due bigint",
        [(second * MICROS_PER_SECOND,) for second in (25, 25, 30, 61)],
    )
    (counts, reads), prior_sums = with_read_counter(deadlines_df), make_df(
        spark, ticks.TICK_SUMS_SCHEMA, [(0, 9, 0, 0, 0)]
    )
    timers_by_kind = {"counts": counts, "totals": deadlines_df.filter("false")}
    assert rows(
        ticks.update_tick_sums(
            prior_sums, timers_by_kind, 0, 50 * MICROS_PER_SECOND, 10, 20
        )
    ) == [
        (0, 9, 0, 0, 2),
        (1, 0, 0, 0, 3),
        (2, 0, 2, 0, 1),
        (3, 0, 1, 0, 0),
        (4, 0, 0, 0, 1),
    ]
    assert reads.value == 4


def test_hot_key_iterations_do_not_rescan_other_entities(spark):
    records = [
        *(("#busy", time) for time in range(0, 1000, 7)),
        ("#quiet", 0),
        (None, 0),
    ]
    arrivals, reads = with_read_counter(
        make_df(spark, "entity string, arrival bigint", records)
    )
    pending = make_df(spark, "entity string, due bigint", [])
    result_df = deadlines.compute_timer_deadlines(arrivals, pending, 100, per_period=1)
    hot_key_deadlines = [("#busy", start + 100) for start in range(0, 1000, 105)]
    assert set(rows(result_df)) == {*hot_key_deadlines, ("#quiet", 100), (None, 100)}
    assert reads.value <= 3 * len(records)
