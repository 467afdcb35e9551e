"""Test repeating timers against a reference that processes every arrival sequentially."""

import random

import pytest

from tagtide.operators import deadlines
from tests.builders import make_df, rows

ARRIVALS_SCHEMA = "entity string, arrival bigint, cnt bigint"
PENDING_SCHEMA = "entity string, due bigint"


@pytest.mark.parametrize("per_period", [3, deadlines.ARRIVALS_PER_PERIOD])
def test_deadlines_and_counts_match_sequential_reference(spark, per_period):
    rng = random.Random(0)
    arrival_times = {
        "#dense": sorted(rng.sample(range(-200, 600), 500)),
        "#sparse": [
            0,
            99,
            100,
            350,
            10**9,
            10**9 + 1,
            10**9 + 2,
            10**9 + 3,
            10**9 + 100,
        ],
        "#waiting": [5, 20, 21],
        "#silent": [],
    }
    pending, expected = {"#waiting": 20, "#silent": 7}, []
    for entity, entity_times in arrival_times.items():
        due_times = [pending[entity]] if entity in pending else []
        for time in entity_times:
            if not due_times or time >= due_times[-1]:
                due_times.append(time + 100)
        expected += [
            (entity, due, 2 * sum(time >= due for time in entity_times))
            for due in due_times
        ]
    arrivals_df = make_df(
        spark,
        ARRIVALS_SCHEMA,
        [(name, time, 2) for name in arrival_times for time in arrival_times[name]],
    )
    pending_df = make_df(spark, PENDING_SCHEMA, pending.items())
    deadlines_df = deadlines.compute_timer_deadlines(
        arrivals_df, pending_df, 100, per_period
    )
    assert rows(
        deadlines.count_arrivals_from_deadlines(arrivals_df, deadlines_df, 100)
    ) == sorted(expected)


def test_arrivals_collected_per_entity_stay_bounded_as_volume_grows(spark):
    def count_collected_arrivals(step):
        arrivals_df = spark.range(0, 1_000_000, step).selectExpr(
            "'#hot' AS entity", "id AS arrival"
        )
        earliest_df = deadlines.get_earliest_arrivals(
            arrivals_df, make_df(spark, PENDING_SCHEMA, [("#hot", 0)]), 100_000
        )
        return earliest_df.selectExpr("size(leads)").first()[0]

    assert (
        count_collected_arrivals(100)
        == count_collected_arrivals(10)
        == 10 * deadlines.ARRIVALS_PER_PERIOD
    )
