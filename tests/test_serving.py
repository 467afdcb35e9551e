"""Tests for the series cache: parity with a sequential model and selective bucket rewrites."""

import json
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import schemas
from tagtide.functions.times import TimeRange
from tagtide.jobs import serving
from tagtide.operators import caching
from tagtide.operators.lookups import points_of
from tagtide.sources.buckets import BucketedTable, buckets_of
from tagtide.sources.topics import FolderTopic
from tests.builders import (
    StreamInputFolder,
    at,
    column,
    make_df,
    line_time,
    rows,
    make_series_df,
)
from tests.crashes import crashing_after
from tests.inspection import list_data_files

START, STOP = 0, 1500
SPAN = TimeRange(at(START), at(STOP))


class ReferenceCache:
    """In-memory reference model of the cache that processes requests sequentially."""

    def __init__(self):
        self.points = {}
        self.guards = {}
        self.actions = []
        self.documents = {}

    def take(self, series, request_id, time, kind, entities, bounds):
        if kind == "purge":
            self.points |= dict.fromkeys(entities, [])
            self.guards |= dict.fromkeys(entities, time)
            return
        start, stop = bounds or (START, STOP)
        self.documents[request_id] = {"entities": {}}
        for entity in entities:
            cached = [] if bounds else self.points.get(entity, [])
            last_ts, fetched = max(cached)[0] if cached else start, []
            action = (
                "forced"
                if bounds
                else self._action(entity, time, cached and stop - last_ts)
            )
            if action not in ("guarded", "fresh"):
                end_ts = min(stop, time)
                fetched = [
                    (t, c)
                    for key, t, c in series
                    if key == entity and last_ts < t <= end_ts
                ]
                self.points[entity], self.guards[entity] = cached + fetched, time + 30
            served = sorted(
                point for point in cached + fetched if start < point[0] <= stop
            )
            metrics = len(fetched), len(served), sum(count for _, count in served)
            self.actions.append((request_id, entity, action, *metrics))
            records = [
                {"time": line_time(second), "count": count} for second, count in served
            ]
            self.documents[request_id]["entities"][entity] = records

    def _action(self, entity, time, lag):
        if time < self.guards.get(entity, time):
            return "guarded"
        return "loaded" if lag == [] else "extended" if lag > 30 else "fresh"


def make_request_row(request_id, time, kind, entities, bounds):
    iso_bounds = [f"{at(bound):%Y-%m-%dT%H:%M:%SZ}" for bound in bounds or ()]
    return request_id, at(time), kind, entities, *iso_bounds


@pytest.fixture
def cache(spark, tmp_path):
    return serving.open_cache(spark, str(tmp_path / "cache"), buckets=4)


@pytest.fixture
def serve(spark, cache, tmp_path):
    """Return a function that enqueues requests and restarts the job against the given series."""
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.REQUESTS_SCHEMA)
    output = FolderTopic(str(tmp_path / "answers"))

    def run(series, *requests):
        if requests:
            source.add(*[make_request_row(*request) for request in requests])
        fetch_points = partial(points_of, series=make_series_df(spark, series))
        state_dir = f"{tmp_path}/state"
        job = serving.serve_requests(
            source.stream(), fetch_points, cache, SPAN, output, state_dir
        ).catch_up()
        responses = [json.loads(line) for line in column(output.lines(spark))]
        return rows(job.log("actions").read(spark, caching.ACTION_SCHEMA)), responses

    return run


def test_serving_matches_reference_model_across_crash_and_series_changes(cache, serve):
    rng, model, entities = (
        random.Random(5),
        ReferenceCache(),
        ["#a", "#b", "#c", "#d", "#never"],
    )

    def generate_request(request_id):
        bounds = (
            [rng.randrange(-20, 170) * 10 for _ in "ab"]
            if rng.random() < 0.08
            else None
        )
        kind = "purge" if rng.random() < 0.03 else "data"
        time = rng.randrange(-10, 400) * 5
        return request_id, time, kind, rng.sample(entities, rng.randrange(4)), bounds

    def generate_points():
        times = rng.choices(range(-100, 1600, 10), k=250)
        return [(rng.choice(entities[:4]), time, rng.randrange(9)) for time in times]

    requests = sorted(
        map(generate_request, rng.sample(range(900), 900)),
        key=lambda row: (row[1], row[0]),
    )
    for offset in range(0, 900, 300):
        series = generate_points()
        batch = requests[offset : offset + 300]
        for request in batch:
            model.take(series, *request)
        if offset == 300:
            with crashing_after(BucketedTable, "replace"), pytest.raises(
                StreamingQueryException
            ):
                serve(series, *batch)
            batch = []
        actions, responses = serve(series, *batch)
    assert actions == sorted(model.actions)
    assert {row[2] for row in actions} == {
        "forced",
        "guarded",
        "loaded",
        "extended",
        "fresh",
    }
    assert len(responses) == len(model.documents)
    assert {
        response["request_id"]: response["body"] for response in responses
    } == model.documents
    expected = sorted(
        (entity, *point) for entity, points in model.points.items() for point in points
    )
    assert rows(cache.read()["entity", "ts", "frequency"].dropna()) == expected


def test_rejects_invalid_requests_and_rewrites_only_changed_buckets(
    spark, cache, serve, tmp_path
):
    entities = [f"#{i}" for i in range(11)]
    series = [(entity, 10, 1) for entity in entities]
    serve(series, (1, 20, "data", entities[:10], None))
    files = list_data_files(tmp_path / "cache")
    requests = [(2, 30, "data", entities, None), (3, 30, "data", entities[:5], None)]
    requests += [(4, 30, "data", ["#7"], [0]), (5, 50, "data", ["#7"], None)]
    actions, responses = serve(series, *requests)
    assert [response["status"] for response in responses] == [
        "ok",
        "too_many",
        "ok",
        "lone_bound",
        "ok",
    ]
    assert [row[2] for row in actions[10:]] == ["guarded"] * 5 + ["extended"]
    (bucket,) = buckets_of(make_df(spark, "entity string", [("#7",)]), cache.buckets)
    new_files = list_data_files(tmp_path / "cache") - files
    assert {path.parts[-3] for path in new_files} == {f"bucket={bucket}"}


def test_refresh_does_not_rewrite_unchanged_buckets(spark, cache):
    def get_current_files():
        return set(cache.read().inputFiles())

    def refresh(*purged):
        series_df = make_series_df(spark, [*snapshot, ("#0", 20, 2)])
        purged_df = make_df(spark, "entity string", zip(purged))
        return rows(
            serving.refresh_cache(cache, series_df, purged_df, SPAN).filter(
                "origin != 'cached'"
            )
        )

    snapshot = [("#0", 10, 1), *((f"#{i}", STOP, 1) for i in range(1, 20))]
    cache.replace(make_series_df(spark, snapshot))
    before = get_current_files()
    assert refresh() == [("#0", 20, 2, "extended")]
    after = get_current_files()
    assert len(before) == 4 and len(before & after) == 3
    assert refresh("#unknown") == [] and get_current_files() == after
    assert (
        refresh("#1") == [("#1", STOP, 1, "reloaded")]
        and len(cache.superseded_paths()) == 1
    )


def test_purge_can_empty_a_bucket(spark, cache, tmp_path):
    cache.replace(make_series_df(spark, [("#gone", 10, 1)]))
    purged_df = make_df(spark, "entity string", [("#gone",)])
    assert (
        rows(serving.refresh_cache(cache, make_series_df(spark, []), purged_df, SPAN))
        == []
    )
    assert cache.read(before=2).count() == 1
    assert serving.open_cache(spark, str(tmp_path / "cache"), buckets=99).buckets == 4
