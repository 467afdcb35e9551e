"""Test the live index and its fragments against a Python reference that applies loads sequentially."""

import json
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import schemas
from tagtide.functions.times import HOUR
from tagtide.jobs.fragments import (
    FRAGMENT_LAYOUT,
    publish_fragments,
    read_published_fragments,
)
from tagtide.jobs.indexing import INDEX_REPORT_SCHEMA, keep_index
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import StoredTable
from tests.builders import (
    StreamInputFolder,
    at,
    make_df,
    line_time,
    rows,
    make_series_df,
)
from tests.crashes import crashing_after
from tests.inspection import list_data_files

NAMES = ["#a", "#b", "@c"]
INITIAL_POINTS = [("#a", 10, 1), ("#a", 10, 1), ("#a", HOUR + 10, 2), ("#b", 10, 3)]


class LiveIndexHarness:
    """Runs the indexing job against an index and fragment store seeded with `INITIAL_POINTS`."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox = StreamInputFolder(
            spark, folder / "loads", schemas.COUNT_LINES_SCHEMA
        )
        self.index = SeriesIndex(spark, str(folder / "index"), 2).build(
            make_series_df(spark, INITIAL_POINTS)
        )
        self.store = StoredTable(spark, str(folder / "store"), FRAGMENT_LAYOUT)
        publish_fragments(make_series_df(spark, INITIAL_POINTS), self.store)

    def send(self, lines):
        """Write `(load_id, channel, entity, time, count)` tuples to the input stream as count lines."""
        self.inbox.add(
            *(
                (
                    line_id,
                    load_id,
                    channel,
                    at(0),
                    f"{line_time(time)},{entity},{count}",
                )
                for line_id, (load_id, channel, entity, time, count) in enumerate(
                    lines, self.inbox.size
                )
            )
        )

    def run(self, consolidate_every=0):
        lines_df = self.inbox.stream()
        state_dir = str(self.folder / "state")
        return keep_index(
            lines_df, self.index, state_dir, self.store, consolidate_every
        ).catch_up()

    def assert_hold(self, points):
        entities_df = make_df(self.spark, "entity string", zip(NAMES))
        assert rows(self.index.points_of(entities_df)) == sorted(points)
        expected = defaultdict(list)
        for entity, time, count in sorted(points):
            expected[entity, time + -time % HOUR].append(
                {"time": line_time(time), "count": count}
            )
        published = rows(
            read_published_fragments(self.store).select("entity", "hour_end", "body")
        )
        actual = [
            ((entity, hour_end), json.loads(body))
            for entity, hour_end, body in published
        ]
        assert actual == list(expected.items())


@pytest.fixture
def tables(spark, tmp_path):
    return LiveIndexHarness(spark, tmp_path)


def apply_count_lines(points, lines):
    def get_load_key(line):
        return line[0], line[1] == "live"

    for (_, is_live), load_lines in groupby(
        sorted(lines, key=get_load_key), get_load_key
    ):
        new_points = sorted(line[2:] for line in load_lines)
        if not is_live:
            max_by_key = {point[:2]: point for point in new_points}
            points, new_points = [
                existing for existing in points if existing[:2] not in max_by_key
            ], [*max_by_key.values()]
        points = points + new_points
    return points


def test_each_batch_matches_applying_loads_sequentially(tables):
    rng, points = random.Random(0), INITIAL_POINTS
    choices = (
        range(4),
        ["live", "live", "recovery"],
        NAMES,
        [0, 10, HOUR, HOUR + 10],
        range(3),
    )
    for _ in range(3):
        lines = [tuple(map(rng.choice, choices)) for _ in range(25)]
        tables.send(lines)
        tables.run(consolidate_every=2)
        tables.assert_hold(points := apply_count_lines(points, lines))
    republished_df = publish_fragments(
        make_series_df(tables.spark, points), tables.store
    )
    assert rows(republished_df.select("status").distinct()) == [("kept",)]


@pytest.mark.parametrize(
    ("owner", "method"),
    [(SeriesIndex, "update"), (StoredTable, "append"), (SeriesIndex, "consolidate")],
)
def test_crash_recovery_does_not_lose_or_duplicate_points(tables, owner, method):
    lines = [
        (1, "recovery", "#a", 10, 9),
        *[(2, "live", "#a", 10, 9)] * 2,
        (2, "live", "@c", 0, 4),
    ]
    tables.send(lines)
    with crashing_after(owner, method), pytest.raises(StreamingQueryException):
        tables.run(consolidate_every=1)
    job = tables.run(consolidate_every=1)
    tables.assert_hold(apply_count_lines(INITIAL_POINTS, lines))
    reports = rows(job.log("reports").read(tables.spark, INDEX_REPORT_SCHEMA))
    assert reports == [("live", 2, 3, 3, "OK"), ("recovery", 1, 1, 1, "OK")]


def test_writes_only_changed_fragments(tables):
    files_before = list_data_files(tables.folder / "store")
    tables.send([(1, "live", "#a", 20, 5), (2, "recovery", "#b", 10, 3)])
    tables.run()
    written_df = tables.spark.read.parquet(
        *map(str, list_data_files(tables.folder / "store") - files_before)
    )
    assert rows(written_df.select("entity", "hour_end", "status")) == [
        ("#a", HOUR, "changed")
    ]


def test_invalid_batch_is_quarantined_and_leaves_tables_unchanged(tables):
    # Both invalid records are synthetic: one has a missing field, the other an unknown channel.
    well_formed_line = f"{line_time(0)},#a,1"
    tables.inbox.add(
        (0, 1, "live", at(0), "#a,1"), (1, 1, "Live", at(0), well_formed_line)
    )
    reasons_df = tables.run().quarantined().select("source_id", "reason")
    assert rows(reasons_df) == [(0, "bad_fields"), (1, "bad_channel")]
    tables.assert_hold(INITIAL_POINTS)
