"""Tests for stored tables, batch logs, published documents and the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tagtide import frames, schemas
from tagtide.functions.ids import IdSpan, compute_id_spans, in_spans_sql
from tagtide.functions.times import TimeRange
from tagtide.functions.windows import Windows
from tagtide.jobs import archiving, history, loaders
from tagtide.operators.archive import filter_new_rows
from tagtide.sources import text, topics
from tagtide.sources.folders import BatchLog, Folder
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT, TableLayout
from tagtide.sources.stored import StoredTable, read_table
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
)
from tests.inspection import list_data_files, sum_scan_metric

POINTS = [("#a", 10, 1), ("#a", 10, 2), ("#b", 10, 3), ("#b", 4000, 4)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SERIES_LAYOUT).replace(
        make_series_df(spark, POINTS)
    )


@pytest.fixture
def load(spark, table, tmp_path_factory):
    """Return a function that appends points to the table as one streaming loader micro-batch."""
    work_dir = tmp_path_factory.mktemp("loader")
    source = StreamInputFolder(spark, work_dir / "inbox")

    def run(*points):
        source.send(
            *[(0, f"{line_time(time)},{name},{count}") for name, time, count in points]
        )
        loaders.append_lines(source.stream(), table, str(work_dir / "state")).catch_up()

    return run


def test_upsert_replaces_all_rows_for_key_without_rewriting_others(
    spark, table, tmp_path
):
    before = table.read()
    files = list_data_files(tmp_path)
    for _ in range(2):
        table.upsert(make_series_df(spark, [("#a", 10, 9)]))
        assert rows(table.read()) == [("#a", 10, 9), *POINTS[2:]]
    assert rows(before) == POINTS
    assert spark.read.parquet(*map(str, list_data_files(tmp_path) - files)).count() == 2


@pytest.fixture
def interrupt(monkeypatch):
    """Simulate concurrent writers: each callback runs once, between a write's read and commit."""
    original_stage, callbacks = Folder.stage, []

    def stage_and_run_callback(folder, *args, **options):
        staged = original_stage(folder, *args, **options)
        if callbacks and (folder / "editions").exists():
            callbacks.pop()()
        return staged

    monkeypatch.setattr(Folder, "stage", stage_and_run_callback)
    return callbacks.append


def test_upsert_preserves_concurrent_append(spark, table, load, interrupt):
    interrupt(lambda: load(("#c", 10, 5), ("#a", 10, 6)))
    table.upsert(make_series_df(spark, [("#a", 10, 9)]))
    assert rows(table.read()) == [
        ("#a", 10, 6),
        ("#a", 10, 9),
        *POINTS[2:],
        ("#c", 10, 5),
    ]
    table.upsert(make_series_df(spark, [("#b", 10, 8), ("#a", 10, 7)]))
    assert rows(table.read()) == [
        ("#a", 10, 7),
        ("#b", 10, 8),
        POINTS[3],
        ("#c", 10, 5),
    ]


def test_upsert_preserves_consolidated_concurrent_append(spark, table, interrupt):
    interrupt(
        lambda: table.append(make_series_df(spark, [("#a", 10, 6)])).consolidate()
    )
    table.upsert(make_series_df(spark, [("#a", 10, 9)]))
    assert rows(table.read()) == [("#a", 10, 6), ("#a", 10, 9), *POINTS[2:]]


def test_concurrent_upserts_are_both_applied(spark, table, interrupt):
    interrupt(lambda: table.upsert(make_series_df(spark, [("#b", 10, 8)])))
    table.upsert(make_series_df(spark, [("#a", 10, 9)]))
    assert rows(table.read()) == [("#a", 10, 9), ("#b", 10, 8), POINTS[3]]


def test_backfill_preserves_concurrent_append(
    spark, table, interrupt, tmp_path_factory
):
    interrupt(lambda: table.append(make_series_df(spark, [("#c", 10, 5)])))
    archive, time_range = make_archive_df(spark, [(5, tweet(5, "#a"))]), TimeRange(
        at(-60), at(60)
    )
    output = topics.FolderTopic(str(tmp_path_factory.mktemp("lines")))
    history.backfill(archive, time_range, at(0), output, table, Windows.fixed(10))
    assert rows(table.read()) == [("#a", 10, 1), *POINTS[2:], ("#c", 10, 5)]


def test_compaction_preserves_concurrent_append(spark, tmp_path, interrupt):
    tweets = make_archive_df(spark, [(0, "{}"), (1, "{}")])
    first = tweets.filter("id = 1")
    second = tweets.filter("id = 2")
    archive = (
        StoredTable(spark, str(tmp_path), ARCHIVE_LAYOUT).replace(first).append(first)
    )
    interrupt(lambda: archive.append(second))
    archiving.compact(archive)
    assert column(archive.read().select("id")) == [1, 2]


def test_consolidate_preserves_concurrent_load_and_upsert(
    spark, table, load, interrupt
):
    def write_concurrently():
        load(("#c", 20, 2))
        table.upsert(make_series_df(spark, [("#b", 10, 8)]))

    load(("#c", 10, 1))
    table.upsert(make_series_df(spark, [("#a", 10, 9)]))
    interrupt(write_concurrently)
    table.consolidate()
    load(("#c", 30, 3))
    assert len(table.superseded_paths()) == 3
    for path in table.superseded_paths():
        for file in list_data_files(Path(path)):
            file.write_text("not needed")
    updated_points = [("#a", 10, 9), ("#b", 10, 8), POINTS[3]]
    assert rows(table.read()) == [
        *updated_points,
        ("#c", 10, 1),
        ("#c", 20, 2),
        ("#c", 30, 3),
    ]


def test_concurrent_appends_all_succeed(spark, table, interrupt):
    barrier = Barrier(4)
    for _ in range(4):
        interrupt(lambda: barrier.wait(120))
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                table.append, [make_series_df(spark, [("#c", 0, n)]) for n in range(4)]
            )
        )
    assert column(table.read().filter("entity = '#c'").select("frequency")) == [
        0,
        1,
        2,
        3,
    ]


def test_folder_lookups_per_read_do_not_grow_with_batch_count(
    spark, table, load, tmp_path, monkeypatch
):
    def read_and_count_folders():
        init_calls, original_init = [], Folder.__init__
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "__init__",
                lambda *args: init_calls.append(original_init(*args)),
            )
            return StoredTable(spark, str(tmp_path), SERIES_LAYOUT).read().count(), len(
                init_calls
            )

    load(("#c", 0, 0))
    row_count, folder_count = read_and_count_folders()
    for i in range(1, 11):
        load(("#c", 0, i))
    assert read_and_count_folders() == (row_count + 10, folder_count)
    assert [
        path.name for path in tmp_path.glob("rows/streams/*/_spark_metadata/*.compact")
    ] == ["9.compact"]


def test_read_ignores_uncommitted_sink_files(table, load, tmp_path):
    load(("#c", 0, 1))
    (committed,) = list_data_files(tmp_path / "rows/streams")
    committed.with_name("part-left-by-a-lost-task.parquet").write_bytes(
        committed.read_bytes()
    )
    assert rows(table.read()) == [*POINTS, ("#c", 0, 1)]


def test_registered_archive_exposes_rows_from_all_writers_to_sql(spark, tmp_path):
    archive = StoredTable(spark, str(tmp_path / "archive"), ARCHIVE_LAYOUT)
    assert (
        archiving.initialise_archive(archive, "tweets")
        and spark.table("tweets").isEmpty()
    )
    archive.append(make_archive_df(spark, [(0, "{}")])).consolidate()
    archive.append(make_archive_df(spark, [(0, "{}"), (4000, "{}")]).filter("id = 2"))
    source = StreamInputFolder(spark, tmp_path / "inbox")
    source.send((0, tweet(0, id=2)), (0, tweet(0, id=3)))
    archiving.ingest(source.stream(), archive, str(tmp_path / "state")).catch_up()
    assert not archiving.initialise_archive(archive, "tweets")
    assert column(spark.sql("SELECT id FROM tweets")) == [1, 2, 3]
    assert (
        archiving.initialise_archive(archive, "tweets", force=True)
        and spark.table("tweets").isEmpty()
    )


class SmallRowGroups(TableLayout):
    def options(self):
        return super().options() | {"parquet.block.size": "20000"}


def test_lookup_of_mixed_old_and_new_ids_scans_only_matching_row_groups(
    spark, tmp_path
):
    ids_per_second = 1000 << 22
    archive = StoredTable(
        spark, str(tmp_path), SmallRowGroups(*astuple(ARCHIVE_LAYOUT))
    )
    existing_df = make_df(
        spark, schemas.ARCHIVE_SCHEMA, [(n * ids_per_second,) for n in range(40_000)]
    )
    archive.append(existing_df.coalesce(1))
    recent_ids = [n * ids_per_second for n in range(40_000, 40_100)]

    def look_up(*old_ids):
        batch = make_df(spark, "id bigint", [(key,) for key in [*old_ids, *recent_ids]])
        new_ids = column(filter_new_rows(batch, archive.read_ids, ["id"]))
        return new_ids, sum_scan_metric(
            archive.read_ids(compute_id_spans(batch)).select("id"), "numOutputRows"
        )

    # The first ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert look_up(7 * ids_per_second + 1) == ([7 * ids_per_second + 1, *recent_ids], 0)
    new_ids, rows_scanned = look_up(7 * ids_per_second)
    assert new_ids == recent_ids and 0 < rows_scanned < 4000


def test_id_spans_exclude_largest_gaps_and_cover_all_ids(spark):
    ids = [-(2**63), 5, 9, 2**40, 2**50, 2**50 + 2**39, 2**63 - 1, None]
    assert compute_id_spans(make_df(spark, "id bigint", zip(ids)), max_spans=4) == [
        IdSpan(-(2**63), -(2**63), 1),
        IdSpan(5, 2**40, 3),
        IdSpan(2**50, 2**50 + 2**39, 2),
        IdSpan(2**63 - 1, 2**63 - 1, 1),
    ]
    sparse_ids = spark.range(20_000).selectExpr("xxhash64(id) AS id")
    spans = compute_id_spans(sparse_ids)
    assert (
        len(spans) <= 128
        and sparse_ids.filter(in_spans_sql("id", spans)).count() == 20_000
    )


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    failing_df = table.read().selectExpr(
        "entity", "ts", "10 div (frequency - 4) AS frequency"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        getattr(table, write)(failing_df)
    assert rows(table.read()) == POINTS
    getattr(table, write)(make_series_df(spark, [("#c", 0, 1)]))
    assert rows(table.read()) == [*([] if write == "replace" else POINTS), ("#c", 0, 1)]


def test_replayed_append_is_ignored(spark, table):
    for _ in range(2):
        table.append(make_series_df(spark, [("#c", 0, 1)]), "load-7")
    assert rows(table.read()) == [*POINTS, ("#c", 0, 1)]
    assert rows(table.read_appended()) == [("#c", 0, 1)]


def test_consolidate_preserves_rows_and_append_idempotency(spark, table):
    batch = make_series_df(spark, [("#c", 0, 1)])
    table.append(batch, "load-7").consolidate().append(batch, "load-7")
    assert rows(table.read()) == [*POINTS, ("#c", 0, 1)]
    assert len({Path(path).parents[1] for path in table.read().inputFiles()}) == 1


def test_create_preserves_existing_table_unless_forced(table):
    assert not table.create() and rows(table.read()) == POINTS
    assert table.create(force=True) and rows(table.read()) == []


def test_time_range_read_prunes_hourly_partitions(spark, table, tmp_path):
    pruned_df = read_table(
        spark, str(tmp_path), SERIES_LAYOUT, TimeRange(at(3700), at(3800))
    )
    assert sum_scan_metric(pruned_df, "numFiles") == 1 and rows(pruned_df) == POINTS[3:]


def test_plain_parquet_is_read_only(spark, tmp_path):
    path = str(tmp_path / "plain")
    make_series_df(spark, POINTS).write.parquet(path)
    assert rows(read_table(spark, path, SERIES_LAYOUT)) == POINTS
    with pytest.raises(ValueError):
        StoredTable(spark, path, SERIES_LAYOUT).create(force=True)


def test_batch_log_append_is_idempotent_per_tag(spark, tmp_path):
    log = BatchLog(str(tmp_path))
    for tag, size in [("first", 1), ("first", 5), ("second", 2)]:
        log.append(spark.range(size), tag)
    assert column(log.read(spark, "id bigint")) == [0, 0, 1]


def test_text_exports_never_overwrite(spark, tmp_path):
    lines = spark.range(9).selectExpr("string(id) AS line")
    path = tmp_path / "lines"
    text.write_lines(lines, str(path), single_file=True)
    with pytest.raises(PySparkException, match="already exists"):
        text.write_lines(lines.limit(1), str(path))
    assert len(list(path.glob("part-*"))) == 1
    assert text.read_lines(spark, str(path)).count() == 9


def test_publish_replaces_all_existing_documents(spark, tmp_path):
    for documents in (
        [("a/b", "old"), ("gone", "old")],
        [("a/b", "né"), ("007", "new")],
    ):
        text.publish_documents(
            make_df(spark, "name string, body string", documents), str(tmp_path)
        )
    bodies = [
        text.read_document(spark, str(tmp_path), name)
        for name in ("a/b", "007", "gone")
    ]
    assert bodies == ["né", "new", None]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in frames.new_scratch_path(
        spark, "work"
    )


@pytest.mark.parametrize("earlier", [None, "file:/tmp/elsewhere/1"])
def test_configured_checkpoint_dir_is_set_once_and_overrides_existing(earlier):
    checkpoint_dirs = [earlier]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            path.replace("///", "//namenode/") + "/2"
        ),
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    for _ in range(2):
        assert frames.get_shared_dir(session) == "hdfs://namenode/shared/2"
    assert len(checkpoint_dirs) == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        frames.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
