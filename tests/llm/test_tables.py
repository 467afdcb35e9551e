"""Tests for intermediate tables materialised in the shared directory."""

import time
from pathlib import Path
from urllib.parse import urlparse

from tagtide.frames import get_shared_dir
from tagtide.llm.tables import chain, store
from tests.builders import rows


def list_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for path in disk_manager.getAllFiles().mkString("\n").split("\n")
        if "/shuffle_" in path
    }


def test_store_cleans_up_only_its_own_shuffle_files(spark):
    unrelated_df = spark.range(10).repartition(2)
    initial_files = list_shuffle_files(spark)
    unrelated_df.collect()
    active_files = list_shuffle_files(spark) - initial_files
    initial_conf = spark.conf.getAll
    stored_df = store(spark.range(100).repartition(3), "numbers")
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files(spark) - initial_files != active_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert active_files and list_shuffle_files(spark) - initial_files == active_files
    assert rows(stored_df) == [(i,) for i in range(100)]
    assert spark.conf.getAll == initial_conf


def test_chain_deletes_only_its_own_intermediate_tables(spark):
    def double_ids(df):
        return store(df, "working").selectExpr("2 * id AS id")

    input_df = store(spark.range(3), "given")
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    initial_paths = set(shared_dir.iterdir())
    result = chain(input_df, [("first", double_ids), ("second", double_ids)])
    assert [
        path.name.split("-")[0] for path in set(shared_dir.iterdir()) - initial_paths
    ] == ["second"]
    assert rows(result) == [(0,), (4,), (8,)] and input_df.count() == 3
