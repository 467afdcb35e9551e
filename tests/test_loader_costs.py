"""Tests that the append loader minimizes parsing and caching while accounting for every line."""

from unittest.mock import patch

from tagtide import schemas
from tagtide.frames import cached
from tagtide.jobs import loaders
from tagtide.operators import loads
from tagtide.sources.folders import read_parquet_stream
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tests.builders import at, column, make_df, line_time, rows
from tests.inspection import get_physical_plan

GOOD, ZEROED = f"{line_time(10)},#a,7", f"{line_time(20)},#a,many"
# Synthetic lines, some deliberately malformed, with duplicate or null IDs.
LINES = [
    (1, 1, GOOD),
    (1, 1, GOOD),
    (2, 1, "noon,#a,7"),
    (2, 1, "noon,#a,7"),
    (None, 2, ZEROED),
    (None, None, None),
    (5, None, ""),
]


def test_loadable_lines_are_parsed_once(spark):
    lines = spark.range(3).selectExpr(
        "id AS line_id", "id AS load_id", "string(id) AS line"
    )
    rlike_count = get_physical_plan(loads.parse_count_lines(lines)).count("RLIKE")
    assert (
        0
        < rlike_count
        == get_physical_plan(loaders._parse_loadable_lines(lines)).count("RLIKE")
    )


def test_audit_counts_all_lines_but_caches_only_skipped_line_text(spark, tmp_path):
    input_rows = [
        (line_id, load_id, "live", at(0), line) for line_id, load_id, line in LINES
    ]
    make_df(spark, schemas.COUNT_LINES_SCHEMA, input_rows).write.parquet(
        str(tmp_path / "lines")
    )
    lines = read_parquet_stream(
        spark, str(tmp_path / "lines"), schemas.COUNT_LINES_SCHEMA
    )
    table = StoredTable(spark, str(tmp_path / "table"), SERIES_LAYOUT)
    cached_lines = []

    def cache_spy(audit_df):
        cached_lines.extend(column(audit_df.select("line").dropna()))
        return cached(audit_df)

    with patch.object(loaders, "cached", cache_spy):
        job = loaders.append_lines(lines, table, str(tmp_path / "state")).catch_up()
    assert rows(table.read()) == [("#a", 10, 7), ("#a", 10, 7), ("#a", 20, 0)]
    assert sorted(rows(job.quarantined()), key=str) == [
        *[(2, "noon,#a,7", "bad_time")] * 2,
        (5, "", "bad_fields"),
        (None, None, "bad_fields"),
    ]
    assert sorted(
        rows(job.log("reports").read(spark, loaders.APPEND_REPORT_SCHEMA)), key=str
    ) == [
        (1, 4, 2, "!!"),
        (2, 1, 1, "OK"),
        (None, 2, 0, "!!"),
    ]
    assert cached_lines == ["", "noon,#a,7", "noon,#a,7"]
