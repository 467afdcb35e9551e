"""Helpers for inspecting query plans, scan metrics and output files."""

from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame

from tagtide.session import temporary_settings


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame and sum a file scan metric, such as `numFiles` or `numOutputRows`."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame that has not been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read, including re-reads."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row: tuple) -> tuple:
        counter.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema), counter
