"""DataFrame helpers for checkpointing, caching, broadcasting and repartitioning."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16
_COPIES_PER_ARRAY = 4096


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The session's folder for checkpoints and scratch tables, under `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder: on a cluster the executors could
    not see it, and it would not outlive the loss of a machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory for reuse and to survive executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_aggregate(
    frame: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute one aggregate in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, agg_expr.alias("value")))
    return checkpointed_df, observation.get["value"]


def _estimate_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes, including nested values."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value_sql})"
        case ArrayType():
            element_size_sql = _estimate_size_sql("item", data_type.elementType)
            size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {element_size_sql})"
        case StructType():
            size_sql = " + ".join(
                _estimate_size_sql(f"{value_sql}.`{f.name}`", f.dataType)
                for f in data_type
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _estimate_size_sql(
                f"map_entries({value_sql})", ArrayType(entry_type)
            )
        case _:
            return f"{_BYTES_PER_VALUE}L"
    return f"{_BYTES_PER_VALUE}L + coalesce({size_sql}, 0)"


def checkpoint_and_estimate_size(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and estimate its in-memory size in bytes."""
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return checkpoint_and_aggregate(frame, F.expr(f"zeroifnull(sum({row_size_sql}))"))


def broadcast_if_small(
    frame: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame and hint a broadcast join if its estimated size fits `max_bytes`.

    Larger DataFrames use a sort-merge join, where adaptive execution splits skewed partitions.
    """
    checkpointed_df, size_bytes = checkpoint_and_estimate_size(frame)
    return checkpointed_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block that writes several outputs from it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one partition per core.

    On a cluster the fallback is at least Spark's default, as executors may still be starting.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return (
        num_cores if _is_local(spark) else max(num_cores, int(spark.conf.get(conf_key)))
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores. Skip large and streaming scans."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.isStreaming or 2 * scan_df.rdd.getNumPartitions() > num_cores:
        return scan_df
    return scan_df.repartition(num_cores)


def repartition_for_explode(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition before a step that multiplies rows.

    The partition count is fixed because adaptive execution would coalesce the small input.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def with_column_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With `withColumn`, Catalyst inlines the expression into every filter that it pushes down.
    It does not push filters through a generator.
    """
    return frame.withColumn(name, explode(array(expr)))


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, replacing that column with a 1-based `copy` index."""
    chunk_starts_sql = (
        f"explode(sequence(1L, copies, {_COPIES_PER_ARRAY})) AS first_copy"
    )
    copy_index_sql = f"explode(sequence(first_copy, least(first_copy + {_COPIES_PER_ARRAY - 1}, copies)))"
    chunks_df = counts_df.selectExpr("*", chunk_starts_sql)
    return chunks_df.selectExpr(
        "* EXCEPT (copies, first_copy)", f"{copy_index_sql} AS copy"
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame without the Python worker that `createDataFrame` requires."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def sum_by(keys: list[str], *frames: DataFrame) -> DataFrame:
    """Union DataFrames and sum the non-key columns per key. Missing values count as zero."""
    combined_df = union_all(*frames)
    measure_cols = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in measure_cols]
    )
