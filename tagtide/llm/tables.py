"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, xxhash64

from tagtide.frames import checkpoint, new_scratch_path, get_shuffle_partitions
from tagtide.session import temporary_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_chain_scratch_tables: ContextVar[list[str]] = ContextVar("stored_in_chain")


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch directory and read it back.

    Like a checkpoint, the result survives executor loss, but it is also compressed and supports
    column pruning. Upstream shuffle files are never read again, so Spark is configured to delete
    them immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    _chain_scratch_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def _drop_old_scratch_tables(spark: SparkSession) -> None:
    """Delete all but the latest scratch table written by the current `chain` call."""
    scratch_paths = _chain_scratch_tables.get()
    while len(scratch_paths) > 1:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_paths.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def chain(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply named transformations in order, materialising the result of each.

    After each step, the earlier scratch tables written during this call are deleted.
    """
    token = _chain_scratch_tables.set([])
    try:
        for name, step in steps:
            rows = store(step(rows), name)
            _drop_old_scratch_tables(rows.sparkSession)
    finally:
        _chain_scratch_tables.reset(token)
    return rows


def parts(total: int, partition_size: int) -> int:
    """Return the number of partitions needed for `total` items, with a minimum of one."""
    return max(1, -(-total // partition_size))


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most `max_rows` rows by key hash, so the result is independent of partitioning.

    Rows are prefiltered to about twice the sample size, so the input to the final task does not
    grow with the number of partitions.
    """
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    key_hash = xxhash64(*keys, lit("sample"))
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def with_row_index(rows: DataFrame, sort_key: Column, index_col: str) -> DataFrame:
    """Add a zero-based index by a unique sort key. Only partition counts go to a single task."""
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), sort_key
    )
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("slice", spark_partition_id())
    )
    partition_offset = (
        F.sum("count").over(Window.orderBy("slice")) - col("count")
    ).alias("before")
    offsets_df = (
        checkpointed_df.groupBy("slice").count().select("slice", partition_offset)
    )
    local_index = row_number().over(Window.partitionBy("slice").orderBy(sort_key)) - 1
    global_index = (col("before") + local_index).alias(index_col)
    return checkpointed_df.join(offsets_df, "slice").select(*rows.columns, global_index)
