"""Global and per-entity running aggregates that avoid sorting in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tagtide.frames import checkpoint, get_shuffle_partitions
from tagtide.functions.times import MICROS_PER_SECOND, TEN_MINUTES, floor_div_sql

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_preceding_max(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over all preceding rows. The sort key must be unique.

    The table is range-partitioned by `order_by`. Each partition is scanned independently and
    combined with the maximum of the preceding partitions, so only one summary row per partition
    is shuffled to a single task.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    with_partition_id = checkpoint(
        partitioned.withColumn("slice", spark_partition_id())
    )
    preceding_maxima = (
        with_partition_id.groupBy("slice")
        .agg(F.max(value_col).alias("greatest"))
        .selectExpr(
            "slice",
            f"max(greatest) OVER (ORDER BY slice {_PRECEDING_ROWS_FRAME}) AS carried",
        )
    )
    local_max = f"max({value_col}) OVER (PARTITION BY slice ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    return with_partition_id.join(preceding_maxima, "slice").selectExpr(
        *df.columns, f"greatest(carried, {local_max}) AS {output_col}"
    )


def with_entity_running_max(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `value_col` per entity, including the current row and its ties.

    The first `order_by` column must be a time in microseconds. Rows are partitioned by entity and
    ten-minute bucket.
    """
    bucket = expr(floor_div_sql(order_by[0], TEN_MINUTES * MICROS_PER_SECOND))
    bucketed = df.withColumn("slice", bucket).repartition("entity", "slice")
    preceding_max = f"max(greatest) OVER (PARTITION BY entity ORDER BY slice {_PRECEDING_ROWS_FRAME}) AS carried"
    bucket_maxima = bucketed.groupBy("entity", "slice").agg(
        F.max(value_col).alias("greatest")
    )
    local_max = f"max({value_col}) OVER (PARTITION BY entity, slice ORDER BY {', '.join(order_by)})"
    joined = bucketed.join(
        bucket_maxima.selectExpr("entity", "slice", preceding_max), ["entity", "slice"]
    )
    return joined.selectExpr(
        *df.columns, f"greatest(carried, {local_max}) AS {output_col}"
    )
