"""Salted joins for skewed many-to-many join keys.

Adaptive query execution splits a skewed join by input size, but these joins are skewed in their
output. Each side of a hot key is therefore split into salt buckets (the `*_lane` columns) up
front, and a task joins one left bucket with one right bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tagtide.frames import (
    broadcast_if_small,
    checkpoint,
    repartition_for_explode,
    sum_by,
)

ROWS_PER_SALT_BUCKET = 1000


def join_in_lanes(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two DataFrames using precomputed salt bucket counts.

    Both sides must have the same `left_lanes` and `right_lanes` for each key. Each row is hashed
    to one bucket on its own side and replicated across all buckets of the other side.
    """
    join_keys = [*keys, "left_lane", "right_lane"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.selectExpr(
            "* EXCEPT (left_lanes, right_lanes)",
            f"pmod(xxhash64(*), {side}_lanes) AS {side}_lane",
            f"explode(sequence(0L, {other_side}_lanes - 1)) AS {other_side}_lane",
        )
        return repartition_for_explode(salted, *join_keys)

    joined = (
        add_salt(left, "left", "right")
        .hint("merge")
        .join(add_salt(right, "right", "left"), join_keys)
    )
    return joined.drop("left_lane", "right_lane")


def _lanes(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_lane: int
) -> DataFrame:
    row_counts = sum_by(
        keys,
        left.selectExpr(*keys, "1 AS lefts"),
        right.selectExpr(*keys, "1 AS rights"),
    )
    salt_counts = row_counts.filter("lefts > 0 AND rights > 0").selectExpr(
        *keys,
        f"ceil(lefts / {rows_per_lane}) AS left_lanes",
        f"ceil(rights / {rows_per_lane}) AS right_lanes",
    )
    return broadcast_if_small(salt_counts)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join mostly distinct rows, using one salt bucket per `rows_per_lane` rows of a key."""
    salt_counts = _lanes(left, right, keys, rows_per_lane)
    return join_in_lanes(
        left.join(salt_counts, keys), right.join(salt_counts, keys), keys
    )


def block_cross_join(
    left: DataFrame, right: DataFrame, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Cross join two DataFrames block by block, for reports that need the Cartesian product.

    A task joins one block from each side, so neither side is broadcast or limited in size.
    """
    left, right = (
        checkpoint(side.withColumn("whole", lit(0))) for side in (left, right)
    )
    return salted_join(left, right, ["whole"], rows_per_lane).drop("whole")


def salted_join_with_copies(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join like `salted_join`, allowing any number of duplicate rows on the right side.

    Duplicates would all hash to one salt bucket, and a random salt would change on task retry.
    They are instead collapsed into numbered batches of at most `rows_per_lane` rows and expanded
    after the join.
    """
    salt_counts = _lanes(left, right, keys, rows_per_lane)
    matched_right = right.join(salt_counts, keys)
    batches = (
        matched_right.groupBy(*matched_right.columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {rows_per_lane})) AS packed"
        )
        .withColumn("copies", expr(f"least(copies - packed, {rows_per_lane})"))
    )
    return (
        join_in_lanes(left.join(salt_counts, keys), batches, keys)
        .selectExpr("*", "explode(sequence(1L, copies)) AS copy")
        .drop("packed", "copies", "copy")
    )
