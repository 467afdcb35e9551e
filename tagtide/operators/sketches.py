"""Approximate aggregations using mergeable sketches whose size is bounded at any data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
)

from tagtide.frames import checkpoint, repartition_for_explode
from tagtide.functions.times import HOUR, floor_time, millis_between
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.joins import block_cross_join
from tagtide.operators.spans import explode_runs

# 2^13 registers give distinct counts a standard error of 1.2%; 2^14 theta entries give 0.8%.
HLL_BITS = 13
THETA_BITS = 14

# A count-min row overestimates by more than 1/10,000 of all occurrences with probability at most
# 10,000 / width. The probability that all rows do so is at most (10,000 / width)^depth.
COUNT_MIN_WIDTH = 1 << 16
COUNT_MIN_DEPTH = 4

_SKETCHES_PER_BLOCK = 100


def build_hourly_author_sketches(occurrences: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the authors for each `(entity, hour_start)`."""
    return (
        occurrences.filter("author IS NOT NULL")
        .groupBy("entity", floor_time("ts", HOUR).alias("hour_start"))
        .agg(hll_sketch_agg("author", HLL_BITS).alias("sketch"))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate each entity's hourly and cumulative distinct authors from its hourly sketches."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY entity ORDER BY hour_start)"
    )
    return sketches.selectExpr(
        "entity",
        "hour_start",
        "hll_sketch_estimate(sketch) AS authors",
        f"hll_sketch_estimate({cumulative_sketch}) AS authors_so_far",
    )


def find_heavy_hitters(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the entities that account for at least `min_share` of each hour's occurrences.

    Entities below half of `min_share` are never returned. The hourly frequent-items sketch keeps
    the error well below a quarter of `min_share`, so a threshold of `0.75 * min_share` separates
    the two groups.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(30 / min_share)
    hourly_stats = occurrences.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        expr(f"approx_top_k(entity, {top_k}, {max_items_tracked}) AS heavy"),
        count("*").alias("hour_total"),
    )
    estimates = hourly_stats.selectExpr(
        "hour_start", "inline(heavy) AS (entity, estimate)", "hour_total"
    )
    return estimates.filter(f"estimate >= hour_total * {0.75 * min_share}")


def _count_min_cells() -> Column:
    cells = ", ".join(
        f"{row * COUNT_MIN_WIDTH} + pmod(xxhash64({row}, entity), {COUNT_MIN_WIDTH})"
        for row in range(COUNT_MIN_DEPTH)
    )
    return expr(f"explode(array({cells})) AS cell")


def build_count_min_sketch(occurrences: DataFrame) -> DataFrame:
    """Build a count-min sketch as `(cell, cnt)` rows. Merge sketches by summing `cnt` per cell."""
    return (
        occurrences.select(_count_min_cells())
        .groupBy("cell")
        .agg(count("*").alias("cnt"))
    )


def estimate_counts(entities: DataFrame, count_min: DataFrame) -> DataFrame:
    """Return each entity's count-min `estimate`, an upper bound on its true count."""
    cells = entities.select("entity", _count_min_cells()).join(
        count_min, "cell", "left"
    )
    return cells.groupBy("entity").agg(expr("min(coalesce(cnt, 0)) AS estimate"))


def estimate_delay_percentiles(
    tweets: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate `delay_ms` per arrival hour and percentile `pct`, with a rank error within 0.01%."""
    delay = millis_between("ts", "arrived_at")
    hourly_stats = tweets.groupBy(
        floor_time("arrived_at", HOUR).alias("hour_start")
    ).agg(
        percentile_approx(delay, [pct / 100 for pct in percentiles], 10_000).alias(
            "delays"
        ),
        count("*").alias("tweets"),
    )
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "delays")).alias(
        "pct", "delay_ms"
    )
    return hourly_stats.select("hour_start", percentile_cols, "tweets")


def estimate_distinct_per_window(
    occurrences: DataFrame, windows: Windows = TRENDING_WINDOWS
) -> DataFrame:
    """Compute each window's exact `cnt` and approximate distinct `entities` by merging panes."""
    panes = occurrences.groupBy(*windows.span("ts")).agg(
        count("*").alias("cnt"), hll_sketch_agg("entity", HLL_BITS).alias("sketch")
    )
    # Adjacent panes share most windows, so co-locate them to pre-aggregate before the shuffle.
    return (
        explode_runs(repartition_for_explode(panes, expr("first_slot div 64")), windows)
        .groupBy("window_end")
        .agg(
            F.sum("cnt").alias("cnt"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS entities"),
        )
    )


def estimate_audience_overlap(occurrences: DataFrame, entities: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of `entities`.

    The occurrences are reduced to one theta sketch per entity, and only sketches are compared.
    """
    sketches = (
        occurrences.filter("author IS NOT NULL")
        .join(entities, "entity", "left_semi")
        .groupBy("entity")
        .agg(theta_sketch_agg("author", THETA_BITS).alias("sketch"))
    )
    sketches = checkpoint(sketches)
    left = sketches.toDF("entity_a", "a")
    right = sketches.toDF("entity_b", "b")
    return (
        block_cross_join(left, right, _SKETCHES_PER_BLOCK)
        .filter("entity_a < entity_b")
        .selectExpr(
            "entity_a",
            "entity_b",
            f"theta_sketch_estimate(theta_union(a, b, {THETA_BITS})) AS either_authors",
            "theta_sketch_estimate(theta_intersection(a, b)) AS shared_authors",
        )
    )
