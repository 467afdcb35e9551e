"""Sliding-window sums using a sweep line, which avoids shuffling one row per window.

An occurrence belongs to a *span* of consecutive windows, `first_slot` to `last_slot` (60 by
default). Instead of one row per window, a span is encoded as a positive delta at its start and a
negative delta after its end. A running sum of the deltas gives *runs*: spans in which an entity's
sums are constant. Runs can be ranked, compared and filtered before being exploded into windows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagtide.frames import repartition_for_explode
from tagtide.functions.times import floor_div_sql
from tagtide.functions.windows import Windows

# Running sums restart after this many windows, spreading hot entities across tasks to limit skew.
SWEEP_SLOTS = 1024


def split_into_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans at every multiple of `block_size` slots and add each segment's `block` index."""
    blocks = f"sequence({floor_div_sql('first_slot', block_size)}, {floor_div_sql('last_slot', block_size)})"
    return spans.selectExpr("*", f"explode({blocks}) AS block").selectExpr(
        "* EXCEPT (first_slot, last_slot)",
        f"greatest(first_slot, block * {block_size}) AS first_slot",
        f"least(last_slot, (block + 1) * {block_size} - 1) AS last_slot",
    )


def sum_spans(spans: DataFrame, *weight_cols: str) -> DataFrame:
    """Sum overlapping `(entity, first_slot, last_slot, *weight_cols)` spans into disjoint runs.

    Empty spans and runs whose sums are all zero are dropped. Identical spans are pre-aggregated
    before the shuffle, so the work per entity scales with time covered rather than row count.
    """
    merged = (
        spans.filter("first_slot <= last_slot")
        .groupBy("entity", "first_slot", "last_slot")
        .agg(*[expr(f"sum({name}) AS {name}") for name in weight_cols])
    )
    increments = ", ".join(weight_cols)
    decrements = ", ".join(f"-{name}" for name in weight_cols)
    deltas = repartition_for_explode(
        split_into_blocks(merged, SWEEP_SLOTS), "entity", "block"
    ).selectExpr(
        "entity",
        "block",
        f"stack(2, first_slot, {increments}, last_slot + 1, {decrements}) AS (slot, {increments})",
    )
    window_spec = "PARTITION BY entity, block ORDER BY slot"
    runs = deltas.selectExpr(
        "entity",
        "slot AS first_slot",
        f"lead(slot) OVER ({window_spec}) - 1 AS last_slot",
        *[
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in weight_cols
        ],
    )
    has_nonzero_weight = " OR ".join(f"{name} != 0" for name in weight_cols)
    return runs.filter(f"first_slot <= last_slot AND ({has_nonzero_weight})")


def explode_runs(runs: DataFrame, windows: Windows) -> DataFrame:
    """Explode each run into one row per window, replacing the slot columns with `window_end`."""
    slots = runs.selectExpr(
        "* EXCEPT (first_slot, last_slot)",
        "explode(sequence(first_slot, last_slot)) AS slot",
    )
    return slots.select(windows.end("slot").alias("window_end"), "*").drop("slot")
