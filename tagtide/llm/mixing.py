"""Mix sources to target weights by balanced sampling with the cube method.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. The cube method (Deville and Tillé, "Efficient Balanced Sampling", 2004) rounds
these inclusion probabilities to 0 or 1 with a random walk that preserves the source's expected word
and document counts. The flight phase runs in groups (the `lane` column) of bounded size, regardless
of source size. Each group leaves at most two documents undecided. These are regrouped for another
flight phase, until the landing phase resolves the last two of each source.

A document may be too long for its group to balance, leaving a large error after the landing phase.
The source's shorter documents are then resampled with probabilities adjusted to offset that error.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.frames import (
    broadcast_if_small,
    checkpoint,
    repartition_for_explode,
    sum_by,
    union_all,
)
from tagtide.llm.batches import configure_python_workers
from tagtide.llm.columns import count_matches, null_to_empty
from tagtide.llm.tables import store, with_row_index

MAX_REPEATS = 3
GROUP_SIZE = 512
_NUM_BALANCING_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > _PROBABILITY_TOLERANCE) & (probs < 1 - _PROBABILITY_TOLERANCE)


def _find_null_space_direction(
    probs: np.ndarray, sizes: np.ndarray
) -> np.ndarray | None:
    """Return a direction that increases the first probability and preserves both totals, or None.

    `sizes` must be in descending order. The other probabilities offset the first in proportion to
    their Bernoulli variance.
    """
    weights = probs[1:] * (1 - probs[1:])
    weights /= weights.sum()
    if sizes[1] != sizes[-1]:
        centred = sizes - weights @ sizes[1:]
        weights *= 1 + centred[1:] * (centred[0] / (weights @ centred[1:] ** 2))
    elif sizes[0] != sizes[1]:
        return None
    return np.concatenate([[1.0], -weights])


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities to 0 or 1, preserving their sum and size-weighted sum.

    Each step moves to one of the two cube faces along its direction, chosen at random so that every
    expected value is unchanged. The longest documents are resolved first, leaving short ones undecided.
    """
    probs = probs.astype(float)
    sizes = sizes.astype(float)
    active = np.argsort(-sizes, kind="stable")
    while len(active := active[_is_fractional(probs[active])]) > 1:
        active_probs = probs[active]
        direction = _find_null_space_direction(active_probs, sizes[active])
        if direction is None:
            active = active[1:]
            continue
        upper_ratios = direction / (1 - active_probs)
        lower_ratios = direction / active_probs
        max_forward = 1 / max(upper_ratios.max(), -lower_ratios.min())
        max_backward = 1 / max(lower_ratios.max(), -upper_ratios.min())
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[active] = active_probs + step * direction
    return np.where(_is_fractional(probs), probs, np.rint(probs))


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimising word count error, then document count error."""
    probs, undecided = probs.copy(), np.flatnonzero(_is_fractional(probs))

    def rounding_error(candidate: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(candidate) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    probs[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return probs


def _run_group_flight_phase(lane: pa.Table) -> pa.Table:
    lane = lane.sort_by("draw")
    sizes = lane["size"].to_numpy()
    hashes = lane["draw"].to_numpy().view(np.uint64)
    num_groups = lane["lanes"][0].as_py()
    probs = run_flight_phase(
        lane["chance"].to_numpy(),
        sizes,
        np.random.default_rng([int(hashes[0]), num_groups]),
    )
    if num_groups == 1:
        probs = run_landing_phase(probs, sizes)
    return lane.set_column(lane.column_names.index("chance"), "chance", pa.array(probs))


def _sample_balanced(
    units: DataFrame, expected_copies: Column, lane_size: int
) -> DataFrame:
    """Add `copies` by running the flight phase per group and merging undecided rows into fewer groups.

    The landing phase runs once a source is down to a single group.
    """
    configure_python_workers(units.sparkSession)
    initial_cols = {
        "certain": floor(expected_copies),
        "chance": expected_copies % 1,
        "lanes": col("all_lanes"),
    }
    units = units.withColumns(initial_cols)
    decided_dfs = []
    is_decided = col("chance").isin(0.0, 1.0)
    while True:
        partitioned = repartition_for_explode(
            units.withColumn("lane", pmod("draw", "lanes")), "source", "lane"
        )
        sampled = partitioned.groupBy("source", "lane").applyInArrow(
            _run_group_flight_phase, partitioned.schema
        )
        sampled = store(sampled, "flight")
        decided_dfs.append(sampled.filter(is_decided))
        next_num_groups = ceil(col("lanes") * _NUM_BALANCING_CONSTRAINTS / lane_size)
        units = sampled.filter(~is_decided).withColumn("lanes", next_num_groups)
        if units.isEmpty():
            return union_all(*decided_dfs).withColumn(
                "copies", expr("int(certain + chance)")
            )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    return df.join(sources, col("source").eqNullSafe(col("name")), "left").drop("name")


def _sample_with_refinement(units: DataFrame, lane_size: int) -> DataFrame:
    """Sample all documents, then resample short ones where a source's error exceeds its mean document size."""
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    first_pass = _sample_balanced(units, expected_copies, lane_size)
    abs_error = expr("abs(sum(size * copies) - max(target)) AS miss")
    off_target = (
        first_pass.groupBy("source")
        .agg(abs_error, avg("size").alias("mean"))
        .filter("miss > mean")
    )
    if off_target.isEmpty():
        return first_pass
    with_error = _join_sources(first_pass, off_target)
    needs_resample = expr("size < miss").eqNullSafe(True)
    fixed = with_error.filter(~needs_resample)
    totals = sum_by(
        ["source"],
        fixed.selectExpr("source", "size AS fixed", "size * copies AS taken"),
    )
    required_copies = expr("try_divide(target - taken, source_size - fixed)")
    adjusted = greatest(
        floor(expected_copies), least(required_copies, ceil(expected_copies))
    )
    return union_all(
        fixed,
        _sample_balanced(
            _join_sources(with_error.filter(needs_resample), totals),
            adjusted,
            lane_size,
        ),
    )


def _compute_target_size(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: scale up the weights until uncapped sources use the remaining budget."""
    cap = col("source_size") * max_repeats
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = col("weight") * scale > cap
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(col("weight") * scale, cap.cast("double"))
        scale = max(scale, (budget * total_size - capped_size) / float(uncapped_weight))
        prev_num_capped = num_capped


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, cycling `pattern` over the sources in code point order, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    weight = lit(list(map(float, pattern)))[(col("place") % len(pattern)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    lane_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each document's copy count as `(doc_id, source, size, source_size, target, copies)`.

    Sizes are in words. `budget` times the total word count is allocated by `(source, weight)`.
    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed
    to the other sources. A source's sampled word count differs from its target by at most half of
    one document, usually a short one.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    text has zero words. Rows with the same `doc_id` and `source`, including nulls, count as one
    document with their sizes summed. Ties in size are broken by hash, so the result depends only on
    the rows and `seed`. Other columns are ignored, and empty input produces an empty plan.
    """
    if lane_size < 2 * _NUM_BALANCING_CONSTRAINTS:
        raise ValueError(
            f"A lane must hold at least {2 * _NUM_BALANCING_CONSTRAINTS} documents"
        )
    key_cols = ["doc_id", "source"]
    doc_sizes = store(
        docs.groupBy(key_cols).agg(
            F.sum(count_matches(null_to_empty("text"))).alias("size")
        ),
        "sizes",
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / lane_size).alias("all_lanes"),
    )
    # Use decimal weights so that the sum does not depend on aggregation order.
    weight = greatest(col("weight").cast("decimal(28, 12)"), lit(0))
    source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = checkpoint(
        _join_sources(source_totals, source_weights).withColumn("weight", weight)
    )
    targets = sources.withColumn(
        "target", _compute_target_size(sources, budget, max_repeats)
    ).drop("weight")
    units = _join_sources(doc_sizes, targets).withColumn(
        "draw", xxhash64(*key_cols, lit(seed))
    )
    return _sample_with_refinement(units, lane_size).select(
        *key_cols, "size", "source_size", "target", "copies"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row according to the plan's `copies`, leaving all columns unchanged."""
    copy_counts = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "source", "copies")
    )
    join_condition = expr("row.doc_id <=> doc_id AND row.source <=> source")
    joined = docs.select(struct("*").alias("row")).join(copy_counts, join_condition)
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
