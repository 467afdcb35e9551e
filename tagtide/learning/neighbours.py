"""Approximate k-nearest-neighbour search over entities, using a recall-tuned IVF index.

Spherical k-means on a bounded sample partitions the space into about `8 * sqrt(n)` cells. Each
entity is indexed in its three nearest cells and probes as many cells as the target recall requires.
The probe count is tuned against the exact neighbours of a few hundred sampled entities. The cost
grows as `n ** 1.5` until the sample size caps the number of cells. With a recall of 1, a single
cell is used and the result is exact.

Skewed cells are split into shards of bounded size, which are compared in separate tasks. Each task
computes cosine similarities one block of queries at a time and emits only each query's top matches.
A vector is shuffled to every cell it probes or is indexed in, so it stays packed until the end.

Throughout this module, `asking` holds the query vectors and `offered` holds the candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    transform,
    xxhash64,
)

from tagtide.frames import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_aggregate,
    repartition_for_explode,
    sum_by,
)
from tagtide.learning.vectors import Packing
from tagtide.operators.leaderboards import top_k

TARGET_RECALL = 0.9
BLOCK_SIZE = 1024
SAMPLE_SIZE = 32_768
_BLOCKS_PER_SHARD = 16
_CELLS_PER_ROOT = 8
_SAMPLED_PER_CELL = 4
_ROUNDS = 6
_OFFERS, _FEWEST_PROBES = 3, 8
_TEST_ENTITIES = 512
# Tuning uses only this fraction of the allowed miss rate, to leave a margin for sampling error.
_MISS_MARGIN = 0.6


def _sample(vectors: DataFrame, size: int, count: int, salt: str) -> DataFrame:
    """Sample at most `size` of the `count` rows deterministically, by salted entity hash."""
    key = xxhash64("entity", lit(salt))
    return (
        vectors.filter(key / 2.0**64 + 0.5 <= 2 * size / count).orderBy(key).limit(size)
    )


def _fit_centroids(sample: DataFrame, count: int, packing: Packing) -> np.ndarray:
    points = packing.matrix(sample.select("embedding").toArrow()["embedding"])
    num_cells = min(
        _CELLS_PER_ROOT * math.isqrt(count), math.ceil(len(points) / _SAMPLED_PER_CELL)
    )
    centroids = points[:num_cells]
    for _ in range(_ROUNDS):
        sums = np.zeros_like(centroids)
        for block in np.split(points, range(BLOCK_SIZE, len(points), BLOCK_SIZE)):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, count: int, packing: Packing
) -> Column:
    """Return the IDs of the `count` cells nearest to each row's embedding, nearest first."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        points, cell_ids = packing.matrix(embeddings), []
        for start in range(0, len(points), 256):
            distances = -points[start : start + 256] @ broadcast_centroids.value.T
            cell_ids.extend(np.argsort(distances)[:, :count].astype(np.int32))
        return pa.array(cell_ids)

    return find_nearest_cells("embedding")


def _shard_cells(
    asking: DataFrame, offered: DataFrame, shard_size: int
) -> Iterator[DataFrame]:
    """Hash-shard both sides within each cell, replicating rows across the other side's shards."""
    sides = (asking, "asker", "offer"), (offered, "offer", "asker")
    sizes = sum_by(
        ["cell"], *(df.selectExpr("cell", f"1 AS {side}") for df, side, _ in sides)
    )
    counts = (f"ceil({side} / {shard_size}) AS {side}s" for _, side, _ in sides)
    shards = broadcast_if_small(
        sizes.filter("asker > 0 AND offer > 0").selectExpr("cell", *counts)
    )
    for df, side, other_side in sides:
        shard = f"pmod(xxhash64(entity), {side}s) AS {side}"
        fanout = f"explode(sequence(0L, {other_side}s - 1)) AS {other_side}"
        sharded = df.join(shards, "cell").selectExpr(
            "entity", "embedding", "cell", shard, fanout
        )
        yield repartition_for_explode(
            sharded.toDF(*sharded.columns), "cell", "asker", "offer"
        )


def _nearest(
    asking: DataFrame, offered: DataFrame, k: int, block_size: int, packing: Packing
) -> DataFrame:
    """Return `(entity, other, similarity, rank)` for each query's top `k` matches in its cells."""

    def search_shard(asking: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asking) or not len(offered):
            names = pa.array([], pa.string())
            return pa.table([names, names, pa.array([], pa.float32())], columns)
        offered = offered.sort_by("entity")
        left, right = (packing.matrix(side["embedding"]) for side in (asking, offered))
        right, matches = right.astype(float), []
        for start in range(0, len(asking), block_size):
            cosines = (left[start : start + block_size] @ right.T).astype(np.float32)
            rows = np.arange(len(cosines))
            # Take k + 1 matches, since an entity also matches itself.
            for _ in range(min(k + 1, len(offered))):
                best = cosines.argmax(axis=1)
                matches.append((start + rows, best, cosines[rows, best]))
                cosines[rows, best] = -np.inf
        query_idx, candidate_idx, similarities = map(
            np.concatenate, zip(*matches, strict=True)
        )
        names = asking["entity"].take(query_idx), offered["entity"].take(candidate_idx)
        return pa.table([*names, similarities], columns)

    columns = ["entity", "other", "similarity"]
    sides = _shard_cells(asking, offered, block_size * _BLOCKS_PER_SHARD)
    left, right = (side.groupBy("cell", "asker", "offer") for side in sides)
    schema = "entity string, other string, similarity float"
    hits = (
        left.cogroup(right).applyInArrow(search_shard, schema).filter("entity != other")
    )
    pairs = (
        hits.repartition("entity")
        .groupBy("entity", "other")
        .max("similarity")
        .toDF(*columns)
    )
    return top_k(pairs, "entity", "similarity DESC, other", k)


def _exact_knn(
    asking: DataFrame, offered: DataFrame, k: int, block_size: int, packing: Packing
) -> DataFrame:
    single_cell_sides = (side.withColumn("cell", lit(0)) for side in (asking, offered))
    return _nearest(*single_cell_sides, k, block_size, packing)


def _tune_probe_count(
    recall: float,
    queries: DataFrame,
    ground_truth: DataFrame,
    centroids: np.ndarray,
    packing: Packing,
) -> int:
    """Return the number of cells the test queries must probe to reach the target recall."""
    probe_order = _nearest_cells(queries, centroids, len(centroids), packing)
    probe_orders = queries.select("entity", probe_order.alias("order"))
    required_probes = array_min(
        transform("cells", lambda cell: array_position("order", cell))
    )
    quantile = percentile(required_probes, 1 - _MISS_MARGIN * (1 - recall))
    return max(
        _FEWEST_PROBES,
        math.ceil(
            ground_truth.join(probe_orders, "entity").agg(quantile).first()[0] or 0
        ),
    )


def _approximate_knn(
    vectors: DataFrame,
    offered: DataFrame,
    k: int,
    recall: float,
    block_size: int,
    sample_size: int,
    packing: Packing,
) -> DataFrame:
    count = vectors.count()
    centroids = _fit_centroids(
        _sample(vectors, sample_size, count, "centres"), count, packing
    )
    index_cells = _nearest_cells(offered, centroids, _OFFERS, packing)
    offered = checkpoint(offered.withColumn("cells", index_cells))
    test_queries = checkpoint(_sample(vectors, _TEST_ENTITIES, count, "tests"))
    ground_truth = _exact_knn(test_queries, offered, k, block_size, packing)
    ground_truth = ground_truth.join(
        offered.selectExpr("entity AS other", "cells"), "other"
    )
    num_probes = _tune_probe_count(
        recall, test_queries, ground_truth, centroids, packing
    )
    probe_cells = _nearest_cells(vectors, centroids, num_probes, packing)
    asking = checkpoint(vectors.withColumn("cells", probe_cells))
    exploded_sides = (
        side.withColumn("cell", explode("cells")) for side in (asking, offered)
    )
    neighbours = _nearest(*exploded_sides, k, block_size, packing)
    is_last_rank = col("rank") == min(k, count - 1)
    neighbours, num_complete = checkpoint_and_aggregate(
        neighbours, count_if(is_last_rank)
    )
    if num_complete == count:
        return neighbours
    incomplete = vectors.join(neighbours.filter(is_last_rank), "entity", "left_anti")
    exact_neighbours = _exact_knn(incomplete, offered, k, block_size, packing)
    return neighbours.join(incomplete, "entity", "left_anti").union(exact_neighbours)


def with_related_entities(
    embeddings: DataFrame,
    k: int = 5,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add each entity's `k` nearest neighbours as `related`, with their exact `similarities`.

    Neighbours are sorted by descending similarity, with ties broken by ascending name. At least a
    fraction `recall` of them are in the true top `k`. Entities with too few candidates in their
    cells fall back to exact search. `block_size` bounds memory per task, and `sample_size` limits
    the number of vectors used to fit the centroids.
    """
    packing = Packing.of(embeddings, "embedding")
    packed = embeddings.withColumn("embedding", packing.packed("embedding"))
    packed, count = checkpoint_and_aggregate(
        repartition_for_explode(packed, "entity"), F.count("*")
    )
    vectors = packed.select("entity", "embedding")
    # Among entities with identical vectors, only the first k + 1 can appear in any top k.
    offered = top_k(vectors, "xxhash64(embedding)", "entity", k + 1).drop("rank")
    if recall < 1 and count:
        neighbours = _approximate_knn(
            vectors, offered, k, recall, block_size, sample_size, packing
        )
    else:
        neighbours = _exact_knn(vectors, offered, k, block_size, packing)
    best = expr("sort_array(collect_list(struct(rank, other, similarity))) AS best")
    related = packed.join(
        neighbours.groupBy("entity").agg(best), "entity", "left"
    ).selectExpr(
        *embeddings.columns,
        "coalesce(best.other, array()) AS related",
        "coalesce(best.similarity, array()) AS similarities",
    )
    return related.withColumn("embedding", packing.unpacked("embedding"))
