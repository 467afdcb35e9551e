"""Iterative graph algorithms on DataFrames.

A vertex's neighbours are never collected into one row. Lineage is truncated with reliable
checkpoints, so losing an executor means recomputing at most a few iterations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tagtide.frames import (
    cached,
    checkpoint,
    checkpoint_and_aggregate,
    repartition_for_explode,
    sum_by,
)

EDGES_PER_SALT_BUCKET = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5


@contextmanager
def _edge_joiner(
    edges: DataFrame, edges_per_lane: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per `source` to its outgoing edges.

    Edges are partitioned and sorted once, so each iteration shuffles only vertex values. To limit
    skew, a hub's edges are split into salt buckets (`lane`) and its value is replicated to each.
    """
    num_buckets = expr(f"ceil(count(*) / {edges_per_lane}) AS lanes")
    hubs = edges.groupBy("source").agg(num_buckets).filter("lanes > 1")
    hubs, hub_count = checkpoint_and_aggregate(hubs, count("*"))
    join_keys = ["source", "lane"] if hub_count else ["source"]

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        if not hub_count:
            return df
        df = df.join(hubs, "source", "left").fillna({"lanes": 1})
        return df.selectExpr("* EXCEPT (lanes)", f"{salt_sql} AS lane")

    partitioned_edges = repartition_for_explode(
        with_salt(edges, "pmod(xxhash64(target), lanes)"), *join_keys
    )
    with cached(partitioned_edges.sortWithinPartitions(*join_keys)) as sorted_edges:
        yield lambda vertex_values: sorted_edges.hint("merge").join(
            with_salt(vertex_values, "explode(sequence(0L, lanes - 1))"), join_keys
        )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute PageRank as `(vertex, score, in_degree)` for distinct edges `(source, target)`.

    Scores sum to 1. Rank not propagated along an edge is redistributed uniformly, so one sum per
    iteration accounts for both random jumps and dangling vertices.
    """
    edges = checkpoint(edges)
    endpoints_sql = (
        "stack(2, source, 1, 0, target, 0, 1) AS (vertex, out_degree, in_degree)"
    )
    degrees = sum_by(["vertex"], edges.selectExpr(endpoints_sql, "0D AS inflow"))
    vertices, vertex_count = checkpoint_and_aggregate(degrees, count("*"))
    total_inflow = 0.0

    def score_sql() -> str:
        return f"({(1 - damping * total_inflow) / max(vertex_count, 1)!r}D + {damping!r}D * inflow)"

    with _edge_joiner(edges, edges_per_lane) as join_edges:
        for _ in range(iterations if vertex_count else 0):
            rank_per_edge = vertices.filter("out_degree > 0").selectExpr(
                "vertex AS source", f"{score_sql()} / out_degree AS inflow"
            )
            contributions = join_edges(rank_per_edge).selectExpr(
                "target", "0L", "0L", "inflow"
            )
            updated = (
                vertices.selectExpr("vertex", "out_degree", "in_degree", "0D AS inflow")
                .union(contributions)
                .groupBy("vertex")
                .sum("out_degree", "in_degree", "inflow")
                .toDF("vertex", "out_degree", "in_degree", "inflow")
            )
            vertices, total_inflow = checkpoint_and_aggregate(updated, F.sum("inflow"))
    return vertices.selectExpr("vertex", f"{score_sql()} AS score", "in_degree")


def label_propagation(
    links: DataFrame, iterations: int = 10, edges_per_lane: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Run synchronous label propagation over undirected edges `(a, b, weight)`.

    Returns `(vertex, label)`. Each vertex gets a self-loop with its maximum edge weight, which
    prevents labels from oscillating between pairs. Ties go to the smallest label.
    """
    edges = checkpoint(links).selectExpr(
        "stack(2, a, b, b, a) AS (source, target)", "weight"
    )
    self_loops = edges.groupBy("source").agg(F.max("weight").alias("weight"))
    edges = edges.unionByName(self_loops.selectExpr("*", "source AS target"))
    labels = self_loops.selectExpr("source", "source AS label")
    with _edge_joiner(edges, edges_per_lane) as join_edges:
        for iteration in range(1, iterations + 1):
            labels = (
                join_edges(labels)
                .groupBy("target", "label")
                .agg(F.sum("weight").alias("votes"))
                .groupBy("target")
                .agg(expr("min(struct(-votes, label)).label"))
                .toDF("source", "label")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = checkpoint(labels)
    return labels.withColumnRenamed("source", "vertex")


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges `(a, b)`.

    Returns `(vertex, label)`, where `label` is the smallest vertex in the component.
    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) turn each component into a star, shortening long chains geometrically.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        symmetric_edges = checkpoint(edges).selectExpr(
            "stack(2, high, low, low, high) AS (vertex, other)"
        )
        labels = symmetric_edges.groupBy("vertex").agg(
            expr("least(vertex, min(other)) AS label"), count("*").alias("degree")
        )
        labels, unconverged_count = checkpoint_and_aggregate(
            labels, expr("count_if(label < vertex AND degree > 1)")
        )
        if not unconverged_count:
            return labels.drop("degree")
        large_star = (
            symmetric_edges.filter("other > vertex")
            .join(labels, "vertex")
            .selectExpr("other AS high", "label AS low")
            .distinct()
        )
        centres = large_star.groupBy("high").agg(F.min("low").alias("centre"))
        edges = (
            # Spark splits a skewed join partition only if both sides come directly from a shuffle.
            large_star.join(centres.hint("rebalance"), "high")
            .selectExpr("if(low = centre, high, low) AS high", "centre AS low")
            .distinct()
        )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return `(vertex, root, depth)` for a forest given as `(vertex, parent)` edges.

    Uses pointer jumping: each iteration replaces a vertex's ancestor with that ancestor's ancestor,
    doubling the distance covered, so the number of joins is logarithmic in the depth.
    """
    paths = parents.selectExpr(
        "vertex", "parent AS root", "1 AS depth", "false AS settled"
    )
    while True:
        paths, unresolved_count = checkpoint_and_aggregate(
            paths, expr("count_if(NOT settled)")
        )
        if not unresolved_count:
            return paths.drop("settled")
        ancestor_paths = paths.toDF("root", "next_root", "next_depth", "next_settled")
        extended_paths = (
            paths.filter("NOT settled")
            .join(ancestor_paths, "root", "left")
            .selectExpr(
                "vertex",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_settled, true) AS settled",
            )
        )
        paths = paths.filter("settled").unionByName(extended_paths)


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per key as `output_col`, without collecting a large group in one task."""
    df = checkpoint(df)
    sizes = checkpoint(df.groupBy(key).agg(count("*").alias(output_col)))
    return df.join(sizes, key).select(*df.columns, output_col)
