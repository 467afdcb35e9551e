"""Connected components of a similarity graph in which only members of the same group can match.

Tasks never enumerate all pairs in a group. They compare only members that are not yet connected and
return a spanning forest, so a group of near-duplicates costs about one comparison per member.

A group too large for one task is split into blocks. The member with the lowest id is replicated to
every block, so the blocks usually merge into one component. Only outliers, the members outside a
split group's largest component, are then compared with every block. Connectivity is preserved, and
no task holds more than about two blocks.

If similar members are known to share a blocking key (an entry in `lists`), only members that share
one are co-located and compared. A long chain, in which each member matches only its neighbours,
then takes linear work.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.frames import repartition_for_explode, get_shuffle_partitions
from tagtide.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from tagtide.llm.tables import parts, store
from tagtide.operators.graphs import connected_components

# Given a row index and candidate row indices in a batch, returns the candidates similar to the row.
Matcher = Callable[[int, np.ndarray], np.ndarray]

EDGES_PER_TASK = 2_000_000


def _to_star_edges(edges: np.ndarray) -> Columns:
    """Convert a `(2, n)` edge array into edges from each vertex to its component's minimum."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(vertices)))
    return {"a": vertices[non_roots], "b": vertices[parents[non_roots]]}


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        yield _to_star_edges(np.concatenate(edges, axis=1))


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return the connected component of each vertex in edges `(a, b)` as `(id, label)`.

    Edges are partitioned by `a`, so only `b` may be a high-degree vertex. Each task first contracts
    its partition. That leaves most vertices with a single edge, so the distributed merge needs few
    iterations.
    """
    edges = store(edges, "links")
    num_partitions = max(
        get_shuffle_partitions(edges.sparkSession), parts(edges.count(), links_per_task)
    )
    stars = map_batches(
        edges.repartition(num_partitions, "a"), _contract_edges, "a long, b long"
    )
    return connected_components(stars).toDF("id", "label")


def _spanning_forest(
    rows: np.ndarray, labels: np.ndarray, matcher: Matcher
) -> Iterator[tuple]:
    """Yield edges that connect the labels of all similar rows, merging `labels` in place."""
    for i, row in enumerate(rows[:-1]):
        remaining = rows[i + 1 :]
        candidates = remaining[labels[remaining] != labels[row]]
        if not len(candidates):
            return
        if len(matches := matcher(row, candidates)):
            matched_labels = np.unique(labels[matches])
            yield from ((labels[row], label) for label in matched_labels)
            merged = (
                candidates
                if len(matches) == len(candidates)
                else candidates[np.isin(labels[candidates], matched_labels)]
            )
            labels[merged] = labels[row]


def _restrict_to_shared_lists(
    matcher: Matcher, lists: pa.Array, start: int, stop: int
) -> Matcher:
    """Restrict `matcher` to pairs of rows in `[start, stop)` that share a key in `lists`."""
    keys = lists[start:stop].to_pylist()
    bitmaps = defaultdict(int)
    for i, row_keys in enumerate(keys):
        for key in row_keys:
            bitmaps[key] |= 1 << i

    def match_candidates(row: int, others: np.ndarray) -> np.ndarray:
        bitmap = reduce(or_, map(bitmaps.get, keys[row - start]), 0)
        packed = np.frombuffer(bitmap.to_bytes(len(keys) // 8 + 1, "little"), np.uint8)
        candidates = others[
            np.unpackbits(packed, bitorder="little").view(bool)[others - start]
        ]
        return matcher(row, candidates) if len(candidates) else candidates

    return match_candidates


def _build_cell_forests(
    cells: DataFrame,
    items: DataFrame,
    make_matcher: Callable[[pa.RecordBatch], Matcher],
) -> DataFrame:
    """Build the spanning forest of each `(group, cell)`."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, "group", "cell"):
            matcher = make_matcher(batch)
            labels = batch["label"].to_numpy().copy()
            edges = set()
            has_lists = "lists" in batch.column_names
            for span in pairwise(offsets.tolist()):
                cell_matcher = (
                    _restrict_to_shared_lists(matcher, batch["lists"], *span)
                    if has_lists
                    else matcher
                )
                edges.update(_spanning_forest(np.arange(*span), labels, cell_matcher))
            yield _to_star_edges(np.array(list(edges), np.int64).reshape(-1, 2).T)

    cell_items = cells.select("group", "cell", "id", "label").join(items, "id")
    ordered = repartition_for_explode(cell_items, "group", "cell").sortWithinPartitions(
        "group", "cell", "id"
    )
    return map_batches(ordered, find_edges, "a long, b long")


def _block(count: str) -> Column:
    return pmod(xxhash64("id"), count)


def _all_blocks(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _assign_blocks(members: DataFrame, labels: DataFrame) -> DataFrame:
    """In groups with outliers, give each member a `block` and each outlier an `outsider_block`."""
    labelled = members.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    labelled = store(labelled, "split-groups")
    largest_components = (
        labelled.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            ceil(F.sum("load") - F.max("load")).alias("outsider_blocks"),
        )
        .filter("outsider_blocks > 0")
    )
    outlier_block = when(col("label") != col("largest"), _block("outsider_blocks"))
    assignments = labelled.join(store(largest_components, "largest"), "group")
    return assignments.withColumns(
        {"block": _block("blocks"), "outsider_block": outlier_block}
    )


def _build_cross_block_cells(
    assignments: DataFrame, lists: DataFrame | None
) -> DataFrame:
    """Build cells that pair each block of a split group with each block of its outliers.

    With `lists`, a member is sent only to cells where it shares a blocking key with another member.
    """
    if lists is None:
        targets = {
            "met": _all_blocks("blocks"),
            "outsiders_met": _all_blocks("outsider_blocks"),
        }
        candidates = assignments.withColumns(targets)
    else:
        exploded = (
            assignments.join(lists, "id")
            .withColumn("list", explode("lists"))
            .drop("lists")
        )
        targets = exploded.groupBy("group", "list").agg(
            collect_set("block").alias("met"),
            collect_set("outsider_block").alias("outsiders_met"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        candidates = exploded.join(
            store(targets.filter("is_mixed"), "reach"), ["group", "list"]
        )

    def get_cell_id(block: Column, outlier_block: Column) -> Column:
        return block * col("outsider_blocks") + outlier_block

    member_cells = transform(
        "outsiders_met", lambda idx: get_cell_id(col("block"), idx)
    )
    outlier_cells = transform(
        "met", lambda idx: get_cell_id(idx, col("outsider_block"))
    )
    is_outlier = col("outsider_block").isNotNull()
    cell_ids = when(is_outlier, array_union(member_cells, outlier_cells)).otherwise(
        member_cells
    )
    cells = candidates.select("group", "id", "label", explode(cell_ids).alias("cell"))
    return cells if lists is None else cells.distinct()


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Return `(group, anchor, blocks)` for groups with multiple ids, deduplicated by membership."""
    return (
        members.groupBy("group")
        .agg(
            F.min("id").alias("anchor"),
            F.max("id").alias("last"),
            F.sum(xxhash64("id").cast("decimal(19)")).alias("roster"),
            ceil(F.sum("load")).alias("blocks"),
        )
        .filter("anchor < last")
        .groupBy("anchor", "roster")
        .agg(F.min("group").alias("group"), F.max("blocks").alias("blocks"))
        .drop("roster")
    )


def find_edges_within_groups(
    members: DataFrame,
    items: DataFrame,
    make_matcher: Callable[[pa.RecordBatch], Matcher],
    lists: DataFrame | None = None,
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all similar pairs within groups.

    `members` is a materialized `(group, id, load)` table, where a load of 1 fills a block. `items`
    holds the columns that the matcher compares, keyed by `id`. If a materialized `(id, lists)`
    table of blocking keys is given, ids with no key in common are never compared.
    """
    if lists is not None:
        items = items.join(lists, "id")
    groups = store(_deduplicate_groups(members), "groups")
    is_anchor = col("id") == col("anchor")
    blocks = when(is_anchor, _all_blocks("blocks")).otherwise(array(_block("blocks")))
    block_cells = members.join(groups, "group").withColumn("cell", explode(blocks))
    edges = _build_cell_forests(
        block_cells.withColumn("label", col("id")), items, make_matcher
    )
    split_groups = groups.filter("blocks > 1")
    if split_groups.isEmpty():
        return edges
    labels = components(edges)
    cells = _build_cross_block_cells(
        _assign_blocks(members.join(split_groups, "group"), labels), lists
    )
    return _build_cell_forests(cells, items, make_matcher).union(labels)
