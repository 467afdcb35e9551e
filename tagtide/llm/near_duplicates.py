"""Find near-duplicate documents with bottom-k MinHash sketches.

A sketch holds the `k` smallest values of a single hash function over a document's word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Generate candidates from inverted lists of sketch hashes. Sketches that pass the next step share
   enough hashes that each only needs to be indexed under its rarest ones (prefix filtering).
3. Filter candidates by the similarity estimated from the `k` smallest hashes of their union. The
   cutoff is far enough below the threshold to keep the false negative probability under `miss_rate`.
4. Compute the full shingle set once per remaining document. Verify candidate pairs that pass the
   filter with exact Jaccard similarity, skipping pairs already connected by other edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    first,
    lit,
    min_by,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tagtide.frames import broadcast_if_small
from tagtide.llm.batches import (
    Batches,
    Columns,
    Words,
    lengths_to_offsets,
    from_blobs,
    map_batches,
    ranges,
    splitmix64,
    split_text_batches,
    to_blobs,
)
from tagtide.llm.linking import Matcher, components, find_edges_within_groups
from tagtide.llm.tables import store

_BLOCK_SHINGLES = 1 << 20
# Sketches are compared on the upper 32 bits of each hash. This sentinel pads short sketches.
_SKETCH_PADDING = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MinHashSettings:
    """What makes documents near duplicates, and the sizes of a sketch and of a task's block."""

    shingle_words: int = 5
    threshold: float = 0.8
    k: int = 64
    miss_rate: float = 1e-6
    block_documents: int = 1024

    @cached_property
    def bar(self) -> int:
        """Minimum number of shared hashes among a union's `k` smallest (a binomial quantile)."""
        pmf = (
            math.comb(self.k, hits)
            * self.threshold**hits
            * (1 - self.threshold) ** (self.k - hits)
            for hits in range(self.k)
        )
        return max(1, sum(cdf < self.miss_rate for cdf in accumulate(pmf)))


DEFAULT_SETTINGS = MinHashSettings()


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    shingles = np.zeros_like(padded)
    for shift in range(width):
        shingles = splitmix64(shingles + np.roll(padded, -shift))
    starts = lengths_to_offsets(words.lengths + width - 1)[:-1]
    stops = starts + np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_hashes = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops, strict=True)
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def _sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return `(id, n_shingles, fingerprint, retained)`, where `fingerprint` hashes the full shingle set."""

    def compute_sketches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            min_hashes = np.concatenate(
                [shingles[: settings.k] for shingles in shingle_sets]
            ).view(np.int64)
            offsets = lengths_to_offsets(sizes.clip(0, settings.k))
            yield {
                "id": batch["id"],
                "n_shingles": sizes,
                "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "retained": pa.ListArray.from_arrays(offsets, min_hashes),
            }

    schema = "id long, n_shingles long, fingerprint binary, retained array<long>"
    return store(map_batches(texts, compute_sketches, schema), "sketches")


def _materialize_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def build_shingle_blobs(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            yield {
                "id": batch["id"],
                "group": batch["label"],
                "load": np.clip(
                    sizes / _BLOCK_SHINGLES, 1 / settings.block_documents, 1
                ),
                "shingles": to_blobs(
                    np.concatenate(shingle_sets), lengths_to_offsets(sizes)
                ),
            }

    schema = "id long, group long, load double, shingles binary"
    return store(map_batches(texts, build_shingle_blobs, schema), "shingles")


def _build_inverted_lists(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return `(group, id, load)` postings for hashes that occur in more than one sketch.

    Two sketches that share `n` hashes must share one outside the `n - 1` most frequent of either.
    Those hashes are therefore not indexed, which avoids the long posting lists of common shingles.
    """
    postings = sketches.select(
        "id",
        F.hash("fingerprint").alias("variant"),
        size("retained"),
        explode("retained"),
    ).toDF("id", "variant", "size", "group")
    frequencies = store(
        postings.groupBy("group").count().filter("count > 1"), "frequencies"
    )
    sketch_window = Window.partitionBy("id", "variant").orderBy(
        desc("count"), desc("group")
    )
    return (
        postings.join(frequencies, "group")
        .withColumn("from_commonest", row_number().over(sketch_window))
        .filter(col("from_commonest") * settings.k >= col("size") * settings.bar)
        .select("group", "id", lit(1 / settings.block_documents).alias("load"))
    )


def _pack_sketch_matrix(hashes: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Pack the upper 32 bits of each sorted segment's first `k` hashes into a padded matrix row."""
    sizes = np.diff(offsets).clip(0, k)
    sketches = np.full((len(sizes), k), _SKETCH_PADDING, np.uint32)
    upper_bits = hashes[ranges(offsets[:-1], sizes)] >> 32
    sketches[np.arange(k) < sizes[:, None]] = np.minimum(
        upper_bits, _SKETCH_PADDING - 1
    )
    return sketches


def _compact_sketches(sketches: DataFrame, k: int) -> DataFrame:
    """Return `(id, sketch)` in the packed form that is sent to each inverted list for comparison."""

    def pack(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hashes = batch["retained"].flatten().to_numpy().view(np.uint64)
            matrix = _pack_sketch_matrix(
                hashes,
                lengths_to_offsets(batch["retained"].value_lengths().to_numpy()),
                k,
            )
            yield {
                "id": batch["id"],
                "sketch": to_blobs(matrix, k * np.arange(len(matrix) + 1)),
            }

    return map_batches(
        sketches.select("id", "retained"), pack, "id long, sketch binary"
    )


def _make_jaccard_estimate_matcher(
    sketches: np.ndarray, settings: MinHashSettings
) -> Matcher:
    """Build a matcher that keeps candidates sharing enough of the union's `k` smallest hashes."""
    k = settings.k

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        merged = np.empty((len(candidates), 2 * k), np.uint32)
        merged[:, :k], merged[:, k:] = sketches[row], sketches[candidates]
        merged.sort(axis=1)
        is_valid = merged[:, 1:] != _SKETCH_PADDING
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        rank = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32) + 1
        num_shared = (is_valid & is_duplicate & (rank <= k)).sum(axis=1)
        return candidates[num_shared * k >= np.minimum(rank[:, -1], k) * settings.bar]

    return filter_candidates


def _make_sketch_matcher(batch: pa.RecordBatch, settings: MinHashSettings) -> Matcher:
    hashes, _ = from_blobs(batch["sketch"], np.uint32)
    return _make_jaccard_estimate_matcher(hashes.reshape(-1, settings.k), settings)


def _exact_matcher(batch: pa.RecordBatch, settings: MinHashSettings) -> Matcher:
    shingles, offsets = from_blobs(batch["shingles"], np.uint64)
    shingle_sets = [shingles[start:stop] for start, stop in pairwise(offsets)]
    sizes = np.diff(offsets)
    prefilter = _make_jaccard_estimate_matcher(
        _pack_sketch_matrix(shingles, offsets, settings.k), settings
    )
    threshold = Fraction(str(settings.threshold))

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := prefilter(row, candidates)):
            return candidates
        other_hashes = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        is_shared = (
            shingle_sets[row].take(
                shingle_sets[row].searchsorted(other_hashes), mode="clip"
            )
            == other_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]

    return verify_candidates


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row, based on its full text.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents share an edge
    if the Jaccard similarity of their shingle sets is at least the threshold. `component_id` is the
    smallest id in the connected component, and the document with that id is kept.

    Text that is null or has no words produces no shingles or edges. Rows with a null id also have
    no edges; they are kept and have a null component. Rows with the same id belong to the same
    component. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = _sketches(texts, settings)
    eligible = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("id"), first("retained")
    )
    representatives = store(
        representatives.toDF("fingerprint", "id", "retained"), "originals"
    )
    postings = store(_build_inverted_lists(representatives, settings), "postings")
    candidate_edges = find_edges_within_groups(
        postings,
        _compact_sketches(representatives, settings.k),
        partial(_make_sketch_matcher, settings=settings),
    )
    shingle_sets = _materialize_shingle_sets(
        texts.join(broadcast_if_small(components(candidate_edges)), "id").distinct(),
        settings,
    )
    postings_by_id = postings.join(shingle_sets, "id", "left_semi").groupBy("id")
    verified_edges = find_edges_within_groups(
        shingle_sets.drop("shingles"),
        shingle_sets.select("id", "shingles"),
        partial(_exact_matcher, settings=settings),
        store(postings_by_id.agg(collect_set(F.hash("group")).alias("lists")), "lists"),
    )
    exact_matches = eligible.join(
        representatives.selectExpr("fingerprint", "id AS label"), "fingerprint"
    )
    edges = (
        exact_matches.select("id", "label")
        .filter("id != label")
        .union(verified_edges)
        .toDF("a", "b")
    )
    return (
        sketches.join(components(edges), "id", "left")
        .selectExpr("id AS doc_id", "n_shingles", "coalesce(label, id) AS component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one row per connected component and all rows with a null id, leaving columns unchanged.

    If a kept id has multiple rows, the one with the smallest text hash is retained.
    """
    grouped = find_near_duplicates(docs, settings).groupBy(
        col("doc_id").alias("id"), "kept"
    )
    affected_ids = broadcast_if_small(grouped.count().filter("NOT kept OR count > 1"))
    rows = docs.select(struct("*").alias("row"))
    join_condition = expr("row.doc_id = id")
    deduplicated = rows.join(affected_ids, join_condition, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        rows_by_id = rows.join(repeated_ids, join_condition, "left_semi").groupBy(
            "row.doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(min_by("row", xxhash64("row.text"))).drop("doc_id")
        )
    return deduplicated.select("row.*")
