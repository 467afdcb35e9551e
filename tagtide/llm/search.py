"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are partitioned into shards and queries into blocks, both of bounded size. For each
(block, shard) pair, a task builds an inverted index of the shard, accumulates each query term's
postings into a dense score array and selects the top k with a partial sort. A window function then
merges the per-shard results. Nothing is broadcast, so either side can be arbitrarily large.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tagtide.frames import repartition_for_explode
from tagtide.llm.batches import lengths_to_offsets, configure_python_workers
from tagtide.llm.tables import parts, store

POSTINGS_PER_SHARD = 500_000
TERMS_PER_BLOCK = 250_000
_LONG = np.iinfo(np.int64)


def quantise(
    df: DataFrame, id_col: str, vector_col: str, scale: int = 1024
) -> DataFrame:
    """Quantise vectors to sparse `(id, terms, weights)` rows of non-zero `floor(scale * x)` values.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Weights are
    clamped to the int64 range. Other columns are ignored.
    """
    vectors_df = df.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    levels = transform("vector", lambda x: floor(x * scale)).alias("levels")
    nonzero_indices = transform("levels", lambda level, index: when(level != 0, index))
    return (
        vectors_df.toDF("id", "vector")
        .filter(col("id").isNotNull() & is_finite)
        .select("id", levels)
        .select(
            "id",
            array_compact(nonzero_indices),
            F.filter("levels", lambda level: level != 0),
        )
        .toDF("id", "terms", "weights")
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    columns = table["id"], terms.value_lengths(), terms.flatten(), weights.flatten()
    return tuple(column.to_numpy() for column in columns)


class _Shard:
    """An inverted index over one shard of candidates, with rows sorted by id."""

    def __init__(self, candidates: pa.Table) -> None:
        self.ids, lengths, terms, weights = _unpack(candidates.sort_by("id"))
        term_order = np.argsort(terms, kind="stable")
        self._terms = terms[term_order]
        self._weights = weights[term_order]
        self._rows = np.repeat(np.arange(len(self.ids)), lengths)[term_order]
        self._heaviest = np.abs(weights.astype(float)).max(initial=0)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score all candidates against one query, using Python integers if int64 could overflow."""
        fits_int64 = (
            np.abs(weights.astype(float)).sum() * self._heaviest < _LONG.max / 2
        )
        scores = np.zeros(len(self.ids), np.int64 if fits_int64 else object)
        posting_weights = self._weights.astype(scores.dtype, copy=False)
        starts, stops = (
            self._terms.searchsorted(terms, side) for side in ("left", "right")
        )
        for start, stop, weight in zip(starts, stops, weights.tolist(), strict=True):
            np.add.at(
                scores, self._rows[start:stop], posting_weights[start:stop] * weight
            )
        return (
            scores if fits_int64 else scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        shard = _Shard(candidates)
        query_ids, lengths, terms, weights = _unpack(queries)
        for query_id, (start, stop) in zip(
            query_ids, pairwise(lengths_to_offsets(lengths)), strict=True
        ):
            eligible = shard.ids != query_id if exclude_self else slice(None)
            scores = shard.scores(terms[start:stop], weights[start:stop])[eligible]
            top_indices = _top_k_indices(scores, k)
            hits.append(
                [
                    np.full(len(top_indices), query_id),
                    shard.ids[eligible][top_indices],
                    scores[top_indices],
                ]
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"])


def _split(df: DataFrame, entries_per_partition: int) -> tuple[DataFrame, int]:
    df = df.select(col("id").cast("long"), "terms", col("weights").cast("array<long>"))
    df = store(df.dropna().distinct(), "vectors")
    num_entries = df.agg(F.sum(size("terms") + 1)).first()[0]
    return df, parts(num_entries or 0, entries_per_partition)


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id", "weights"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    postings_per_shard: int = POSTINGS_PER_SHARD,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `(query_id, rank, id, score)`.

    Both inputs are sparse `(id, terms, weights)` rows with integer weights. All candidates are
    ranked, even those with a zero or negative score, so vectors may be empty or differ in length.
    `exclude_self` skips candidates with the same id as the query. Ties are broken by lowest id, and
    scores are clamped to the int64 range. Rows with a null column and duplicate rows are dropped.
    Distinct queries with the same id share one ranking. An empty input gives an empty result.
    """
    configure_python_workers(queries.sparkSession)
    queries, num_blocks = _split(queries, terms_per_block)
    candidates, num_shards = _split(candidates, postings_per_shard)
    replicated_queries = queries.withColumn(
        "block", _hash_bucket(num_blocks)
    ).withColumn("shard", _explode_buckets(num_shards))
    replicated_candidates = candidates.withColumn(
        "block", _explode_buckets(num_blocks)
    ).withColumn("shard", _hash_bucket(num_shards))
    left, right = (
        repartition_for_explode(df, "block", "shard").groupBy("block", "shard")
        for df in (replicated_queries, replicated_candidates)
    )
    hits = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_cell(block, shard, k, exclude_self),
        "query_id long, id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
