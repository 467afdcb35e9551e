"""Exact BM25 ranking with hashed max-sketch pruning (Bruch et al., "An Approximate Algorithm for
Maximum Inner Product Search over Streaming Sparse Vectors", 2023).

A score is the inner product of a query's term weights and a document's term impacts. Each term
hashes to a few sketch coordinates, and each coordinate stores the maximum impact hashed to it. The
minimum over a term's coordinates is therefore never below its impact, so looking up a query's terms
gives an upper bound on the score. Documents are rescored exactly in descending order of upper
bound, until the next bound falls below the top-k threshold.

Queries are processed in size-limited blocks, with one corpus scan per block. An additional scan
computes corpus statistics for several blocks at once. The corpus is never shuffled; only each
task's top-k hits are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tagtide.frames import create_empty_df, get_shuffle_partitions, union_all
from tagtide.llm.batches import (
    Batches,
    Columns,
    Words,
    lengths_to_offsets,
    from_blobs,
    hash_strings,
    map_batches,
    find_run_offsets,
    splitmix64,
    split_text_batches,
    to_blobs,
)
from tagtide.llm.tables import store
from tagtide.operators.leaderboards import top_k

QUERY_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_STATISTICS = 16
_BYTES_PER_HIT = 4
_QUERY_BUCKETS = 1 << 16
_DOCUMENTS_PER_PAGE = 2048
_QUERIES_PER_LOOKUP = 32
_TERMS_PER_LOOKUP = 1024
_INITIAL_RESCORE_COUNT = 64
_PROBES_PER_STEP = 1 << 20
_HITS_SCHEMA = "query_id long, doc_id long, score long"

# Impacts are below one million. Sketches quantize them to 255 levels, rounding up.
_IMPACT_STEP = math.ceil(10**6 / 255)
# Terms are runs of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
_ALNUM_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_TERM_BYTE_TABLE = np.frombuffer(_ALNUM_BYTE_TABLE.lower(), np.uint8)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with saturation `k1` in tenths and length normalization `b` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    @staticmethod
    def weight(doc_freq: int, documents: int) -> int:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return each document's length norm, `1 - b + b * length / mean length`, in percent."""
        scaled_lengths = self.b_percent * documents * lengths.astype(object) // terms
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the impacts for the given term frequencies and length norms, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class MaxSketch:
    """Sketch dimensions. A narrower sketch needs more rescoring but gives the same result."""

    width: int = 4096
    hashes: int = 3

    def coordinates(self, terms: pa.Array) -> np.ndarray:
        """Return each term's sketch coordinates, with one row per hash function."""
        seeds = np.arange(self.hashes, dtype=np.uint64)[:, None]
        return (splitmix64(hash_strings(terms) + seeds) % self.width).astype(np.int64)


STANDARD_RANKING = Bm25()
STANDARD_SKETCH = MaxSketch()


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize texts into terms without truncation. A null text has no terms."""
    text_bytes, offsets = from_blobs(texts.fill_null(""), np.uint8)
    return Words.of(to_blobs(_TERM_BYTE_TABLE[text_bytes], offsets).view(pa.string()))


def _build_postings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted posting keys, `text index << 32 | term code`, and their term frequencies."""
    text_keys = np.repeat(np.arange(len(words.lengths)) << 32, words.lengths)
    return np.unique(text_keys | words.codes, return_counts=True)


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries with their distinct `terms` and the corpus statistics to score them."""

    ids: np.ndarray
    terms: Words
    coordinates: np.ndarray
    weights: np.ndarray
    corpus_documents: int
    corpus_terms: int

    def part(self, start: int, stop: int) -> "QueryBlock":
        """Return queries `[start, stop)`, with the vocabulary pruned to the terms they use."""
        offsets = self.terms.bounds[start : stop + 1]
        used, codes = np.unique(
            self.terms.codes[offsets[0] : offsets[-1]], return_inverse=True
        )
        return replace(
            self,
            ids=self.ids[start:stop],
            terms=Words(self.terms.vocabulary.take(used), codes, offsets - offsets[0]),
            coordinates=self.coordinates[:, used],
            weights=self.weights[used],
        )


class DocumentPage:
    """Exact and sketched term impacts for scoring a page of documents against one query block."""

    def __init__(
        self, texts: pa.Array, block: QueryBlock, ranking: Bm25, sketch: MaxSketch
    ) -> None:
        words, self._block = extract_terms(texts), block
        self._keys, counts = _build_postings(words)
        rows = self._keys >> 32
        codes = self._keys.astype(np.int32)
        norms = ranking.norms(words.lengths, block.corpus_documents, block.corpus_terms)
        self._impacts = ranking.impacts(counts, norms[rows])
        levels = (-(-self._impacts // _IMPACT_STEP)).astype(np.uint8)
        # Store each coordinate contiguously, since a lookup reads it for all documents at once.
        self._sketches = np.zeros((sketch.width, len(texts)), np.uint8)
        for coordinates in sketch.coordinates(words.vocabulary) * len(texts):
            np.maximum.at(self._sketches.ravel(), coordinates[codes] + rows, levels)
        page_codes = pc.index_in(block.terms.vocabulary, words.vocabulary)
        self._own_codes = page_codes.fill_null(len(words.vocabulary)).to_numpy()

    def upper_bounds(self) -> Iterator[np.ndarray]:
        """Yield one array per query with an upper bound on each document's score."""
        terms = self._block.terms
        num_docs = self._sketches.shape[1]
        for query_start in range(0, len(self._block.ids), _QUERIES_PER_LOOKUP):
            offsets = terms.bounds[query_start : query_start + _QUERIES_PER_LOOKUP + 1]
            bounds = np.zeros((len(offsets) - 1, num_docs))
            for term_start in range(offsets[0], offsets[-1], _TERMS_PER_LOOKUP):
                positions = np.arange(
                    term_start, min(term_start + _TERMS_PER_LOOKUP, offsets[-1])
                )
                codes = terms.codes[positions]
                mask = (offsets[:-1, None] <= positions) & (
                    positions < offsets[1:, None]
                )
                levels = self._sketches[self._block.coordinates[:, codes]].min(axis=0)
                bounds += (mask * self._block.weights[codes]).astype(
                    float
                ) @ levels.astype(float)
            yield from bounds.astype(np.int64) * _IMPACT_STEP

    def scores(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact scores of `rows` for a query, given its term codes in the block."""
        lookup_keys = rows[:, None] << 32 | self._own_codes[codes]
        idx = self._keys.searchsorted(lookup_keys).clip(max=len(self._keys) - 1)
        return (
            self._impacts[idx] * (self._keys[idx] == lookup_keys)
        ) @ self._block.weights[codes]


class TopKCollector:
    """Collects one query's top-k documents across the pages processed by a task."""

    def __init__(self, codes: np.ndarray, k: int) -> None:
        self._codes, self._k = codes, k
        self.ids = self.scores = np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k. Ties go to the lower id."""
        return self.scores[-1] if len(self.scores) == self._k else 1

    def admit(self, page: DocumentPage, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Rescore a page's documents by descending upper bound until none can enter the top k."""
        candidates = np.flatnonzero(bounds >= self.threshold)
        candidates = candidates[np.argsort(-bounds[candidates])]
        step = _INITIAL_RESCORE_COUNT
        while len(candidates):
            step = max(1, min(step, _PROBES_PER_STEP // len(self._codes)))
            rows = candidates[:step]
            candidates = candidates[step:]
            step = 2 * step
            scores = np.concatenate([self.scores, page.scores(self._codes, rows)])
            doc_ids = np.concatenate([self.ids, ids[rows]])
            top_indices = np.lexsort((doc_ids, -scores))[
                : min(self._k, np.count_nonzero(scores))
            ]
            self.ids, self.scores = doc_ids[top_indices], scores[top_indices]
            candidates = candidates[bounds[candidates] >= self.threshold]


def _iter_query_blocks(
    queries: DataFrame, k: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect queries in blocks, first estimating their size (including hits) on the executors."""
    bucket = pmod(xxhash64("query_id", "text"), lit(_QUERY_BUCKETS))
    estimated_bytes = F.sum(octet_length("text") + k * _BYTES_PER_HIT)
    block_starts, current_bytes = [], block_bytes
    for bucket_id, bucket_bytes in sorted(
        queries.groupBy(bucket).agg(estimated_bytes).collect()
    ):
        if (current_bytes := current_bytes + bucket_bytes) > block_bytes:
            block_starts.append(bucket_id)
            current_bytes = bucket_bytes
    for start, stop in pairwise([*block_starts, _QUERY_BUCKETS]):
        yield queries.filter(bucket.between(start, stop - 1)).toArrow()


def _compute_corpus_statistics(docs: DataFrame, vocabulary: pa.Array) -> list[int]:
    """Return `[*document frequencies, number of documents with terms, total term occurrences]`."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Batches) -> Iterator[Columns]:
        vocab_size = len(vocab_bc.value)
        totals = np.zeros(vocab_size + 2, np.int64)
        for batch in split_text_batches(batches):
            words = extract_terms(batch["text"])
            codes = (
                pc.index_in(words.vocabulary, vocab_bc.value)
                .fill_null(vocab_size)
                .to_numpy()
            )
            posting_codes = codes[_build_postings(words)[0].astype(np.int32)]
            totals[:vocab_size] += np.bincount(posting_codes, minlength=vocab_size)[
                :vocab_size
            ]
            totals[vocab_size:] += np.count_nonzero(words.lengths), len(words.codes)
        yield {"place": np.flatnonzero(totals), "total": totals[totals > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_terms, "place long, total long"
    )
    indices, sums = partial_counts.groupBy("place").sum("total").toArrow().columns
    vocab_bc.destroy()
    stats = np.zeros(len(vocabulary) + 2, np.int64)
    stats[indices.to_numpy()] = sums.to_numpy()
    return stats.tolist()


def prepare_block(
    queries: pa.Table, docs: DataFrame, ranking: Bm25, sketch: MaxSketch
) -> QueryBlock:
    """Tokenize `(query_id, text)` rows and compute each term's IDF weight over the corpus."""
    words = extract_terms(queries["text"].combine_chunks())
    keys, _ = _build_postings(words)
    offsets = keys.searchsorted(np.arange(len(queries) + 1) << 32)
    *doc_freqs, num_docs, num_terms = _compute_corpus_statistics(docs, words.vocabulary)
    weights = [
        ranking.weight(doc_freq, num_docs) if doc_freq else 0 for doc_freq in doc_freqs
    ]
    return QueryBlock(
        queries["query_id"].to_numpy(),
        Words(words.vocabulary, keys.astype(np.int32), offsets),
        sketch.coordinates(words.vocabulary),
        np.array(weights, np.int64),
        num_docs,
        num_terms,
    )


def _prepare_query_blocks(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    ranking: Bm25,
    sketch: MaxSketch,
    block_bytes: int,
) -> Iterator[QueryBlock]:
    """Yield query blocks. Several share a scan for statistics, which are far smaller than hits."""
    for rows in _iter_query_blocks(queries, k, _BLOCKS_PER_STATISTICS * block_bytes):
        combined_block = prepare_block(rows, docs, ranking, sketch)
        sizes = (
            pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
            + k * _BYTES_PER_HIT
        )
        for start, stop in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield combined_block.part(start, stop)


def _top_k_per_partition(
    docs: DataFrame, block: QueryBlock, k: int, ranking: Bm25, sketch: MaxSketch
) -> DataFrame:
    block_bc = docs.sparkSession.sparkContext.broadcast(block)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        terms = block_bc.value.terms
        collectors = [
            TopKCollector(terms.codes[start:stop], k)
            for start, stop in pairwise(terms.bounds)
        ]
        for batch in split_text_batches(batches):
            for page_start in range(0, len(batch), _DOCUMENTS_PER_PAGE):
                rows = batch.slice(page_start, _DOCUMENTS_PER_PAGE)
                page = DocumentPage(rows["text"], block_bc.value, ranking, sketch)
                doc_ids = rows["doc_id"].to_numpy()
                for collector, bounds in zip(
                    collectors, page.upper_bounds(), strict=True
                ):
                    collector.admit(page, doc_ids, bounds)
        yield {
            "query_id": block_bc.value.ids.repeat(
                [len(collector.ids) for collector in collectors]
            ),
            "doc_id": np.concatenate([collector.ids for collector in collectors]),
            "score": np.concatenate([collector.scores for collector in collectors]),
        }

    hits = store(map_batches(docs.dropna(), scan_partition, _HITS_SCHEMA), "hits")
    block_bc.destroy()
    return hits


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    ranking: Bm25 = STANDARD_RANKING,
    sketch: MaxSketch = STANDARD_SKETCH,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` documents for each query as `(query_id, rank, doc_id, score)`.

    `docs` needs `doc_id` and `text` columns, and `queries` needs `query_id` and `text`. Texts are
    never truncated, and a repeated query term counts once. Only positive scores are returned, so
    null or empty queries and documents never match. Ties are broken by ascending `doc_id`.

    Every row of `docs`, including duplicates, counts toward the corpus statistics and is ranked
    independently; rows with a null id are excluded from the results. Queries are deduplicated,
    those with a null id are dropped, and different queries with the same id share one result list.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one document")
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text")
    queries = queries.select(col("query_id").cast("long"), "text").dropna().distinct()
    hits = [create_empty_df(spark, _HITS_SCHEMA)]
    for block in _prepare_query_blocks(queries, docs, k, ranking, sketch, block_bytes):
        if block.weights.any():
            hits.append(_top_k_per_partition(docs, block, k, ranking, sketch))
    # Every task emits hits for every query, so take a salted partial top-k before the final merge.
    salt = pmod(xxhash64("doc_id"), lit(math.isqrt(get_shuffle_partitions(spark))))
    order = "score DESC, doc_id"
    partial_top_k = top_k(
        union_all(*hits).withColumn("lane", salt), "query_id, lane", order, k
    )
    ranked = top_k(partial_top_k.drop("rank"), "query_id", order, k)
    return ranked.select("query_id", "rank", "doc_id", "score")
