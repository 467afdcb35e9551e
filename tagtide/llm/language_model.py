"""Score texts with an n-gram language model whose counts are stored in Bloom filters.

Training counts every n-gram in the corpus. Each task pre-aggregates its n-grams by hash and emits
a packed row of keys and counts for each target shard. A shard stores unigrams in a sorted table
keyed by 56-bit hashes, wide enough that unknown words are not mistaken for known ones. Higher-order
n-grams go into a log-frequency Bloom filter, which takes about two bytes per distinct n-gram.
These n-grams are keyed by 32-bit hashes within a shard. At the default shard size, fewer than one
in a thousand collide, a tenth of the filter's own error rate. Both errors only overestimate counts.

If the shards' total size is within the broadcast threshold, they are broadcast to avoid a shuffle
during scoring. Otherwise, each chunk of texts shuffles its distinct keys to the shards for lookup,
which gives identical scores. Packed rows get smaller as the shard count grows, so they are built
and read in batches rather than row by row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tagtide.frames import repartition_for_explode, get_shuffle_partitions
from tagtide.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    Words,
    from_blobs,
    hash_strings,
    map_batches,
    ranges,
    find_run_offsets,
    splitmix64,
    split_text_batches,
    iter_text_spans,
    to_blobs,
)
from tagtide.llm.bloom import LogFrequencyFilter
from tagtide.llm.tables import parts, store

MAX_BROADCAST_BYTES = 128 << 20
_END_TOKEN_HASH = np.uint64(1)
_PSEUDOCOUNT = 0.1
_KEYS_PER_FLUSH = 2_000_000
_ROW_BYTES = 16
_SHARDS_PER_TASK = 2
_INLINE_COUNT_LIMIT = 255
_SHARDED_KEYS_SCHEMA = "shard long, words binary, grams binary"
_SHARDS_SCHEMA = "shard long, filter binary, vocabulary binary, counts binary, tokens long, distinct_tokens long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings for n-gram order, smoothing and count storage.

    `prior` is the Dirichlet prior strength: the weight of the lower-order estimate, measured in
    context occurrences (MacKay and Peto, "A Hierarchical Dirichlet Language Model", 1995).
    """

    order: int = 2
    prior: float = 1000.0
    bloom: LogFrequencyFilter = LogFrequencyFilter()
    text_bytes_per_shard: int = 8 << 20

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("The order must be at least 2")


DEFAULT_SETTINGS = NgramSettings()


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> 32) * shards >> 32


class _Ngrams:
    """Hashed n-grams for a batch of texts.

    `words` holds the sorted distinct token hashes, and `codes` holds each token's index into it.
    `grams` holds one key per higher-order n-gram, lowest order first, with the shard id in the high
    bits and a hash in the low 32. The end token serves as the context for each text's first token.
    """

    def __init__(self, texts: pa.Array, order: int, shards: int) -> None:
        tokenized = Words.of(pc.ascii_lower(texts))
        vocab_hashes = np.append(hash_strings(tokenized.vocabulary), _END_TOKEN_HASH)
        self.words, inverse = np.unique(vocab_hashes, return_inverse=True)
        self.codes = inverse[np.insert(tokenized.codes, tokenized.bounds[1:], -1)]
        self.bounds = tokenized.bounds + np.arange(len(tokenized.bounds))
        self.positions = ranges(0, tokenized.lengths + 1)
        token_hashes = self.words[self.codes]
        hashes = splitmix64(token_hashes)
        hashes_by_order = []
        for context_length in range(1, order):
            hashes = splitmix64(np.roll(hashes, 1) + token_hashes)
            hashes_by_order.append(hashes[self.positions + 1 >= context_length])
        hashes = np.concatenate(hashes_by_order)
        self.grams = _assign_shards(hashes, shards) << 32 | hashes.astype(np.uint32)


class _ShardedKeys:
    """Sorted distinct word and higher-order n-gram keys, partitioned by shard."""

    def __init__(self, words: np.ndarray, grams: np.ndarray, shards: int) -> None:
        shard_ids = _assign_shards(words, shards).view(np.int64), (grams >> 32).view(
            np.int64
        )
        self.shards = np.union1d(*shard_ids)
        self.words = words
        self.grams = grams.astype(np.uint32)
        self.word_bounds, self.gram_bounds = (
            np.append(ids.searchsorted(self.shards), len(ids)) for ids in shard_ids
        )

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words = np.split(self.words, self.word_bounds[1:-1])
        grams = np.split(self.grams, self.gram_bounds[1:-1])
        return zip(self.shards.tolist(), words, grams, strict=True)

    def columns(self) -> Columns:
        """Serialize the keys into columns with one row per shard."""
        return {
            "shard": self.shards,
            "words": to_blobs(self.words, self.word_bounds),
            "grams": to_blobs(self.grams, self.gram_bounds),
        }


class _BufferedCounter:
    """Buffers counts by key and aggregates them once `_KEYS_PER_FLUSH` new entries accumulate."""

    def __init__(self) -> None:
        self._held, self._fresh = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._held.append((keys, counts))
        self._fresh += len(keys)
        if self._fresh >= _KEYS_PER_FLUSH:
            self._held, self._fresh = [self.sums()], 0

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order and their total counts."""
        keys, counts = zip(*self._held, strict=True)
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, inverse, np.concatenate(counts, dtype=np.int64))
        return keys, sums


def _build_word_table(words: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Build a sorted word table and an overflow table for large counts.

    Each word table entry packs a hash into the high 56 bits and a capped count into the low byte.
    """
    entries = words << 8 | counts.clip(max=_INLINE_COUNT_LIMIT).view(np.uint64)
    table = np.stack([entries, counts.view(np.uint64)])[:, entries.argsort()]
    return table[0].tobytes(), table[:, table[1] >= _INLINE_COUNT_LIMIT].tobytes()


def _lookup_word_counts(
    vocabulary: bytes, overflow_counts: bytes, words: np.ndarray
) -> np.ndarray:
    """Look up word counts by zero-copy binary search, so cost scales with the number of lookups."""
    entries = np.frombuffer(vocabulary, np.uint64)
    overflow = np.frombuffer(overflow_counts, np.uint64)
    if not len(entries):
        return np.zeros(len(words), np.int64)
    candidates = entries.take(entries.searchsorted(words << 8), mode="clip")
    counts = np.where(
        candidates >> 8 << 8 == words << 8, candidates & _INLINE_COUNT_LIMIT, 0
    )
    (keys, values), is_overflow = overflow.reshape(2, -1), counts == _INLINE_COUNT_LIMIT
    counts[is_overflow] = values[keys.searchsorted(candidates[is_overflow])]
    return counts.view(np.int64)


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group rows by shard into batches of bounded size. The input must be sorted by shard."""
    slices = (
        batch[span] for batch in batches for span in iter_text_spans(batch["grams"])
    )
    shard_batches = (
        rows[start:stop]
        for rows in slices
        for start, stop in pairwise(find_run_offsets(rows["shard"].to_numpy()))
    )
    return groupby(shard_batches, lambda rows: rows["shard"][0].as_py())


def _estimate_shard_count(texts: DataFrame, bytes_per_shard: float) -> int:
    text_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    return parts(text_bytes or 0, math.ceil(bytes_per_shard))


def _compute_partial_counts(texts: DataFrame, order: int, shards: int) -> DataFrame:
    """Pre-aggregate counts within each task, so a frequent n-gram is shuffled once per flush."""

    def aggregate_buffers(
        word_counter: _BufferedCounter, gram_buffer: list[np.ndarray]
    ) -> Columns:
        words, word_counts = word_counter.sums()
        grams, gram_counts = np.unique(np.concatenate(gram_buffer), return_counts=True)
        sharded_keys = _ShardedKeys(words, grams, shards)
        return {
            **sharded_keys.columns(),
            "word_counts": to_blobs(
                word_counts.astype(np.uint32), sharded_keys.word_bounds
            ),
            "gram_counts": to_blobs(
                gram_counts.astype(np.uint32), sharded_keys.gram_bounds
            ),
        }

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        word_counter = _BufferedCounter()
        gram_buffer = []
        num_buffered = 0
        for batch in split_text_batches(batches):
            ngrams = _Ngrams(batch["text"], order, shards)
            word_counter.add(
                ngrams.words, np.bincount(ngrams.codes, minlength=len(ngrams.words))
            )
            gram_buffer.append(ngrams.grams)
            if (
                num_buffered := num_buffered + len(ngrams.words) + len(ngrams.grams)
            ) >= _KEYS_PER_FLUSH:
                yield aggregate_buffers(word_counter, gram_buffer)
                word_counter = _BufferedCounter()
                gram_buffer = []
                num_buffered = 0
        if num_buffered:
            yield aggregate_buffers(word_counter, gram_buffer)

    return map_batches(
        texts,
        count_ngrams,
        f"{_SHARDED_KEYS_SCHEMA}, word_counts binary, gram_counts binary",
    )


def _repartition_by_shard(df: DataFrame, shards: int) -> DataFrame:
    """Repartition by shard, scaling the partition count with the model to bound per-task input."""
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), parts(shards, _SHARDS_PER_TASK)
    )
    return df.repartition(num_partitions, "shard")


def _build_shards(
    partial_counts: DataFrame, shards: int, bloom: LogFrequencyFilter
) -> DataFrame:
    """Build one row per shard with its word count table and higher-order n-gram Bloom filter."""

    def unpack(blobs: pa.Array, dtype: type = np.uint32) -> np.ndarray:
        return from_blobs(blobs, dtype)[0]

    def build(batches: Batches) -> Iterator[Columns]:
        for shard_id, shard_batches in _group_by_shard(batches):
            word_counter = _BufferedCounter()
            gram_counter = _BufferedCounter()
            for batch in shard_batches:
                word_counter.add(
                    unpack(batch["words"], np.uint64), unpack(batch["word_counts"])
                )
                gram_counter.add(unpack(batch["grams"]), unpack(batch["gram_counts"]))
            keys, counts = word_counter.sums()
            # Drop the unused empty word that tokenization leaves in a batch's vocabulary.
            keys = keys[counts > 0]
            counts = counts[counts > 0]
            vocabulary, overflow_counts = _build_word_table(keys, counts)
            yield {
                "shard": [shard_id],
                "filter": [bloom.build(*gram_counter.sums())],
                "vocabulary": [vocabulary],
                "counts": [overflow_counts],
                "tokens": [counts.sum()],
                "distinct_tokens": [len(keys)],
            }

    sorted_counts = _repartition_by_shard(partial_counts, shards).sortWithinPartitions(
        "shard"
    )
    return store(map_batches(sorted_counts, build, _SHARDS_SCHEMA), "ngram-filters")


@dataclass(frozen=True)
class _Scorer:
    """Model metadata and scoring logic sent to tasks, excluding the shard data."""

    settings: NgramSettings
    shards: int
    tokens: int
    distinct_tokens: int

    def read(self, texts: pa.Array) -> tuple[_Ngrams, _ShardedKeys, np.ndarray]:
        """Return the n-grams, their distinct keys, and each higher-order n-gram's key index."""
        ngrams = _Ngrams(texts, self.settings.order, self.shards)
        grams, inverse = np.unique(ngrams.grams, return_inverse=True)
        return ngrams, _ShardedKeys(ngrams.words, grams, self.shards), inverse

    def probe(
        self, shard: dict | None, words: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up word counts and higher-order n-gram frequency levels in a shard."""
        counts = np.zeros(len(words), np.int64)
        levels = np.zeros(len(grams), np.uint16)
        if shard is not None:
            levels[:] = self.settings.bloom.levels(shard["filter"], grams)
            counts = _lookup_word_counts(shard["vocabulary"], shard["counts"], words)
        return counts, levels

    def scores(
        self, ngrams: _Ngrams, word_counts: np.ndarray, levels: np.ndarray
    ) -> Columns:
        """Score each text from the counts of `ngrams.words` and the levels of `ngrams.grams`."""
        starts = ngrams.bounds[:-1]
        offset = 0
        prior = self.settings.prior
        counts = word_counts[ngrams.codes]
        unigram_probs = (counts + _PSEUDOCOUNT) / (
            self.tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)
        )
        is_known, probs = counts > 0, unigram_probs.copy()
        for context_length in range(1, self.settings.order):
            indices = np.flatnonzero(ngrams.positions + 1 >= context_length)
            estimated_counts = self.settings.bloom.values[
                levels[offset : offset + len(indices)]
            ]
            context_counts = counts[indices - 1]
            gram_counts = np.zeros(len(counts))
            # An n-gram's count cannot exceed its sub-n-grams', so cap it to reduce false positives.
            gram_counts[indices] = np.minimum(
                estimated_counts, np.minimum(context_counts, counts[indices])
            )
            probs[indices] = (gram_counts[indices] + prior * probs[indices]) / (
                context_counts + prior
            )
            counts = gram_counts
            offset = offset + len(indices)
        return {
            "n_tokens": np.diff(ngrams.bounds),
            "n_known": np.add.reduceat(is_known, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        {row.shard: row.asDict() for row in shards.toLocalIterator()}
    )

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            ngrams, sharded_keys, inverse = scorer.read(batch["text"])
            results = (
                scorer.probe(broadcast_shards.value.get(shard_id), *keys)
                for shard_id, *keys in sharded_keys
            )
            counts, levels = map(np.concatenate, zip(*results, strict=True))
            yield {
                "doc_id": batch["doc_id"],
                **scorer.scores(ngrams, counts, levels[inverse]),
            }

    return map_batches(texts, score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    def build_requests(chunk: pa.Table) -> pa.Table:
        _, sharded_keys, _ = scorer.read(chunk["text"].combine_chunks())
        chunk_ids = pa.repeat(chunk["chunk"][0], len(sharded_keys.shards))
        return pa.table({"chunk": chunk_ids, **sharded_keys.columns()})

    def build_responses(shard: dict | None, requests: pa.RecordBatch) -> Columns:
        words, word_offsets = from_blobs(requests["words"], np.uint64)
        grams, gram_offsets = from_blobs(requests["grams"], np.uint32)
        counts, levels = scorer.probe(shard, words, grams)
        return {
            "chunk": requests["chunk"],
            "shard": requests["shard"],
            "counts": to_blobs(counts, word_offsets),
            "levels": to_blobs(levels, gram_offsets),
        }

    def process_requests(batches: Batches) -> Iterator[Columns]:
        for _, shard_batches in _group_by_shard(batches):
            shard = None
            for batch in shard_batches:
                if not batch["chunk"][0].is_valid:
                    shard, batch = batch[:1].to_pylist()[0], batch[1:]
                if len(batch):
                    yield build_responses(shard, batch)

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, _, inverse = scorer.read(chunk["text"].combine_chunks())
        responses = responses.sort_by("shard")
        counts, _ = from_blobs(responses["counts"].combine_chunks(), np.int64)
        levels, _ = from_blobs(responses["levels"].combine_chunks(), np.uint16)
        scores = scorer.scores(ngrams, counts, levels[inverse])
        return pa.table({"doc_id": chunk["doc_id"], **scores, "count": chunk["count"]})

    chunk_id = pmod(
        xxhash64("doc_id", "text"), lit(_estimate_shard_count(texts, SLICE_BYTES))
    )
    chunked_texts = repartition_for_explode(
        texts.withColumn("chunk", chunk_id), "chunk"
    )
    chunks = chunked_texts.groupBy(chunked_texts.columns).count().groupBy("chunk")
    requests = chunks.applyInArrow(
        build_requests, f"chunk long, {_SHARDED_KEYS_SCHEMA}"
    )
    # A shard's data row has a null `chunk` and sorts first, so its requests can be streamed.
    shards_and_requests = _repartition_by_shard(
        shards.unionByName(requests, allowMissingColumns=True), scorer.shards
    )
    shards_and_requests = shards_and_requests.sortWithinPartitions("shard", "chunk")
    responses = map_batches(
        shards_and_requests,
        process_requests,
        "chunk long, shard long, counts binary, levels binary",
    )
    scored = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        score_chunk, f"{_SCORES_SCHEMA}, count long"
    )
    return scored.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")


class NgramModel:
    """An n-gram language model trained on the given texts. Duplicate rows are counted each time.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null
    text is treated as empty, so it contains only the end token.
    """

    def __init__(
        self, docs: DataFrame, settings: NgramSettings = DEFAULT_SETTINGS
    ) -> None:
        texts = docs.select("text")
        num_shards = _estimate_shard_count(
            texts, settings.text_bytes_per_shard / (settings.order - 1)
        )
        partial_counts = _compute_partial_counts(texts, settings.order, num_shards)
        self._shards = _build_shards(partial_counts, num_shards, settings.bloom)
        shard_bytes = length("filter") + length("vocabulary") + length("counts")
        totals = (
            zeroifnull(F.sum(column))
            for column in ("tokens", "distinct_tokens", shard_bytes)
        )
        self.tokens, distinct_tokens, self.size_in_bytes = self._shards.agg(
            *totals
        ).first()
        self._scorer = _Scorer(settings, num_shards, self.tokens, distinct_tokens)

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Score each row's full text and return `(doc_id, n_tokens, n_known, base_score, score)`.

        `score` is the text's log10 probability under the smoothed n-gram model. `base_score` is its
        log10 probability under the fallback unigram model with add-0.1 smoothing. `n_known` is the
        number of tokens seen in training. Rows are scored independently, even if `doc_id` is null
        or duplicated, so identical texts get identical scores. A model trained on no texts scores
        0. Other columns are ignored, and empty input produces no rows.
        """
        texts = docs.select(col("doc_id").cast("long"), "text")
        if self.size_in_bytes <= max_broadcast_bytes:
            return _score_by_broadcast(texts, self._shards, self._scorer)
        return _score_by_shuffle(texts, self._shards, self._scorer)
