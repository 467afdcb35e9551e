"""Pack documents into training sequences with bounded-space online best-fit.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards, which
also shuffles the corpus, and each shard is packed in one pass with a bounded number of open sequences
(Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tagtide.frames import repartition_for_explode
from tagtide.llm.batches import (
    Batches,
    Columns,
    map_batches,
    ranges,
    split_text_batches,
    to_blobs,
)
from tagtide.llm.tables import parts, store
from tagtide.llm.tokens import encoder

CAPACITY = 2048
OPEN_BINS = 1024
DOCUMENTS_PER_SHARD = 10_000
_SHARD_SHIFT = 36


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Track at most `limit` open bins. Bit `n` of the bitset is set if a bin has `n` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._with_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and offset.

        If no bin fits, open a new one, closing the fullest if needed to stay within the limit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := free_slots - length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._with_free[free_slots].pop()
        if not self._with_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bin_id


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into chunks of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`, where `ids` holds little-endian unsigned 32-bit
    integers. Null or empty text produces one chunk containing only `end_id`. Every row is treated
    as a separate document, even if its `doc_id` is null or duplicated. Other columns are ignored,
    and empty input produces no chunks.
    """

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            token_ids, doc_offsets = encoder(tokenizer_path).encode(
                batch["text"], end_id
            )
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = ranges(0, chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx,
                "start": chunk_idx * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_blobs(token_ids, chunk_offsets),
            }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the shard count for packing a corpus. Each shard ends with a few partially filled sequences."""
    return parts(docs.count(), documents_per_shard)


def _places(items: DataFrame, shards: int, capacity: int, open_bins: int) -> DataFrame:
    """Pack `(key, hash, length)` items and return their `(key, sequence_id, offset)` placements."""
    sharded = repartition_for_explode(
        items.withColumn("shard", pmod("hash", lit(shards))), "shard"
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("shard", "hash").orderBy("key")
    )
    sharded = sharded.withColumn("arrival", xxhash64("hash", duplicate_rank))

    def pack(batches: Batches) -> Iterator[Columns]:
        current_shard, bins = None, None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            placements = []
            for shard, length in zip(
                shard_ids.tolist(), batch["length"].to_pylist(), strict=True
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                placements.append(bins.place(length))
            bin_ids, offsets = np.array(placements).T
            sequence_ids = (shard_ids << _SHARD_SHIFT) + bin_ids
            yield {"key": batch["key"], "sequence_id": sequence_ids, "offset": offsets}

    sorted_items = sharded.sortWithinPartitions("shard", "arrival").select(
        "key", "shard", "length"
    )
    return map_batches(sorted_items, pack, "key long, sequence_id long, offset long")


def pack_chunks(
    chunks: DataFrame, shards: int, capacity: int = CAPACITY, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Chunks in a sequence are contiguous from offset 0. Duplicate rows are shuffled and placed
    independently. Best-fit ties go to the most recently used sequence. Chunks are processed in hash
    order, so the result is deterministic across partitionings and retries. Other columns are
    preserved unless overwritten by an output column of the same name. They are materialized and
    joined back afterwards, so only keys and lengths go through the packing step.
    """
    keyed = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("key"),
        xxhash64("*").alias("hash"),
        "length",
        struct("*").alias("row"),
    )
    keyed = store(keyed, "pieces")
    placements = store(
        _places(keyed.drop("row"), shards, capacity, open_bins), "places"
    )
    # A shuffle hash join streams the wide rows, whereas a sort-merge join would have to sort them.
    packed = keyed.select("key", "row").join(placements.hint("shuffle_hash"), "key")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, doc_ids, offsets, ids)` training sequences.

    `offsets` marks where each document's chunk begins, for the attention mask.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", "pieces.doc_id", "pieces.offset", token_ids)
        .toDF("sequence_id", "doc_ids", "offsets", "ids")
    )
