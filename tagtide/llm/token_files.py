"""Parquet storage for a tokenised corpus, optimised for selective reads.

    tokens/    doc_id, shard, offset, n_tokens, ids array<int>; sorted by doc_id, one file per shard
    manifest/  shard, first_doc_id, last_doc_id, documents, shard_tokens, shard_start

`offset` is the token offset within a shard, so texts can be encoded and written in a single pass.
The manifest is built afterwards from the metadata columns only and marks the corpus as complete.
Small pages and the page index let readers fetch a few documents without decoding adjacent ones,
and queries that select only lengths and offsets never read the `ids` column.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tagtide.frames import broadcast_if_small, get_shuffle_partitions
from tagtide.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    split_text_batches,
)
from tagtide.llm.tables import parts
from tagtide.llm.tokens import TOKEN_DTYPE, encoder

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Parquet settings for token id encoding and for file, row group and page sizes."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    documents_per_file: int = 100_000
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return Parquet writer options. Version 2 delta-encodes non-dictionary integer columns."""
        use_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Row sizes vary widely, so the writer must check buffer sizes more often than usual.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "32",
        }


LAYOUT = FileLayout()


@dataclass(frozen=True)
class TokenFiles:
    """A tokenised corpus stored in a directory accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: FileLayout = LAYOUT,
    ) -> "TokenFiles":
        """Write each text's token ids followed by `end_id`. The corpus must not already exist.

        A null or empty text is encoded as just `end_id`. Every row is written: null `doc_id` values
        sort first, and rows with the same `doc_id` are ordered by text hash. Other columns are
        ignored, and empty input produces an empty corpus.
        """
        num_shards = max(
            get_shuffle_partitions(self.spark),
            parts(docs.count(), layout.documents_per_file),
        )
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_df = (
            docs.select(col("doc_id").cast("long"), "text")
            .repartitionByRange(num_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", spark_partition_id())
        )

        def encode_partition(batches: Batches) -> Iterator[Columns]:
            tokens_written = 0
            for batch in split_text_batches(batches):
                ids, offsets = encoder(tokenizer_path).encode(batch["text"], end_id)
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                }
                tokens_written += len(ids)

        writer = map_batches(sorted_df, encode_partition, _TOKENS_SCHEMA).write.options(
            **layout.options()
        )
        writer.parquet(f"{self.path}/tokens")
        self._summarise_shards().write.parquet(f"{self.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard with its `doc_id` range, counts and global token offset."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Return `(doc_id, start, n_tokens, ids)`, where `start` is the global token offset.

        A filter on `doc_id` skips files, row groups and pages. Unselected columns are not read.
        """
        return self._placed(self._tokens())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in the global offset range `[start, stop)`, with the schema of `read`."""
        shard_stop = col("shard_start") + col("shard_tokens")
        first_shard, last_shard, first_shard_start, last_shard_start = (
            self.manifest()
            .filter((col("shard_start") < stop) & (shard_stop > start))
            .agg(
                F.min("shard"),
                F.max("shard"),
                F.min("shard_start"),
                F.max("shard_start"),
            )
            .first()
        )
        if first_shard is None or start >= stop:
            return self.read().limit(0)
        shard, offset = col("shard"), col("offset")
        overlapping_df = self._tokens().filter(
            shard.between(first_shard, last_shard)
            & (
                (shard > first_shard)
                | (offset + col("n_tokens") > start - first_shard_start)
            )
            & ((shard < last_shard) | (offset < stop - last_shard_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        with_offsets_df = self._placed(overlapping_df)
        return with_offsets_df.select("doc_id", slice_start, length, ids).toDF(
            *with_offsets_df.columns
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        shard_offsets_df = broadcast_if_small(
            self.manifest().select("shard", "shard_start")
        )
        start = (col("shard_start") + col("offset")).alias("start")
        return tokens_df.join(shard_offsets_df, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _summarise_shards(self) -> DataFrame:
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        return (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("documents"),
                F.sum("n_tokens").alias("shard_tokens"),
            )
            .withColumn("shard_start", shard_start)
        )


def with_checksums(docs: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, their CRC-32 as little-endian unsigned 32-bit integers."""
    passthrough_df = docs.drop("ids", "ids_crc32")
    passthrough_cols = passthrough_df.columns

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().view(TOKEN_DTYPE)
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            checksums = [
                zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
            ]
            yield {name: batch[name] for name in passthrough_cols} | {
                "ids_crc32": checksums
            }

    schema = passthrough_df.withColumn("ids_crc32", lit(None).cast("long")).schema
    return map_batches(docs, compute_checksums, schema)
