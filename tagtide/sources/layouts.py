"""Partitioning, sort order and Bloom filter settings for stored tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    shiftright,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tagtide import schemas
from tagtide.functions.ids import BITS_PER_RANGE
from tagtide.functions.times import format_utc_hour

# Parquet builds ten candidate Bloom filter sizes and keeps the smallest that fits the row group.
_ID_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "10",
}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, time column for hourly partitioning and sort order within files.

    A repair (upsert) replaces the rows with the same `key`. With `by_id`, the table is also
    partitioned by tweet `id` range and written with Bloom filters on `id` for lookups.
    """

    schema: str
    time_column: str | None = None
    order: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    by_id: bool = False

    def partitions(self) -> dict[str, Column]:
        """Return the partition column expressions by name."""
        partition_cols = {}
        if self.time_column:
            partition_cols["hour"] = coalesce(
                format_utc_hour(self.time_column), lit("none")
            )
        if self.by_id:
            partition_cols["id_range"] = shiftright("id", BITS_PER_RANGE)
        return partition_cols

    def options(self) -> dict[str, str]:
        """Return the Parquet write options."""
        return _ID_BLOOM_FILTER if self.by_id else {}

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a batch writer with this layout's partitioning and sort order."""
        df = df.withColumns(partition_cols := self.partitions())
        if sort_cols := [*partition_cols, *self.order]:
            df = df.sortWithinPartitions(sort_cols)
        return df.write.partitionBy(*partition_cols).options(**self.options())

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a file sink writer partitioned by batch timestamp, then by this layout's columns.

        A replayed micro-batch keeps its original timestamp.
        """
        partition_cols = {
            "written_at": unix_micros(current_timestamp()),
            **self.partitions(),
        }
        writer = df.withColumns(partition_cols).writeStream.format("parquet")
        return writer.partitionBy(*partition_cols).options(**self.options())


ARCHIVE_LAYOUT = TableLayout(schemas.ARCHIVE_SCHEMA, "created_at", ("id",), by_id=True)
SERIES_LAYOUT = TableLayout(
    schemas.SERIES_SCHEMA, "ts", ("entity", "ts"), key=("entity", "ts")
)
