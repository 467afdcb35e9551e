"""A file-based topic that can be read from any offset.

Each published batch is a *segment* of Parquet files. Its path encodes its sequence number, its
offset range and the maximum arrival time up to and including that segment:

    000000000007/1200_1650_1729375200000000_5f2c/

Readers poll for new data by checking one path, and seek to an offset or timestamp by binary search.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tagtide import schemas
from tagtide.frames import checkpoint_and_aggregate
from tagtide.sources.folders import (
    Folder,
    new_batch_tag,
    read_parquet,
    read_parquet_stream,
)

EARLIEST_OFFSET = -(2**63)
_ROW_BITS = 33
_SEGMENT_STATS_SQL = (
    "struct(min(record_id), max(record_id), unix_micros(max(arrived_at)))"
)


class Segment(NamedTuple):
    """Metadata for a published batch."""

    number: int
    first: int
    last: int
    latest_arrival: int
    tag: str

    @property
    def name(self) -> str:
        """The segment's path relative to the topic directory."""
        return f"{self.number:012d}/{self.first}_{self.last}_{self.latest_arrival}_{self.tag}"


class Segments:
    """A sequence view of a topic's segments that never lists the topic directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def __getitem__(self, number: int) -> Segment:
        *stats, tag = self._numbered(number).names()[0].split("_", 3)
        return Segment(number, *map(int, stats), tag)

    def __len__(self) -> int:
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=lambda i: not self.has(i)
        )

    def has(self, number: int) -> bool:
        """Return whether the segment with this number has been published."""
        return self._numbered(number).exists()

    def last(self) -> Segment | None:
        """Return the latest segment, or None if the topic is empty."""
        return self[num_segments - 1] if (num_segments := len(self)) else None

    def number_of(self, offset: int) -> int:
        """Return the number of the first segment ending at or after `offset`, else `len(self)`."""
        return bisect_left(self, offset, key=lambda segment: segment.last)

    def offset_at(self, timestamp: datetime) -> int:
        """Return the first offset arriving at or after `timestamp`, else one past the last offset."""
        micros = (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
            microseconds=1
        )
        num_segments = len(self)
        number = bisect_left(
            self, micros, hi=num_segments, key=lambda segment: segment.latest_arrival
        )
        if number == num_segments:
            return self[num_segments - 1].last + 1 if num_segments else EARLIEST_OFFSET
        matching_df = self.read(range(number, number + 1)).filter(
            col("arrived_at") >= timestamp
        )
        return matching_df.agg(F.min("record_id")).first()[0]

    def read(self, segment_numbers: range) -> DataFrame:
        """Read the records of one or more segments."""
        return read_parquet(
            self.folder.spark, self._pattern(segment_numbers), schemas.TOPIC_SCHEMA
        )

    def stream(self, segment_numbers: range) -> DataFrame:
        """Read the given segments as a stream, without scanning any others."""
        return read_parquet_stream(
            self.folder.spark, self._pattern(segment_numbers), schemas.TOPIC_SCHEMA
        )

    def append(
        self, build_records: Callable[[Segment | None], DataFrame], tag: str
    ) -> None:
        """Append `build_records(last_segment)` as a new segment, retrying on a write conflict."""
        while True:
            previous = self.last()
            records, stats = checkpoint_and_aggregate(
                build_records(previous), expr(_SEGMENT_STATS_SQL)
            )
            first_offset, last_offset, max_arrival = stats
            if first_offset is None:
                return
            latest_arrival = max(
                max_arrival or EARLIEST_OFFSET,
                previous.latest_arrival if previous else EARLIEST_OFFSET,
            )
            number = previous.number + 1 if previous else 0
            segment = Segment(number, first_offset, last_offset, latest_arrival, tag)
            staging_dir = self.folder.stage(
                records.write.parquet, inside=segment.name.split("/")[1]
            )
            if staging_dir.claim(self._numbered(segment.number)) is None:
                return

    def _numbered(self, number: int) -> Folder:
        return self.folder / f"{number:012d}"

    def _pattern(self, segment_numbers: range) -> str:
        # Hadoop resolves glob alternatives containing a slash one by one, without listing the parent.
        names = [self[number].name for number in segment_numbers] or ["no/segment"]
        return f"{self.folder.path}/{{{','.join(names)}}}"


@dataclass(frozen=True)
class OffsetTopic:
    """A file-based topic for consumer groups. Offsets increase across batches but may have gaps."""

    path: str

    def publish_records(self, records: DataFrame) -> None:
        """Publish topic records with `record_id` as the offset, skipping any already published."""
        segments = Segments(records.sparkSession, self.path)

        def filter_new_records(previous: Segment | None) -> DataFrame:
            last_offset = previous.last if previous else EARLIEST_OFFSET
            old_or_null_df = records.filter(
                f"record_id <= {last_offset}L OR record_id IS NULL"
            )
            invalid_count, min_offset = old_or_null_df.agg(
                count("*"), F.min("record_id")
            ).first()
            if previous and min_offset is not None:
                published_df = segments.read(
                    range(segments.number_of(min_offset), previous.number + 1)
                )
                invalid_count = old_or_null_df.join(
                    published_df, "record_id", "left_anti"
                ).count()
            if invalid_count:
                raise ValueError(
                    f"{invalid_count} new records lack an offset past the end of {self.path}"
                )
            return records.filter(col("record_id") > last_offset)

        segments.append(filter_new_records, new_batch_tag())

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Publish the `line` column with new offsets, unless this tag was already published."""
        segments = Segments(messages.sparkSession, self.path)
        start_segment = int((segments.folder / f"_tags/{tag}").pinned(len(segments)))
        sent_at = "sent_at" if "sent_at" in messages.columns else "current_timestamp()"
        fields = [
            f"{sent_at} AS arrived_at",
            "string(NULL) AS record_key",
            "line AS payload",
        ]
        indexed_df, num_partitions = checkpoint_and_aggregate(
            messages.selectExpr("monotonically_increasing_id() AS place", *fields),
            expr(f"(max(place) >> {_ROW_BITS}) + 1"),
        )
        if not num_partitions or any(
            segments[i].tag == tag for i in range(start_segment, len(segments))
        ):
            return

        def assign_offsets(previous: Segment | None) -> DataFrame:
            # `place` holds the partition ID in its upper bits and the row number in its lower bits.
            # Interleaving the partitions reduces gaps between offsets.
            relative_offset_sql = (
                f"place % {1 << _ROW_BITS} * {num_partitions} + (place >> {_ROW_BITS})"
            )
            offset_sql = f"{previous.last + 1 if previous else 0} + {relative_offset_sql} AS record_id"
            return indexed_df.selectExpr(offset_sql, "* EXCEPT (place)")

        segments.append(assign_offsets, tag)
