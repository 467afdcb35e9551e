"""A time series catalog table, bucketed by entity and sorted by entity and timestamp."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagtide import schemas
from tagtide.frames import explode_copies
from tagtide.operators.lookups import points_of
from tagtide.sources.buckets import BUCKETS, buckets_of, entity_bucket
from tagtide.sources.catalog import register_external_table
from tagtide.sources.folders import Folder

_INDEX_SCHEMA = f"{schemas.SERIES_SCHEMA}, copies bigint, written_at bigint, replaces boolean, bucket int"
_COUNTED_COLUMNS = ("entity", "ts", "frequency", "copies")
_STORED_COLUMNS = (*_COUNTED_COLUMNS, "written_at", "replaces")
_VERSION_PREFIX = "edition-"


def write_time(after: int | None = None) -> int:
    """Return the current epoch microseconds, kept above `after` even if the clock moves back."""
    return max(time.time_ns() // 1000, (after or 0) + 1)


def _get_current_rows(df: DataFrame) -> DataFrame:
    """Drop superseded rows and deduplicate updates that were written more than once."""
    replaced_at_sql = (
        "max(if(replaces, written_at, 0)) OVER (PARTITION BY entity, ts) AS replaced_at"
    )
    current_df = df.selectExpr("*", replaced_at_sql).filter("written_at >= replaced_at")
    return current_df.select(*_STORED_COLUMNS).distinct()


class SeriesIndex:
    """An index for looking up points by entity and timestamp, for any number of entities.

    Spark prunes buckets only on literal predicates, so each bucket is also a partition, and a
    lookup lists and reads only the partitions its entities hash to. Joins, windows and aggregations
    by entity then use the stored bucketing and avoid a shuffle.

    Duplicate points are stored as one row with a `copies` count, which limits skew from hot keys.
    Updates only append files, and `consolidate` compacts them into a new table version. Concurrent
    writers are not supported, and the bucket count is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._first_buckets = buckets

    def exists(self) -> bool:
        """Return whether the index has been written."""
        return self._edition() is not None

    def build(self, series: DataFrame) -> "SeriesIndex":
        """Build a new index from a complete series."""
        if self.exists():
            raise FileExistsError(self._folder.path)
        return self.append(series)

    def append(self, points: DataFrame) -> "SeriesIndex":
        """Append points, preserving duplicates."""
        counts_df = points.groupBy("entity", "ts", "frequency").agg(
            count("*").alias("copies")
        )
        return self.update(counts_df.selectExpr("*", "false AS replaces"), write_time())

    def upsert(self, points: DataFrame) -> "SeriesIndex":
        """Upsert points by `(entity, ts)`, keeping only the highest incoming frequency per key."""
        max_frequency_df = points.groupBy("entity", "ts").agg(
            F.max("frequency").alias("frequency")
        )
        changes = max_frequency_df.selectExpr("*", "1L AS copies", "true AS replaces")
        return self.update(changes, write_time())

    def update(self, changes: DataFrame, written_at: int) -> "SeriesIndex":
        """Append distinct `(entity, ts, frequency, copies, replaces)` rows at a `write_time`.

        A row with `replaces` set supersedes earlier updates for its `(entity, ts)`. The write is
        idempotent for the same changes and `written_at`, so an interrupted update can be retried.
        """
        timestamped_df = changes.withColumn("written_at", lit(written_at))
        return self._insert(timestamped_df, self._edition() or self._unused_edition())

    def consolidate(self) -> "SeriesIndex":
        """Compact the current rows into one file per bucket. Readers switch once it completes."""
        return self._insert(
            _get_current_rows(self.spark.table(self.table_name())),
            self._unused_edition(),
        )

    def superseded_paths(self) -> list[str]:
        """List directories needed only by readers of older versions, for retention."""
        current_version = self._edition() or ""
        return [
            (self._folder / name).path
            for name in self._folder.names()
            if name < current_version
        ]

    def counted_points_of(self, entities_df: DataFrame) -> DataFrame:
        """Return `(entity, ts, frequency, copies)` for the given entities, preserving bucketing."""
        index_df = self.spark.table(self.table_name())
        bucket_filter = col("bucket").isin(buckets_of(entities_df, self._buckets()))
        return _get_current_rows(
            points_of(entities_df, index_df.filter(bucket_filter))
        ).select(*_COUNTED_COLUMNS)

    def points_of(self, entities_df: DataFrame) -> DataFrame:
        """Return the time series of the given entities."""
        return explode_copies(self.counted_points_of(entities_df)).drop("copy")

    def table_name(self) -> str:
        """Return the current version's catalog table name, registering the table if needed."""
        if (version := self._edition()) is None:
            raise FileNotFoundError(f"There is no series index in {self._folder.path}")
        return self._declare(version)

    def _declare(self, version: str) -> str:
        clustering = f"CLUSTERED BY (entity) SORTED BY (entity, ts) INTO {self._buckets()} BUCKETS"
        path = (self._folder / version).path
        return register_external_table(
            self.spark, path, _INDEX_SCHEMA, ["bucket"], clustering
        )

    def _buckets(self) -> int:
        return int((self._folder / "_buckets").pinned(self._first_buckets))

    def _edition(self) -> str | None:
        """Return the latest version whose initial write completed, if any."""
        success_markers = self._folder.matches(f"{_VERSION_PREFIX}*/_SUCCESS")
        return success_markers[-1].partition("/")[0] if success_markers else None

    def _unused_edition(self) -> str:
        names = self._folder.names()
        if not all(name.startswith(_VERSION_PREFIX) for name in names):
            raise ValueError(
                f"{self._folder.path} holds something other than a series index"
            )
        latest_version = int(names[-1].removeprefix(_VERSION_PREFIX)) if names else 0
        return f"{_VERSION_PREFIX}{latest_version + 1:010d}"

    def _insert(self, df: DataFrame, version: str) -> "SeriesIndex":
        num_buckets = self._buckets()
        bucketed_df = df.select(
            *_STORED_COLUMNS, entity_bucket(num_buckets)
        ).repartition(num_buckets, "entity")
        bucketed_df.write.insertInto(self._declare(version))
        return self
