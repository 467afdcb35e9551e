"""A table bucketed by entity, so that an update rewrites only the affected buckets."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tagtide.frames import create_empty_df
from tagtide.sources.folders import Folder

BUCKETS = 32


def entity_bucket(buckets: int) -> Column:
    """Return the bucket ID for `entity`, using the same hash as Spark's bucketed tables."""
    return pmod(F.hash("entity"), lit(buckets))


def buckets_of(df: DataFrame, buckets: int) -> list[int]:
    """Collect the distinct bucket IDs of the entities in `df`, at most `buckets` values."""
    return sorted(
        bucket for (bucket,) in df.select(entity_bucket(buckets)).distinct().collect()
    )


class BucketedTable:
    """A Parquet table partitioned as `bucket=<id>/edition=<version>`, versioned per bucket.

    Reads use each bucket's latest version. Buckets are replaced with Spark's dynamic partition
    overwrite, which commits each one atomically. Because the version is a partition column, older
    data remains available to existing DataFrames and replayed batches. Concurrent writers are not
    supported. The bucket count is fixed when the table is first opened; choose it so that a single
    bucket is cheap to rewrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int = BUCKETS
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, bucket int, edition bigint"
        if not all(name.startswith("bucket=") for name in self._folder.names()):
            raise ValueError(f"{path} holds something other than a table of buckets")
        self.buckets = int((self._folder / "_buckets").pinned(buckets))

    def next_edition(self) -> int:
        """Return the next version number, one above the highest in any bucket."""
        return max(self._editions().values(), default=0) + 1

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given buckets (all by default), including the `edition` column.

        Each bucket is read at its latest version, or its latest version below `before` if given.
        """
        versions = self._editions(before).items()
        paths = [
            self._path(*entry)
            for entry in versions
            if buckets is None or entry[0] in buckets
        ]
        if not paths:
            return create_empty_df(self.spark, self._schema)
        return self.spark.read.load(
            paths, "parquet", self._schema, basePath=self._folder.path
        )

    def replace(
        self,
        df: DataFrame,
        buckets: Collection[int] | None = None,
        version: int | None = None,
    ) -> "BucketedTable":
        """Overwrite the given buckets (all by default) with the rows of `df`.

        Buckets already at this version or later are skipped, so an interrupted write can be retried.
        """
        version, current_versions = version or self.next_edition(), self._editions()
        target_buckets = range(self.buckets) if buckets is None else buckets
        pending = [
            bucket
            for bucket in target_buckets
            if current_versions.get(bucket, 0) < version
        ]
        if not pending:
            return self
        partition_cols = {
            "bucket": entity_bucket(self.buckets),
            "edition": lit(version),
        }
        bucketed_df = df.withColumns(partition_cols).filter(col("bucket").isin(pending))
        writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )
        for bucket in current_versions.keys() & pending:
            # Spark writes no partition for a bucket that is now empty, so create it explicitly.
            Folder(self.spark, self._path(bucket, version)).create()
        return self

    def superseded_paths(self) -> list[str]:
        """List directories not needed for reads or a replay of the last write, for retention."""
        retained = {
            *self._editions().items(),
            *self._editions(self.next_edition() - 1).items(),
        }
        return [
            self._path(*partition)
            for partition in self._places()
            if partition not in retained
        ]

    def _path(self, bucket: int, version: int) -> str:
        return f"{self._folder.path}/bucket={bucket}/edition={version}"

    def _places(self) -> list[tuple[int, ...]]:
        paths = self._folder.matches("bucket=*/edition=*")
        return sorted(
            tuple(int(name.split("=")[1]) for name in path.split("/")) for path in paths
        )

    def _editions(self, before: int | None = None) -> dict[int, int]:
        return {
            bucket: version
            for bucket, version in self._places()
            if before is None or version < before
        }
