"""Directory operations and atomic writes on any Hadoop-compatible file system.

Nothing here deletes or overwrites data. Output is written to a hidden staging directory and renamed
into place. Like streaming checkpoints, this requires atomic renames.
"""

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import create_empty_df


class Folder:
    """A thin wrapper around a Hadoop path and its `FileSystem`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = self._endings(self._files.listStatus(self._path), 1)
        return [name for name in names if not name.startswith(("_", "."))]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._path)
        return (
            [] if statuses is None else self._endings(statuses, pattern.count("/") + 1)
        )

    def _endings(self, statuses: JavaObject, depth: int) -> list[str]:
        # Fetch the listing as one string to avoid a slow Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path
        )

    def pinned(self, value: object) -> str:
        """Return the directory's write-once value, initializing it to the short `value` if unset."""
        if not self.names():
            (self / str(value)).create()
        return self.names()[0]

    def write_text(self, text: str) -> None:
        """Atomically write a small text file. The path must not exist yet."""
        temp_file = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_{new_batch_tag()}"
        )
        with closing(self._files.create(temp_file._path, False)) as file:
            file.write(text.encode())
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def read_text(self) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def claim(self, target: "Folder") -> "Folder | None":
        """Try to rename the directory to `target`.

        Return None on success, or the directory's current location if another writer won the race.
        Renaming onto an existing directory nests the source in it, where staged output stays hidden.
        """
        if not target.exists() and self._files.rename(self._path, target._path):
            nested_dir = target / self.path.rpartition("/")[2]
            return nested_dir if nested_dir.exists() else None
        if not target.exists():
            raise OSError(f"Cannot rename {self.path} to {target.path}")
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not exist yet."""
        if self.claim(target) is not None:
            raise FileExistsError(target.path)

    def stage(self, write_fn: Callable[[str], None], inside: str = "") -> "Folder":
        """Write to a new hidden staging directory with `write_fn` and return it for a later move."""
        staging_dir = self / f"_staging/_{uuid.uuid4().hex}"
        write_fn((staging_dir / inside).path)
        return staging_dir


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or all Parquet files under a directory recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files `read_parquet` would read, with an optional file limit per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class BatchLog:
    """An append-only directory that stores each tagged batch exactly once."""

    path: str

    def append(self, df: DataFrame, tag: str, file_format: str = "parquet") -> None:
        """Append a batch, unless its tag was already committed before a restart."""
        folder = Folder(df.sparkSession, self.path)
        if (folder / tag).exists():
            # A stateful stream commits its state only if the replayed batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            folder.stage(df.write.format(file_format).save).move_to(folder / tag)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all committed Parquet batches."""
        return read_parquet(spark, Folder(spark, self.path).create().path, schema)

    def read_batch(self, spark: SparkSession, tag: str, schema: str) -> DataFrame:
        """Read the Parquet batch with this tag, or return an empty DataFrame if there is none."""
        batch_dir = Folder(spark, self.path) / tag
        return (
            read_parquet(spark, batch_dir.path, schema)
            if batch_dir.exists()
            else create_empty_df(spark, schema)
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the batches as a stream, which may start before the first one is written."""
        return read_parquet_stream(
            spark, Folder(spark, self.path).create().path, schema
        )


def new_batch_tag() -> str:
    """Generate a unique tag for a write that is not a replay."""
    return uuid.uuid4().hex[:12]
