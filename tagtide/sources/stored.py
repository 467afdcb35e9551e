"""Merge-on-read Parquet tables that support concurrent writers and readers.

Each writer only appends files to its own directory, so writers cannot conflict:

    rows/streams/<job>/written_at=*/hour=*/          file sink output, committed by Spark's own log
    rows/batches/writer=<run>/written_at=*/hour=*/   one batch job run, committed by rename
    repairs/...                                      same layout, for rows upserted by key
    editions/<number>/hour=*/                        a table version, produced by a full rewrite

A read unions the latest version with the rows not yet compacted into it, then applies the repairs
with a join. It needs one listing per directory type, regardless of the number of micro-batches.
"""

import json
import time
from collections.abc import Callable
from datetime import UTC
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tagtide.frames import create_empty_df, get_shuffle_partitions, union_all
from tagtide.functions.ids import (
    BITS_PER_RANGE,
    IdSpan,
    split_points_and_ranges,
    in_spans_sql,
)
from tagtide.functions.times import TimeRange
from tagtide.operators.repairs import apply_repairs
from tagtide.sources.folders import Folder, new_batch_tag
from tagtide.sources.layouts import TableLayout

_METADATA_COLUMNS = {
    "writer": "string",
    "written_at": "long",
    "hour": "string",
    "id_range": "long",
}
_COMPACTION_MANIFEST = "_absorbed.json"


class TablePart(NamedTuple):
    """A directory read as a single source, with a SQL predicate for its active partitions."""

    path: str
    condition: str = "true"
    partitions: tuple[str, ...] = ()
    job: str | None = None


class _TableVersion(NamedTuple):
    """A version number and each writer's high-water mark: the last `written_at` compacted."""

    number: int
    absorbed: dict[str, int]


class StoredTable:
    """A directory-backed table. Each DataFrame read from it is a point-in-time snapshot."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self.file_schema = StructType.fromDDL(layout.schema)
        self._columns = self.file_schema.fieldNames()
        for name in ("writer", "written_at", *layout.partitions()):
            self.file_schema.add(name, _METADATA_COLUMNS[name])
        # Versions and batches are immutable, so a streaming job lists their files only once.
        self._open_fixed = lru_cache(maxsize=4)(self._open)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        names = set(self._folder.names())
        if names - {"rows", "repairs", "editions"}:
            raise ValueError(
                f"{self._folder.path} holds something other than a stored table"
            )
        return bool(names)

    def create(self, force: bool = False) -> bool:
        """Create an empty table if none exists or `force` is set. Return whether it was created."""
        if self.exists() and not force:
            return False
        self.replace(create_empty_df(self.spark, self.layout.schema))
        return True

    def read(self, partition_filter: Column | str = "true") -> DataFrame:
        """Read the current rows of the partitions that match `partition_filter`."""
        repairs_df, data_df = map(self._scan, self.parts())
        return self._resolved(data_df, repairs_df, partition_filter).select(
            self._columns
        )

    def read_around(self, time_range: TimeRange) -> DataFrame:
        """Read the hourly partitions that overlap `time_range`."""
        first_hour, last_hour = (
            bound.astimezone(UTC).isoformat()[:13]
            for bound in (time_range.start, time_range.stop)
        )
        return self.read(col("hour").between(first_hour, last_hour))

    def read_hours_of(self, df: DataFrame) -> DataFrame:
        """Read the hourly partitions that the rows of `df` fall into."""
        hours = df.select(self.layout.partitions()["hour"]).distinct().collect()
        return self.read(col("hour").isin([hour for (hour,) in hours]))

    def read_ids(self, spans: list[IdSpan]) -> DataFrame:
        """Read the rows whose `id` is in one of the spans, skipping row groups that cannot match."""
        candidates_df = self.read(in_spans_sql("id_range", spans, BITS_PER_RANGE))
        return union_all(
            *(
                candidates_df.filter(in_spans_sql("id", group))
                for group in split_points_and_ranges(spans)
            )
        )

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the last full rewrite."""
        appended_df = self._scan(
            self._additions("rows", self._newest_edition().absorbed)
        )
        return self._resolved(appended_df, None).select(self._columns)

    def append(self, df: DataFrame, tag: str | None = None) -> "StoredTable":
        """Append rows atomically. A write with an already committed `tag` is skipped as a replay."""
        return self._add("rows", df, tag)

    def upsert(self, df: DataFrame) -> "StoredTable":
        """Upsert rows, replacing all earlier rows with the same key."""
        # Rebalance so that each task does not write a small file to every partition.
        partition_cols = self.layout.partitions()
        return self._add(
            "repairs",
            df.withColumns(partition_cols).hint("rebalance", *partition_cols),
            None,
        )

    def append_stream(self, df: DataFrame, job: str) -> DataStreamWriter:
        """Return a writer that appends a stream. `job` must be unique to the stream's checkpoint."""
        return self._sink("rows", df, job)

    def upsert_stream(self, df: DataFrame, job: str) -> DataStreamWriter:
        """Like `append_stream`, but upsert the rows by key."""
        return self._sink("repairs", df, job)

    def replace(self, df: DataFrame) -> "StoredTable":
        """Overwrite the table with `df`, which must not be derived from this table."""
        return self.rewrite(lambda _: df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> "StoredTable":
        """Transform the current rows and write them as a new version, preserving concurrent appends.

        If two rewrites run concurrently, the later one fails and leaves the table unchanged.
        """
        version = self._newest_edition()
        repairs_df, data_df = map(self._scan, parts := self.parts(version))
        high_water_marks = dict(version.absorbed)
        if any(part.partitions for group in parts for part in group):
            uncompacted_df = union_all(*filter(None, (repairs_df, data_df))).filter(
                "writer IS NOT NULL"
            )
            high_water_marks.update(
                uncompacted_df.groupBy("writer").max("written_at").collect()
            )
        # Keyed tables keep `written_at` because their rows may still receive repairs.
        output_cols = (
            [*self._columns, "written_at"] if self.layout.key else self._columns
        )
        output_df = transform(self._resolved(data_df, repairs_df).select(output_cols))
        output_df = output_df.select(
            [name for name in output_cols if name in output_df.columns]
        )
        staging_dir = self._folder.stage(self.layout.writer(output_df).parquet)
        (staging_dir / _COMPACTION_MANIFEST).write_text(json.dumps(high_water_marks))
        staging_dir.move_to(
            (self._folder / "editions").create() / f"{version.number + 1:010d}"
        )
        return self

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition by the layout's partition and sort columns, so files do not overlap."""
        range_cols = [*self.layout.partitions().values(), *self.layout.order]
        return df.repartitionByRange(get_shuffle_partitions(self.spark), *range_cols)

    def consolidate(self) -> "StoredTable":
        """Compact the table into a few well-sized files with all repairs applied."""
        return self.rewrite(self.in_ranges)

    def superseded_paths(self) -> list[str]:
        """List directories needed only by readers of older snapshots, for retention."""
        high_water_marks = self._newest_edition().absorbed
        superseded = self._folder.matches("editions/*")[:-1]
        for path in self._folder.matches("{rows,repairs}/*/*/written_at=*"):
            writer, written_at = (name.split("=")[-1] for name in path.split("/")[-2:])
            if int(written_at) <= high_water_marks.get(writer, 0):
                superseded.append(path)
        return [f"{self._folder.path}/{path}" for path in superseded]

    def parts(
        self, version: _TableVersion | None = None
    ) -> tuple[list[TablePart], list[TablePart]]:
        """Return the table's active directories as `(repair_parts, data_parts)`."""
        number, high_water_marks = version or self._newest_edition()
        base = (
            [TablePart(f"{self._folder.path}/editions/{number:010d}")] if number else []
        )
        return self._additions("repairs", high_water_marks), base + self._additions(
            "rows", high_water_marks
        )

    def _newest_edition(self) -> _TableVersion:
        if not self.exists() or not (versions := (self._folder / "editions").names()):
            return _TableVersion(0, {})
        manifest = self._folder / f"editions/{versions[-1]}/{_COMPACTION_MANIFEST}"
        return _TableVersion(int(versions[-1]), json.loads(manifest.read_text()))

    def _additions(
        self, subdir: str, high_water_marks: dict[str, int]
    ) -> list[TablePart]:
        streams_dir, batches_dir = (
            self._folder / f"{subdir}/{kind}" for kind in ("streams", "batches")
        )
        parts = []
        for job in streams_dir.names():
            is_new = f"written_at > {high_water_marks.get(job, 0)}"
            parts.append(
                TablePart(f"{streams_dir.path}/{job}", is_new, ("written_at",), job)
            )
        if (
            runs := {name.removeprefix("writer=") for name in batches_dir.names()}
            - high_water_marks.keys()
        ):
            runs_sql = ", ".join(map(repr, sorted(runs)))
            parts.append(
                TablePart(
                    batches_dir.path,
                    f"writer IN ({runs_sql})",
                    ("writer", "written_at"),
                )
            )
        return parts

    def _open(self, part: TablePart) -> DataFrame:
        df = (
            self.spark.read.schema(self.file_schema)
            .parquet(part.path)
            .filter(part.condition)
        )
        return df.withColumn("writer", lit(part.job)) if part.job else df

    def _scan(self, parts: list[TablePart]) -> DataFrame | None:
        dfs = [
            self._open(part) if part.job else self._open_fixed(part) for part in parts
        ]
        return union_all(*dfs) if dfs else None

    def _resolved(
        self,
        data_df: DataFrame | None,
        repairs_df: DataFrame | None,
        partition_filter: Column | str = "true",
    ) -> DataFrame:
        input_dfs = filter(
            None,
            (
                data_df or create_empty_df(self.spark, self.file_schema.toDDL()),
                repairs_df,
            ),
        )
        filtered_dfs = [
            df.filter(partition_filter).select(*self._columns, "written_at")
            for df in input_dfs
        ]
        return (
            apply_repairs(*filtered_dfs, list(self.layout.key))
            if repairs_df
            else filtered_dfs[0]
        )

    def _add(self, subdir: str, df: DataFrame, tag: str | None) -> "StoredTable":
        batches_dir = self._folder / f"{subdir}/batches"
        name = f"writer={tag or new_batch_tag()}"
        if not (self.exists() and (batches_dir / name).exists()):
            writer = self.layout.writer(df.select(self._columns))
            now = time.time_ns() // 1000
            self._folder.stage(writer.parquet, f"written_at={now}").move_to(
                batches_dir.create() / name
            )
        return self

    def _sink(self, subdir: str, df: DataFrame, job: str) -> DataStreamWriter:
        if not self.exists():
            (self._folder / "rows").create()
        writer = self.layout.stream_writer(df.select(self._columns))
        return writer.option("path", f"{self._folder.path}/{subdir}/streams/{job}")


def read_table(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Read a stored table, pruning hours outside `time_range`, or fall back to plain Parquet."""
    table = StoredTable(spark, path, layout)
    try:
        is_stored_table = table.exists()
    except ValueError:
        is_stored_table = False
    if not is_stored_table:
        return spark.read.schema(layout.schema).parquet(path)
    return table.read_around(time_range) if time_range else table.read()
