"""Streaming jobs: groups of queries that share a state directory, and their execution modes."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide import schemas
from tagtide.frames import get_shuffle_partitions
from tagtide.session import temporary_settings, without_job_tags
from tagtide.sources.folders import BatchLog, Folder, new_batch_tag
from tagtide.streaming.pace import (
    BatchMetricsListener,
    observe_earliest_arrival,
    read_batch_metrics,
)

# Default Spark config for every stage. Session settings take precedence.
STAGE_DEFAULTS = {
    # Folder topics add a directory per batch, and Spark would list each in a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Archive processed files synchronously, since a cleaner thread would stop with the query.
    "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
    # Keep state off-heap in RocksDB and checkpoint it with changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Tweet timestamps end in the 23rd century, so with this delay only `drain` advances the watermark.
_MAX_DELAY_SECONDS = 400 * 365 * 86400
_MAX_TIMESTAMP_SQL = "timestamp'9000-01-01 00:00:00Z'"
_POLL_SECONDS = 1


def _non_null_placeholder_sql(data_type: str) -> str:
    """Return SQL for a non-null placeholder, since a join's null checks would drop a null row."""
    return f"cast({'array()' if data_type.startswith('array') else 0} AS {data_type})"


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ID and a tag that is stable across replays."""

    number: int
    tag: str


BatchHandler = Callable[[DataFrame, Batch], None]
# Configures a native Spark sink, given a stream and a name unique to its checkpoint.
Sink = Callable[[DataFrame, str], DataStreamWriter]


@dataclass(frozen=True)
class StageBuffer:
    """A file-based buffer that passes batches from one stage to the next.

    A file stream lists its whole directory on every trigger, so processed files are archived from
    `waiting` to `read` to keep the listing small in long-running jobs.
    """

    folder: Folder

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently and archive fully consumed batch directories."""
        pending_dir = self.folder / "waiting"
        for tag in pending_dir.names():
            if tag == batch.tag or (pending_dir / tag).names():
                break
            (pending_dir / tag).move_to((self.folder / "read/emptied").create() / tag)
        BatchLog(pending_dir.path).append(df, batch.tag)

    def stream(self, schema: str) -> DataFrame:
        """Stream the buffered batches. Spark archives their files after committing them."""
        reader = self.folder.spark.readStream.schema(schema).options(
            cleanSource="archive", sourceArchiveDir=f"{self.folder.path}/read"
        )
        # Spark tolerates a directory disappearing during listing only if a glob matched it.
        return reader.parquet(f"{(self.folder / 'waiting').create().path}/[^_]*")


@dataclass(frozen=True)
class Stage:
    """A `foreachBatch` query. `handle` may be retried, so it must key its writes by the batch tag.

    `every` is the trigger interval in follow mode, in seconds.
    """

    name: str
    rows: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    every: int = 10

    def writer(self, df: DataFrame, unique_name: str) -> DataStreamWriter:
        """Build a writer that passes each micro-batch to `handle`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(batch_df, Batch(batch_id, f"{unique_name}-{batch_id:010d}"))

        return df.writeStream.outputMode(self.output_mode).foreachBatch(process_batch)


@dataclass(frozen=True)
class SinkStage:
    """A streaming query that writes to a native Spark sink with exactly-once semantics."""

    name: str
    rows: DataFrame
    writer: Sink
    every: int = 10


AnyStage = Stage | SinkStage


class LiveJob:
    """A pipeline of streaming stages in dependency order.

    A job rebuilt with the same state directory resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self._state = Folder(spark, state_dir)
        self._steps: list[tuple[AnyStage, ...]] = []
        self._only_following: list[Stage] = []
        self._awaiting_end: set[str] = set()
        self._keeps_pace = False
        self._id = self.pinned("id", new_batch_tag())

    def pinned(self, name: str, value: object) -> str:
        """Persist `value` on first use and return the stored value, which survives restarts."""
        return (self._state / f"pinned/{name}").pinned(value)

    def carried(
        self, name: str, batch: Batch, update: Callable[[Any], Any]
    ) -> tuple[Any, Any]:
        """Apply `update` to a small JSON value persisted across batches; return `(before, after)`.

        The initial value is `None`. A replayed batch gets the same values as its first attempt.
        """
        before = json.loads(self.pinned(f"{name}/{batch.number - 1}", "null"))
        return before, json.loads(
            self.pinned(f"{name}/{batch.number}", json.dumps(update(before)))
        )

    def greatest_before(self, name: str, batch: Batch, value: int | None) -> int | None:
        """Update a running maximum with `value` and return the maximum over earlier batches."""
        before, _ = self.carried(
            name, batch, lambda acc: max({acc, value} - {None}, default=None)
        )
        return before

    def handover(self, stage_name: str) -> StageBuffer:
        """Return the named stage's input buffer, which an upstream stage writes to."""
        return StageBuffer(self._state / f"handover/{stage_name}")

    def committer(self, stage_name: str, sink: Sink) -> BatchHandler:
        """Return a handler that writes a batch to `sink` and blocks until it is committed.

        Use this for stages that compute each batch from the stored output of earlier batches.
        """
        buffer = self.handover(stage_name)

        def commit(batch_df: DataFrame, batch: Batch) -> None:
            buffer.append(batch_df, batch)
            pending_df = buffer.stream(batch_df.schema.toNullable().toDDL())
            # PySpark listeners fail on a query that inherits the job tags of a running batch.
            with without_job_tags(self.spark):
                self._catch_up([SinkStage(stage_name, pending_df, sink)])

        return commit

    def log(self, name: str) -> BatchLog:
        """Return a batch log in the state directory, such as `quarantine` or `reports`."""
        return BatchLog(f"{self._state.path}/{name}")

    def quarantined(self) -> DataFrame:
        """Read the input records that the job has rejected."""
        return self.log("quarantine").read(self.spark, schemas.QUARANTINE_SCHEMA)

    def then(self, *stages: AnyStage) -> "LiveJob":
        """Add stages that may depend on earlier stages, but not on each other."""
        self._steps.append(stages)
        return self

    def while_following(self, stage: Stage) -> "LiveJob":
        """Add a stage that depends on wall-clock time and therefore runs only in follow mode."""
        self._only_following.append(stage)
        return self

    def keep_pace(self) -> "LiveJob":
        """Enable recording of per-batch metrics: lag, duration and state size."""
        self._keeps_pace = True
        return self

    def pace(self) -> DataFrame:
        """Read the recorded metrics, one row per stage and batch."""
        return read_batch_metrics(self._state / "pace")

    def ending(self, stage_name: str) -> DataFrame:
        """Return a stream that emits one end-of-input marker when `drain` reaches the stage."""
        self._awaiting_end.add(stage_name)
        return self.log(f"drain/{stage_name}").stream(self.spark, "id bigint")

    def watermarked(
        self,
        stage_name: str,
        df: DataFrame,
        time_col: str,
        delay: int | None,
        keep: str = "true",
    ) -> DataFrame:
        """Add a watermark to a stage's input that `drain` can advance past all event times.

        It trails the latest event time by `delay` seconds; with `None`, no row is ever late. Rows
        that fail the SQL predicate `keep` still advance the watermark before being dropped.
        """
        sentinel_exprs = [
            _MAX_TIMESTAMP_SQL if name == time_col else _non_null_placeholder_sql(dtype)
            for name, dtype in df.dtypes
        ]
        return (
            df.union(self.ending(stage_name).selectExpr(*sentinel_exprs))
            .withWatermark(
                time_col, f"{_MAX_DELAY_SECONDS if delay is None else delay} seconds"
            )
            .filter(f"{time_col} IS DISTINCT FROM {_MAX_TIMESTAMP_SQL}")
            # Reference the event-time column to prevent predicate pushdown below the watermark.
            .filter(f"({keep}) OR {time_col} > {_MAX_TIMESTAMP_SQL}")
        )

    def follow(self, until: Callable[[], bool] = lambda: False) -> "LiveJob":
        """Run all stages concurrently, stopping when one terminates or `until` returns true."""
        stages = [
            stage for step in [*self._steps, self._only_following] for stage in step
        ]
        with self._running(
            stages, lambda s: {"processingTime": f"{s.every} seconds"}
        ) as queries:
            while not until():
                if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
                    break
        return self

    def catch_up(self) -> "LiveJob":
        """Process all available input, then stop. Open windows stay open for the next run."""
        for step in self._steps:
            self._catch_up(step)
        return self

    def drain(self) -> "LiveJob":
        """Process all available input, then signal end of input to flush all pending state."""
        if any(stage.name in self._awaiting_end for stage in self._steps[0]):
            # Source input may span several batches, which must all precede the end-of-input marker.
            self._catch_up(self._steps[0])
        for step in self._steps:
            self._signal_end(step)
            self._catch_up(step)
        return self

    def replay(self, deliveries: Iterable[object]) -> "LiveJob":
        """Ingest each delivery as a separate batch before requesting the next, then drain."""
        with self._running(
            self._steps[0], lambda _: {"processingTime": "0 seconds"}
        ) as queries:
            for _ in deliveries:
                for query in queries:
                    query.processAllAvailable()
        return self.drain()

    def _signal_end(self, stages: Iterable[AnyStage]) -> None:
        for name in self._awaiting_end.intersection(stage.name for stage in stages):
            self.log(f"drain/{name}").append(self.spark.range(0, 1, 1, 1), "end")

    def _catch_up(self, stages: Sequence[AnyStage]) -> None:
        with self._running(stages, lambda _: {"availableNow": True}) as queries:
            for query in queries:
                query.awaitTermination()

    @contextmanager
    def _running(
        self, stages: Sequence[AnyStage], get_trigger: Callable[[AnyStage], dict]
    ) -> Iterator[list[StreamingQuery]]:
        stage_info = {
            self._query_name(stage): (stage.name, stage.every) for stage in stages
        }
        listener = (
            BatchMetricsListener(self._state / "pace", stage_info)
            if self._keeps_pace
            else None
        )
        with ExitStack() as stack:
            if listener:
                self.spark.streams.addListener(listener)
                stack.callback(self.spark.streams.removeListener, listener)
            queries: list[StreamingQuery] = []
            for stage in stages:
                queries.append(query := self._start(stage, get_trigger(stage)))
                if listener:
                    stack.callback(listener.complete, query)
                stack.callback(query.stop)
            yield queries

    def _query_name(self, stage: AnyStage) -> str:
        return f"{stage.name}-{self._id}"

    def _start(self, stage: AnyStage, trigger: dict) -> StreamingQuery:
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in STAGE_DEFAULTS.items()
        }
        conf["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(self.spark))
        df = observe_earliest_arrival(stage.rows) if self._keeps_pace else stage.rows
        with temporary_settings(self.spark, conf):
            return (
                stage.writer(df, f"{self._id}-{stage.name}")
                .queryName(self._query_name(stage))
                .option(
                    "checkpointLocation", f"{self._state.path}/checkpoints/{stage.name}"
                )
                .trigger(**trigger)
                .start()
            )
