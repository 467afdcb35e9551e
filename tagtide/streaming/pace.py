"""Per-batch streaming metrics (duration, lag and state size) that show whether a job keeps up.

Spark only keeps these metrics in memory for a query's recent batches, so a listener persists them.
"""

import json
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_millis
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tagtide.sources.folders import Folder

# `lag_ms` is the time from a batch's earliest arrival to the end of the batch. It is null for
# stages without an arrival time column. `pause_ms` is the stage's interval between batches.
BATCH_METRICS_SCHEMA = (
    "stage string, batch bigint, started_at timestamp, input_rows bigint, duration_ms bigint,"
    " pause_ms bigint, lag_ms bigint, state_updates bigint, state_bytes bigint"
)

_ARRIVAL_COLUMNS = (
    "arrived_at",
    "published_at",
    "pulled_at",
    "received_at",
    "requested_at",
)
_OBSERVATION_NAME = "earliest_arrival"
_BATCHES_PER_FOLDER = 1000


def observe_earliest_arrival(df: DataFrame) -> DataFrame:
    """Record each batch's earliest arrival time as an observed metric, avoiding an extra pass."""
    for name in _ARRIVAL_COLUMNS:
        if name in df.columns:
            return df.observe(
                _OBSERVATION_NAME, unix_millis(F.min(name)).alias("millis")
            )
    return df


def _extract_batch_metrics(progress: StreamingQueryProgress) -> dict:
    end_ms = (
        datetime.fromisoformat(progress.timestamp).timestamp() * 1000
        + progress.batchDuration
    )
    (earliest_ms,) = progress.observedMetrics.get(_OBSERVATION_NAME, [None])
    state_operators = progress.stateOperators
    return {
        "batch": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "lag_ms": None if earliest_ms is None else round(end_ms - earliest_ms),
        "state_updates": sum(operator.numRowsUpdated for operator in state_operators),
        "state_bytes": sum(
            operator.memoryUsedBytes
            + operator.customMetrics.get("rocksdbSstFileSize", 0)
            for operator in state_operators
        ),
    }


class BatchMetricsListener(StreamingQueryListener):
    """Writes one `BATCH_METRICS_SCHEMA` row per batch to a small file, without a Spark task."""

    def __init__(self, folder: Folder, stages: dict[str, tuple[str, int]]) -> None:
        """`stages` maps each tracked query's name to its stage and batch interval in seconds."""
        self._folder = folder
        self._stages = stages
        self._writing = Lock()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Persist the batch's metrics."""
        self._store(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Ignore termination events, which carry no metrics."""

    def complete(self, stopped_query: StreamingQuery) -> None:
        """Persist metrics for a query's final batches, whose events may still be in flight."""
        for progress in stopped_query.recentProgress:
            self._store(progress)

    def _store(self, progress: StreamingQueryProgress) -> None:
        if progress.name not in self._stages or "addBatch" not in progress.durationMs:
            return
        (stage, interval), batch_id = self._stages[progress.name], progress.batchId
        row = {
            "stage": stage,
            "pause_ms": 1000 * interval,
            **_extract_batch_metrics(progress),
        }
        file = (
            self._folder / f"{stage}/{batch_id // _BATCHES_PER_FOLDER}/{batch_id}.json"
        )
        with self._writing:
            if not file.exists():
                file.write_text(json.dumps(row))


def read_batch_metrics(folder: Folder) -> DataFrame:
    """Read the metrics of all batches recorded so far."""
    return folder.spark.read.json(
        folder.create().path, BATCH_METRICS_SCHEMA, recursiveFileLookup=True
    )


def build_latency_report(
    metrics_df: DataFrame, slide: int, recent: int = 30
) -> DataFrame:
    """Return one row per stage, with `keeps_pace` set if it keeps up with a `slide`-second slide.

    A batch's time budget is the slide or the stage's batch interval, whichever is longer. A stage
    keeps up if its last `recent` batches are within budget on average and its latest lag is at most
    twice the budget: one budget waiting for the batch to start and one for it to finish.
    """
    recency_rank = "row_number() OVER (PARTITION BY stage ORDER BY batch DESC) AS age"
    ranked_df = metrics_df.selectExpr(
        "*", f"greatest(pause_ms, {1000 * slide}) AS budget_ms", recency_rank
    )
    aggregations = [
        "count(*) AS batches",
        "count_if(duration_ms > budget_ms) AS slow_batches",
        "max(budget_ms) AS budget_ms",
        f"bigint(avg(duration_ms) FILTER (WHERE age <= {recent})) AS recent_duration_ms",
        "max(duration_ms) AS longest_duration_ms",
        f"max_by(lag_ms, batch) FILTER (WHERE lag_ms IS NOT NULL AND age <= {recent}) AS lag_ms",
        "max_by(state_bytes, batch) AS state_bytes",
    ]
    within_budget = (
        "recent_duration_ms <= budget_ms AND coalesce(lag_ms, 0) <= 2 * budget_ms"
    )
    report_df = ranked_df.groupBy("stage").agg(*map(expr, aggregations))
    return report_df.withColumn("keeps_pace", expr(within_budget))
