"""Jobs that load count lines `(line_id, load_id, line)` into the series table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tagtide import schemas
from tagtide.frames import cached, checkpoint, with_column_once
from tagtide.operators import loads
from tagtide.sources.folders import BatchLog, new_batch_tag
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.stored import StoredTable
from tagtide.streaming.job import Batch, LiveJob, SinkStage, Stage

# Series layout with lineage columns. Points with no `load_id` are ordered before all loads.
SERIES_LINEAGE_LAYOUT = replace(
    SERIES_LAYOUT, schema=f"{schemas.SERIES_SCHEMA}, origin string, load_id bigint"
)

APPEND_REPORT_SCHEMA = "load_id bigint, received bigint, inserted bigint, status string"
UPSERT_REPORT_SCHEMA = (
    "load_id bigint, received bigint, accepted bigint, deleted bigint, inserted bigint,"
    " status string"
)


def _as_loads(df: DataFrame, load_id: int = 0) -> DataFrame:
    """Convert topic records or text lines to one load with `load_id`; pass existing loads through."""
    if "load_id" in df.columns:
        return df
    line_id, line = (
        ("record_id", "payload") if "payload" in df.columns else ("NULL", "line")
    )
    return df.selectExpr(
        f"{line_id} AS line_id", f"{load_id}L AS load_id", f"{line} AS line"
    )


def _parse_loadable_lines(lines: DataFrame) -> DataFrame:
    parsed = loads.parse_count_lines(_as_loads(lines))
    # Filtering directly on `status` would parse each timestamp and count twice.
    return with_column_once(parsed, "status", parsed["status"]).filter(
        loads.IS_LOADABLE
    )


def append_lines(lines: DataFrame, table: StoredTable, state_dir: str) -> LiveJob:
    """Append a stream of live count lines without deduplication.

    Points are written directly to Spark's file sink. A second query writes invalid lines to the
    job's `quarantine` log and one `APPEND_REPORT_SCHEMA` row per load to `reports`. For topic
    input, each batch is one load.
    """
    job = LiveJob(lines.sparkSession, state_dir)

    def audit_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed = loads.parse_count_lines(_as_loads(batch_df, batch.number))
        with cached(loads.get_line_statuses(parsed)) as statuses:
            job.log("quarantine").append(loads.get_skipped_lines(statuses), batch.tag)
            report = loads.build_load_report(statuses, ["load_id"])
            job.log("reports").append(
                report.withColumnRenamed("accepted", "inserted"), batch.tag
            )

    append_stage = SinkStage(
        "append", _parse_loadable_lines(lines), table.append_stream
    )
    return job.then(append_stage, Stage("audit", lines, audit_batch))


def _prepare_and_audit_upserts(
    lines: DataFrame, table: StoredTable, log_dir: str, batch_tag: str
) -> DataFrame:
    """Write the audit logs and return the points to upsert.

    The report is written before the upsert, since a replay afterward would see different deletions.
    """
    with cached(loads.parse_count_lines(lines)) as parsed:
        BatchLog(f"{log_dir}/quarantine").append(
            loads.get_skipped_lines(parsed), batch_tag
        )
        existing = table.read_hours_of(parsed.filter(loads.IS_LOADABLE))
        report = loads.build_load_report(
            parsed, ["load_id"], loads.count_upserts_per_load(parsed, existing)
        )
        BatchLog(f"{log_dir}/reports").append(report, batch_tag)
        return checkpoint(loads.get_latest_points(parsed))


def upsert_lines(lines: DataFrame, table: StoredTable, log_dir: str) -> None:
    """Upsert recovery count lines, as if their loads were applied in `load_id` order.

    Only the new points are written, and concurrently appended points are preserved. Under
    `log_dir`, invalid lines go to `quarantine` and one `UPSERT_REPORT_SCHEMA` row per load goes to
    `reports`.
    """
    table.upsert(_prepare_and_audit_upserts(lines, table, log_dir, new_batch_tag()))


def upsert_line_stream(lines: DataFrame, table: StoredTable, state_dir: str) -> LiveJob:
    """Upsert each micro-batch of a stream, with the same semantics as `upsert_lines`."""
    job = LiveJob(lines.sparkSession, state_dir)
    commit_upserts = job.committer("store", table.upsert_stream)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        commit_upserts(
            _prepare_and_audit_upserts(
                _as_loads(batch_df, batch.number), table, state_dir, batch.tag
            ),
            batch,
        )

    return job.then(Stage("upsert", lines, upsert_batch))


def append_and_repair(lines: DataFrame, table: StoredTable, state_dir: str) -> LiveJob:
    """Load `live` and `recovery` lines into a `SERIES_LINEAGE_LAYOUT` table with separate writers.

    Each writer has its own file sink, and every point retains its `load_id`. Regardless of how
    their batches interleave, reads reflect `load_id` order, with recovery first on ties.

    Invalid lines go to the job's `quarantine` log. The `reports` log gets one
    `UPSERT_REPORT_SCHEMA` row per load and `channel`, where `deleted` counts rows that existed
    when the load arrived.
    """
    job = LiveJob(lines.sparkSession, state_dir)
    commit_repairs = job.committer("repairs", table.upsert_stream)

    def write_audit_logs(
        parsed: DataFrame, change_counts: DataFrame, batch_tag: str
    ) -> None:
        job.log("reports").append(
            loads.build_load_report(parsed, ["channel", "load_id"], change_counts),
            batch_tag,
        )
        job.log("quarantine").append(loads.get_skipped_lines(parsed), batch_tag)

    def audit_live_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(loads.parse_count_lines(batch_df)) as parsed:
            change_exprs = ["channel", "load_id", "0L AS deleted", "1L AS inserted"]
            write_audit_logs(
                parsed,
                parsed.filter(loads.IS_LOADABLE).selectExpr(*change_exprs),
                batch.tag,
            )

    def upsert_recovery_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(loads.parse_count_lines(batch_df)) as parsed:
            points = checkpoint(loads.get_repair_points(parsed))
            change_counts = loads.count_repair_changes(
                table.read_hours_of(points), points
            )
            write_audit_logs(
                parsed, change_counts.withColumnRenamed("origin", "channel"), batch.tag
            )
        commit_repairs(points, batch)

    live, recovery = (
        lines.filter(lines["channel"] == channel) for channel in ("live", "recovery")
    )
    live_points = _parse_loadable_lines(live).withColumnRenamed("channel", "origin")
    return job.then(
        SinkStage("append", live_points, table.append_stream),
        Stage("live", live, audit_live_batch),
        Stage("recovery", recovery, upsert_recovery_batch),
    )
