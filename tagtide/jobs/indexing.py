"""Jobs that maintain the series index and serve bulk entity lookups using only the index."""

from pyspark.sql import DataFrame

from tagtide.frames import cached, checkpoint
from tagtide.jobs.fragments import republish_fragments
from tagtide.operators import loads
from tagtide.operators.as_of import join_points_as_of
from tagtide.operators.lookups import fetch_ranges
from tagtide.sources.series_index import SeriesIndex, write_time
from tagtide.sources.stored import StoredTable
from tagtide.streaming.job import Batch, LiveJob, Stage

INDEX_REPORT_SCHEMA = (
    "channel string, load_id bigint, received bigint, accepted bigint, status string"
)
# One hour of micro-batches when the job runs continuously.
BATCHES_PER_COMPACTION = 360


def lookup_counts_as_of(
    index: SeriesIndex, lookups: DataFrame, time_col: str
) -> DataFrame:
    """Add the latest `ts` and `frequency` for each row's `entity` as of `time_col`."""
    lookups = checkpoint(lookups)
    return join_points_as_of(lookups, index.counted_points_of(lookups), time_col)


def lookup_points_in_ranges(index: SeriesIndex, lookups: DataFrame) -> DataFrame:
    """Return the points for each distinct `(entity, start, stop)`, or one null point if empty."""
    return fetch_ranges(lookups, index.points_of(lookups))


def keep_index(
    lines: DataFrame,
    index: SeriesIndex,
    state_dir: str,
    fragment_store: StoredTable | None = None,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
) -> LiveJob:
    """Load a stream of `live` and `recovery` count lines into a new or existing index.

    Batches are applied in arrival order, and loads within a batch in `load_id` order, with recovery
    first on ties. If `fragment_store` is set, each batch republishes the fragments it changed.
    Small files are compacted every `batches_per_compaction` batches; 0 disables compaction.

    Invalid lines go to the job's `quarantine` log, and one `INDEX_REPORT_SCHEMA` row per load goes
    to `reports`. A replayed batch reuses its original write timestamp, so no points are duplicated.
    """
    job = LiveJob(lines.sparkSession, state_dir)

    def index_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(loads.parse_loads(batch_df)) as parsed:
            job.log("quarantine").append(loads.get_skipped_lines(parsed), batch.tag)
            job.log("reports").append(
                loads.build_load_report(parsed, ["channel", "load_id"]), batch.tag
            )
            changes = checkpoint(loads.compute_net_changes(parsed))
        _, written_at = job.carried("written_at", batch, write_time)
        index.update(changes, written_at)
        if fragment_store:
            republish_fragments(
                changes, index.counted_points_of(changes), fragment_store
            )
        if batches_per_compaction and (batch.number + 1) % batches_per_compaction == 0:
            for table in filter(None, (index, fragment_store)):
                table.consolidate()

    return job.then(Stage("index", lines, index_batch))
