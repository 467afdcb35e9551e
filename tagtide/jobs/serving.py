"""Jobs that maintain the dashboard's series cache and serve requests from it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagtide import schemas
from tagtide.frames import checkpoint, union_all
from tagtide.functions.lines import format_json_line_with_body
from tagtide.functions.times import TimeRange
from tagtide.operators import caching, series
from tagtide.operators.documents import build_error_documents
from tagtide.operators.lookups import validate_requests
from tagtide.sources.buckets import BUCKETS, BucketedTable, buckets_of
from tagtide.sources.topics import LineSink
from tagtide.streaming.job import Batch, LiveJob, Stage

# Each row is either a point, with an optional `origin` set by a refresh, or an entity's guard row.
CACHE_SCHEMA = f"{schemas.SERIES_SCHEMA}, origin string, guarded_until timestamp"

# Returns at least the stored points for the entities in a DataFrame, like `SeriesIndex.points_of`.
PointSource = Callable[[DataFrame], DataFrame]


def open_cache(spark: SparkSession, path: str, buckets: int = BUCKETS) -> BucketedTable:
    """Open the cache table at `path`. A new cache starts empty."""
    return BucketedTable(spark, path, CACHE_SCHEMA, buckets)


def refresh_cache(
    cache: BucketedTable,
    points: DataFrame,
    purged: DataFrame,
    time_range: TimeRange,
    force: bool = False,
) -> DataFrame:
    """Refresh every cached series and return the points in `time_range` with their `origin`.

    Only buckets with added or removed rows are rewritten. `force` fully reloads every series.
    """
    version = cache.next_edition()
    existing = cache.read()
    snapshot = existing.filter(f"ts IS NOT NULL AND NOT {force}")
    fetched = checkpoint(
        series.refresh(snapshot, points, purged, time_range).filter(
            "origin != 'cached'"
        )
    )
    evicted = existing if force else existing.join(purged, "entity", "left_semi")
    changed_buckets = buckets_of(union_all(fetched, evicted), cache.buckets)
    retained = cache.read([] if force else changed_buckets).join(
        purged, "entity", "left_anti"
    )
    cache.replace(union_all(retained.drop("origin"), fetched), changed_buckets, version)
    origin = expr(
        f"coalesce(if(edition = {version}, origin, NULL), 'cached') AS origin"
    )
    return (
        cache.read()
        .filter(time_range.holds("ts"))
        .select("entity", "ts", "frequency", origin)
    )


def serve_requests(
    requests: DataFrame,
    fetch_points: PointSource,
    cache: BucketedTable,
    default_range: TimeRange,
    output: LineSink,
    state_dir: str,
) -> LiveJob:
    """Serve a request stream through the cache, using `default_range` for requests without bounds.

    Each data request gets one JSON line with a `status` and a `body` holding the document or error.
    The job's `actions` log gets one `caching.ACTION_SCHEMA` row per request and entity. A batch
    reads only the buckets for its entities and rewrites only those it changes. A replayed batch
    starts from the same cache version as its first attempt.
    """
    job = LiveJob(requests.sparkSession, state_dir)

    def serve_batch(batch_df: DataFrame, batch: Batch) -> None:
        version = int(job.pinned(f"edition/{batch.number}", cache.next_edition()))
        validated = validate_requests(batch_df, carried=["requested_at"])
        events = checkpoint(
            caching.extract_cache_events(batch_df, validated, default_range)
        )
        snapshot = cache.read(buckets_of(events, cache.buckets), before=version)
        result = caching.serve(
            events, snapshot, fetch_points(events.filter("kind != 'purge'"))
        )

        ok_responses = result.documents.selectExpr(
            "request_id", "'ok' status", "* EXCEPT (request_id)"
        )
        responses = union_all(ok_responses, build_error_documents(validated))
        output.publish(responses.select(format_json_line_with_body()), batch.tag)
        job.log("actions").append(result.actions, batch.tag)
        changed_buckets = buckets_of(result.changed_entities, cache.buckets)
        unchanged_rows = cache.read(changed_buckets, version).join(
            result.changed_entities, "entity", "left_anti"
        )
        cache.replace(
            union_all(unchanged_rows, result.their_cache_rows), changed_buckets, version
        )

    return job.then(Stage("serve", requests, serve_batch))
