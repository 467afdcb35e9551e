"""Jobs that publish the series as hourly JSON fragments and build long-range charts from them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from tagtide.frames import broadcast_if_small, checkpoint, checkpoint_and_aggregate
from tagtide.functions.lines import format_json_line_with_body
from tagtide.functions.times import TimeRange
from tagtide.operators import charts, fragments
from tagtide.operators.lookups import points_of
from tagtide.sources.folders import new_batch_tag
from tagtide.sources.layouts import TableLayout
from tagtide.sources.stored import StoredTable
from tagtide.sources.text import write_lines

FRAGMENT_LAYOUT = TableLayout(
    f"{fragments.FRAGMENT_SCHEMA}, publication string",
    "hour_end",
    ("entity",),
    fragments.FRAGMENT_KEY,
)
_IS_PUBLISHED = "status != 'withdrawn'"


def read_published_fragments(
    table: StoredTable, time_range: TimeRange | None = None
) -> DataFrame:
    """Read the published fragments of a `FRAGMENT_LAYOUT` table that overlap an optional range."""
    if time_range is None:
        return table.read().filter(_IS_PUBLISHED)
    aligned_range = time_range.widened_to(timedelta(hours=1))
    return (
        table.read_around(aligned_range)
        .filter(_IS_PUBLISHED)
        .filter(aligned_range.holds("hour_end"))
    )


def _write_changed_fragments(
    changes: DataFrame, table: StoredTable, publication_id: str
) -> None:
    is_new = col("status") == "new"
    changes, (insert_count, update_count) = checkpoint_and_aggregate(
        changes.withColumn("publication", lit(publication_id)),
        array(count_if(is_new), count_if(~is_new)),
    )
    if insert_count:
        table.append(table.in_ranges(changes.filter(is_new)))
    if update_count:
        table.upsert(changes.filter(~is_new))


def publish_fragments(
    series: DataFrame, table: StoredTable, time_range: TimeRange | None = None
) -> DataFrame:
    """Sync the fragment table with the series, for all hours or those overlapping `time_range`.

    Only changes are written, so reruns are idempotent and an interrupted run is completed by the
    next. Returns the stored fragments for those hours, each marked `new`, `changed` or `kept` by
    this run.
    """
    publication_id = new_batch_tag()
    if time_range is not None:
        series = series.filter(time_range.widened_to(timedelta(hours=1)).holds("ts"))
    current_df = fragments.build_hourly_fragments(series)
    _write_changed_fragments(
        fragments.diff_fragments(
            current_df, read_published_fragments(table, time_range)
        ),
        table,
        publication_id,
    )
    status = expr(f"if(publication = '{publication_id}', status, 'kept') AS status")
    stored_df = read_published_fragments(table, time_range)
    return stored_df.select(
        "entity", "hour_end", status, "point_count", "count_sum", "body"
    )


def republish_fragments(
    changed_points: DataFrame, point_counts: DataFrame, table: StoredTable
) -> None:
    """Incrementally refresh the fragments containing the `(entity, ts)` keys in `changed_points`.

    `point_counts` must include those entities' current points, with their `copies`. Only the
    affected hours of the table are read and only changes are written, so reruns are idempotent.
    """
    join_keys = list(fragments.FRAGMENT_KEY)
    affected_hours = fragments.with_hour_end(changed_points).select(join_keys)
    affected_keys = broadcast_if_small(affected_hours.distinct())
    points = (
        fragments.with_hour_end(point_counts)
        .join(affected_keys, join_keys, "left_semi")
        .groupBy(*join_keys, "ts", "frequency")
        .agg(F.sum("copies").alias("copies"))
    )
    published_df = (
        table.read_hours_of(affected_hours)
        .filter(_IS_PUBLISHED)
        .join(affected_keys, join_keys, "left_semi")
    )
    _write_changed_fragments(
        fragments.diff_fragments(fragments.aggregate_fragments(points), published_df),
        table,
        new_batch_tag(),
    )


def export_chart_fragments(
    entities: DataFrame,
    table: StoredTable,
    time_range: TimeRange,
    fill_options: charts.FillOptions,
    path: str,
) -> None:
    """Write the chart of `entities` as one JSON line per fragment, using only the fragment table.

    Lines are sorted by entity and hour when the files are read in name order. The range may be of
    any length.
    """
    request_cols = {
        "chart": lit(0),
        "start": lit(time_range.start),
        "stop": lit(time_range.stop),
    }
    requested_df = checkpoint(
        entities.select("entity").distinct().withColumns(request_cols)
    )
    points = fragments.explode_fragment_points(
        points_of(requested_df, read_published_fragments(table, time_range))
    )
    chart_df = checkpoint(
        charts.chart_fragments(requested_df, points, "chart", fill_options).drop(
            "chart"
        )
    )
    write_lines(
        chart_df.orderBy("entity", "hour_end").select(format_json_line_with_body()),
        path,
    )
