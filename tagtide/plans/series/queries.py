"""Queries that serve and transform the stored time series and leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import checkpoint, new_scratch_path, repartition_small_scan
from tagtide.jobs import dashboard, exports, fragments, indexing, loaders, serving
from tagtide.operators import boards, lookups, series
from tagtide.operators.charts import FillOptions
from tagtide.operators.leaderboards import DISPLAY_SIZE
from tagtide.plans.event import EVENT_RANGE, EventDataset
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import StoredTable

DEFAULT_CHART = "top"


def series_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's points within the event's time range, sorted by time."""
    return series.get_sorted_points(
        EventDataset(spark, folder).table("entity_series"), EVENT_RANGE
    )


def series_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses to all data requests, with one row per point."""
    event = EventDataset(spark, folder)
    requested_entities = lookups.explode_requested_entities(
        lookups.validate_requests(event.table("dashboard_requests"))
    )
    return lookups.fetch_ranges(requested_entities, event.table("entity_series"))


def _build_series_index(event: EventDataset) -> SeriesIndex:
    index = SeriesIndex(event.spark, new_scratch_path(event.spark, "index"))
    return index.build(event.table("entity_series"))


def series_index_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Query the series index for each requested entity's count as of the request time."""
    event = EventDataset(spark, folder)
    requested_entities = lookups.explode_entities_by_kind(
        event.table("dashboard_requests"), "data"
    )
    return indexing.lookup_counts_as_of(
        _build_series_index(event), requested_entities, "requested_at"
    ).drop("requested_at")


def series_index_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Query the series index for points matching each valid request's entities and time range."""
    event = EventDataset(spark, folder)
    validated_requests = lookups.validate_requests(event.table("dashboard_requests"))
    requested_entities = (
        lookups.explode_requested_entities(validated_requests)
        .filter("entity IS NOT NULL")
        .drop("status")
    )
    return indexing.lookup_points_in_ranges(
        _build_series_index(event), requested_entities
    )


def series_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON responses to all data requests and read them back."""
    event = EventDataset(spark, folder)
    path = new_scratch_path(spark, "answers")
    dashboard.answer_requests(
        event.table("dashboard_requests"), event.table("entity_series"), path
    )
    return dashboard.read_responses(spark, path)


def filled_chart_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and read back each request's chart for its time range, with gaps and tail filled."""
    event = EventDataset(spark, folder)
    path = new_scratch_path(spark, "charts")
    requests = event.table("dashboard_requests")
    points = event.table("entity_series")
    dashboard.export_filled_charts(
        requests, points, EVENT_RANGE, FillOptions(gaps=True, tail=True), path
    )
    return dashboard.read_responses(spark, f"{path}/answers", dashboard.CHART_SCHEMA)


def chart_fragment_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored hourly fragments after a repair, flagging those that were republished."""
    event = EventDataset(spark, folder)
    work_dir = new_scratch_path(spark, "fragments")
    series_table = StoredTable(spark, f"{work_dir}/series", SERIES_LAYOUT)
    series_table.replace(event.table("entity_series"))
    fragment_store = StoredTable(spark, f"{work_dir}/store", fragments.FRAGMENT_LAYOUT)
    fragments.publish_fragments(series_table.read(), fragment_store)
    recovery_lines = event.table("count_lines").filter("channel = 'recovery'")
    loaders.upsert_lines(recovery_lines, series_table, f"{work_dir}/logs")
    return fragments.publish_fragments(series_table.read(), fragment_store)


def search_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for the hashtags and mentions in each search query."""
    event = EventDataset(spark, folder)
    searched_entities = lookups.extract_searched_entities(
        event.table("dashboard_requests")
    )
    return lookups.fetch_series(
        searched_entities, event.table("entity_series"), EVENT_RANGE
    )


def search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Report search terms and how often they miss because of a case or underscore mismatch."""
    event = EventDataset(spark, folder)
    return lookups.compute_search_demand(
        event.table("dashboard_requests"), event.table("entity_series")
    )


def group_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for every member of each named chart."""
    event = EventDataset(spark, folder)
    members = lookups.filter_chart_members(event.table("entity_groups"))
    return lookups.fetch_chart_series(
        members, event.table("entity_series"), EVENT_RANGE
    )


def group_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return a static JSON document for each named chart."""
    event = EventDataset(spark, folder)
    path = new_scratch_path(spark, "charts")
    groups = event.table("entity_groups")
    points = event.table("entity_series")
    return dashboard.export_charts(groups, points, EVENT_RANGE, path)


def series_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Purge and refresh a stored copy of the dashboard cache and return its contents."""
    event = EventDataset(spark, folder)
    cache = serving.open_cache(spark, new_scratch_path(spark, "cache"))
    cache.replace(event.table("series_snapshot"))
    entities_to_purge = lookups.get_distinct_entities(
        event.table("dashboard_requests"), "purge"
    )
    return serving.refresh_cache(
        cache, event.table("entity_series"), entities_to_purge, EVENT_RANGE
    )


def series_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the gaps in each series by linear interpolation."""
    return series.interpolate(
        EventDataset(spark, folder).table("entity_series"), EVENT_RANGE
    )


def series_zero_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Pad each series with zeros after its last point so that charts drop to zero."""
    return series.zero_tail(
        EventDataset(spark, folder).table("entity_series"), EVENT_RANGE
    )


def series_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the series to five-minute aggregates for long-range charts and retention."""
    points = EventDataset(spark, folder).table("entity_series")
    return exports.write_downsampled(points, new_scratch_path(spark, "downsampled"))


def series_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate every series with each member of the default chart."""
    event = EventDataset(spark, folder)
    reference_entities = event.table("entity_groups").filter(
        f"group_name = '{DEFAULT_CHART}'"
    )
    return series.correlate(
        event.table("entity_series"), reference_entities, EVENT_RANGE
    )


def load_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ranked entities from every valid leaderboard push."""
    pushes = EventDataset(spark, folder).table("top_pushes")
    return dashboard.load_leaderboard_history(
        pushes, new_scratch_path(spark, "quarantine")
    )


def top_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard document the dashboard would have received after each push."""
    pushes = EventDataset(spark, folder).table("top_pushes")
    return dashboard.export_leaderboard(pushes, new_scratch_path(spark, "board"))


def latest_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five entities of the latest leaderboard, as displayed on the dashboard."""
    parsed_pushes = boards.parse_pushes(
        repartition_small_scan(EventDataset(spark, folder).table("top_pushes"))
    )
    entries = boards.explode_board_entries(
        boards.get_current_board(boards.filter_valid_boards(parsed_pushes))
    )
    return entries.filter(f"rank <= {DISPLAY_SIZE}").select(
        "board_time", "rank", "entity", "cnt"
    )


def latest_top_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live chart's series, one for each entity in `latest_top`."""
    displayed_entities = checkpoint(latest_top(spark, folder).drop("cnt"))
    return lookups.fetch_chart_series(
        displayed_entities,
        EventDataset(spark, folder).table("entity_series"),
        EVENT_RANGE,
    )
