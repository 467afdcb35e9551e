"""Queries that run the streaming jobs to completion over a recorded feed.

Each function returns its job's published results, read back from the sinks. Unless stated
otherwise, no tweets are dropped as late data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, substring_index

from tagtide.frames import new_scratch_path, union_all
from tagtide.functions.lines import parse_count_line_fields, parse_line_time
from tagtide.functions.windows import TRENDING_WINDOWS
from tagtide.jobs import (
    chain,
    dashboard,
    fragments,
    indexing,
    serving,
    signals,
    timed,
    totals,
    trending,
)
from tagtide.operators import boards, caching, lookups, ticks
from tagtide.plans.event import EVENT_RANGE, EventDataset
from tagtide.sources.replay import HourlyReplay
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import StoredTable
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.pace import build_latency_report


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(new_scratch_path(spark, "topic"))


def _create_state_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "state")


def _parse_window_counts(lines: DataFrame) -> DataFrame:
    return lines.select(parse_count_line_fields("window_end"))


def _get_latest_totals(lines: DataFrame) -> DataFrame:
    updates = lines.select(parse_count_line_fields("as_of"))
    return updates.groupBy("entity").agg(
        F.max("cnt").alias("cnt"), F.max("as_of").alias("as_of")
    )


def _parse_board_times(lines: DataFrame) -> DataFrame:
    window_end = parse_line_time(substring_index("line", ",", 1))
    return lines.select(window_end.alias("window_end"), "line")


def _parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    return lines.select(inline(array(from_json("line", schema))))


def live_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Union the full trending job's three outputs: sliding counts, top ten and running totals."""
    event = EventDataset(spark, folder)
    counts_sink = _create_scratch_topic(spark)
    top_sink = _create_scratch_topic(spark)
    totals_sink = _create_scratch_topic(spark)
    feed = event.stream("tweet_envelopes")
    stop_list = event.term_list("stop")
    job = trending.trending(
        feed,
        counts_sink,
        _create_state_folder(spark),
        top_sink,
        totals_sink,
        stop_list,
        lateness=None,
    )
    ranks = job.drain().log("ranks").read(spark, trending.RANKS_SCHEMA)
    windowed = union_all(
        _parse_window_counts(counts_sink.lines(spark)).selectExpr(
            "'counts' AS branch", "*"
        ),
        ranks.selectExpr("'top' AS branch", "*"),
    )
    return union_all(
        windowed.withColumnRenamed("window_end", "ts"),
        _get_latest_totals(totals_sink.lines(spark)).selectExpr(
            "'totals' AS branch", "as_of AS ts", "entity", "cnt"
        ),
    )


def live_trending_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trending job's duration, lag and state per stage on a full-feed backlog."""
    event = EventDataset(spark, folder)
    counts_sink = _create_scratch_topic(spark)
    top_sink = _create_scratch_topic(spark)
    totals_sink = _create_scratch_topic(spark)
    feed = event.stream("tweet_envelopes")
    stop_list = event.term_list("stop")
    job = trending.trending(
        feed, counts_sink, _create_state_folder(spark), top_sink, totals_sink, stop_list
    ).keep_pace()
    return build_latency_report(
        job.catch_up().pace().filter("input_rows > 0"), TRENDING_WINDOWS.slide
    )


def stream_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of the counts-only job, each emitted once when its window closes."""
    feed = EventDataset(spark, folder).stream("tweet_envelopes")
    counts_sink = _create_scratch_topic(spark)
    trending.trending(
        feed, counts_sink, _create_state_folder(spark), lateness=None
    ).drain()
    return counts_sink.lines(spark)


def stream_top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard line published alongside the counts for each closed window."""
    event = EventDataset(spark, folder)
    counts_sink = _create_scratch_topic(spark)
    top_sink = _create_scratch_topic(spark)
    feed = event.stream("tweet_envelopes")
    stop_list = event.term_list("stop")
    trending.trending(
        feed,
        counts_sink,
        _create_state_folder(spark),
        top_sink,
        stop=stop_list,
        lateness=None,
    ).drain()
    return _parse_board_times(top_sink.lines(spark))


def stream_early_pane(spark: SparkSession, folder: str) -> DataFrame:
    """Return early sliding counts, each fired once, a minute after its first occurrence arrived."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    trending.early_counts(feed, sink, _create_state_folder(spark)).drain()
    fired_at = col("arrived_at").alias("fired_at")
    return sink.records(spark).select(
        *parse_count_line_fields("window_end", "payload"), fired_at
    )


def quiet_feed_publishing(spark: SparkSession, folder: str) -> DataFrame:
    """Report records, firings and pending timers per clock tick for early counts and totals."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    job = timed.timed_publishing(
        feed,
        _create_scratch_topic(spark),
        _create_scratch_topic(spark),
        _create_state_folder(spark),
    )
    return job.drain().log("reports").read(spark, ticks.TICK_REPORT_SCHEMA)


def stream_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count entities in ten-second tumbling windows by arrival time."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    trending.arrival_counts(
        feed, sink, _create_state_folder(spark), lateness=None
    ).drain()
    return _parse_window_counts(sink.lines(spark))


def stream_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sliding counts with zero allowed lateness, replaying the topic in hourly batches."""
    replay = HourlyReplay(
        EventDataset(spark, folder).table("tweet_topic"),
        new_scratch_path(spark, "replay"),
    )
    feed = replay.stream()
    sink = _create_scratch_topic(spark)
    job = trending.on_time_counts(
        feed,
        sink,
        _create_state_folder(spark),
        bundle=trending.HIGH_LATENCY_BUNDLE_SIZE,
    )
    job.replay(replay.release_hours())
    return _parse_window_counts(sink.lines(spark))


def stream_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sliding counts after deduplicating redelivered tweets."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    trending.distinct_tweet_counts(
        feed, sink, _create_state_folder(spark), lateness=None
    ).drain()
    return _parse_window_counts(sink.lines(spark))


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published running total for each entity and for all tweets."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    totals.running_totals(feed, sink, _create_state_folder(spark)).catch_up()
    return _get_latest_totals(sink.lines(spark))


def stream_totals_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every running total update, each fired a minute after its new data arrived."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    totals.delayed_totals(feed, sink, _create_state_folder(spark)).drain()
    updates = sink.records(spark).select(
        "arrived_at", *parse_count_line_fields("time", "payload")
    )
    return updates.selectExpr("entity", "arrived_at AS fired_at", "cnt")


def stream_totals_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap totals from the archive and resume from the topic, deduplicating the overlap."""
    event = EventDataset(spark, folder)
    table_dir = new_scratch_path(spark, "totals")
    archive = event.table("tweet_archive")
    feed = event.stream("tweet_topic")
    totals.build_bootstrapped_totals_job(
        archive, feed, table_dir, _create_state_folder(spark)
    ).catch_up()
    return totals.read_totals(spark, table_dir)


def stream_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for entities whose count spiked above their trailing one-hour baseline."""
    event = EventDataset(spark, folder)
    sink = _create_scratch_topic(spark)
    feed = event.stream("tweet_topic")
    stop_list = event.term_list("stop")
    signals.burst_alerts(
        feed, sink, _create_state_folder(spark), stop_list, lateness=None
    ).drain()
    return _parse_json_lines(sink.lines(spark), signals.ALERT_SCHEMA)


def stream_entity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each entity's activity using a ten-minute inactivity gap."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    signals.entity_episodes(
        feed, sink, _create_state_folder(spark), lateness=None
    ).drain()
    return _parse_json_lines(sink.lines(spark), signals.EPISODE_SCHEMA)


def stream_retweet_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retweet count and delay for tweets retweeted within their first ten minutes."""
    feed = EventDataset(spark, folder).stream("tweet_topic")
    sink = _create_scratch_topic(spark)
    signals.retweet_pickups(
        feed, sink, _create_state_folder(spark), lateness=None
    ).drain()
    return _parse_json_lines(sink.lines(spark), signals.PICKUP_SCHEMA)


def stream_latest_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored leaderboard after streaming all push messages."""
    table = StoredTable(
        spark, new_scratch_path(spark, "board"), dashboard.LEADERBOARD_LAYOUT
    )
    pushes = EventDataset(spark, folder).stream("top_pushes")
    dashboard.keep_current_board(pushes, table, _create_state_folder(spark)).catch_up()
    entries = boards.explode_board_entries(table.read())
    return entries.select("push_id", "board_time", "rank", "entity", "cnt")


def live_leaderboard_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Return each leaderboard document the pipeline published, flagging the one being served."""
    event = EventDataset(spark, folder)
    top_sink = _create_scratch_topic(spark)
    table = StoredTable(
        spark, new_scratch_path(spark, "board"), dashboard.LEADERBOARD_LAYOUT
    )
    feed = event.stream("tweet_envelopes")
    stop_list = event.term_list("stop")
    documents_dir = new_scratch_path(spark, "documents")
    chain.feed_to_board(
        feed,
        top_sink,
        table,
        documents_dir,
        _create_state_folder(spark),
        stop_list,
        lateness=None,
    ).drain()
    return boards.build_published_documents(top_sink.records(spark), table.read())


def dashboard_cache_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Stream requests through a cold cache and report what it fetched and served per entity."""
    event = EventDataset(spark, folder)
    cache = serving.open_cache(spark, new_scratch_path(spark, "cache"))
    requests = event.stream("dashboard_requests")
    response_sink = _create_scratch_topic(spark)
    fetch_points = partial(lookups.points_of, series=event.table("entity_series"))
    job = serving.serve_requests(
        requests,
        fetch_points,
        cache,
        EVENT_RANGE,
        response_sink,
        _create_state_folder(spark),
    )
    return job.catch_up().log("actions").read(spark, caching.ACTION_SCHEMA)


def _build_loaded_index(
    event: EventDataset, fragment_store: StoredTable | None = None
) -> SeriesIndex:
    index = SeriesIndex(event.spark, new_scratch_path(event.spark, "index"))
    index.build(event.table("entity_series"))
    lines = event.stream("count_lines")
    state_dir = _create_state_folder(event.spark)
    indexing.keep_index(lines, index, state_dir, fragment_store).catch_up()
    return index


def live_index_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested entity's count as of the request time, after indexing all loads."""
    event = EventDataset(spark, folder)
    requested_entities = lookups.explode_entities_by_kind(
        event.table("dashboard_requests"), "data"
    )
    return indexing.lookup_counts_as_of(
        _build_loaded_index(event), requested_entities, "requested_at"
    ).drop("requested_at")


def live_fragment_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published hourly fragments after the indexing job syncs them with all loads."""
    event = EventDataset(spark, folder)
    fragment_store = StoredTable(
        spark, new_scratch_path(spark, "fragments"), fragments.FRAGMENT_LAYOUT
    )
    fragments.publish_fragments(event.table("entity_series"), fragment_store)
    _build_loaded_index(event, fragment_store)
    published_fragments = fragments.read_published_fragments(fragment_store)
    return published_fragments.select(
        "entity", "hour_end", "point_count", "count_sum", "body"
    )


def feed_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the named charts after collecting, archiving, counting and loading the whole feed."""
    event = EventDataset(spark, folder)
    work_dir = new_scratch_path(spark, "chain")
    feed = event.stream("tweet_topic")
    track_list = event.term_list("track")
    series = chain.feed_to_series(feed, work_dir, track_list, lateness=None, drain=True)
    members = lookups.filter_chart_members(event.table("entity_groups"))
    return lookups.fetch_chart_series(
        members, series.read_around(EVENT_RANGE), EVENT_RANGE
    )
