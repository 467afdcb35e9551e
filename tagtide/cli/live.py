"""CLI subcommands for the streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.cli import options
from tagtide.cli.options import (
    STOP_LIST_OPTION,
    TRACK_LIST_OPTION,
    WINDOW_OPTIONS,
    choice,
    line_output,
    path,
    seconds,
)
from tagtide.functions.times import MINUTE, TEN_MINUTES, utc
from tagtide.jobs import (
    archiving,
    chain,
    collectors,
    dashboard,
    fragments,
    indexing,
    loaders,
    serving,
    signals,
    timed,
    totals,
    trending,
)
from tagtide.sources.folders import read_parquet_stream
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.offsets import OffsetTopic
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import StoredTable, read_table
from tagtide.sources.text import stream_lines, stream_records
from tagtide.sources.topics import OFFSETS_SCHEME, open_topic
from tagtide.streaming.consumers import ConsumerGroup
from tagtide.streaming.intake import limit_clock_skew
from tagtide.streaming.job import LiveJob

COMMANDS: list[options.Command] = []

_MODES = ["follow", "catch-up", "drain"]
_INPUT_SCHEMAS = {
    "pulls": schemas.PULLS_SCHEMA,
    "pushes": schemas.PUSHES_SCHEMA,
    "loads": schemas.COUNT_LINES_SCHEMA,
    "requests": schemas.REQUESTS_SCHEMA,
}


def _parse_start_position(text: str) -> int | datetime | None:
    if text == "earliest":
        return None
    return int(text) if text.removeprefix("-").isdigit() else utc(text)


def _input_options(*formats: str) -> options.Options:
    return {
        **path(
            "--input",
            "a folder, kafka://host:port/name or, for records, offsets:folder",
        ),
        **choice(
            "--input-format", list(formats), "what the input holds; tweets: JSON lines"
        ),
        "--batch-limit": {
            "type": int,
            "metavar": "N",
            "help": "most files, segments or messages",
        },
        "--begin": {
            "type": _parse_start_position,
            "metavar": "WHERE",
            "help": "where a new job begins in a topic: earliest (default), an offset or a time",
        },
    }


def _open_input(spark: SparkSession, args: Namespace) -> DataFrame:
    match args.input_format:
        case _ if "consumed" in args:
            return args.consumed
        case "records":
            return open_topic(args.input, args.batch_limit, args.begin).stream(spark)
        case "envelopes":
            return open_topic(
                args.input, args.batch_limit, args.begin
            ).stream_envelopes(spark)
        case _ if args.begin is not None:
            raise SystemExit("Only a topic has offsets to --begin from")
        case "text":
            return stream_lines(spark, args.input, args.batch_limit)
        case "tweets":
            return stream_records(spark, args.input, args.batch_limit)
        case input_format:
            return read_parquet_stream(
                spark, args.input, _INPUT_SCHEMAS[input_format], args.batch_limit
            )


def _read_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    stream_df = _open_input(spark, args)
    max_clock_lead = getattr(args, "max_clock_lead", None)
    return (
        stream_df
        if max_clock_lead is None
        else limit_clock_skew(stream_df, max_clock_lead)
    )


def _read_line_stream(spark: SparkSession, args: Namespace, channel: str) -> DataFrame:
    lines_df = _read_stream(spark, args)
    return (
        lines_df.filter(lines_df["channel"] == channel)
        if "channel" in lines_df.columns
        else lines_df
    )


def _parse_lateness(text: str) -> int | None:
    return None if text == "unlimited" else int(text)


_CLOCK_LEAD_OPTION = {
    "--max-clock-lead": {
        "type": int,
        "metavar": "SECONDS",
        "help": "reject tweets that are dated later than this after their arrival",
    }
}
_FEED_OPTIONS = _input_options("records", "envelopes", "tweets") | _CLOCK_LEAD_OPTION
_ENVELOPE_OPTIONS = (
    _input_options("envelopes", "records", "tweets") | _CLOCK_LEAD_OPTION
)
_LINE_OPTIONS = _input_options("records", "loads", "text") | path(
    "--series", "the series table"
)
_OUTPUT_OPTION = line_output("--output", "where to publish")
_LATENESS_KWARGS = {
    "type": _parse_lateness,
    "metavar": "SECONDS",
    "help": "how long to wait for late tweets, or 'unlimited' (default: %(default)s)",
}
_LATENESS_OPTION = {"--lateness": _LATENESS_KWARGS | {"default": 0}}
_PICKUP_LATENESS_OPTION = {
    "--lateness": _LATENESS_KWARGS | {"default": signals.PICKUP_LATENESS}
}
_STATE_RETENTION_OPTION = {
    "--memory": {
        "type": int,
        "metavar": "SECONDS",
        "help": "forget older windows and quarantine their tweets (default: never)",
    }
}
_BUNDLE_OPTION = {
    "--bundle": {
        "type": int,
        "metavar": "N",
        "help": "save state by publishing N windows at a time, with the last of them",
    }
}
_COMPACTION_OPTION = {
    "--consolidate-every": {
        "type": int,
        "default": indexing.BATCHES_PER_COMPACTION,
        "metavar": "N",
        "help": "merge small files after every N batches, or with 0 never (default: %(default)s)",
    }
}
_LEADERBOARD_OPTION = path("--table", "the table that holds the board")
_RUN_OPTIONS = path("--state", "the job's own folder, from which it resumes") | choice(
    "--mode",
    _MODES,
    "run forever, stop when up to date, or also close all that is open",
)


def _build_runnable(
    spark: SparkSession, args: Namespace, build_job: options.CommandHandler
) -> LiveJob | ConsumerGroup:
    """Build the job, or a consumer group that runs it if the input is an `OffsetTopic`."""
    if not args.input.startswith(OFFSETS_SCHEME):
        return build_job(spark, args).keep_pace()

    def build_consumer_job(records_df: DataFrame) -> LiveJob:
        return build_job(
            spark, Namespace(**vars(args), consumed=records_df)
        ).keep_pace()

    topic = OffsetTopic(args.input.removeprefix(OFFSETS_SCHEME))
    return ConsumerGroup(
        spark, topic, args.state, build_consumer_job, args.begin, args.batch_limit
    )


def live_command(
    *option_groups: options.Options,
) -> Callable[[options.CommandHandler], options.CommandHandler]:
    """Return a decorator that registers a job builder as a command to build and run the job."""

    def register(build_job: options.CommandHandler) -> options.CommandHandler:
        @wraps(build_job)
        def run(spark: SparkSession, args: Namespace) -> None:
            getattr(
                _build_runnable(spark, args, build_job), args.mode.replace("-", "_")
            )()

        return options.registering(COMMANDS, *option_groups, _RUN_OPTIONS)(run)

    return register


@live_command(_input_options("records", "tweets"), _OUTPUT_OPTION)
def consume(spark: SparkSession, args: Namespace) -> LiveJob:
    """Copy a topic's records as a consumer group, tracking offsets in the state directory."""
    return collectors.copy_records(_read_stream(spark, args), args.output, args.state)


@live_command(_input_options("records"), _OUTPUT_OPTION, TRACK_LIST_OPTION)
def relay(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish the feed's tracked tweets unchanged."""
    return collectors.relay_tweets(
        _read_stream(spark, args), args.output, args.state, args.track_list
    )


@live_command(
    _input_options("records"),
    path("--output", "a folder or kafka://host:port/name"),
    TRACK_LIST_OPTION,
)
def publish_envelopes(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish the feed's tracked tweets in message envelopes."""
    feed_df = _read_stream(spark, args)
    output_topic = open_topic(args.output)
    return collectors.publish_envelopes(
        feed_df, output_topic, args.state, args.track_list
    )


@live_command(
    _ENVELOPE_OPTIONS,
    line_output("--output", "where to publish count lines"),
    line_output("--top-output", "where to publish board lines", required=False),
    line_output("--totals-output", "where to publish all-time totals", required=False),
    seconds("--totals-every", MINUTE, "time between updates of the totals"),
    STOP_LIST_OPTION,
    WINDOW_OPTIONS,
    _LATENESS_OPTION,
    _BUNDLE_OPTION,
)
def trends(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish sliding-window counts and, optionally, each window's top ten and all-time totals."""
    return trending.trending(
        _read_stream(spark, args),
        args.output,
        args.state,
        top_output=args.top_output,
        totals_output=args.totals_output,
        stop=args.stop_list,
        windows=options.windows_from_args(args),
        lateness=args.lateness,
        totals_every=args.totals_every,
        bundle=args.bundle,
    )


@live_command(
    _FEED_OPTIONS,
    _OUTPUT_OPTION,
    WINDOW_OPTIONS,
    seconds("--delay", MINUTE, "time from a count's first arrival to its publication"),
    _STATE_RETENTION_OPTION,
)
def early_counts(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish each sliding-window count once, shortly after its first occurrence arrives."""
    feed_df = _read_stream(spark, args)
    windows = options.windows_from_args(args)
    return trending.early_counts(
        feed_df, args.output, args.state, windows, args.delay, args.memory
    )


@live_command(
    _FEED_OPTIONS,
    line_output("--output", "where to publish early counts"),
    line_output("--totals-output", "where to publish all-time totals"),
    WINDOW_OPTIONS,
    seconds("--delay", MINUTE, "time from new data to its publication"),
    _STATE_RETENTION_OPTION,
)
def timed_publishing(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish early counts and totals on a shared clock that advances even if the feed is idle."""
    outputs = (args.output, args.totals_output)
    windows = options.windows_from_args(args)
    feed_df = _read_stream(spark, args)
    return timed.timed_publishing(
        feed_df, *outputs, args.state, windows, args.delay, args.memory
    )


@live_command(
    _FEED_OPTIONS,
    _OUTPUT_OPTION,
    seconds("--window-size", 10, "length of a window"),
    _LATENESS_OPTION,
)
def arrival_counts(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish tumbling-window counts by arrival time."""
    feed_df = _read_stream(spark, args)
    return trending.arrival_counts(
        feed_df, args.output, args.state, args.window_size, args.lateness
    )


@live_command(_FEED_OPTIONS, _OUTPUT_OPTION, WINDOW_OPTIONS)
def on_time_counts(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish sliding-window counts with no allowed lateness and report how much is dropped."""
    windows = options.windows_from_args(args)
    return trending.on_time_counts(
        _read_stream(spark, args), args.output, args.state, windows
    )


@live_command(_FEED_OPTIONS, _OUTPUT_OPTION, WINDOW_OPTIONS, _LATENESS_OPTION)
def distinct_counts(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish sliding-window counts, deduplicating redelivered tweets."""
    feed_df = _read_stream(spark, args)
    windows = options.windows_from_args(args)
    return trending.distinct_tweet_counts(
        feed_df, args.output, args.state, windows, args.lateness
    )


@live_command(
    _FEED_OPTIONS, _OUTPUT_OPTION, seconds("--every", MINUTE, "time between updates")
)
def running_totals(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish changed all-time totals at a fixed interval."""
    return totals.running_totals(
        _read_stream(spark, args), args.output, args.state, args.every
    )


@live_command(
    _FEED_OPTIONS,
    _OUTPUT_OPTION,
    seconds("--delay", MINUTE, "time from new data to its update"),
)
def delayed_totals(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish each all-time total with a fixed delay after it receives new data."""
    return totals.delayed_totals(
        _read_stream(spark, args), args.output, args.state, args.delay
    )


@live_command(
    _FEED_OPTIONS,
    path("--archive", "the archive"),
    path("--table", "the table of totals"),
)
def resume_totals(spark: SparkSession, args: Namespace) -> LiveJob:
    """Bootstrap a totals table from the archive, then update it from the feed."""
    archive_df = read_table(spark, args.archive, ARCHIVE_LAYOUT)
    return totals.build_bootstrapped_totals_job(
        archive_df, _read_stream(spark, args), args.table, args.state
    )


@live_command(_FEED_OPTIONS, _OUTPUT_OPTION, STOP_LIST_OPTION, _LATENESS_OPTION)
def bursts(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish an alert when an entity's count spikes relative to the previous hour."""
    feed_df = _read_stream(spark, args)
    return signals.burst_alerts(
        feed_df, args.output, args.state, args.stop_list, args.lateness
    )


@live_command(
    _FEED_OPTIONS,
    _OUTPUT_OPTION,
    seconds("--quiet", TEN_MINUTES, "pause that ends one"),
    _LATENESS_OPTION,
)
def episodes(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish each entity's activity sessions, split by an inactivity gap."""
    feed_df = _read_stream(spark, args)
    return signals.entity_episodes(
        feed_df, args.output, args.state, args.quiet, args.lateness
    )


@live_command(
    _FEED_OPTIONS,
    _OUTPUT_OPTION,
    seconds("--within", TEN_MINUTES, "time to be retweeted in"),
    _PICKUP_LATENESS_OPTION,
)
def pickups(spark: SparkSession, args: Namespace) -> LiveJob:
    """Publish the tweets that are retweeted soon after they appear."""
    feed_df = _read_stream(spark, args)
    return signals.retweet_pickups(
        feed_df, args.output, args.state, args.within, args.lateness
    )


@live_command(
    _input_options("pulls", "envelopes", "records", "tweets"),
    path("--archive", "the archive"),
)
def archive_ingest(spark: SparkSession, args: Namespace) -> LiveJob:
    """Deduplicate incoming tweets and ingest them into the archive."""
    table = StoredTable(spark, args.archive, ARCHIVE_LAYOUT)
    return archiving.ingest(_read_stream(spark, args), table, args.state)


@live_command(_LINE_OPTIONS)
def series_append(spark: SparkSession, args: Namespace) -> LiveJob:
    """Append live count lines to the series."""
    table = StoredTable(spark, args.series, SERIES_LAYOUT)
    return loaders.append_lines(
        _read_line_stream(spark, args, "live"), table, args.state
    )


@live_command(_LINE_OPTIONS)
def series_upsert(spark: SparkSession, args: Namespace) -> LiveJob:
    """Upsert recovery count lines into the series."""
    table = StoredTable(spark, args.series, SERIES_LAYOUT)
    return loaders.upsert_line_stream(
        _read_line_stream(spark, args, "recovery"), table, args.state
    )


@live_command(_input_options("loads"), path("--series", "the series table"))
def series_load(spark: SparkSession, args: Namespace) -> LiveJob:
    """Append live loads and apply recovery loads concurrently, as if run in load id order."""
    table = StoredTable(spark, args.series, loaders.SERIES_LINEAGE_LAYOUT)
    return loaders.append_and_repair(_read_stream(spark, args), table, args.state)


@live_command(
    _input_options("loads"),
    path("--index", "the series index"),
    options.BUCKETS,
    options.optional_string(
        "--fragments", "a store of hourly fragments to keep in step"
    ),
    _COMPACTION_OPTION,
)
def keep_index(spark: SparkSession, args: Namespace) -> LiveJob:
    """Apply live and recovery loads to the series index and republish changed fragments."""
    index = SeriesIndex(spark, args.index, args.buckets)
    fragment_table = args.fragments and StoredTable(
        spark, args.fragments, fragments.FRAGMENT_LAYOUT
    )
    lines_df = _read_stream(spark, args)
    return indexing.keep_index(
        lines_df, index, args.state, fragment_table, args.consolidate_every
    )


@live_command(
    _input_options("requests"),
    options.SERIES_OR_INDEX_OPTIONS,
    options.CACHE_OPTIONS,
    options.TIME_RANGE_OPTIONS,
    line_output("--output", "where to publish answers and errors"),
)
def serve_requests(spark: SparkSession, args: Namespace) -> LiveJob:
    """Serve requests through the cache, defaulting to the given time range, and apply purges."""
    cache = serving.open_cache(spark, args.cache, args.buckets)
    time_range = options.time_range_from_args(args)
    requests_df = _read_stream(spark, args)
    read_points = partial(options.points_for, args=args)
    return serving.serve_requests(
        requests_df, read_points, cache, time_range, args.output, args.state
    )


@live_command(
    _input_options("pushes", "records"),
    _LEADERBOARD_OPTION,
    options.optional_string("--documents", "serve it here"),
)
def keep_board(spark: SparkSession, args: Namespace) -> LiveJob:
    """Store the latest leaderboard received from push messages or a topic."""
    table = StoredTable(spark, args.table, dashboard.LEADERBOARD_LAYOUT)
    return dashboard.keep_current_board(
        _read_stream(spark, args), table, args.state, args.documents
    )


@live_command(
    _ENVELOPE_OPTIONS,
    path(
        "--top-output", "the topic of board lines: a folder or kafka://host:port/name"
    ),
    _LEADERBOARD_OPTION,
    path("--documents", "the folder of published documents"),
    STOP_LIST_OPTION,
    WINDOW_OPTIONS,
    _LATENESS_OPTION,
)
def feed_to_board(spark: SparkSession, args: Namespace) -> LiveJob:
    """Rank the feed's entities, publish leaderboards, store the latest and serve it as JSON."""
    return chain.feed_to_board(
        _read_stream(spark, args),
        open_topic(args.top_output),
        StoredTable(spark, args.table, dashboard.LEADERBOARD_LAYOUT),
        args.documents,
        args.state,
        args.stop_list,
        options.windows_from_args(args),
        args.lateness,
    )


@options.registering(
    COMMANDS,
    _input_options("records", "tweets"),
    _CLOCK_LEAD_OPTION,
    path("--folder", "where the chain keeps its topics, tables and state"),
    options.boolean_flag("--drain", "close all open windows, as the event is over"),
    TRACK_LIST_OPTION,
    WINDOW_OPTIONS,
    _LATENESS_OPTION,
)
def feed_to_series(spark: SparkSession, args: Namespace) -> None:
    """Collect, archive and count the available feed data, and load the counts into the series."""
    feed_df = _open_input(spark, args)
    windows = options.windows_from_args(args)
    chain.feed_to_series(
        feed_df,
        args.folder,
        args.track_list,
        windows,
        args.lateness,
        args.drain,
        args.max_clock_lead,
    )
