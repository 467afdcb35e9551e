"""CLI subcommands for the batch jobs."""

from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split

from tagtide import schemas
from tagtide.cli import options
from tagtide.cli.options import (
    TIME_RANGE_OPTIONS,
    STOP_LIST_OPTION,
    WINDOW_OPTIONS,
    optional_string,
    path,
    time_range_from_args,
    boolean_flag,
    windows_from_args,
)
from tagtide.functions.times import MINUTE, TimeRange
from tagtide.functions.words import extract_search_tokens
from tagtide.jobs import (
    archiving,
    dashboard,
    exports,
    fragments,
    history,
    indexing,
    serving,
)
from tagtide.operators.charts import FillOptions
from tagtide.operators.lookups import filter_chart_members, get_distinct_entities
from tagtide.plans.catalog import analyses
from tagtide.sources.folders import Folder, read_parquet
from tagtide.sources.layouts import ARCHIVE_LAYOUT, SERIES_LAYOUT
from tagtide.sources.offsets import OffsetTopic
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import StoredTable, read_table
from tagtide.sources.text import read_lines
from tagtide.streaming.pace import build_latency_report, read_batch_metrics

COMMANDS: list[options.Command] = []
command = partial(options.registering, COMMANDS)

_LAYOUTS_BY_KIND = {"series": SERIES_LAYOUT, "archive": ARCHIVE_LAYOUT}

_ARCHIVE_OPTION = path("--archive", "the archive: a stored table or Parquet files")
_SERIES_OPTION = path("--series", "the series: a stored table or Parquet files")
_TABLE_OPTIONS = path("--table", "the stored table") | options.choice(
    "--kind", [*_LAYOUTS_BY_KIND], "its content"
)
_RECORDS_INPUT_OPTION = path("--input", "Parquet files of topic records")
_PUSHES_INPUT_OPTION = path("--input", "Parquet files of pushes")
_REQUESTS_OPTION = path("--requests", "Parquet files of dashboard requests")
_OUTPUT_OPTION = path("--output", "a folder that does not exist yet")
_DOCUMENTS_OUTPUT_OPTION = path("--output", "the folder of published documents")
_QUARANTINE_OPTION = path("--quarantine", "the folder that collects rejects")
_RECOVERY_OUTPUT_OPTION = options.line_output(
    "--recovery-output", "where to publish the new count lines"
)
_SINGLE_FILE_OPTION = boolean_flag(
    "--single-file", "write one file, through one task, instead of shards"
)
_ENTITY_OPTIONS = {
    **optional_string("--names", "chart these entities", "#A,@B"),
    **optional_string("--search", "chart the entities in this text", "TEXT"),
    **optional_string("--group", "chart this group's members", "NAME"),
    **optional_string("--groups", "Parquet files of chart members"),
}
_FRAGMENTS_OPTION = path("--fragments", "the store of hourly fragments")
_INDEX_OPTION = path("--index", "the series index")
_GAP_FILL_OPTIONS = {
    **boolean_flag("--fill-gaps", "fill the gaps of a series along straight lines"),
    **boolean_flag("--zero-tail", "add zeros after the last point of a series"),
}


def _read_series(
    spark: SparkSession, args: Namespace, time_range: TimeRange | None = None
) -> DataFrame:
    return read_table(spark, args.series, SERIES_LAYOUT, time_range)


def _read_archive(
    spark: SparkSession, args: Namespace, time_range: TimeRange | None = None
) -> DataFrame:
    return read_table(spark, args.archive, ARCHIVE_LAYOUT, time_range)


@command(
    path("--archive", "the archive table"),
    {
        "--name": {
            "default": "tweet_archive",
            "help": "its name in SQL (default: %(default)s)",
        }
    },
    boolean_flag("--force", "empty an existing table"),
)
def archive_init(spark: SparkSession, args: Namespace) -> None:
    """Create the archive table if it does not exist and register it in the Spark catalog."""
    table = StoredTable(spark, args.archive, ARCHIVE_LAYOUT)
    created = archiving.initialise_archive(table, args.name, args.force)
    print(
        "Created an empty archive"
        if created
        else "Kept the archive; --force would empty it"
    )


@command(_TABLE_OPTIONS)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table's small files and list the superseded directories."""
    table = StoredTable(spark, args.table, _LAYOUTS_BY_KIND[args.kind]).consolidate()
    print(*table.superseded_paths(), sep="\n")


@command(path("--input", "Parquet files"), _TABLE_OPTIONS)
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Append plain Parquet files to a stored table."""
    layout = _LAYOUTS_BY_KIND[args.kind]
    StoredTable(spark, args.table, layout).append(
        read_parquet(spark, args.input, layout.schema)
    )


@command(
    _ARCHIVE_OPTION,
    optional_string("--output", "a stored table to fill instead of the archive itself"),
)
def archive_compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the archive, rewriting it with one row per tweet."""
    target_path = args.output or args.archive
    in_place = Folder(spark, target_path).uri() == Folder(spark, args.archive).uri()
    source_df = None if in_place else _read_archive(spark, args)
    archiving.compact(StoredTable(spark, target_path, ARCHIVE_LAYOUT), source_df)


@command(
    _ARCHIVE_OPTION,
    TIME_RANGE_OPTIONS,
    path("--counts-output", "a new folder for the count lines"),
    path("--top-output", "a new folder for the board lines"),
    _QUARANTINE_OPTION,
    boolean_flag("--sharded", "write many files in parallel instead of one per output"),
    STOP_LIST_OPTION,
    WINDOW_OPTIONS,
)
def recompute(spark: SparkSession, args: Namespace) -> None:
    """Recompute sliding-window counts and leaderboards for an archived time range as text."""
    history.recompute(
        _read_archive(spark, args, time_range_from_args(args)),
        time_range_from_args(args),
        counts_path=args.counts_output,
        top_path=args.top_output,
        quarantine_dir=args.quarantine,
        stop=args.stop_list,
        windows=windows_from_args(args),
        sharded=args.sharded,
    )


@command(
    _ARCHIVE_OPTION,
    TIME_RANGE_OPTIONS,
    options.timestamp("--cutoff", "the first window end to repair"),
    path("--series", "the series table"),
    _RECOVERY_OUTPUT_OPTION,
    boolean_flag(
        "--keep-partial", "also store the windows that reach outside the range"
    ),
    WINDOW_OPTIONS,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a time range of the series from the archive."""
    history.backfill(
        _read_archive(spark, args, time_range_from_args(args)),
        time_range_from_args(args),
        args.cutoff,
        args.recovery_output,
        StoredTable(spark, args.series, SERIES_LAYOUT),
        windows_from_args(args),
        args.keep_partial,
    )


@command(
    _RECORDS_INPUT_OPTION,
    _RECOVERY_OUTPUT_OPTION,
    options.seconds("--grace", MINUTE, "the windows' wait"),
    WINDOW_OPTIONS,
)
def repair_late(spark: SparkSession, args: Namespace) -> None:
    """Publish recovery lines for counts that missed late-arriving tweets."""
    records_df = read_parquet(spark, args.input, schemas.TOPIC_SCHEMA)
    history.repair_late_counts(
        records_df, args.recovery_output, windows_from_args(args), args.grace
    )


@command(_SERIES_OPTION, _ARCHIVE_OPTION, _RECOVERY_OUTPUT_OPTION, WINDOW_OPTIONS)
def repair_outages(spark: SparkSession, args: Namespace) -> None:
    """Publish recovery lines for every interval in which the series has no data points."""
    series_df = _read_series(spark, args)
    archive_df = _read_archive(spark, args)
    history.repair_outages(
        series_df, archive_df, args.recovery_output, windows_from_args(args)
    )


@command(
    _RECORDS_INPUT_OPTION,
    _OUTPUT_OPTION,
    _QUARANTINE_OPTION,
    boolean_flag("--strict", "fail on any reject"),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Parse topic records into a typed tweet table and quarantine invalid records."""
    records_df = read_parquet(spark, args.input, schemas.TOPIC_SCHEMA)
    exports.validate_records(records_df, args.quarantine, args.strict).write.parquet(
        args.output
    )


@command(
    path("--input", "the tweets"),
    options.choice(
        "--input-format", ["text", "archive"], "one JSON tweet a line, or the archive"
    ),
    _OUTPUT_OPTION,
)
def count_entities(spark: SparkSession, args: Namespace) -> None:
    """Count entities in a bounded set of tweets and write the counts as text."""
    if args.input_format == "text":
        exports.count_entities(read_lines(spark, args.input), "line", args.output)
    else:
        archive_df = read_table(spark, args.input, ARCHIVE_LAYOUT)
        exports.count_entities(archive_df, "tweet_json", args.output)


@command(path("--input", "text files"), _OUTPUT_OPTION)
def count_words(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the counts as text."""
    _, blank_line_count = exports.count_words(
        read_lines(spark, args.input), args.output
    )
    print(f"Blank lines: {blank_line_count}")


@command(_SERIES_OPTION, _OUTPUT_OPTION, _SINGLE_FILE_OPTION)
def export_series(spark: SparkSession, args: Namespace) -> None:
    """Export the series as count lines."""
    exports.export_series(_read_series(spark, args), args.output, args.single_file)


@command(_SERIES_OPTION, _OUTPUT_OPTION, _SINGLE_FILE_OPTION, STOP_LIST_OPTION)
def export_boards(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all leaderboards from the series and export them as leaderboard lines."""
    exports.export_boards(
        _read_series(spark, args), args.output, args.stop_list, args.single_file
    )


@command(
    _SERIES_OPTION,
    _OUTPUT_OPTION,
    options.seconds("--period", 300, "length of a summary"),
)
def downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample the series to a table of per-period aggregates."""
    exports.write_downsampled(_read_series(spark, args), args.output, args.period)


@command(_PUSHES_INPUT_OPTION, _OUTPUT_OPTION, _QUARANTINE_OPTION)
def load_boards(spark: SparkSession, args: Namespace) -> None:
    """Load all pushed leaderboards into a table of ranked entities."""
    pushes_df = read_parquet(spark, args.input, schemas.PUSHES_SCHEMA)
    dashboard.load_leaderboard_history(pushes_df, args.quarantine).write.parquet(
        args.output
    )


@command(_PUSHES_INPUT_OPTION, _DOCUMENTS_OUTPUT_OPTION)
def publish_board(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest pushed leaderboard as a JSON document."""
    dashboard.export_leaderboard(
        read_parquet(spark, args.input, schemas.PUSHES_SCHEMA), args.output
    )


@command(path("--table", "the table that holds the board"), _DOCUMENTS_OUTPUT_OPTION)
def serve_board(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored leaderboard as a JSON document."""
    dashboard.serve_board(
        StoredTable(spark, args.table, dashboard.LEADERBOARD_LAYOUT), args.output
    )


@command(
    path("--groups", "Parquet files of chart members"),
    _SERIES_OPTION,
    TIME_RANGE_OPTIONS,
    _DOCUMENTS_OUTPUT_OPTION,
)
def publish_charts(spark: SparkSession, args: Namespace) -> None:
    """Publish a JSON document for each named chart."""
    groups_df = read_parquet(spark, args.groups, schemas.GROUPS_SCHEMA)
    time_range = time_range_from_args(args)
    dashboard.export_charts(
        groups_df, _read_series(spark, args, time_range), time_range, args.output
    )


@command(_REQUESTS_OPTION, options.SERIES_OR_INDEX_OPTIONS, _OUTPUT_OPTION)
def answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Write responses to all series requests as JSON lines."""
    requests_df = read_parquet(spark, args.requests, schemas.REQUESTS_SCHEMA)
    points_df = options.points_for(get_distinct_entities(requests_df, "data"), args)
    dashboard.answer_requests(requests_df, points_df, args.output)


@command(
    _REQUESTS_OPTION,
    options.SERIES_OR_INDEX_OPTIONS,
    TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
    _GAP_FILL_OPTIONS,
)
def chart_requests(spark: SparkSession, args: Namespace) -> None:
    """Export a chart for each request, using the given time range if the request has none."""
    requests_df = read_parquet(spark, args.requests, schemas.REQUESTS_SCHEMA)
    points_df = options.points_for(get_distinct_entities(requests_df, "data"), args)
    fill_options = FillOptions(args.fill_gaps, args.zero_tail)
    dashboard.export_filled_charts(
        requests_df, points_df, time_range_from_args(args), fill_options, args.output
    )


def _get_chart_entities(spark: SparkSession, args: Namespace) -> DataFrame:
    selectors = [
        selector
        for selector in (args.names, args.search, args.group)
        if selector is not None
    ]
    if len(selectors) != 1 or (args.group is None) != (args.groups is None):
        raise SystemExit("Give one of --names, --search, or --group with --groups")
    if args.group is not None:
        groups_df = read_parquet(spark, args.groups, schemas.GROUPS_SCHEMA)
        return filter_chart_members(groups_df.filter(col("group_name") == args.group))
    entities_col = (
        extract_search_tokens("typed") if args.names is None else split("typed", ",")
    )
    input_df = spark.range(1).select(lit(selectors[0]).alias("typed"))
    return input_df.select(explode(entities_col).alias("entity"))


@command(
    _ENTITY_OPTIONS,
    options.SERIES_OR_INDEX_OPTIONS,
    TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
    _GAP_FILL_OPTIONS,
)
def chart(spark: SparkSession, args: Namespace) -> None:
    """Export a JSON chart over any time range for entities selected by name, search or group."""
    entities_df = _get_chart_entities(spark, args)
    time_range = time_range_from_args(args)
    fill_options = FillOptions(args.fill_gaps, args.zero_tail)
    dashboard.export_chart(
        entities_df,
        options.points_for(entities_df, args, time_range),
        time_range,
        fill_options,
        args.output,
    )


@command(
    _SERIES_OPTION,
    _FRAGMENTS_OPTION,
    {
        "--only": {
            "nargs": 2,
            "metavar": ("START", "STOP"),
            "help": "look at just these hours",
        }
    },
)
def publish_fragments(spark: SparkSession, args: Namespace) -> None:
    """Publish new or changed hourly JSON fragments of the series."""
    fragment_table = StoredTable(spark, args.fragments, fragments.FRAGMENT_LAYOUT)
    time_range = args.only and TimeRange.parse(*args.only).widened_to(
        timedelta(hours=1)
    )
    published_df = fragments.publish_fragments(
        _read_series(spark, args, time_range), fragment_table, time_range
    )
    published_df.groupBy("status").count().show()


@command(
    _ENTITY_OPTIONS,
    _FRAGMENTS_OPTION,
    TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
    _GAP_FILL_OPTIONS,
)
def chart_fragments(spark: SparkSession, args: Namespace) -> None:
    """Export a chart of any length, even years, as ordered fragments from the fragment table."""
    fragment_table = StoredTable(spark, args.fragments, fragments.FRAGMENT_LAYOUT)
    entities_df = _get_chart_entities(spark, args)
    fill_options = FillOptions(args.fill_gaps, args.zero_tail)
    fragments.export_chart_fragments(
        entities_df,
        fragment_table,
        time_range_from_args(args),
        fill_options,
        args.output,
    )


@command(
    _SERIES_OPTION,
    _INDEX_OPTION,
    options.choice(
        "--mode", ["build", "append", "upsert"], "start anew, add or replace points"
    ),
    options.BUCKETS,
)
def index_series(spark: SparkSession, args: Namespace) -> None:
    """Build or incrementally update an index of data points by entity and time."""
    getattr(SeriesIndex(spark, args.index, args.buckets), args.mode)(
        _read_series(spark, args)
    )


@command(_INDEX_OPTION)
def consolidate_index(spark: SparkSession, args: Namespace) -> None:
    """Compact the series index and list the superseded directories."""
    print(*SeriesIndex(spark, args.index).consolidate().superseded_paths(), sep="\n")


@command(
    _INDEX_OPTION,
    path(
        "--input",
        "Parquet files of lookups: an entity, and a time or else a start and a stop",
    ),
    optional_string("--as-of", "the column with each lookup's time", "COLUMN"),
    _OUTPUT_OPTION,
)
def look_up(spark: SparkSession, args: Namespace) -> None:
    """Run a table of as-of or time-range entity lookups against the series index."""
    index = SeriesIndex(spark, args.index)
    lookups_df = spark.read.parquet(args.input)
    if args.as_of:
        indexing.lookup_counts_as_of(index, lookups_df, args.as_of).write.parquet(
            args.output
        )
    else:
        indexing.lookup_points_in_ranges(index, lookups_df.distinct()).write.parquet(
            args.output
        )


@command(
    options.CACHE_OPTIONS,
    _SERIES_OPTION,
    _REQUESTS_OPTION,
    TIME_RANGE_OPTIONS,
    boolean_flag("--force", "reload every series in full"),
)
def refresh_cache(spark: SparkSession, args: Namespace) -> None:
    """Apply purge requests to the dashboard cache and refresh it."""
    cache = serving.open_cache(spark, args.cache, args.buckets)
    purge_entities_df = get_distinct_entities(
        read_parquet(spark, args.requests, schemas.REQUESTS_SCHEMA), "purge"
    )
    serving.refresh_cache(
        cache,
        _read_series(spark, args),
        purge_entities_df,
        time_range_from_args(args),
        args.force,
    )


@command(_RECORDS_INPUT_OPTION, path("--topic", "the folder of a topic with offsets"))
def publish_records(spark: SparkSession, args: Namespace) -> None:
    """Publish records at their original offsets for consumer groups, skipping any already sent."""
    OffsetTopic(args.topic).publish_records(
        read_parquet(spark, args.input, schemas.TOPIC_SCHEMA)
    )


@command(
    path("--state", "the job's own folder"),
    options.seconds("--slide", 10, "pace to keep"),
)
def pace(spark: SparkSession, args: Namespace) -> None:
    """Show a per-stage latency report for a running or stopped streaming job."""
    build_latency_report(
        read_batch_metrics(Folder(spark, args.state) / "pace"), args.slide
    ).show()


@command(
    {
        "name": {
            "choices": sorted(analyses()),
            "metavar": "NAME",
            "help": "one of those below",
        }
    },
    path("--dataset", "the folder of the recorded tables"),
    {
        "--output": {
            "metavar": "PATH",
            "help": "a new Parquet folder; without it, show some rows",
        }
    },
    epilog="\n".join(
        f"{name}\n    {analysis.__doc__}" for name, analysis in analyses().items()
    ),
)
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in analysis on a recorded event."""
    result_df = analyses()[args.name](spark, args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
