"""Subcommand registration and shared CLI options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import TimeRange, utc
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.sources import buckets
from tagtide.sources.layouts import SERIES_LAYOUT
from tagtide.sources.series_index import SeriesIndex
from tagtide.sources.stored import read_table
from tagtide.sources.topics import open_line_output

Options = dict[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, argparse.Namespace], Any]


@dataclass(frozen=True)
class Command:
    """A subcommand named after its handler, whose docstring is used as the help text."""

    run: CommandHandler
    options: Options
    epilog: str | None = None

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for this command and its options."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        for flag, kwargs in self.options.items():
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def registering(
    commands: list[Command], *groups: Options, epilog: str | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    """Return a decorator that registers a handler in `commands` with the given option groups."""

    def register(handler: CommandHandler) -> CommandHandler:
        merged_options = {
            flag: kwargs for group in groups for flag, kwargs in group.items()
        }
        commands.append(Command(handler, merged_options, epilog))
        return handler

    return register


def path(flag: str, help_text: str) -> Options:
    """Define a required file or directory path option."""
    return {flag: {"required": True, "metavar": "PATH", "help": help_text}}


def optional_string(flag: str, help_text: str, metavar: str = "PATH") -> Options:
    """Define an optional string option, shown as a path in the help by default."""
    return {flag: {"metavar": metavar, "help": help_text}}


def line_output(flag: str, help_text: str, required: bool = True) -> Options:
    """Define an option for the sink that output lines are published to."""
    full_help = (
        f"{help_text}: a folder, kafka://host:port/name, offsets:folder or text:folder"
    )
    kwargs = {
        "required": required,
        "type": open_line_output,
        "metavar": "ADDRESS",
        "help": full_help,
    }
    return {flag: kwargs}


def timestamp(flag: str, help_text: str) -> Options:
    """Define a required UTC timestamp option."""
    full_help = f"{help_text}, like 2024-10-19T22:00:00 (UTC)"
    return {flag: {"required": True, "type": utc, "metavar": "TIME", "help": full_help}}


def seconds(flag: str, default: int, help_text: str) -> Options:
    """Define a duration option in seconds."""
    full_help = f"{help_text} (default: {default})"
    return {
        flag: {"type": int, "default": default, "metavar": "SECONDS", "help": full_help}
    }


def boolean_flag(flag: str, help_text: str) -> Options:
    """Define a boolean flag that defaults to False."""
    return {flag: {"action": "store_true", "help": help_text}}


def choice(flag: str, choices: list[str], help_text: str) -> Options:
    """Define an option restricted to `choices`, defaulting to the first."""
    full_help = f"{help_text} (default: {choices[0]})"
    return {flag: {"choices": choices, "default": choices[0], "help": full_help}}


def terms(flag: str, help_text: str) -> Options:
    """Define an option that takes a comma-separated list of entities."""
    return {
        flag: {
            "type": TermList,
            "default": UNSET,
            "metavar": "#A,@B",
            "help": help_text,
        }
    }


WINDOW_OPTIONS = {
    **seconds("--window-size", TRENDING_WINDOWS.size, "length of a window"),
    **seconds(
        "--window-slide", TRENDING_WINDOWS.slide, "time between the ends of windows"
    ),
}
TIME_RANGE_OPTIONS = {
    **timestamp("--start", "start of the range"),
    **timestamp("--stop", "end of the range"),
}
BUCKETS = {
    "--buckets": {
        "type": int,
        "default": buckets.BUCKETS,
        "metavar": "N",
        "help": "into how many buckets a new table is split (default: %(default)s)",
    }
}
SERIES_OR_INDEX_OPTIONS = {
    **path("--series", "the series: a stored table, Parquet files or an index"),
    **boolean_flag("--indexed", "the series is an index that index-series has built"),
}
CACHE_OPTIONS = path("--cache", "the cache table") | BUCKETS
STOP_LIST_OPTION = terms("--stop-list", "entities that are kept off boards and alerts")
TRACK_LIST_OPTION = terms("--track-list", "keep only tweets with one of these entities")


def windows_from_args(args: argparse.Namespace) -> Windows:
    """Build the window specification from the parsed `WINDOW_OPTIONS`."""
    return Windows(args.window_size, args.window_slide)


def time_range_from_args(args: argparse.Namespace) -> TimeRange:
    """Build the time range from the parsed `TIME_RANGE_OPTIONS`."""
    return TimeRange(args.start, args.stop)


def points_for(
    wanted: DataFrame, args: argparse.Namespace, span: TimeRange | None = None
) -> DataFrame:
    """Read data points for the `wanted` entities from the source set by `SERIES_OR_INDEX_OPTIONS`.

    The result may also include other entities.
    """
    if args.indexed:
        return SeriesIndex(wanted.sparkSession, args.series).points_of(wanted)
    return read_table(wanted.sparkSession, args.series, SERIES_LAYOUT, span)
