"""Format and parse the unquoted, comma-separated lines that the jobs exchange.

A count line is `2024-10-19T22:10:00.000Z,#a,7`. A leaderboard line is a timestamp followed by
ranked pairs: `2024-10-19T22:10:00.000Z,#a,7,@b,3`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    get,
    left,
    length,
    lit,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from tagtide.functions.times import format_utc, parse_iso_seconds

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_TIME_SUFFIX_LENGTH = len(".000Z")


def count_line(time_col: str, entity: str = "entity", count: str = "cnt") -> Column:
    """Format a row as a `time,entity,count` line."""
    return concat_ws(",", format_utc(time_col), entity, count).alias("line")


def format_leaderboard_line(time_col: str, entries: str = "entries") -> Column:
    """Format a ranked array of `(entity, cnt)` as `time,entity,count,entity,count,...`."""
    pairs = transform(
        entries, lambda entry: concat_ws(",", entry["entity"], entry["cnt"])
    )
    return concat_ws(",", format_utc(time_col), pairs).alias("line")


def format_json_line() -> Column:
    """Format a row as one JSON object, for messages that have no comma-separated form."""
    return to_json(struct("*"), {"timeZone": "UTC"}).alias("line")


def format_json_line_with_body() -> Column:
    """Format a row like `format_json_line`, embedding the JSON text in `body` unescaped."""
    header_sql = "rtrim('}', to_json(struct(* EXCEPT (body)), map('timeZone', 'UTC')))"
    return expr(f"""concat({header_sql}, ',"body":', body, '}}') AS line""")


def parse_line_time(field: Column) -> Column:
    """Parse a timestamp to whole seconds, ignoring its last five characters. Null if invalid."""
    truncated = left(field, length(field) - _TIME_SUFFIX_LENGTH)
    return parse_iso_seconds(concat(truncated, lit("Z")))


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Null if invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_leaderboard_entries(fields: Column) -> Column:
    """Parse a split leaderboard line into `(entity, cnt)` pairs. Ignore an unpaired last field."""
    pair_placeholders = F.slice(fields, 1, ((size(fields) - 1) / 2).cast("int"))
    return transform(
        pair_placeholders,
        lambda _, pair_index: struct(
            get(fields, 2 * pair_index + 1).alias("entity"),
            parse_integer(get(fields, 2 * pair_index + 2)).alias("cnt"),
        ),
    )


def parse_count_line_fields(time_col: str, line: str = "line") -> list[Column]:
    """Parse a line published by one of the jobs. This is the exact inverse of `count_line`.

    Returns the columns `time_col`, `entity` and `cnt`, preserving milliseconds and commas in names.
    """
    time_field = substring_index(line, ",", 1)
    count_field = substring_index(line, ",", -1)
    entity_length = length(line) - length(time_field) - length(count_field) - 2
    return [
        time_field.cast("timestamp").alias(time_col),
        substring(line, length(time_field) + 2, entity_length).alias("entity"),
        count_field.cast("bigint").alias("cnt"),
    ]
