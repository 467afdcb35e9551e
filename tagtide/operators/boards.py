"""Process leaderboard lines pushed to the dashboard, which may be late, duplicated or malformed.

The *current* board is the valid one with the latest timestamp. Ties go to the push that was
received first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    get,
    size,
    split,
    struct,
    to_json,
    when,
)

from tagtide.frames import with_column_once
from tagtide.functions.lines import parse_leaderboard_entries, parse_line_time
from tagtide.functions.times import format_utc
from tagtide.operators.deliveries import with_pushed_payload
from tagtide.operators.ordering import with_preceding_max
from tagtide.operators.parsing import IS_OK, first_failure

BOARD_COLUMNS = ("push_id", "received_at", "board_time", "entries")


def parse_pushes(pushes: DataFrame) -> DataFrame:
    """Add each push's `board_time`, its `entries` and a `status`.

    The status is `undecodable`, `bad_time`, `bad_count` or `ok`.
    """
    return _parse_payloads(with_pushed_payload(pushes))


def parse_board_records(records: DataFrame) -> DataFrame:
    """Parse a topic's leaderboard records like `parse_pushes`, treating each record as a push."""
    columns = [
        "record_id AS push_id",
        "arrived_at AS received_at",
        "payload AS body",
        "payload",
    ]
    return _parse_payloads(records.selectExpr(*columns))


def _parse_payloads(messages: DataFrame) -> DataFrame:
    tokenized = with_column_once(messages, "fields", split("payload", ","))
    status = first_failure(
        undecodable="payload IS NULL",
        bad_time="board_time IS NULL",
        bad_count="exists(entries, entry -> entry.cnt IS NULL)",
    )
    return (
        with_column_once(tokenized, "entries", parse_leaderboard_entries(col("fields")))
        .withColumn("board_time", parse_line_time(get("fields", 0)))
        .withColumn("status", status)
        .drop("fields", "payload")
    )


def filter_valid_boards(parsed: DataFrame) -> DataFrame:
    """Return the boards from valid pushes."""
    return parsed.filter(IS_OK).select(*BOARD_COLUMNS)


def get_current_board(boards: DataFrame) -> DataFrame:
    """Return the current board as a single row, or no rows if the input is empty."""
    return boards.orderBy(desc("board_time"), "received_at", "push_id").limit(1)


def explode_board_entries(boards: DataFrame) -> DataFrame:
    """Explode entries into `(push_id, rank, board_time, entity, cnt)` rows, ranked by position."""
    return boards.selectExpr("*", "posexplode(entries) AS (place, entry)").selectExpr(
        "push_id", "place + 1 AS rank", "board_time", "entry.entity", "entry.cnt"
    )


def get_board_after_each_push(parsed: DataFrame) -> DataFrame:
    """Return the current `board_time` and `names` after each push, including invalid pushes."""
    # Bitwise NOT reverses the sort order, so the max is the first push with the latest board time.
    board = "struct(board_time, ~unix_micros(received_at), ~push_id, entries.entity AS names)"
    candidates = parsed.selectExpr(
        "push_id", "received_at", f"if({IS_OK}, {board}, NULL) AS offer"
    )
    return (
        with_preceding_max(candidates, ["received_at", "push_id"], "offer", "standing")
        .selectExpr("push_id", "received_at", "greatest(offer, standing) AS board")
        .select("push_id", "received_at", "board.board_time", "board.names")
    )


def with_board_document(boards: DataFrame) -> DataFrame:
    """Add `leader`, `entity_count` and the JSON response `body` from `board_time` and `names`."""
    names = coalesce("names", array())
    formatted_time = when(size(names) > 0, format_utc("board_time"))
    document = struct(names.alias("entities"), formatted_time.alias("time"))
    return boards.withColumns(
        {
            "leader": get(names, 0),
            "entity_count": size(names),
            "body": to_json(document, {"ignoreNullFields": "true"}),
        }
    )


def build_published_documents(records: DataFrame, stored_board: DataFrame) -> DataFrame:
    """Return `(board_time, names, body, is_current)` per valid record, given the stored board."""
    boards = filter_valid_boards(parse_board_records(records)).withColumn(
        "names", col("entries.entity")
    )
    current = stored_board.selectExpr("board_time", "true AS is_current")
    return (
        with_board_document(boards)
        .join(current, "board_time", "left")
        .selectExpr(
            "board_time", "array_join(names, ',') AS names", "body", "is_current"
        )
        .fillna({"is_current": False})
    )
