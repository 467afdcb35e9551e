"""Convert delivered messages to archive rows and deduplicate the archive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tagtide.frames import broadcast_if_small, checkpoint, sum_by
from tagtide.functions.ids import IdSpan, compute_id_spans
from tagtide.functions.times import TimeRange
from tagtide.operators.parsing import IS_OK, load_status
from tagtide.operators.tweets import parse_tweets

_VALUE_COLUMNS = (
    "created_at",
    "author_name",
    "is_reply",
    "is_retweet",
    "tweet_text",
    "tweet_json",
)
ARCHIVE_COLUMNS = ("id", *_VALUE_COLUMNS)

MAX_BROADCAST_IDS = 1_000_000


def filter_created_between(archive: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the rows created within the time range, excluding both bounds."""
    return archive.filter(time_range.holds_strictly("created_at"))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload` into the archive columns and add a `status`.

    In addition to the `parse_tweets` checks, tweets can be rejected as `no_id` or `no_text`.
    """
    return parse_tweets(messages).selectExpr(
        *[name for name in messages.columns if name != "payload"],
        "CASE WHEN payload IS NULL THEN 'undecodable' WHEN status != 'ok' THEN status"
        " WHEN tweet_id IS NULL THEN 'no_id' WHEN text IS NULL THEN 'no_text'"
        " ELSE 'ok' END AS status",
        "tweet_id AS id",
        "ts AS created_at",
        "coalesce(screen_name, '') AS author_name",
        "coalesce(reply_to_id, 0) != 0 AS is_reply",
        "has_original AS is_retweet",
        "text AS tweet_text",
        "payload AS tweet_json",
    )


def deduplicate_by_id(flattened: DataFrame) -> DataFrame:
    """Keep the first accepted message per id, ordered by `(delivery_id, entry_pos)`."""
    first_row_sql = (
        f"min(struct(delivery_id, entry_pos, {', '.join(_VALUE_COLUMNS)})) AS first"
    )
    return (
        flattened.filter(IS_OK)
        .groupBy("id")
        .agg(expr(first_row_sql))
        .select("id", "first.*")
    )


def filter_new_rows(
    df: DataFrame, read_existing: Callable[[list[IdSpan]], DataFrame], keys: list[str]
) -> DataFrame:
    """Anti-join `df` against a potentially much larger table on `keys`, which must include `id`.

    `read_existing` receives only the id spans present in `df`, so one old id in a batch of new ones
    does not trigger a scan of everything in between. For small batches the ids are broadcast, which
    avoids shuffling the table.
    """
    df = checkpoint(df)
    spans = compute_id_spans(df)
    existing_keys = read_existing(spans).select(*keys)
    if sum(span.rows for span in spans) <= MAX_BROADCAST_IDS:
        existing_keys = existing_keys.join(
            broadcast(df.select("id")), "id", "left_semi"
        )
    return df.join(broadcast_if_small(existing_keys.distinct()), keys, "left_anti")


def get_first_deliveries(flattened: DataFrame) -> DataFrame:
    """Return `(id, delivery_id)` for the first delivery of each accepted id."""
    return (
        flattened.filter(IS_OK)
        .groupBy("id")
        .agg(F.min("delivery_id").alias("delivery_id"))
    )


def build_delivery_report(
    flattened: DataFrame, added: DataFrame, *deliveries: DataFrame
) -> DataFrame:
    """Report `messages`, `accepted` and `added` counts and a `status` per `delivery_id`.

    The ids in `deliveries` are included even if they have no messages.
    """
    report = sum_by(
        ["delivery_id"],
        flattened.selectExpr(
            "delivery_id", "1 AS messages", f"int({IS_OK}) AS accepted"
        ),
        added.selectExpr("delivery_id", "1 AS added"),
        *deliveries,
    )
    return report.withColumn("status", load_status("messages", "accepted"))


def compact(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive to one row per id.

    The row with the fewest nulls is kept. Ties are broken column by column in ascending order with
    nulls last, so the result does not depend on input order.
    """
    null_count = " + ".join(f"int({name} IS NULL)" for name in _VALUE_COLUMNS)
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in _VALUE_COLUMNS)
    best_row = expr(f"min(struct({null_count}, {nulls_last})) AS best")
    deduplicated = archive.groupBy("id").agg(best_row)
    return deduplicated.select("id", *[f"best.{name}" for name in _VALUE_COLUMNS])


def with_copy_count(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add `copies`, the number of archive rows per id. Only the archive's `id` column is read."""
    duplicate_counts = (
        archive.groupBy("id").agg(count("*").alias("copies")).filter("copies > 1")
    )
    return df.join(broadcast_if_small(duplicate_counts), "id", "left").fillna(
        {"copies": 1}
    )
