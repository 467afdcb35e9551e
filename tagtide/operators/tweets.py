"""Parse JSON documents into typed tweets and extract their entities, in batch or streaming mode.

An *entity* is `#` plus a lower-cased hashtag or `@` plus a lower-cased screen name. Each hashtag
or mention in a tweet, or in the tweet it quotes, is one *occurrence* at the outer tweet's time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide import schemas
from tagtide.frames import broadcast_if_small, repartition_small_scan
from tagtide.functions.terms import TermList, entity_kind
from tagtide.functions.times import parse_epoch_millis
from tagtide.operators.joins import block_cross_join
from tagtide.operators.parsing import IS_OK, first_failure, with_json_object

# Sentinel key for the total tweet count. It has no # or @, so it cannot collide with an entity.
TOTAL_TWEETS = "total_tweets"
IS_ENTITY = f"entity != '{TOTAL_TWEETS}'"


def _entities_sql(prefix: str, field_path: str) -> str:
    non_null_names = (
        f"filter(coalesce(document.{field_path}, array()), name -> name IS NOT NULL)"
    )
    return f"transform({non_null_names}, name -> concat('{prefix}', lower(name)))"


_HASHTAGS = _entities_sql("#", "entities.hashtags.text")
_MENTIONS = _entities_sql("@", "entities.user_mentions.screen_name")
_QUOTED_HASHTAGS = _entities_sql("#", "quoted_status.entities.hashtags.text")
_QUOTED_MENTIONS = _entities_sql(
    "@", "quoted_status.entities.user_mentions.screen_name"
)

_FIELDS = (
    "document.timestamp_ms",
    "try_cast(document.id AS bigint) AS tweet_id",
    "document.user.screen_name",
    "document.text",
    "try_cast(document.in_reply_to_status_id AS bigint) AS reply_to_id",
    "document.retweeted_status IS NOT NULL AS has_original",
    "try_cast(document.retweeted_status.id AS bigint) AS original_id",
    "document.quoted_status IS NOT NULL AS has_quote",
    f"{_HASHTAGS} AS hashtags",
    f"{_MENTIONS} AS mentions",
    f"concat({_HASHTAGS}, {_MENTIONS}, {_QUOTED_HASHTAGS}, {_QUOTED_MENTIONS}) AS entities",
)


def parse_tweets(
    records: DataFrame, json_col: str = "payload", strict: bool = False
) -> DataFrame:
    """Parse the tweet in `json_col` and add its fields to each record.

    `status` is `bad_json`, `no_time` or `ok`; with `strict`, an invalid record fails the job. `ts`
    is the event time, `original_id` the retweeted tweet's ID and `entities` the occurrences.
    """
    parsed = (
        with_json_object(
            records, "document", col(json_col), schemas.TWEET_DOCUMENT_SCHEMA
        )
        .withColumn("ts", parse_epoch_millis(col("document.timestamp_ms")))
        .withColumn(
            "status", first_failure(bad_json="document IS NULL", no_time="ts IS NULL")
        )
    )
    if strict:
        error_message = f"concat_ws(': ', 'Rejected tweet', status, {json_col})"
        parsed = parsed.filter(f"if({IS_OK}, true, raise_error({error_message}))")
    return parsed.selectExpr("* EXCEPT (document)", *_FIELDS)


def topic_tweets(records: DataFrame) -> DataFrame:
    """Parse a topic's records and return the valid tweets."""
    return parse_tweets(repartition_small_scan(records)).filter(IS_OK)


def archived_tweets(archive: DataFrame) -> DataFrame:
    """Parse archive rows and return the valid tweets, each with its `author`."""
    return parse_tweets(
        with_author(repartition_small_scan(archive)), "tweet_json"
    ).filter(IS_OK)


def with_author(archive: DataFrame) -> DataFrame:
    """Add the lower-cased `author` to archive rows; it is null if the name is null or empty."""
    return archive.selectExpr("*", "nullif(lower(author_name), '') AS author")


def summarize_tweets(parsed: DataFrame, *keys: str) -> DataFrame:
    """Return one flat row per parsed record, with null tweet fields for rejected records."""
    fields = {
        "ts": "ts",
        "tweet_id": "tweet_id",
        "author": "screen_name",
        "hashtag_count": "size(hashtags)",
        "mention_count": "size(mentions)",
        "has_quote": "has_quote",
    }
    summary_exprs = [
        f"if({IS_OK}, {expr}, NULL) AS {name}" for name, expr in fields.items()
    ]
    return parsed.selectExpr(*keys, "status", *summary_exprs)


def occurrences(
    tweets: DataFrame, *passthrough_cols: str, source: str = "entities"
) -> DataFrame:
    """Explode tweets into one `(ts, entity)` row per occurrence, keeping `passthrough_cols`.

    Set `source` to `hashtags` or `mentions` to read only that array, excluding the quoted tweet.
    """
    # With a plain explode, Catalyst builds the array a second time to test it for emptiness.
    exploded = tweets.selectExpr(
        *passthrough_cols, "ts", f"explode_outer({source}) AS entity"
    )
    return exploded.filter("entity IS NOT NULL")


def extract_annotated_occurrences(
    tweets: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract occurrences with their `kind` and an `in_quote` flag for those in a quoted tweet."""
    return (
        tweets.selectExpr(
            *passthrough_cols,
            "ts",
            "entities",
            "size(hashtags) + size(mentions) AS own",
        )
        .selectExpr("*", "posexplode_outer(entities) AS (place, entity)")
        .filter("entity IS NOT NULL")
        .withColumn("kind", entity_kind(col("entity")))
        .selectExpr(
            *passthrough_cols, "ts", "entity", "kind", "place >= own AS in_quote"
        )
    )


def with_total_marker(tweets: DataFrame) -> DataFrame:
    """Append the `total_tweets` sentinel to every tweet's `entities`, even if it has none."""
    return tweets.withColumn(
        "entities", F.expr(f"concat(entities, array('{TOTAL_TWEETS}'))")
    )


def filter_tracked_tweets(tweets: DataFrame, track: TermList) -> DataFrame:
    """Keep tweets with at least one entity on the track list."""
    return tweets.filter(track.keeps_any(col("entities")))


def drop_stop_listed(df: DataFrame, stop: TermList) -> DataFrame:
    """Drop rows whose `entity` is on the stop list."""
    return df.filter(stop.spares(col("entity")))


def filter_by_lists(counts: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Apply each `(list_name, terms)` list as an allowlist (`keep`) and as a denylist (`drop`).

    Each entity passes each list in exactly one mode, or in both if the list's `terms` is null.
    """
    entity_expr = "explode(array_distinct(split(lower(terms), ','))) AS entity"
    list_entries = broadcast_if_small(
        term_lists.selectExpr("list_name", entity_expr, "true AS listed")
    )
    modes = "if(unset, array('keep', 'drop'), array(if(listed, 'keep', 'drop')))"
    return (
        block_cross_join(
            counts, term_lists.selectExpr("list_name", "terms IS NULL AS unset")
        )
        .join(list_entries, ["list_name", "entity"], "left")
        .selectExpr("list_name", f"explode({modes}) AS filter_mode", *counts.columns)
    )
