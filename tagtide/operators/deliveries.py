"""Encode and decode messages: envelopes, pull responses and push request bodies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tagtide import schemas
from tagtide.frames import repartition_small_scan, with_column_once
from tagtide.functions.encodings import (
    decode_base64_text,
    decode_form_body,
    encode_base64_text,
)
from tagtide.functions.times import millis_between, parse_epoch_millis
from tagtide.operators.parsing import IS_OK, with_json_object
from tagtide.operators.tweets import parse_tweets


def wrap_in_envelopes(tweets: DataFrame) -> DataFrame:
    """Wrap a topic's tweets in base64 envelopes, with the timestamp as a message attribute."""
    return tweets.select(
        col("record_id").alias("message_id"),
        col("arrived_at").alias("published_at"),
        encode_base64_text(col("payload")).alias("data_b64"),
        struct("timestamp_ms").alias("attrs"),
    )


def with_payload(messages: DataFrame, data_col: str = "data_b64") -> DataFrame:
    """Add the base64-decoded `payload`, or null if decoding fails."""
    return with_column_once(messages, "payload", decode_base64_text(col(data_col)))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode envelopes and parse their tweets.

    `ts` always comes from the message attribute; `drift_ms` is that timestamp minus the payload's.
    In addition to the values set by `parse_tweets`, `status` may be `undecodable` or
    `no_time_attribute`.
    """
    attribute_ts = parse_epoch_millis(col("attrs.timestamp_ms"))
    status = (
        when(col("payload").isNull(), "undecodable")
        .when(expr(IS_OK) & attribute_ts.isNull(), "no_time_attribute")
        .otherwise(col("status"))
    )
    return parse_tweets(with_payload(envelopes)).withColumns(
        {
            "status": status,
            "ts": attribute_ts,
            "drift_ms": millis_between("ts", attribute_ts),
        }
    )


def explode_pulled_messages(pulls: DataFrame) -> DataFrame:
    """Return one `(delivery_id, entry_pos, data_b64, payload)` row per entry with a message."""
    messages = (
        pulls.selectExpr("pull_id", "posexplode(received) AS (place, entry)")
        .filter("entry.message IS NOT NULL")
        .selectExpr(
            "pull_id AS delivery_id", "place + 1 AS entry_pos", "entry.message.data_b64"
        )
    )
    return with_payload(messages)


def with_pushed_payload(pushes: DataFrame) -> DataFrame:
    """Add the message `payload` from each push body, or null if any decoding step fails."""
    decoded_body = decode_form_body(col("body"))
    parsed = with_json_object(
        pushes, "document", decoded_body, schemas.PUSH_DOCUMENT_SCHEMA
    )
    return with_payload(parsed, "document.message.data").drop("document")


def union_delivered_messages(pulls: DataFrame, pushes: DataFrame) -> DataFrame:
    """Union pulled and pushed messages, recording the delivery method in `via`."""
    pulled = explode_pulled_messages(repartition_small_scan(pulls)).selectExpr(
        "'pull' AS via", "delivery_id", "entry_pos", "payload"
    )
    pushed = with_pushed_payload(repartition_small_scan(pushes)).selectExpr(
        "'push' AS via", "push_id AS delivery_id", "1 AS entry_pos", "payload"
    )
    return pulled.unionByName(pushed)
