"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

_ENTITY_LISTS_SCHEMA = (
    "struct<hashtags: array<struct<text: string>>,"
    " user_mentions: array<struct<screen_name: string>>>"
)

# The subset of tweet fields to parse. Numbers are read as strings, since feeds may quote them.
TWEET_DOCUMENT_SCHEMA = (
    "struct<timestamp_ms: string, id: string, text: string, user: struct<screen_name: string>,"
    " in_reply_to_status_id: string, retweeted_status: struct<id: string>,"
    f" entities: {_ENTITY_LISTS_SCHEMA}, quoted_status: struct<entities: {_ENTITY_LISTS_SCHEMA}>>"
)
PUSH_DOCUMENT_SCHEMA = "struct<message: struct<data: string>>"

TOPIC_SCHEMA = (
    "record_id bigint, arrived_at timestamp, record_key string, payload string"
)
ENVELOPES_SCHEMA = "message_id bigint, published_at timestamp, data_b64 string, attrs struct<timestamp_ms: string>"
PULLS_SCHEMA = (
    "pull_id bigint, pulled_at timestamp,"
    " received array<struct<ack_id: string, message: struct<data_b64: string>>>"
)
PUSHES_SCHEMA = "push_id bigint, received_at timestamp, body string"
COUNT_LINES_SCHEMA = (
    "line_id bigint, load_id bigint, channel string, received_at timestamp, line string"
)

ARCHIVE_SCHEMA = (
    "id bigint, created_at timestamp, author_name string, is_reply boolean, is_retweet boolean,"
    " tweet_text string, tweet_json string"
)
SERIES_SCHEMA = "entity string, ts timestamp, frequency bigint"
QUARANTINE_SCHEMA = "source_id bigint, content string, reason string"

REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, kind string, entities array<string>,"
    " start_text string, stop_text string, search_text string"
)
GROUPS_SCHEMA = "group_name string, member_pos int, entity string"
TERM_LISTS_SCHEMA = "list_name string, terms string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"
