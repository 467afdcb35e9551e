"""Tests for tweet parsing, entity extraction and term list filtering."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tagtide import schemas
from tagtide.functions.encodings import (
    decode_base64_text,
    decode_form_body,
    encode_base64_text,
)
from tagtide.functions.terms import UNSET, TermList
from tagtide.jobs.exports import validate_records
from tagtide.operators import archive, text, tweets
from tagtide.operators.counts import entity_counts
from tagtide.sources.folders import BatchLog
from tests.awkward import BROKEN_DOCUMENTS
from tests.builders import column, entity_lists, make_df, rows, tweet


def records(spark, *payloads):
    return make_df(spark, "payload string", [(payload,) for payload in payloads])


def entities(spark, *payloads):
    return column(
        tweets.occurrences(tweets.topic_tweets(records(spark, *payloads))).select(
            "entity"
        )
    )


def apply_column_function(spark, column_fn, *values):
    indexed_df = make_df(spark, "number int, value string", enumerate(values))
    return [
        result
        for _, result in rows(indexed_df.select("number", column_fn(col("value"))))
    ]


def test_entities_are_prefixed_lowercased_and_not_deduplicated(spark):
    assert entities(spark, tweet(0, "#Tag", "#TAG", "@Émile")) == [
        "#tag",
        "#tag",
        "@émile",
    ]


def test_lowercasing_uses_default_unicode_case_mapping(spark):
    assert entities(spark, tweet(0, "#İ", "#ΟΔΟΣ")) == ["#İ".lower(), "#οδος"]


def test_quoted_entities_use_outer_tweet_timestamp(spark):
    quoted_tweet = {"timestamp_ms": "5", "entities": entity_lists("#Inner")}
    parsed_df = tweets.topic_tweets(
        records(spark, tweet(7, "@Outer", quoted_status=quoted_tweet))
    )
    assert rows(tweets.extract_annotated_occurrences(parsed_df)) == [
        (7, "#inner", "hashtag", True),
        (7, "@outer", "mention", False),
    ]


def test_ignores_entities_in_text_retweets_and_nested_quotes(spark):
    nested_tweet = {"entities": entity_lists("#hidden")}
    payload = tweet(
        0,
        text="#text",
        retweeted_status=nested_tweet,
        quoted_status={"quoted_status": nested_tweet},
    )
    assert entities(spark, payload) == []


def test_rejects_malformed_documents(spark):
    statuses = column(
        tweets.parse_tweets(records(spark, *BROKEN_DOCUMENTS)).select("status")
    )
    assert set(statuses) == {"bad_json", "no_time"}


def test_rejects_json_injection_into_wrapper_array(spark):
    # These payloads are intentionally malformed.
    suffixes = [
        '],"x":[',
        '],"closed":true} junk',
        ",{}",
        ",{}]} junk",
        f'],"items":[{tweet(0)}',
    ]
    parsed_df = tweets.parse_tweets(
        records(spark, *(tweet(0, "#a") + suffix for suffix in suffixes))
    )
    assert column(parsed_df.select("status")) == ["bad_json"] * len(suffixes)


def test_validation_quarantines_invalid_records_with_reason(spark, tmp_path):
    records_df = make_df(
        spark, "record_id bigint, payload string", enumerate([tweet(0), "{", "{}"])
    )
    validate_records(records_df, str(tmp_path))
    quarantined_df = BatchLog(str(tmp_path)).read(spark, schemas.QUARANTINE_SCHEMA)
    assert rows(quarantined_df) == [(1, "{", "bad_json"), (2, "{}", "no_time")]


def test_filtering_supports_many_term_lists(spark):
    term_lists = [(f"l{index}", f"#E{index},#x") for index in range(1500)] + [
        ("unset", None)
    ]
    counts_df = make_df(spark, "entity string, cnt bigint", [("#e7", 1), ("#y", 2)])
    filtered_df = tweets.filter_by_lists(
        counts_df, make_df(spark, schemas.TERM_LISTS_SCHEMA, term_lists)
    )
    expected = [
        ("l7", "keep", "#e7", 1),
        ("unset", "keep", "#e7", 1),
        ("unset", "keep", "#y", 2),
    ]
    assert rows(filtered_df.filter("filter_mode = 'keep'")) == expected
    assert filtered_df.filter("filter_mode = 'drop'").count() == 2 * 1501 - 1


def test_strict_parsing_raises_only_on_invalid_records(spark):
    assert tweets.parse_tweets(records(spark, tweet(0)), strict=True).count() == 1
    with pytest.raises(PySparkException, match="Rejected tweet: no_time"):
        tweets.parse_tweets(records(spark, tweet(0), "{}"), strict=True).count()


def test_tweet_without_entities_counts_toward_total(spark):
    marked_df = tweets.with_total_marker(
        tweets.topic_tweets(records(spark, tweet(0), tweet(1, "#a")))
    )
    assert rows(entity_counts(tweets.occurrences(marked_df))) == [
        ("#a", 1),
        ("total_tweets", 2),
    ]


def test_terms_are_lowercased_but_not_trimmed(spark):
    terms = TermList("#A, #b")
    assert apply_column_function(spark, terms.keeps, "#a", "#b") == [True, False]
    assert apply_column_function(spark, terms.spares, "#a", "#b") == [False, True]


def test_unset_term_list_filters_nothing_in_keep_or_drop_mode(spark):
    assert (
        apply_column_function(spark, UNSET.keeps, "#a")
        == apply_column_function(spark, UNSET.spares, "#a")
        == [True]
    )


def test_archive_rows_preserve_64_bit_ids_and_flag_only_nonzero_reply_ids(spark):
    payloads = [
        tweet(0, id=2**63 - 3 + index, in_reply_to_status_id=reply_to_id)
        for index, reply_to_id in enumerate([None, 0, 5])
    ]
    flattened_df = archive.flatten_messages(records(spark, *payloads))
    assert rows(flattened_df.select("id", "author_name", "is_reply", "tweet_json")) == [
        (2**63 - 3, "", False, payloads[0]),
        (2**63 - 2, "", False, payloads[1]),
        (2**63 - 1, "", True, payloads[2]),
    ]


def test_base64_is_url_safe_single_line_and_round_trips(spark):
    original = "?>~😀" * 50
    [encoded] = apply_column_function(spark, encode_base64_text, original)
    assert not set(encoded) & set("+/\r\n")
    assert apply_column_function(spark, decode_base64_text, encoded) == [original]


def test_base64_decoding_accepts_variants_and_returns_null_for_invalid_input(spark):
    assert apply_column_function(
        spark, decode_base64_text, "Pz8/", "Pz8_", "QQ", " Q Q==\n", ""
    ) == [*["???", "???", "A", "A", ""]]
    assert (
        apply_column_function(spark, decode_base64_text, None, "*", "A", "/w==")
        == [None] * 4
    )


def test_form_decoding_preserves_plus_and_unescaped_percent_signs(spark):
    assert apply_column_function(
        spark, decode_form_body, "a+b%2B%3D%22=", "5% more=="
    ) == ['a+b+="', "5% more"]


def test_counts_words_and_blank_lines(spark):
    lines_df = make_df(
        spark,
        "line string",
        [(" to  be ",), ("To be's\tnaïve",), ("",), (" \t\r",), ("7",)],
    )
    assert dict(rows(text.word_counts(lines_df))) == {
        **dict.fromkeys(["to", "be", "To", "be's", "na", "ve"], 1),
        None: 2,
    }
