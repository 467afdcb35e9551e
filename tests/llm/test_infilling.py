"""Tests comparing skip lists with prefix sums, and fill-in-the-middle with plain slicing."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagtide.llm.infilling import (
    UNIT_PATTERNS,
    InfillingSettings,
    Sentinels,
    SkipLists,
    fill_in_middle,
    restored,
)
from tests.builders import column, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def reference_infill(doc_id, text, config):
    text, (prefix_token, suffix_token, middle_token) = text or "", config.sentinels
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.rate
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    form = "psm"
    context = prefix_token + prefix + suffix_token + suffix
    if draws[3] % 100 < config.suffix_first_rate:
        form = "spm"
        context = suffix_token + suffix + prefix_token + prefix
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + middle_token + middle,
        text,
    )


def round_trip_infill(docs_df, config=InfillingSettings()):
    restored_col = restored(col("output"), col("form"), config.sentinels)
    return fill_in_middle(docs_df, config).withColumn("restored", restored_col)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, 9), max_size=70), min_size=1, max_size=5))
def test_skip_list_lookup_matches_prefix_sum_at_every_rank(widths_per_text):
    counts = np.array([len(widths) for widths in widths_per_text])
    skip_lists = SkipLists(np.array(sum(widths_per_text, []), np.int64), counts)
    for rank in range(counts.max() + 1):
        offsets = skip_lists.code_points_before(counts.clip(max=rank))
        assert offsets.tolist() == [sum(widths[:rank]) for widths in widths_per_text]


def test_skip_list_levels_get_sparser_and_each_spans_the_full_text():
    levels = SkipLists(np.full(100_000, 3), np.array([100_000])).lanes
    assert 6 <= len(levels) <= 14 and len(levels[-1].units) < 20
    assert len(levels[1].units) == pytest.approx(25_000, rel=0.05)
    assert {(level.units.sum(), level.code_points.sum()) for level in levels} == {
        (100_001, 300_000)
    }


@pytest.mark.parametrize(
    "how",
    [
        InfillingSettings(),
        InfillingSettings("word", rate=60, suffix_first_rate=10, seed=1),
        InfillingSettings("character", sentinels=Sentinels("«pre»", "«suf»", "«mid»")),
    ],
    ids=lambda how: how.unit,
)
def test_output_matches_reference_and_round_trips(spark, how):
    lines = [
        "\n",
        "\n\n\n",
        "a\r\nb c\n",
        "😀\né\n<\nM>\n<P\n",
        "x <S> y\nz",
        "«pre«suf\n»",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *lines * 12,
        generate_text(0, 50_000).replace("a ", "a\n"),
    ]
    records = list(enumerate(texts, -3))
    result_df = round_trip_infill(documents(spark, records).repartition(3), how)
    assert rows(result_df) == [reference_infill(*record, how) for record in records]
    assert set(column(result_df.select("form"))) == {"plain", "psm", "spm"}
    assert result_df.filter("middle_chars = 0").count() > 0


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    records = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2**63 - 1, "a\nb"), (None, "d\ne\nf")]
    result_df = round_trip_infill(
        with_conflicting_columns(documents(spark, records), "n form output")
    )
    assert rows(result_df) == [
        reference_infill(*record, InfillingSettings()) for record in records
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_preserves_invalid_utf8_bytes(spark):
    # Intentionally corrupted test data.
    invalid_utf8 = b"ab\xff\ncd\xe2\x82\nef"
    docs_df = make_df(
        spark,
        "doc_id bigint, text binary",
        [(doc_id, invalid_utf8) for doc_id in range(9)],
    )
    result_df = round_trip_infill(
        docs_df.withColumn("text", col("text").cast("string"))
    )
    assert (
        column(result_df.select(col("restored").cast("binary"))) == [invalid_utf8] * 9
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(round_trip_infill(documents(spark, []))) == []


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("aa", "<s>", "<m>"), ("", "s", "m")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError):
        InfillingSettings(sentinels=Sentinels(*marks))
