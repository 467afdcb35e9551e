"""Tests for built-in queries on the recorded corpus, using SQL, round trips and held-out labels."""

import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pandas as pd
import pytest

from tagtide.llm import queries, statements
from tests.builders import rows
from tests.comparison import assert_matches_sql
from tests.llm.corpora import byte_pair_encoder, split, token_ids


def to_pandas(df):
    return df.toArrow().to_pandas()


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def docs(recorded):
    return pd.read_parquet(f"{recorded}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize(
    ("query", "statement", "tables"),
    [
        (queries.quality_verdicts, statements.QUALITY_VERDICTS, "documents"),
        (queries.nearest_vectors, statements.NEAREST_VECTORS, "embeddings"),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS, "documents"),
        (
            queries.benchmark_matches,
            statements.BENCHMARK_MATCHES,
            "documents benchmark",
        ),
        (queries.infilling_digests, statements.INFILLING_DIGESTS, "documents"),
    ],
    ids=["quality", "search", "near duplicates", "lexical search", "infilling"],
)
def test_query_matches_reference_sql(spark, recorded, query, statement, tables):
    assert (
        assert_matches_sql(query(spark, recorded), statement, recorded, tables.split())
        > 0
    )


def test_detects_toxicity_in_held_out_split(spark, recorded):
    scored_pdf = to_pandas(queries.toxicity_scores(spark, recorded))
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    labelled_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{recorded}/labels.parquet")
    )
    positive_rates = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.05


def test_packed_chunks_have_correct_checksums_and_high_fill_rate(spark, recorded, docs):
    chunks_df = queries.packed_pieces(spark, recorded)
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start:][:2048]),
            checksum(ids[start:][:2048]),
        )
        for doc_id, ids in zip(docs.doc_id, token_ids(docs.text, 0))
        for start in range(0, len(ids), 2048)
    ]
    assert rows(chunks_df.drop("sequence_id", "offset")) == expected
    assert (
        to_pandas(chunks_df).groupby("sequence_id").length.sum().mean() >= 0.97 * 2048
    )


def test_model_blocks_spam_hosts_unmatched_by_rules_with_few_false_positives(
    spark, recorded
):
    unmatched_pdf = to_pandas(
        queries.url_verdicts(spark, recorded).where("rule IS NULL")
    )
    is_spam = unmatched_pdf.host.str.contains(
        r"\b(?:ads|adult|bets|casino|pills|spam)\b"
    )
    block_rates = (unmatched_pdf.verdict == "block").groupby(is_spam).mean()
    assert block_rates[True] == 1 and block_rates[False] <= 0.02


def test_every_source_meets_target_within_tolerance(spark, recorded, docs):
    mix_pdf = to_pandas(queries.source_mix(spark, recorded)).sort_values("doc_id")
    assert list(mix_pdf["size"]) == [len(split(text)) for text in docs.text]
    source_totals = mix_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.03
    )


def test_every_license_notice_is_labelled(spark, recorded, docs):
    scanned_pdf = to_pandas(queries.license_labels(spark, recorded)).merge(docs)
    phrases = {
        "gpl": "GNU",
        "mit": "MIT License",
        "cc-by-nc": "BY-NC",
        "reserved": "rights res",
    }
    for label, phrase in phrases.items():
        assert (
            scanned_pdf.labels[scanned_pdf.text.str.contains(phrase)]
            .str.contains(label)
            .all()
        )
    assert (
        scanned_pdf.labels[~scanned_pdf.text.str.contains("(?i)licens|rights")] == ""
    ).all()


def test_language_model_outperforms_unigram_baseline_on_held_out_split(spark, recorded):
    by_split = to_pandas(queries.language_model_scores(spark, recorded)).groupby(
        "held_out"
    )
    assert (
        by_split.n_tokens.sum()[False]
        == by_split.n_known.sum()[False]
        == by_split.train_tokens.max()[True]
    )
    assert by_split.score.sum()[True] > by_split.base_score.sum()[True]


def test_token_index_matches_reference_tokenizer(spark, recorded, docs):
    ids = token_ids(docs.text, 1)
    lengths = list(map(len, ids))
    expected = zip(
        docs.doc_id, accumulate(lengths, initial=0), lengths, map(checksum, ids)
    )
    assert rows(queries.token_index(spark, recorded)) == list(expected)


def test_byte_pair_digests_match_reference_encoder(spark, recorded, docs):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(token_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, map(byte_pair_encoder(), docs.text)
        )
        for token_bytes in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert rows(queries.byte_pair_digests(spark, recorded)) == expected
