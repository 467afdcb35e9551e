"""Ranked lexical search against scoring every document for every query."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import lexical
from tagtide.llm.lexical import Bm25, MaxSketch, rank_documents
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def make_queries_df(spark, records):
    return make_df(spark, "query_id bigint, text string", records)


def reference_bm25_scores(texts, queries, k1=20, b=50):
    term_freqs = [Counter(split(text, True, TERM_PATTERN)) for text in texts]
    num_docs = sum(map(bool, term_freqs))
    total_terms = sum(tf.total() for tf in term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score(query_terms, tf):
        length_norm = 100 - b + b * tf.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    return [
        [score(set(split(query, True, TERM_PATTERN)), tf) for tf in term_freqs]
        for query in queries
    ]


def reference_top_k(docs, queries, k, **settings):
    (doc_ids, texts), results = zip(*docs), []
    for query_id, scores in enumerate(
        reference_bm25_scores(texts, queries, **settings)
    ):
        ranked = sorted(
            (-score, doc_id)
            for doc_id, score in zip(doc_ids, scores)
            if score and doc_id is not None
        )
        results += [
            (query_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, doc_id) in enumerate(ranked[:k])
        ]
    return results


@pytest.mark.parametrize(
    ("ranking", "sketch", "block_bytes"),
    [(Bm25(), MaxSketch(), 1 << 20), (Bm25(12, 75), MaxSketch(4, 1), 16_000)],
    ids=["standard", "crowded sketches and several blocks"],
)
def test_top_k_matches_reference(spark, ranking, sketch, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        "ba " * 5000,
        *[generate_text("copy", 30)] * 90,
    ]
    docs = list(
        enumerate([*texts, *(generate_text(i, i % 70) for i in range(200))], -50)
    )
    queries = [
        *EDGE_CASE_TEXTS,
        generate_text("copy", 5),
        generate_text("long", 3000),
        "BA,ba;Ba_zzz",
        "unheard",
    ]
    queries += [generate_text(f"query {i}", 6) for i in range(40)]
    docs_df = documents(spark, docs[::-1]).repartition(3)
    queries_df = make_queries_df(spark, enumerate(queries))
    ranked_df = rank_documents(docs_df, queries_df, 7, ranking, sketch, block_bytes)
    assert rows(ranked_df) == reference_top_k(
        docs, queries, 7, k1=ranking.k1_tenths, b=ranking.b_percent
    )


def test_query_blocks_share_corpus_statistics_scans(spark):
    docs = [(i, generate_text(i, 30)) for i in range(50)]
    queries = [generate_text(f"query {i}", 5).ljust(40) for i in range(20)]
    docs_df = documents(spark, docs).coalesce(1)
    queries_df = make_queries_df(spark, enumerate(queries))
    with (
        patch.object(
            lexical, "prepare_block", wraps=lexical.prepare_block
        ) as prepare_block_spy,
        patch.object(lexical, "store", wraps=lexical.store) as store_spy,
    ):
        ranked_df = rank_documents(docs_df, queries_df, 2, block_bytes=48)
    assert rows(ranked_df) == reference_top_k(docs, queries, 2)
    assert (prepare_block_spy.call_count, store_spy.call_count) == (2, 20)


def test_task_preserves_thresholds_and_ties_across_pages(spark):
    docs = [(-i, generate_text(i % 1500, 4)) for i in range(5000)]
    queries = [generate_text(i, 4) for i in range(5)]
    docs_df = documents(spark, docs).coalesce(1)
    ranked_df = rank_documents(docs_df, make_queries_df(spark, enumerate(queries)), 2)
    assert rows(ranked_df) == reference_top_k(docs, queries, 2)


def test_upper_bounds_hold_and_prune_most_documents(spark, monkeypatch):
    texts = [generate_text(i, 200) for i in range(2000)]
    query = generate_text("query", 30)
    query_table = pa.table({"query_id": [0], "text": [query]})
    block = lexical.prepare_block(
        query_table, documents(spark, enumerate(texts)), Bm25(), MaxSketch()
    )
    page = lexical.DocumentPage(pa.array(texts), block, Bm25(), MaxSketch())
    (bounds,), (scores,) = page.upper_bounds(), reference_bm25_scores(texts, [query])
    assert (bounds >= scores).all()

    score_fn, rescored = page.scores, []
    monkeypatch.setattr(
        page,
        "scores",
        lambda codes, indices: rescored.extend(indices) or score_fn(codes, indices),
    )
    collector = lexical.TopKCollector(block.terms.codes, 10)
    collector.admit(page, np.arange(len(texts)), bounds)
    assert collector.scores.tolist() == sorted(scores, reverse=True)[:10]
    assert len(rescored) < len(texts) / 10


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = [(1, "a b"), (1, "a b"), (None, "a a a"), (2, "b c"), (3, None), (4, "d")]
    queries_df = make_queries_df(
        spark, [(0, "a b"), (0, "a b"), (None, "d"), (1, None)]
    )
    conflicting_columns = "score rank lane place total"
    ranked_df = rank_documents(
        with_conflicting_columns(
            documents(spark, docs), f"{conflicting_columns} query_id"
        ),
        with_conflicting_columns(queries_df, f"{conflicting_columns} doc_id"),
    )
    assert rows(ranked_df) == reference_top_k(docs, ["a b"], 50)


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], ["a"]), (["a"], []), (["", None, "?"], ["a"]), (["a"], ["", "!"])],
)
def test_returns_no_rows_when_corpus_or_queries_have_no_terms(spark, texts, queries):
    ranked_df = rank_documents(
        documents(spark, enumerate(texts)), make_queries_df(spark, enumerate(queries))
    )
    assert (
        ranked_df.columns == ["query_id", "rank", "doc_id", "score"]
        and rows(ranked_df) == []
    )
