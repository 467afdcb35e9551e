"""Tests for the log-frequency Bloom filter and the n-gram language model backed by it."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tagtide.llm.bloom import LogFrequencyFilter
from tagtide.llm.language_model import NgramModel, NgramSettings
from tagtide.session import temporary_settings
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    split,
    with_conflicting_columns,
)

HIGH_PRECISION_FILTER = LogFrequencyFilter(bits_per_entry=400, hashes=12)


def generate_markov_text(seed, num_steps):
    """Generate synthetic text in which each word has only three possible successors."""
    rng, words = random.Random(seed), [seed % 50]
    for _ in range(num_steps):
        words.append((words[-1] * 7 + rng.randrange(3)) % 50)
    return " ".join(f"W{word}" for word in words)


def reference_score(train_texts, text, settings):
    def tokenize(raw_text):
        return (None, *split(raw_text, lower=True), None)

    def stored_count(ngram):
        if len(ngram) == 1:
            return counts[ngram]
        quantised = settings.bloom.values[settings.bloom.quantise(counts[ngram])]
        return min(quantised, stored_count(ngram[1:]), stored_count(ngram[:-1]))

    counts = Counter(
        tokens[i : i + n]
        for tokens in map(tokenize, train_texts)
        for n in range(1, settings.order + 1)
        for i in range(n == 1, len(tokens) - n + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    tokens = tokenize(text)
    score = 0
    for i, token in enumerate(tokens[1:], 1):
        prob = (stored_count((token,)) + 0.1) / total
        for start in range(i - 1, max(i - settings.order, -1), -1):
            denominator = stored_count(tokens[start:i]) + settings.prior
            prob = (
                stored_count(tokens[start : i + 1]) + settings.prior * prob
            ) / denominator
        score += math.log10(prob)
    base_score = sum(
        math.log10((counts[(token,)] + 0.1) / total) for token in tokens[1:]
    )
    return (
        len(tokens) - 1,
        sum((token,) in counts for token in tokens[1:]),
        base_score,
        score,
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    bloom = LogFrequencyFilter()
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(1.6, len(keys) - 1), 10**15)
    data = bloom.build(keys, counts)
    levels = bloom.levels(data, keys)
    quantised = bloom.quantise(counts)
    assert (abs(bloom.values[quantised] / counts - 1) <= 0.125).all()
    assert (levels >= quantised).all() and (levels > quantised).mean() < 0.02
    assert (bloom.levels(data, absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    settings = NgramSettings(
        order, prior=5, bloom=HIGH_PRECISION_FILTER, text_bytes_per_shard=2000
    )
    train_texts = [
        *EDGE_CASE_TEXTS[:6],
        "w1 w2 w2 " * 255,
        *(generate_markov_text(seed % 30, 60) for seed in range(40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_markov_text(99, 80),
        generate_markov_text(98, 20_000),
        generate_text(0, 50),
    ]
    model = NgramModel(
        documents(spark, enumerate(train_texts)).repartition(3), settings
    )
    docs_df = documents(spark, enumerate(texts))
    expected = [
        (i, *reference_score(train_texts, text, settings))
        for i, text in enumerate(texts)
    ]
    np.testing.assert_allclose(rows(model.score(docs_df)), expected, rtol=1e-9)
    assert rows(model.score(docs_df.repartition(3), max_broadcast_bytes=0)) == rows(
        model.score(docs_df)
    )
    assert "Exchange" not in get_executed_plan(model.score(docs_df))


@pytest.mark.parametrize(
    ("training", "texts"),
    [
        ([None, "", " "], ["a b", None]),
        (["a b", " a "], [None, " "]),
        (
            [generate_markov_text(seed, 40) for seed in range(5)],
            [generate_markov_text(9, 300), generate_text(1, 300), ""],
        ),
    ],
    ids=["no_training_words", "no_scored_words", "more_shards_than_keys"],
)
def test_handles_shards_without_words_or_higher_order_ngrams(spark, training, texts):
    settings = NgramSettings(
        prior=5, bloom=HIGH_PRECISION_FILTER, text_bytes_per_shard=3
    )
    model = NgramModel(documents(spark, enumerate(training)), settings)
    expected = [
        (i, *reference_score(training, text, settings)) for i, text in enumerate(texts)
    ]
    for broadcast_limit in (0, model.size_in_bytes):
        scored_df = model.score(documents(spark, enumerate(texts)), broadcast_limit)
        np.testing.assert_allclose(rows(scored_df), expected, rtol=1e-9)


def test_shard_can_span_multiple_arrow_batches(spark):
    texts = [generate_markov_text(seed, 50) for seed in range(12)]
    settings = NgramSettings(
        prior=5, bloom=HIGH_PRECISION_FILTER, text_bytes_per_shard=500
    )
    docs_df = documents(spark, enumerate(texts)).repartition(3)
    expected = [
        (i, *reference_score(texts, text, settings)) for i, text in enumerate(texts)
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        scored_rows = rows(
            NgramModel(docs_df, settings).score(docs_df, max_broadcast_bytes=0)
        )
    np.testing.assert_allclose(scored_rows, expected, rtol=1e-9)


def test_held_out_text_scores_above_baseline_and_reversed_text(spark):
    model = NgramModel(
        documents(
            spark, [(seed, generate_markov_text(seed, 1000)) for seed in range(100)]
        )
    )
    held_out_text = generate_markov_text(500, 200)
    texts = [held_out_text, " ".join(reversed(held_out_text.split()))]
    (*_, base_score, score), (*_, reversed_score) = rows(
        model.score(documents(spark, enumerate(texts)))
    )
    assert reversed_score < base_score < score / 2


def test_duplicated_texts_score_above_unique_texts_of_same_length(spark):
    texts = [generate_text(seed, 1000) for seed in range(60)]
    docs_df = documents(spark, enumerate(texts + texts[:10]))
    scores = [row[-1] for row in rows(NgramModel(docs_df).score(docs_df))]
    assert min(scores[:10]) > max(scores[10:60])


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "A B")])
    docs_df = with_conflicting_columns(docs_df, "score chunk shard keys")
    model = NgramModel(docs_df)
    scored_rows = rows(model.score(docs_df))
    assert model.tokens == 9 and [row[0] for row in scored_rows] == [1, 1, None]
    assert len({row[1:] for row in scored_rows}) == 1
    assert rows(model.score(docs_df, max_broadcast_bytes=0)) == scored_rows


@pytest.mark.parametrize("limit", [-1, 1000])
def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, limit):
    model = NgramModel(documents(spark, []))
    assert rows(model.score(documents(spark, [(1, "a b")]), limit)) == [(1, 3, 0, 0, 0)]
    assert rows(model.score(documents(spark, []), limit)) == []
