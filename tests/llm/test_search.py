"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import pytest

from tagtide.llm import search
from tests.builders import make_df, rows
from tests.llm.corpora import get_executed_plan, with_conflicting_columns


def make_quantised_vectors(spark, values):
    vectors = make_df(spark, "vec_id bigint, embedding array<double>", values)
    return search.quantise(
        with_conflicting_columns(vectors, "id vector terms score"),
        "vec_id",
        "embedding",
    )


def reference_top_k(vectors, query_ids, k):
    quantised = {key: [math.floor(1024 * x) for x in vector] for key, vector in vectors}
    for query_id in query_ids:
        scores = {
            key: sum(a * b for a, b in zip(quantised[query_id], quantised[key]))
            for key in quantised
        }
        top_ids = sorted(
            quantised.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        yield from (
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"postings_per_shard": 90, "terms_per_block": 30}]
)
def test_top_k_matches_brute_force_with_ties_and_variable_length_vectors(spark, sizes):
    rng = random.Random(0)
    vectors = [
        (n, rng.choices([0, 0, 0.5, -0.5, -1e-9], k=rng.randrange(7)))
        for n in range(150)
    ]
    vectors += [(vec_id, [0.5] * 6) for vec_id in range(150, 220)]
    vectors_df = make_quantised_vectors(spark, vectors)
    result = search.top_k(vectors_df.filter("id % 10 = 0"), vectors_df, **sizes)
    assert rows(result) == list(reference_top_k(vectors, range(0, 220, 10), 10))
    assert "Broadcast" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [1.0, math.inf], [-math.inf]]
    values = [
        *enumerate(invalid_vectors, 3),
        (None, [1.0]),
        (1, [1.0]),
        (1, [1.0]),
        (2, [-1.0]),
    ]
    vectors = make_quantised_vectors(spark, values)
    assert rows(search.top_k(vectors, vectors)) == [
        (1, 1, 2, -(2**20)),
        (2, 1, 1, -(2**20)),
    ]


def test_large_scores_are_exact_and_saturate_at_int64_max(spark):
    large_value = (2**31 + 1) / 1024
    vectors = make_quantised_vectors(
        spark, [(0, [large_value]), (1, [large_value]), (2, [1e30])]
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, (2**31 + 1) ** 2)]
    assert rows(search.top_k(vectors.filter("id = 0"), vectors)) == expected


def test_top_k_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = make_quantised_vectors(spark, [(1, [1.0])])
    empty_df = make_quantised_vectors(spark, [])
    assert (
        rows(search.top_k(non_empty_df, empty_df))
        == rows(search.top_k(empty_df, non_empty_df))
        == []
    )
