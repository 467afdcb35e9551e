"""Test graph algorithms on pathological inputs: long chains, hubs and tweets with many entities."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tagtide.operators import graphs, networks
from tests.builders import make_df, rows


def test_connected_components_on_shuffled_chains_and_star(spark):
    vertices = random.Random(5).sample(range(1000), 330)
    chains = [vertices[:200], vertices[200:280]]
    star = vertices[280:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(star[0], leaf) for leaf in star] + edges[:5]
    expected = sorted(
        (vertex, min(component))
        for component in [*chains, star]
        for vertex in component
    )
    assert (
        rows(graphs.connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_find_roots_on_deep_chain_and_wide_tree(spark):
    parents = [(vertex, vertex - 1) for vertex in range(1, 700)] + [
        (leaf, 3) for leaf in range(1000, 1100)
    ]
    expected = [(vertex, 0, vertex) for vertex in range(1, 700)] + [
        (leaf, 0, 4) for leaf in range(1000, 1100)
    ]
    assert (
        rows(graphs.find_roots(make_df(spark, "vertex int, parent int", parents)))
        == expected
    )


def test_page_rank_with_salted_hub_matches_power_iteration(spark):
    rng, num_vertices = random.Random(2), 40
    edges = {(0, target) for target in range(1, num_vertices)}
    edges |= {tuple(rng.sample(range(num_vertices), 2)) for _ in range(40)}
    adjacency = np.zeros((num_vertices, num_vertices))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_vertices, 1 / num_vertices)
    for _ in range(7):
        scores = 0.15 / num_vertices + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranked_df = graphs.page_rank(
        make_df(spark, "source int, target int", edges), 7, edges_per_lane=5
    )
    assert [score for _, score, _ in rows(ranked_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_label_propagation_separates_cliques_and_converges_on_isolated_pair(spark):
    clique_edges = [
        (a, b, 3) for clique in ("abcd", "wxyz") for a, b in combinations(clique, 2)
    ]
    edges_df = make_df(
        spark,
        "a string, b string, weight int",
        [*clique_edges, ("d", "w", 1), ("m", "n", 2)],
    )
    labels = rows(graphs.label_propagation(edges_df, iterations=3, edges_per_lane=2))
    assert "".join(label for _, label in labels) == "aaaammwwww"


def test_cooccurrence_counts_are_exact_with_salting(spark):
    rng = random.Random(4)
    tweets = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 3, 3, 40]))) for _ in range(40)
    ]
    expected_counts = Counter(
        pair for entities in tweets for pair in combinations(entities, 2)
    )
    occurrences = [
        (tweet_id, entity)
        for tweet_id, entities in enumerate(tweets)
        for entity in entities
    ]
    pair_counts_df = networks.count_entity_pairs(
        make_df(spark, "id int, entity int", occurrences), rows_per_lane=7
    )
    assert rows(pair_counts_df.select("entity_a", "entity_b", "together")) == sorted(
        (*pair, count) for pair, count in expected_counts.items() if count >= 2
    )


def test_large_tweet_is_fully_counted_without_materialising_all_pairs(spark):
    large_tweet_df = spark.range(100_000).selectExpr("-1L AS id", "id AS entity")
    two_entity_tweets_df = spark.range(100_000).selectExpr(
        "id div 2 AS tweet", "id AS entity"
    )
    pair_counts_df = networks.count_entity_pairs(
        large_tweet_df.union(two_entity_tweets_df)
    )
    assert rows(pair_counts_df.groupBy("together").count()) == [(2, 50_000)]
