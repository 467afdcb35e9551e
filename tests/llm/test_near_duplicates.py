"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tagtide.frames import get_shuffle_partitions
from tagtide.llm import linking, near_duplicates
from tagtide.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def reference_near_duplicates(texts, shingle_size):
    doc_words = [split(text, lower=True) for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    cluster_ids = reference_connected_components(range(len(shingles)), edges)
    return [
        (i, len(doc_shingles), cluster_ids[i], cluster_ids[i] == i)
        for i, doc_shingles in enumerate(shingles)
    ]


def make_mixed_corpus():
    chain = [generate_text("chain", 150)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 2, step))
    numbered_words = [f"n{i}" for i in range(105)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "two WORDS", "words two", "É", "é"],
        *chain,
        *[" ".join(numbered_words[:size]) for size in (81, 101)],
        *[" ".join(numbered_words[::-1][:size]) for size in (80, 101)],
        *[
            mutate_text(generate_text("crowd", 120), seed % 11, seed)
            for seed in range(150)
        ],
        *[
            f"{generate_text('passage', 80)} {generate_text(seed, 25)}"
            for seed in range(40)
        ],
        *[generate_text("copy", 60)] * 100,
        *[
            mutate_text(generate_text("long", 20_000), num_edits, 0)
            for num_edits in (0, 300)
        ],
        generate_text("long", 10_000) + " " + generate_text("other ending", 10_000),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings", [MinHashSettings(2, block_documents=16), MinHashSettings(5)]
)
def test_clusters_match_reference(spark, settings):
    texts = make_mixed_corpus()
    clusters_df = find_near_duplicates(documents(spark, enumerate(texts)), settings)
    assert rows(clusters_df) == reference_near_duplicates(texts, settings.shingle_words)


def test_finds_edges_across_blocks_of_split_group(spark):
    positions = random.Random(0).sample(range(330), 200)
    items_df = make_df(spark, "id bigint, place bigint", enumerate(positions))

    def make_adjacency_matcher(batch):
        batch_pos = batch["place"].to_numpy()
        return lambda row, candidates: candidates[
            abs(batch_pos[candidates] - batch_pos[row]) == 1
        ]

    members_df = items_df.selectExpr("0L AS group", "id", "0.1D AS load")
    edges = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if abs(positions[a] - positions[b]) == 1
    ]
    expected = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    components_df = linking.components(
        linking.find_edges_within_groups(members_df, items_df, make_adjacency_matcher)
    )
    assert rows(components_df) == sorted(expected.items())


def make_overlapping_texts(count, stride):
    """Return 74-word sliding windows over a sequence of distinct words, `stride` words apart."""
    starts = range(0, count * stride, stride)
    return [
        " ".join(f"w{word}" for word in range(start, start + 74)) for start in starts
    ]


def test_transitive_matches_are_clustered_across_blocks(spark):
    texts = [text for i, text in enumerate(make_overlapping_texts(300, 7)) if i % 40]
    random.Random(0).shuffle(texts)
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHashSettings(block_documents=16)
    )
    assert rows(clusters_df) == reference_near_duplicates(texts, 5)


def test_comparisons_scale_linearly_for_chain_just_below_threshold(spark, monkeypatch):
    exact_matcher = near_duplicates._exact_matcher
    comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(batch, settings):
        matcher = exact_matcher(batch, settings)
        return lambda row, candidates: comparisons.add(len(candidates)) or matcher(
            row, candidates
        )

    monkeypatch.setattr(near_duplicates, "_exact_matcher", make_counting_matcher)
    comparison_counts = []
    for num_docs in (400, 1600):
        comparisons.value = 0
        docs_df = documents(spark, enumerate(make_overlapping_texts(num_docs, 10)))
        assert (
            find_near_duplicates(docs_df, MinHashSettings(block_documents=32))
            .filter("NOT kept")
            .isEmpty()
        )
        comparison_counts.append(comparisons.value)
    assert (
        400 <= comparison_counts[0]
        and comparison_counts[1] <= 4.5 * comparison_counts[0]
    )


def test_components_are_independent_of_edge_partitioning(spark):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-50, 50), 2)) for _ in range(60)]
    expected = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    components_df = linking.components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task=20
    )
    assert rows(components_df) == sorted(expected.items())


def test_small_graph_is_contracted_in_every_task_then_merged(spark, monkeypatch):
    original_connected_components = linking.connected_components
    vertices_per_task = []

    def connected_components_spy(star_edges_df):
        vertices_per_task.extend(star_edges_df.rdd.glom().map(len).collect())
        return original_connected_components(star_edges_df)

    monkeypatch.setattr(linking, "connected_components", connected_components_spy)
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert rows(linking.components(chain_df)) == [(vertex, 0) for vertex in range(301)]
    assert len(vertices_per_task) >= get_shuffle_partitions(spark) > 1
    assert all(0 < count < 301 for count in vertices_per_task)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    records = [
        (1, text_a),
        (1, text_a),
        (2, mutate_text(text_a, 1, 0)),
        (None, text_a),
        (3, text_b),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*records, (4, None), (5, None)]), "id kept row label"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, text_a), (3, text_b), (4, None), (5, None), (None, text_a)]
    assert rows(deduplicated_df) == [(*row, *["other"] * 4) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
