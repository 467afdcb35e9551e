"""Tests that packing compresses embeddings without changing results."""

import random

import numpy as np
import pytest

from tagtide.frames import checkpoint, checkpoint_and_estimate_size
from tagtide.learning import embeddings, neighbours
from tagtide.learning.vectors import BACKGROUND, Packing
from tagtide.operators.tweets import archived_tweets
from tests.builders import make_archive_df, make_df, rows, tweet


def test_packing_shrinks_rare_entity_embeddings_without_changing_neighbours(
    spark, monkeypatch
):
    original_nearest = neighbours._nearest
    avg_row_sizes = []

    def nearest_spy(query_df, candidate_df, *args):
        checkpointed_df, size = checkpoint_and_estimate_size(
            query_df[["embedding"]].union(candidate_df[["embedding"]])
        )
        avg_row_sizes.append(size / checkpointed_df.count())
        return original_nearest(query_df, candidate_df, *args)

    rng = random.Random(1)
    words = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    texts = [" ".join(rng.sample(words, 6)) for _ in range(600)]
    documents = [
        (0, tweet(0, f"#e{n % 300}", "#all", text=text)) for n, text in enumerate(texts)
    ]
    tweets_df = archived_tweets(make_archive_df(spark, documents))
    vectors_df = checkpoint(embeddings.embed_entities(tweets_df))
    unpacked_results = rows(
        neighbours.with_related_entities(vectors_df.withMetadata("embedding", {}))
    )
    monkeypatch.setattr(neighbours, "_nearest", nearest_spy)
    assert rows(neighbours.with_related_entities(vectors_df)) == unpacked_results
    assert len(unpacked_results) == 301 and max(avg_row_sizes) < embeddings.DIMENSIONS


@pytest.mark.parametrize("width", [3, 45, 256])
def test_packing_round_trip_is_bit_exact(spark, width):
    rng = np.random.default_rng(width)
    background = rng.normal(size=width) * (np.arange(width) != 1)
    residuals = rng.normal(size=(50, width)) * (
        rng.random((50, width)) < rng.random((50, 1))
    )
    edge_cases = np.repeat([[0.0], [-0.0], [1e-44], [3e38]], width, axis=1)
    matrix = np.vstack(
        [rng.random((50, 1)) * background + residuals, edge_cases]
    ).astype(np.float32)
    vectors_df = make_df(
        spark, "id int, vector array<float>", enumerate(matrix.tolist())
    )
    vectors_df = vectors_df.withMetadata("vector", {BACKGROUND: background.tolist()})
    packing = Packing.of(vectors_df, "vector")
    packed_df = checkpoint(vectors_df.withColumn("vector", packing.packed("vector")))
    restored = [
        vector for _, vector in rows(packed_df.select("id", packing.unpacked("vector")))
    ]
    assert np.array(restored, np.float32).tobytes() == matrix.tobytes()
