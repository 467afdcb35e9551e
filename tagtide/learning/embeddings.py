"""Entity embeddings built from the words, authors and co-occurring entities in tweets.

Uses random indexing (Sahlgren, 2005). Each context adds its inverse document frequency, with a
hashed sign, to a hashed dimension of its tweet's vector. An entity's embedding is the mean of its
tweet vectors minus the global mean, so its dimensionality is independent of the number of contexts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    count,
    expr,
    monotonically_increasing_id,
    pandas_udf,
)

from tagtide.frames import (
    broadcast_if_small,
    checkpoint_and_aggregate,
    get_shuffle_partitions,
)
from tagtide.functions.words import extract_plain_words
from tagtide.learning.vectors import BACKGROUND

DIMENSIONS = 256
# Sized so that a task's partial sums fit in memory.
_TWEETS_PER_TASK = 50_000
_IS_ENTITY = "startswith(context, '#') OR startswith(context, '@')"
_SPARSE_SUMS_SCHEMA = (
    "entity string, tweets bigint, dimensions array<int>, weights array<double>"
)


def _build_context_weights(tweets: DataFrame, num_tweets: int) -> DataFrame:
    """Return `(context, dimension, weight)` for all entities and any context in multiple tweets."""
    return (
        tweets.selectExpr("explode(contexts) AS context")
        .groupBy("context")
        .agg(count("*").alias("tweets"))
        .where(f"tweets >= 2 OR {_IS_ENTITY}")
        .selectExpr(
            "*",
            f"int(pmod(xxhash64(context), {DIMENSIONS})) AS dimension",
            f"int(tweets >= 2) * if(hash(context) < 0, -1, 1) * ln({num_tweets} / tweets) AS weight",
        )
    )


def _sum_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the sparse vectors in each Arrow batch into one row per entity."""
    for batch in batches:
        entity_codes = (
            batch["entity"].dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        row_indices = np.repeat(
            entity_codes, batch["dimensions"].value_lengths().to_numpy()
        )
        dimensions, weights = (
            batch[name].flatten().to_numpy() for name in ("dimensions", "weights")
        )
        flat_indices, inverse = np.unique(
            row_indices * DIMENSIONS + dimensions, return_inverse=True
        )
        entities = batch.select(["entity", "tweets"]).take(
            np.unique(entity_codes, return_index=True)[1]
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(entities) + 1) * DIMENSIONS
        ).astype(np.int32)
        sums = (flat_indices % DIMENSIONS).astype(np.int32), np.bincount(
            inverse, weights
        )
        list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in sums)
        yield pa.record_batch([*entities.columns, *list_arrays], batch.column_names)


def _centre_and_normalise(
    entity_means: DataFrame, global_mean: np.ndarray
) -> DataFrame:
    """Subtract the global mean from each entity's sparse mean vector and L2-normalise the result."""

    @pandas_udf("array<float>")
    def compute_embedding(dimensions: pd.Series, weights: pd.Series) -> pd.Series:
        vectors = np.zeros((len(dimensions), len(global_mean)))
        row_indices = np.repeat(np.arange(len(dimensions)), dimensions.map(len))
        vectors[row_indices, np.concatenate(dimensions.values)] = np.concatenate(
            weights.values
        )
        vectors -= global_mean
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        return pd.Series(list(vectors.astype(np.float32)))

    # Subtract from 0 because negation would give -0.0 where the vectors have 0.0.
    embedding = compute_embedding("dimensions", "weights")
    metadata = {BACKGROUND: (0 - global_mean).tolist()}
    return entity_means.select(
        "entity", "tweets", embedding.alias("embedding", metadata=metadata)
    )


def embed_entities(tweets: DataFrame) -> DataFrame:
    """Return `(entity, tweets, embedding)` with a unit-length embedding for every entity."""
    author = expr("array_compact(array(concat('by ', author)))")
    contexts = array_distinct(
        concat(extract_plain_words("text"), author, "entities")
    ).alias("contexts")
    # Checkpointing keeps the generated ids stable across task retries.
    tweet_contexts = tweets.where("size(entities) > 0").select(
        monotonically_increasing_id().alias("tweet"), contexts
    )
    tweet_contexts, num_tweets = checkpoint_and_aggregate(tweet_contexts, count("*"))
    context_weights = broadcast_if_small(
        _build_context_weights(tweet_contexts, num_tweets)
    )
    entity_exprs = (
        f"if({_IS_ENTITY}, {name}, NULL) AS {name}" for name in ("context", "tweets")
    )
    weighted = (
        tweet_contexts.selectExpr("tweet", "explode(contexts) AS context")
        .join(context_weights, "context")
        .selectExpr("tweet", *entity_exprs, "dimension", "weight")
    )
    num_partitions = max(
        get_shuffle_partitions(tweets.sparkSession), num_tweets // _TWEETS_PER_TASK
    )
    # Zero out the entity's own weight: it appears in all of its tweets, so it carries no signal.
    weights_expr = "transform(vector, cell -> if(cell.context = entity, 0, cell.weight)) AS weights"
    entity_means = (
        weighted.repartition(num_partitions, "tweet")
        .groupBy("tweet")
        .agg(
            expr(
                f"collect_list(struct(context, tweets)) FILTER (WHERE {_IS_ENTITY}) entities"
            ),
            expr("collect_list(struct(context, dimension, weight)) AS vector"),
        )
        .selectExpr("inline(entities) AS (entity, tweets)", "vector")
        .selectExpr("entity", "tweets", "vector.dimension AS dimensions", weights_expr)
        .mapInArrow(_sum_sparse_vectors, _SPARSE_SUMS_SCHEMA)
        .repartition(num_partitions, "entity")
        .selectExpr(
            "*", "inline(arrays_zip(dimensions, weights)) AS (dimension, weight)"
        )
        .groupBy("entity", "tweets", "dimension")
        .agg(expr("sum(weight) / tweets AS weight"))
        .groupBy("entity", "tweets")
        .agg(expr("collect_list(struct(dimension, weight)) AS cells"))
        .selectExpr(
            "entity",
            "tweets",
            "cells.dimension AS dimensions",
            "cells.weight AS weights",
        )
    )
    global_means = dict(
        context_weights.groupBy("dimension")
        .agg(expr(f"sum(tweets * weight) / {num_tweets}"))
        .collect()
    )
    return _centre_and_normalise(
        entity_means,
        np.array([global_means.get(dim, 0.0) for dim in range(DIMENSIONS)]),
    )
