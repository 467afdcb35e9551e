"""Machine learning queries: forecasts, suggestions, clusters, topics and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.learning import (
    embeddings,
    momentum,
    neighbours,
    shapes,
    suggestions,
    topics,
)
from tagtide.operators.tweets import drop_stop_listed
from tagtide.plans.event import TRAINING_CUTOFF, EventDataset


def trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each active entity's count for the next ten minutes, training on pre-cutoff data."""
    return momentum.forecast_counts(
        EventDataset(spark, folder).occurrences(), TRAINING_CUTOFF
    )


def breakout_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each entity outside the top ten enters it within ten minutes."""
    event = EventDataset(spark, folder)
    filtered_occurrences = drop_stop_listed(
        event.occurrences(), event.term_list("stop")
    )
    return momentum.predict_breakouts(filtered_occurrences, TRAINING_CUTOFF)


def hashtag_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest five hashtags per tweet after the training cutoff, using only its plain words."""
    event = EventDataset(spark, folder)
    tweets = event.archived_tweets()
    stop_list = event.term_list("stop")
    return suggestions.suggest_hashtags(tweets, TRAINING_CUTOFF, stop_list)


def entity_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group entities into eight clusters by hourly usage profile."""
    return shapes.cluster_hourly_profiles(
        shapes.compute_hourly_profiles(EventDataset(spark, folder).occurrences())
    )


def tweet_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event's topic timeline, including tweets without hashtags."""
    return topics.topic_timeline(
        topics.assign_topics(EventDataset(spark, folder).archived_tweets())
    )


def entity_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's embedding and its nearest neighbours for search suggestions."""
    vectors = embeddings.embed_entities(EventDataset(spark, folder).archived_tweets())
    return neighbours.with_related_entities(vectors)
