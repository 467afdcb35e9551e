"""Graph queries over entities, accounts and replies."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import networks
from tagtide.operators.tweets import drop_stop_listed
from tagtide.plans.event import EventDataset


def _occurrences_without_stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    event = EventDataset(spark, folder)
    return drop_stop_listed(event.occurrences(), event.term_list("stop"))


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-occurring entity pairs and their lift over chance."""
    return networks.compute_cooccurrence(
        networks.distinct_tweet_entities(_occurrences_without_stop_terms(spark, folder))
    )


def hashtag_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group strongly co-occurring hashtags into connected components, to chart each as a story."""
    hashtags = _occurrences_without_stop_terms(spark, folder).filter(
        "startswith(entity, '#')"
    )
    return networks.cluster_stories(networks.distinct_tweet_entities(hashtags))


def entity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of co-occurring hashtags and mentions as candidates for charts."""
    return networks.detect_communities(
        networks.distinct_tweet_entities(_occurrences_without_stop_terms(spark, folder))
    )


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account's influence in the mention graph."""
    return networks.compute_mention_influence(
        EventDataset(spark, folder).archived_tweets()
    )


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tweet's position in its reply thread and the thread's size."""
    return networks.resolve_reply_threads(EventDataset(spark, folder).archived_tweets())
