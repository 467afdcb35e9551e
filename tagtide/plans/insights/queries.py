"""Reports on volume, authors, retweets and words."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import repartition_small_scan
from tagtide.operators import insights, text
from tagtide.plans.event import EventDataset


def tweet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count the event's tweets, replies, retweets and authors per minute."""
    return insights.tweet_volume(EventDataset(spark, folder).table("tweet_archive"))


def group_share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's share of voice within each named chart, per ten-minute window."""
    dataset = EventDataset(spark, folder)
    return insights.share_of_voice(
        dataset.occurrences(), dataset.table("entity_groups")
    )


def entity_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each entity's first author and whether a single account dominates its usage."""
    return insights.top_authors(EventDataset(spark, folder).occurrences())


def top_retweeted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most retweeted tweets of each hour."""
    dataset = EventDataset(spark, folder)
    return insights.top_retweeted(
        dataset.archived_tweets(), dataset.table("tweet_archive")
    )


def trend_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five words most strongly associated with each entity's tweets."""
    dataset = EventDataset(spark, folder)
    return insights.top_associated_words(
        dataset.archived_tweets(), dataset.term_list("stop")
    )


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize archived tweets into one row per word, with its position in the text."""
    texts = (
        EventDataset(spark, folder)
        .table("tweet_archive")
        .selectExpr("id", "tweet_text AS line")
    )
    return text.tokenize(repartition_small_scan(texts), "id")


def blank_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines, blank lines and words in the archived tweet texts."""
    texts = repartition_small_scan(EventDataset(spark, folder).table("tweet_archive"))
    return text.line_metrics(text.split_lines(texts, "tweet_text"))
