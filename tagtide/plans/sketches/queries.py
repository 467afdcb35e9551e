"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import new_scratch_path
from tagtide.jobs import exports
from tagtide.operators import sketches
from tagtide.operators.lookups import get_distinct_entities
from tagtide.operators.tweets import drop_stop_listed
from tagtide.plans.event import EventDataset


def approx_entity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly and cumulative distinct authors per entity from stored hourly sketches."""
    tweets = EventDataset(spark, folder).archived_tweets()
    return sketches.reach(
        exports.write_author_sketches(tweets, new_scratch_path(spark, "authors"))
    )


def approx_top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: entities with roughly 1% or more of an hour's occurrences."""
    event = EventDataset(spark, folder)
    return sketches.find_heavy_hitters(
        drop_stop_listed(event.occurrences(), event.term_list("stop"))
    )


def approx_entity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each requested entity's total count from a stored count-min sketch."""
    event = EventDataset(spark, folder)
    sketch = exports.write_count_min_sketch(
        event.topic_tweets(), new_scratch_path(spark, "count-min")
    )
    requested_entities = get_distinct_entities(
        event.table("dashboard_requests"), "data"
    )
    return sketches.estimate_counts(requested_entities, sketch)


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly percentiles of the topic's arrival delay, for tuning allowed lateness."""
    return sketches.estimate_delay_percentiles(
        EventDataset(spark, folder).topic_tweets()
    )


def approx_window_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct entities per sliding window, for sizing streaming state and output."""
    return sketches.estimate_distinct_per_window(
        EventDataset(spark, folder).occurrences()
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of charted entities."""
    event = EventDataset(spark, folder)
    return sketches.estimate_audience_overlap(
        event.occurrences(), event.table("entity_groups")
    )
