"""Feed quality metrics for tuning the track list and the streaming jobs' allowed lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from tagtide.frames import sum_by, union_all
from tagtide.functions.terms import TermList
from tagtide.functions.times import (
    TEN_MINUTES,
    floor_div_sql,
    floor_time,
    millis_between,
)
from tagtide.functions.windows import TRENDING_WINDOWS, Windows
from tagtide.operators.parsing import IS_OK

LATE_AFTER_MS = 60_000
CANDIDATE_WAITS = (0, 5, 10, 30, 60, 120, 300, 600, 1800, 3600)


def feed_health(parsed: DataFrame) -> DataFrame:
    """Return total, rejected, duplicate and late counts and the maximum delay per arrival bucket.

    Buckets are ten minutes long. Every record of an id counts as a duplicate except one in the id's
    earliest bucket, so no ordering is needed.
    """
    is_valid = expr(IS_OK)
    stats_per_id = (
        parsed.select(
            floor_time("arrived_at", TEN_MINUTES).alias("bucket_start"),
            when(is_valid, col("tweet_id")).alias("id"),
            when(is_valid, millis_between("ts", "arrived_at")).alias("delay"),
        )
        .groupBy("id", "bucket_start")
        .agg(
            count("*").alias("records"),
            expr("count_if(delay IS NULL) AS rejected"),
            expr(f"count_if(delay > {LATE_AFTER_MS}) AS late"),
            F.max("delay").alias("delay"),
        )
        .selectExpr(
            "*", "bucket_start = min(bucket_start) OVER (PARTITION BY id) AS is_first"
        )
    )
    return stats_per_id.groupBy("bucket_start").agg(
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        expr("sum(if(id IS NULL, 0, records - int(is_first))) AS repeated"),
        F.sum("late").alias("late"),
        F.max("delay").alias("max_delay_ms"),
    )


def compute_term_yield(tweets: DataFrame, track: TermList) -> DataFrame:
    """Count the `tweets` matching each tracked `term`, and the `sole_tweets` matching no other."""
    terms = track.as_array()
    matches = (
        tweets.select(array_intersect("entities", terms).alias("matched"))
        .selectExpr(
            "explode_outer(matched) AS term", "int(size(matched) = 1) AS sole_tweets"
        )
        .selectExpr("term", "1 AS tweets", "sole_tweets")
    )
    tracked_terms = tweets.sparkSession.tvf.explode(terms).toDF("term")
    return sum_by(["term"], matches, tracked_terms).filter("term != ''")


def score_term_candidates(tweets: DataFrame, track: TermList) -> DataFrame:
    """Score entities as candidates for the track list by `gained_tweets` and `relevance`.

    Relevance is the fraction of the entity's tweets that already match the track list.
    """
    occurrences = tweets.select(
        track.keeps_any(col("entities")).alias("is_tracked"),
        explode(array_distinct("entities")).alias("entity"),
    )
    candidates = occurrences.groupBy("entity").agg(
        expr("count_if(NOT is_tracked) AS gained_tweets"),
        expr("count_if(is_tracked) / count(*) AS relevance"),
    )
    return candidates.filter("gained_tweets > 0")


def compute_lateness_tradeoff(
    occurrences: DataFrame,
    windows: Windows = TRENDING_WINDOWS,
    grace_periods: tuple[int, ...] = CANDIDATE_WAITS,
) -> DataFrame:
    """For each grace period, measure the data missed by closing windows `wait_seconds` after their end.

    An occurrence is `late` if it misses any of its windows and `lost` if it misses all of them.
    `missed_share` is the missed fraction of all sliding counts.
    """
    lag_counts = (
        occurrences.select("arrived_at", *windows.span("ts"))
        .groupBy(
            expr(f"unix_seconds(arrived_at) - first_slot * {windows.slide} AS lag"),
            expr("last_slot - first_slot + 1 AS windows"),
        )
        .agg(count("*").alias("uses"))
    )
    closed_windows_sql = f"{floor_div_sql('lag - wait_seconds', windows.slide)} + 1"
    return (
        lag_counts.withColumn("wait_seconds", explode(lit(list(grace_periods))))
        .selectExpr("*", f"least(greatest({closed_windows_sql}, 0), windows) AS missed")
        .groupBy("wait_seconds")
        .agg(
            F.sum("uses").alias("occurrences"),
            expr("sum(if(missed > 0, uses, 0)) AS late"),
            expr("sum(if(missed = windows, uses, 0)) AS lost"),
            expr("sum(missed * uses) / sum(windows * uses) AS missed_share"),
        )
    )


def count_by_status(**parsed_sources: DataFrame) -> DataFrame:
    """Count `records` by `source` and parse `status`, with each status's `share` of its source."""
    statuses = [
        df.select(lit(name).alias("source"), "status")
        for name, df in parsed_sources.items()
    ]
    counts = (
        union_all(*statuses)
        .groupBy("source", "status")
        .agg(count("*").alias("records"))
    )
    return counts.selectExpr(
        "*", "records / sum(records) OVER (PARTITION BY source) AS share"
    )
