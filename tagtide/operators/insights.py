"""Reports on an event's tweets: volume, authors, retweets and word associations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    count,
    count_distinct,
    expr,
    lit,
)

from tagtide.frames import broadcast_if_small, checkpoint, sum_by
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.times import HOUR, MINUTE, floor_time
from tagtide.functions.words import extract_keywords
from tagtide.operators.counts import bucket_counts
from tagtide.operators.leaderboards import BOARD_SIZE, top_k
from tagtide.operators.lookups import filter_chart_members
from tagtide.operators.tweets import with_author


def tweet_volume(archive: DataFrame) -> DataFrame:
    """Count distinct tweets, replies, retweets, authors and first-time authors per minute."""
    bucketed = with_author(archive.filter("created_at IS NOT NULL")).withColumn(
        "minute_start", floor_time("created_at", MINUTE)
    )
    tweets = bucketed.groupBy("minute_start", "id").agg(
        lit(1).alias("tweets"),
        expr("int(bool_or(is_reply)) AS replies"),
        expr("int(bool_or(is_retweet)) AS retweets"),
    )
    is_new = "minute_start = min(minute_start) OVER (PARTITION BY author)"
    authors = (
        bucketed.filter("author IS NOT NULL")
        .select("minute_start", "author")
        .distinct()
    )
    return sum_by(
        ["minute_start"],
        tweets.drop("id"),
        authors.selectExpr(
            "minute_start", "1 AS authors", f"int({is_new}) AS new_authors"
        ),
    )


def share_of_voice(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each member's `cnt` and `share` per ten-minute bucket where its chart is active."""
    members = filter_chart_members(groups).select("group_name", "entity").distinct()
    counts = bucket_counts(occurrences.join(members, "entity", "left_semi"))
    buckets = (
        counts.join(members, "entity")
        .groupBy("group_name", "bucket_start")
        .agg(
            expr("map_from_entries(collect_list(struct(entity, cnt))) AS by_member"),
            F.sum("cnt").alias("total"),
        )
    )
    return buckets.join(members, "group_name").selectExpr(
        "group_name",
        "bucket_start",
        "entity",
        "coalesce(by_member[entity], 0) AS cnt",
        "coalesce(by_member[entity], 0) / total AS share",
    )


def top_authors(occurrences: DataFrame) -> DataFrame:
    """Return each entity's first author, top author and the top author's share of occurrences."""
    author_stats = (
        occurrences.filter("author IS NOT NULL")
        .groupBy("entity", "author")
        .agg(count("*").alias("uses"), F.min("ts").alias("first_use"))
    )
    return author_stats.groupBy("entity").agg(
        F.sum("uses").alias("cnt"),
        count("*").alias("authors"),
        expr("min(struct(first_use, author)).author AS first_author"),
        expr("min(struct(-uses, author)).author AS top_author"),
        expr("max(uses) / sum(uses) AS top_share"),
    )


def top_retweeted(
    tweets: DataFrame, archive: DataFrame, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the `k` most retweeted tweets per hour, with the author if found in the archive."""
    retweet_counts = (
        tweets.filter("original_id IS NOT NULL")
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "original_id")
        .agg(count_distinct("id").alias("retweets"))
    )
    ranked = checkpoint(
        top_k(retweet_counts, "hour_start", "retweets DESC, original_id", k)
    )
    authors = (
        archive.filter("author_name != ''")
        .selectExpr("id AS original_id", "author_name")
        .join(
            broadcast_if_small(ranked.select("original_id")), "original_id", "left_semi"
        )
        .groupBy("original_id")
        .agg(F.min("author_name").alias("original_author"))
    )
    return ranked.join(authors, "original_id", "left").select(
        "hour_start", "rank", "original_id", "retweets", "original_author"
    )


def top_associated_words(
    tweets: DataFrame, stop: TermList = UNSET, k: int = 5
) -> DataFrame:
    """Return each entity's top `k` words by observed minus expected co-occurrence count.

    A null entity or word acts as a wildcard, so a single aggregation yields the tweet counts per
    entity-word pair, per entity, per word and overall.
    """
    wildcard = array(lit(None).cast("string"))
    counts = checkpoint(
        tweets.select(
            concat(array_except("entities", stop.as_array()), wildcard).alias(
                "entities"
            ),
            concat(extract_keywords("tweet_text"), wildcard).alias("words"),
        )
        .selectExpr("explode_outer(entities) AS entity", "words")
        .selectExpr("entity", "explode_outer(words) AS word")
        .groupBy("entity", "word")
        .agg(count("*").alias("together"))
        .filter("together >= 2")
    )
    total_tweets = (
        counts.filter("entity IS NULL AND word IS NULL").select("together").scalar()
    )
    entity_counts = counts.filter("word IS NULL").selectExpr(
        "entity", "together AS with_entity"
    )
    word_counts = counts.filter("entity IS NULL").selectExpr(
        "word", "together AS with_word"
    )
    score_sql = "cast(together AS decimal(18)) * all_tweets - cast(with_entity AS decimal(18)) * with_word"
    scored = (
        counts.join(entity_counts, "entity")
        .join(word_counts, "word")
        .withColumn("all_tweets", total_tweets)
        .selectExpr("entity", "word", "together", f"{score_sql} AS score")
        .filter("score > 0")
    )
    return top_k(scored, "entity", "score DESC, word", k).select(
        "entity", "rank", "word", "together"
    )
