"""Graph analysis of tweets: entity co-occurrence, mention networks and reply threads.

Occurrences with the same tweet `id` count as one tweet containing all their entities.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tagtide.frames import broadcast_if_small, checkpoint, checkpoint_and_aggregate
from tagtide.operators import graphs
from tagtide.operators.joins import ROWS_PER_SALT_BUCKET, join_in_lanes
from tagtide.operators.tweets import occurrences


def distinct_tweet_entities(tweet_occurrences: DataFrame) -> DataFrame:
    """Deduplicate `(id, entity)` pairs and checkpoint the result to avoid recomputation."""
    return checkpoint(tweet_occurrences.select("id", "entity").distinct())


def count_entity_pairs(
    tweet_entities: DataFrame, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Count exact co-occurrences (`together`) for entity pairs that share at least two tweets.

    `uses_a` and `uses_b` count each entity's tweets, and `all_tweets` counts those with any entity.

    Uses prefix filtering (Chaudhuri et al., 2006). Each entity is excluded from its widest tweet
    (the one with the most entities), since a pair that shares two tweets still co-occurs in the
    narrower one. As a result, entities that occur once are never paired, and a very wide tweet
    generates no pairs on its own. The one tweet a pair may have been excluded from is then looked
    up directly.
    """
    widths = tweet_entities.groupBy("id").agg(count("*").alias("width"))
    widths, total_tweets = checkpoint_and_aggregate(widths, count("*"))
    with_widths = tweet_entities.join(widths.hint("merge"), "id")
    entity_stats = broadcast_if_small(
        with_widths.groupBy("entity")
        .agg(count("*").alias("uses"), expr("max(struct(width, id)) AS widest"))
        .filter("uses >= 2")
    )
    num_salts = f"ceil(width / {rows_per_lane})"
    prefix = checkpoint(
        with_widths.filter("width >= 2")
        .join(entity_stats, "entity")
        .filter("id != widest.id")
        .selectExpr(
            "id", "entity", f"{num_salts} AS left_lanes", f"{num_salts} AS right_lanes"
        )
    )
    join_sides = [
        prefix.withColumnRenamed("entity", name) for name in ("entity_a", "entity_b")
    ]
    pairs = (
        join_in_lanes(*join_sides, ["id"])
        .filter("entity_a < entity_b")
        .groupBy("entity_a", "entity_b")
        .agg(count("*").alias("met"))
        .join(entity_stats.toDF("entity_a", "uses_a", "widest_a"), "entity_a")
        .join(entity_stats.toDF("entity_b", "uses_b", "widest_b"), "entity_b")
        .selectExpr(
            "* EXCEPT (widest_a, widest_b)",
            "least(widest_a, widest_b).id AS id",
            "if(widest_a < widest_b, entity_b, entity_a) AS entity",
        )
    )
    return (
        pairs.join(
            tweet_entities.selectExpr("*", "1 AS left_out").hint("merge"),
            ["id", "entity"],
            "left",
        )
        .selectExpr(
            "entity_a",
            "entity_b",
            "met + coalesce(left_out, 0) AS together",
            "uses_a",
            "uses_b",
            f"{total_tweets}L AS all_tweets",
        )
        .filter("together >= 2")
    )


def compute_cooccurrence(tweet_entities: DataFrame) -> DataFrame:
    """Return the count (`together`) and `lift` of entity pairs that co-occur at least twice."""
    lift_sql = "double(together) * all_tweets / (double(uses_a) * uses_b) AS lift"
    return count_entity_pairs(tweet_entities).selectExpr(
        "entity_a", "entity_b", "together", lift_sql
    )


def cluster_stories(
    tweet_entities: DataFrame, min_jaccard_percent: int = 10
) -> DataFrame:
    """Assign each entity a `cluster_label` and `cluster_size` using connected components.

    Two entities are connected if they share at least two tweets and the Jaccard similarity of
    their tweet sets is at least `min_jaccard_percent` percent.
    """
    edges = count_entity_pairs(tweet_entities).filter(
        f"100 * together >= {min_jaccard_percent} * (uses_a + uses_b - together)"
    )
    components = graphs.connected_components(
        edges.selectExpr("entity_a AS a", "entity_b AS b")
    )
    labelled = (
        tweet_entities.select("entity")
        .distinct()
        .join(components.toDF("entity", "label"), "entity", "left")
        .selectExpr("entity", "coalesce(label, entity) AS cluster_label")
    )
    return graphs.with_group_size(labelled, "cluster_label", "cluster_size")


def detect_communities(tweet_entities: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign a `community` and `community_size` to entities that share at least two tweets."""
    edges = count_entity_pairs(tweet_entities).selectExpr(
        "entity_a AS a", "entity_b AS b", "together AS weight"
    )
    labels = graphs.label_propagation(edges, iterations).toDF("entity", "community")
    return graphs.with_group_size(labels, "community", "community_size")


def compute_mention_influence(tweets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each `account`'s PageRank `score` in the graph of authors and mentioned accounts."""
    edges = (
        occurrences(tweets, "author", source="mentions")
        .selectExpr("author AS source", "substring(entity, 2) AS target")
        .filter("source != target")
        .distinct()
    )
    return graphs.page_rank(edges, iterations).toDF("account", "score", "mentioned_by")


def resolve_reply_threads(tweets: DataFrame) -> DataFrame:
    """Resolve each tweet's `root_id`, `depth` and `thread_size`. The root need not be in `tweets`.

    A reply's parent must have a lower id. Any other edge is ignored, so there are no cycles.
    """
    parent = "min(reply_to_id) FILTER (WHERE reply_to_id > 0 AND reply_to_id < tweet_id) AS parent"
    edges = checkpoint(
        tweets.filter("tweet_id IS NOT NULL").groupBy("tweet_id").agg(expr(parent))
    )
    replies = graphs.find_roots(
        edges.filter("parent IS NOT NULL").toDF("vertex", "parent")
    )
    roots = edges.filter("parent IS NULL").selectExpr(
        "tweet_id", "tweet_id AS root_id", "0 depth"
    )
    return graphs.with_group_size(roots.union(replies), "root_id", "thread_size")
