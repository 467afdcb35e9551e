"""Topic modelling for an event's tweets, tagged or untagged, using only their plain words."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, expr, lit

from tagtide.frames import checkpoint, checkpoint_and_aggregate
from tagtide.functions.times import TEN_MINUTES, floor_time
from tagtide.functions.words import extract_plain_words
from tagtide.operators.leaderboards import top_k

# Feature hashing keeps the model size fixed regardless of vocabulary size.
WORD_DIMENSIONS = 1 << 14
_ITERATIONS = 15


def assign_topics(tweets: DataFrame, topics: int = 24, seed: int = 1) -> DataFrame:
    """Return `(ts, words, hashtags, topic_id)` for each tweet with at least one word.

    Tweets are too short to mix topics, so spherical k-means on TF-IDF vectors assigns one to each.
    """
    texts = tweets.select(
        "ts", array_distinct(extract_plain_words("text")).alias("words"), "hashtags"
    )
    texts, num_nonempty = checkpoint_and_aggregate(
        texts, expr("count_if(size(words) > 0)")
    )
    texts = texts.filter("size(words) > 0")
    if not num_nonempty:
        return texts.withColumn("topic_id", lit(0))
    # Words in every tweet have zero IDF. Pad, as cosine distance is undefined for zero vectors.
    padded = texts.withColumn("padding", lit(1e-6))
    kmeans = KMeans(k=topics, maxIter=_ITERATIONS, seed=seed, distanceMeasure="cosine")
    stages = [
        HashingTF(inputCol="words", outputCol="present", numFeatures=WORD_DIMENSIONS),
        IDF(inputCol="present", outputCol="weighted"),
        VectorAssembler(inputCols=["weighted", "padding"], outputCol="features"),
        kmeans.setPredictionCol("topic_id"),
    ]
    assignments = Pipeline(stages=stages).fit(padded).transform(padded)
    return checkpoint(assignments.select(*texts.columns, "topic_id"))


def describe_topics(assignments: DataFrame, k: int = 5) -> DataFrame:
    """Return each topic's `top_words` and `top_hashtags`, ranked by frequency and exclusivity."""
    terms = (
        assignments.selectExpr(
            "topic_id", "explode(array_union(words, hashtags)) AS term"
        )
        .groupBy("topic_id", "term")
        .agg(count("*").alias("tweets"))
        .selectExpr(
            "topic_id",
            "term",
            "startswith(term, '#') AS is_hashtag",
            "tweets * (tweets / sum(tweets) OVER (PARTITION BY term)) AS score",
        )
    )

    def concat_terms_sql(condition: str) -> str:
        ranked = (
            f"sort_array(collect_list(struct(rank, term)) FILTER (WHERE {condition}))"
        )
        return f"concat_ws(' ', {ranked}.term)"

    return (
        top_k(terms, "topic_id, is_hashtag", "score DESC, term", k)
        .groupBy("topic_id")
        .agg(
            expr(f"{concat_terms_sql('NOT is_hashtag')} AS top_words"),
            expr(f"{concat_terms_sql('is_hashtag')} AS top_hashtags"),
        )
    )


def topic_timeline(assignments: DataFrame) -> DataFrame:
    """Return `tweets`, `untagged` and `share` per topic and ten-minute bucket, with top terms."""
    volumes = (
        assignments.groupBy(
            "topic_id", floor_time("ts", TEN_MINUTES).alias("bucket_start")
        )
        .agg(
            count("*").alias("tweets"), expr("count_if(size(hashtags) = 0) AS untagged")
        )
        .selectExpr(
            "*", "tweets / sum(tweets) OVER (PARTITION BY bucket_start) AS share"
        )
    )
    return describe_topics(assignments).join(volumes, "topic_id")
