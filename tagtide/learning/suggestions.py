"""Suggest hashtags from a tweet's plain words, so untagged tweets can be attributed to hashtags.

The model is a table of word-to-hashtag association rules. It is trained by counting and applied
with a join, so neither the vocabulary nor the set of hashtags has to fit on one machine.

The number of rules per word grows with the corpus, so scoring prunes them with the threshold
algorithm (Fagin, Lotem and Naor, 2001). A tweet's rules are scanned by descending weight until the
remaining ones combined cannot move a new hashtag into its top k. The few remaining candidates are
then scored against all their rules, so the ranking is identical to that of a full scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
)

from tagtide.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    checkpoint,
    checkpoint_and_aggregate,
    checkpoint_and_estimate_size,
    get_shuffle_partitions,
)
from tagtide.functions.terms import UNSET, TermList
from tagtide.functions.words import extract_plain_words
from tagtide.operators.leaderboards import top_k

# 5% of independent word-hashtag pairs reach this log-likelihood ratio by chance.
MIN_LOG_LIKELIHOOD_RATIO = 2.71
# Smoothing pseudo-count of tweets without the hashtag, which down-weights rules for rare words.
_PRIOR_TWEETS = 5
# Weights are fixed-point integers, so their sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000
# Most tweets need at most this many bands, which may be small enough to broadcast.
_INITIAL_BANDS = 7
_RULES_PER_ROW = 16_384
_RULES_PER_TASK = 500_000


def build_labelled_texts(tweets: DataFrame, stop: TermList = UNSET) -> DataFrame:
    """Return `(id, ts, words, labels)`, deduplicated by `id` using the minimum `tweet_json`."""
    deduped = tweets.groupBy("id").agg(
        expr("min_by(struct(ts, text, hashtags), tweet_json) tweet")
    )
    return deduped.select(
        "id",
        "tweet.ts",
        array_distinct(extract_plain_words("tweet.text")).alias("words"),
        array_except("tweet.hashtags", stop.as_array()).alias("labels"),
    )


def _log_likelihood_ratio_sql(size: int) -> str:
    """Build SQL for the log-likelihood ratio test of word-hashtag independence (Dunning, 1993)."""

    def sum_xlogx(*counts: str) -> str:
        return " + ".join(f"zeroifnull(({count}) * ln({count}))" for count in counts)

    off_diagonal = "with_word - together", "with_label - together"
    cells = sum_xlogx(
        "together",
        *off_diagonal,
        f"{size} - with_word - with_label + together",
        str(size),
    )
    marginals = sum_xlogx(
        "with_word", f"{size} - with_word", "with_label", f"{size} - with_label"
    )
    return f"2 * ({cells} - ({marginals}))"


def learn_rules(training: DataFrame, popularity: DataFrame, size: int) -> DataFrame:
    """Learn word-to-hashtag association rules as `(word, entity, weight, with_label)`.

    `weight` measures how much a word raises a hashtag's probability. Rules are filtered by
    statistical significance, so a strong association between a rare hashtag and a common word is
    retained. Extra columns of `popularity` are passed through.
    """
    words = training.selectExpr("explode(words) AS word", "labels")
    word_counts = broadcast_if_small(
        words.groupBy("word").agg(F.count("*").alias("with_word"))
    )
    gain = f"(together - with_word * (with_label / {size})) / (with_word + {_PRIOR_TWEETS})"
    extra_cols = popularity.drop("entity").columns
    return (
        words.selectExpr("word", "explode(labels) AS entity")
        .groupBy("word", "entity")
        .agg(F.count("*").alias("together"))
        .join(word_counts, "word")
        .join(popularity, "entity")
        .filter(f"{_log_likelihood_ratio_sql(size)} >= {MIN_LOG_LIKELIHOOD_RATIO}")
        .selectExpr(
            "word", "entity", f"floor({gain} * {_WEIGHT_SCALE}) AS weight", *extra_cols
        )
        .filter("weight > 0")
    )


def _split_rules_into_bands(rules: DataFrame, k: int) -> DataFrame:
    """Group rules into `(word, band, labels, weights)`, split at weight ranks k, 2k, 4k, etc."""
    rank = "row_number() OVER (PARTITION BY word ORDER BY weight DESC, label) AS place"
    band = expr(f"int(zeroifnull(floor(log2(place div {k})) + 1)) AS band")
    return (
        rules.selectExpr("word", "label", "int(weight) AS weight")
        .selectExpr("*", rank)
        .groupBy("word", band, expr(f"place div {_RULES_PER_ROW}"))
        .agg(expr("collect_list(struct(label, weight)) AS rules"))
        .selectExpr("word", "band", "rules.label AS labels", "rules.weight AS weights")
    )


def _repartition_by_tweet(df: DataFrame, cost: int) -> DataFrame:
    """Repartition by `id` so each task can aggregate its share of the `cost` rules in memory."""
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), cost // _RULES_PER_TASK), "id"
    )


def _join_rules_to_depth(
    tweets: DataFrame, word_exprs: list[str], bands: DataFrame, cost: int
) -> DataFrame:
    """Select `word_exprs` and join each rule's `label` and `weight` from the first `depth` bands."""
    bands, size_bytes = checkpoint_and_estimate_size(bands)
    if size_bytes <= MAX_BROADCAST_BYTES:
        words = _repartition_by_tweet(tweets, cost).selectExpr(*word_exprs)
        joined = words.join(broadcast(bands), "word").filter("band < depth")
    else:
        words = tweets.selectExpr(*word_exprs)
        joined = _repartition_by_tweet(
            words.join(bands.hint("merge"), "word").filter("band < depth"), cost
        )
    return joined.selectExpr(
        "*", "inline(arrays_zip(labels, weights)) AS (label, weight)"
    )


def _compute_score_thresholds(texts: DataFrame, bands: DataFrame, k: int) -> DataFrame:
    """Return `(id, bar)` with each tweet's k-th highest score over the first two bands, if any."""
    word_exprs = ["id", "2 AS depth", "explode(words) AS word"]
    cost = 2 * k * texts.selectExpr(*word_exprs).count()
    matched_rules = _join_rules_to_depth(
        texts, word_exprs, bands.filter("band < 2"), cost
    )
    partial_scores = matched_rules.groupBy("id", "label").agg(
        F.sum("weight").alias("bar")
    )
    return (
        top_k(partial_scores, "id", "bar DESC", k)
        .filter(f"rank = {k}")
        .select("id", "bar")
    )


def _plan_scan_depths(texts: DataFrame, bands: DataFrame, k: int) -> DataFrame:
    """Compute how many bands to scan per tweet, as `(id, words, unreads, bar, depth, slack, cost)`.

    `bar` is a score threshold that at least `k` hashtags reach. The first `depth` bands contain at
    most `cost` rules. `unreads` holds an upper bound on each word's unscanned rule weights, and
    `slack` is the sum of those bounds.
    """
    max_weights = (
        bands.groupBy("word", "band")
        .agg(expr("max(array_max(weights)) AS peak"))
        .groupBy("word")
        .agg(expr("sort_array(collect_list(peak), false) AS peaks"))
    )

    def max_weights_sql(band: str) -> str:
        return f"transform(known.peaks, peaks -> coalesce(get(peaks, {band}), 0))"

    def sum_sql(values: str) -> str:
        return f"aggregate({values}, 0L, (total, value) -> total + value)"

    # The first two bands hold each word's top `k` rules, which must be scanned even at zero weight.
    depths = "sequence(2, greatest(2, array_max(transform(known.peaks, peaks -> size(peaks)))))"
    # Use a strict inequality, since a tie could win. No threshold is needed after a full scan.
    can_stop = f"{sum_sql(max_weights_sql('band'))} < greatest(bar, 1)"
    rule_counts = f"transform(known.peaks, peaks -> shiftleft({k}L, least(depth, size(peaks)) - 1))"
    return (
        texts.selectExpr("id", "explode(array_append(words, '')) AS word")
        .join(broadcast_if_small(max_weights), "word")
        .groupBy("id")
        .agg(expr("collect_list(struct(word, peaks)) AS known"))
        .join(_compute_score_thresholds(texts, bands, k).hint("merge"), "id", "left")
        .fillna({"bar": 0})
        .selectExpr("*", f"array_min(filter({depths}, band -> {can_stop})) AS depth")
        .selectExpr(
            "*",
            f"{max_weights_sql('depth')} AS unreads",
            f"{sum_sql(rule_counts)} AS cost",
        )
        .selectExpr(
            "* EXCEPT (known)", "known.word AS words", f"{sum_sql('unreads')} AS slack"
        )
    )


def _select_candidates(scan_plans: DataFrame, bands: DataFrame, k: int) -> DataFrame:
    """Return `(id, labels)` with the hashtags whose score upper bound can reach the top `k`."""
    cost = sum(cost for _, cost in scan_plans.groupBy("depth").sum("cost").collect())
    word_expr = "inline(arrays_zip(words, unreads)) AS (word, unread)"
    kth_score = f"nth_value(low, {k}) OVER (PARTITION BY id ORDER BY low DESC ROWS UNBOUNDED PRECEDING)"
    return (
        _join_rules_to_depth(
            scan_plans, ["id", "bar", "depth", "slack", word_expr], bands, cost
        )
        .groupBy("id", "label", "bar", "slack")
        .agg(expr("sum(weight) AS low"), expr("sum(weight - unread) + slack AS high"))
        .filter("high >= bar")
        .selectExpr("id", "label", "high", f"{kth_score} AS kth")
        .filter("high >= zeroifnull(kth)")
        .groupBy("id")
        .agg(collect_list("label").alias("labels"))
    )


def _apply_rules(texts: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return `(id, label, score)`, summed over all words, for at least each tweet's top `k`."""
    bands = checkpoint(_split_rules_into_bands(rules, k))
    scan_plans = checkpoint(_plan_scan_depths(texts, bands, k))
    is_shallow = col("depth") <= _INITIAL_BANDS
    shallow = _select_candidates(
        scan_plans.filter(is_shallow), bands.filter(f"band < {_INITIAL_BANDS}"), k
    )
    candidates = shallow.union(
        _select_candidates(scan_plans.filter(~is_shallow), bands, k)
    )
    candidates, cost = checkpoint_and_aggregate(
        candidates.join(scan_plans.select("id", "words").hint("merge"), "id"),
        expr("zeroifnull(sum(bigint(size(labels)) * size(words)))"),
    )

    def explode_pairs(tweets: DataFrame) -> DataFrame:
        words = tweets.selectExpr("id", "explode(words) AS word", "labels")
        return words.selectExpr("id", "word", "explode(labels) AS label")

    join_keys = ["word", "label"]
    rules = bands.selectExpr(
        "word", "inline(arrays_zip(labels, weights)) AS (label, weight)"
    )
    matched_rules = rules.join(
        explode_pairs(candidates).select(join_keys).distinct().hint("merge"),
        join_keys,
        "left_semi",
    )
    return (
        explode_pairs(_repartition_by_tweet(candidates, cost))
        .join(broadcast_if_small(matched_rules), join_keys)
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("score"))
    )


def suggest_hashtags(
    tweets: DataFrame, cutoff: datetime, stop: TermList = UNSET, k: int = 5
) -> DataFrame:
    """Train on tweets before `cutoff` and return `(id, rank, entity)` for those at or after it.

    If a tweet's words yield fewer than `k` suggestions, the most frequent hashtags fill the rest.
    """
    is_training = (col("ts") < cutoff) & (F.size("labels") > 0)
    texts, size = checkpoint_and_aggregate(
        build_labelled_texts(tweets, stop), count_if(is_training)
    )
    training = texts.filter(is_training)
    labels = training.selectExpr("explode(labels) AS entity")
    label_counts = labels.groupBy("entity").agg(F.count("*").alias("with_label"))
    # Checkpoint the generated label IDs so that task retries cannot change them.
    popularity = checkpoint(
        label_counts.withColumn("label", monotonically_increasing_id())
    )
    top_labels = popularity.orderBy(desc("with_label"), "entity").limit(k)
    # Fallbacks are zero-weight rules for the empty word, so they match every tweet and rank last.
    fallback = top_labels.selectExpr("'' AS word", "label", "0L AS weight")
    popularity = broadcast_if_small(popularity)
    rules = (
        learn_rules(training, popularity, max(size, 1))
        .select(fallback.columns)
        .union(fallback)
    )
    scores = _apply_rules(texts.filter(col("ts") >= cutoff), rules, max(k, 1))
    ranked = top_k(
        scores.join(popularity, "label"), "id", "score DESC, with_label DESC, entity", k
    )
    return ranked.select("id", "rank", "entity")
