"""Tests that scanning only top-weighted rules gives the same suggestions as exhaustive scoring."""

import random
from collections import Counter

import pytest

from tagtide.frames import broadcast_if_small
from tagtide.learning import suggestions
from tagtide.operators.tweets import archived_tweets
from tests.builders import make_archive_df, at, rows, tweet


def parse_documents(spark, documents):
    return archived_tweets(
        make_archive_df(spark, [(0, document) for document in documents])
    )


def test_rare_hashtags_are_pruned_from_candidates(spark, monkeypatch):
    original_top_k = suggestions.top_k
    candidate_counts = []

    def top_k_spy(scores, *args):
        candidate_counts.append(scores.count())
        return original_top_k(scores, *args)

    monkeypatch.setattr(suggestions, "top_k", top_k_spy)
    tags = [f"#top{i}" for i in range(5) for _ in range(50 - i)]
    training = [
        tweet(0, tag, text="show") for tag in tags + [f"#rare{n}" for n in range(600)]
    ]
    training += [tweet(0, "#other", text="quiet")] * 3000
    tweets = parse_documents(spark, training + [tweet(9, text="show")] * 100)
    ranked = rows(suggestions.suggest_hashtags(tweets, at(5)))
    assert [entity for *_, entity in ranked] == [f"#top{i}" for i in range(5)] * 100
    assert max(candidate_counts) < 100 * 10


def test_low_weight_rules_do_not_increase_scan_cost(spark):
    texts = spark.range(1).selectExpr("id", "array('a', 'b') AS words")
    costs = []
    for size in (100, 40_000):
        weight = "if(id < 5, 1000, 1) AS weight"
        rules = spark.range(size).selectExpr(
            "explode(array('a', 'b')) word", "id label", weight
        )
        costs += rows(
            suggestions._plan_scan_depths(
                texts, suggestions._split_rules_into_bands(rules, 5), 5
            )[["cost"]]
        )
    assert costs == [(20,), (20,)]


def test_scan_depth_does_not_grow_with_word_count(spark):
    words = "transform(sequence(1, 300), number -> string(number))"
    weight = "if(id < 5, 100, 1) AS weight"
    rules = spark.range(1000).selectExpr(
        f"explode({words}) AS word", "id AS label", weight
    )
    texts = spark.range(2).selectExpr("id", f"if(id = 0, array('1'), {words}) AS words")
    scan_depths = suggestions._plan_scan_depths(
        texts, suggestions._split_rules_into_bands(rules, 5), 5
    )
    assert rows(scan_depths.select("id", "depth")) == [(0, 2), (1, 2)]


@pytest.mark.parametrize(("k", "max_bytes"), [(5, 1 << 26), (2, 0)])
def test_suggestions_match_exhaustive_ranking(spark, monkeypatch, k, max_bytes):
    monkeypatch.setattr(suggestions, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(
        suggestions, "broadcast_if_small", lambda df: broadcast_if_small(df, max_bytes)
    )
    rng = random.Random(k)

    def generate_text():
        return " ".join(rng.sample("abcdefghijklmnopqrstuvwxy", rng.randrange(6)))

    training = [
        tweet(0, f"#t{int(rng.paretovariate(0.3))}", text=generate_text())
        for _ in range(3000)
    ]
    # These rules have equal weights, so a tweet containing their word must scan all of them.
    training += [tweet(0, f"#tied{i}", text="z") for i in range(400)]
    edge_cases = [tweet(9, text=words) for words in ["z", "z a", "new", None]]
    tweets = parse_documents(
        spark,
        training + edge_cases + [tweet(9, text=generate_text()) for _ in range(200)],
    )

    texts = suggestions.build_labelled_texts(tweets)
    train_df = texts.filter(f"id <= {len(training)}")
    label_counts = (
        train_df.selectExpr("explode(labels) AS entity").groupBy("entity").count()
    )
    label_counts = label_counts.toDF("entity", "with_label")
    rules = rows(suggestions.learn_rules(train_df, label_counts, len(training)))
    popularity = dict(rows(label_counts))
    expected = []
    for tweet_id, words in rows(
        texts.filter(f"id > {len(training)}").select("id", "words")
    ):
        scores = Counter()
        for word, entity, weight, _ in rules:
            scores[entity] += weight * (word in words)
        ranked = sorted(
            (-scores[entity], -count, entity) for entity, count in popularity.items()
        )
        expected += [
            (tweet_id, rank, entity) for rank, (*_, entity) in enumerate(ranked[:k], 1)
        ]
    assert rows(suggestions.suggest_hashtags(tweets, at(5), k=k)) == expected
