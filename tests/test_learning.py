"""Test that the models beat simple baselines on held-out data without leaking future data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tagtide.learning import embeddings, momentum, neighbours, suggestions, topics
from tagtide.operators.counts import bucket_counts
from tagtide.operators.tweets import archived_tweets, drop_stop_listed
from tagtide.plans.event import TRAINING_CUTOFF, EventDataset
from tagtide.plans.models import queries
from tests.builders import make_archive_df, at, make_df, rows, tweet

BUCKET = timedelta(minutes=10)
KEY_COLUMNS = ["entity", "bucket_start"]

# Synthetic topics, each with its own hashtags and vocabulary.
TOPICS = {
    "sea": (["#sail", "#surf", "#tide"], "wave boat salt harbour gull reef".split()),
    "sky": (["#star", "#moon", "#mars"], "orbit comet lens night rocket dust".split()),
    "oven": (
        ["#bake", "#cake", "#loaf"],
        "flour yeast crust sugar butter tray".split(),
    ),
}


@pytest.fixture(scope="module")
def event(spark, recorded):
    return EventDataset(spark, recorded)


@pytest.fixture(scope="module")
def themed_tweets(spark):
    rng, documents = random.Random(1), []
    for time in range(600):
        tags, words = rng.choice(list(TOPICS.values()))
        text = " ".join(["the", *rng.sample(words, 4)])
        documents.append(
            (time, tweet(time, *rng.sample(tags, rng.randrange(2)), text=text))
        )
    edge_cases = [
        (0, tweet(0, "#bare", text=None)),
        (0, tweet(0, text="the")),
        (0, "{"),
        (0, None),
    ]
    return archived_tweets(make_archive_df(spark, documents + edge_cases))


def to_pandas(df):
    return df.toArrow().to_pandas()


def shift_back_one_bucket(pdf):
    return pdf.assign(bucket_start=pdf.bucket_start - BUCKET)


def test_forecasts_beat_naive_baseline(spark, event):
    counts = to_pandas(bucket_counts(event.occurrences()))
    forecasts = to_pandas(queries.trend_forecast(spark, event.folder))
    assert len(forecasts) == (counts.bucket_start >= TRAINING_CUTOFF).sum()
    assert (forecasts.forecast >= 0).all()
    scored = forecasts.merge(
        shift_back_one_bucket(counts), "left", KEY_COLUMNS, suffixes=("", "_next")
    )
    scored = scored[scored.bucket_start < counts.bucket_start.max()]
    log_actuals = np.log1p(scored.cnt_next.fillna(0))
    model_msle, naive_msle = (
        ((np.log1p(scored[name]) - log_actuals) ** 2).mean()
        for name in ("forecast", "cnt")
    )
    assert model_msle <= 0.7 * naive_msle


def test_breakouts_get_higher_probabilities(spark, event):
    counts = to_pandas(
        bucket_counts(drop_stop_listed(event.occurrences(), event.term_list("stop")))
    )
    ranked = counts.sort_values(["cnt", "entity"], ascending=[False, True])
    leaderboards = ranked.groupby("bucket_start").head(10)
    predictions = to_pandas(queries.breakout_prediction(spark, event.folder))
    assert predictions.merge(leaderboards, on=KEY_COLUMNS).empty
    assert (
        len(predictions)
        == (counts.drop(leaderboards.index).bucket_start >= TRAINING_CUTOFF).sum()
    )
    scored = predictions.merge(
        shift_back_one_bucket(leaderboards), "left", KEY_COLUMNS, indicator="side"
    )
    is_breakout = scored.side == "both"
    mean_rank = scored.probability.rank()[is_breakout].mean()
    roc_auc = (mean_rank - (is_breakout.sum() + 1) / 2) / (~is_breakout).sum()
    assert roc_auc >= 0.65


@pytest.mark.parametrize(
    "predict", [momentum.forecast_counts, momentum.predict_breakouts]
)
def test_future_tweets_do_not_leak_into_predictions(event, predict):
    history_df = event.occurrences().where(col("ts") < TRAINING_CUTOFF + BUCKET)
    early_preds, full_preds = (
        to_pandas(predict(df, TRAINING_CUTOFF))
        for df in (history_df, event.occurrences())
    )
    early_preds = early_preds.set_index(KEY_COLUMNS)
    full_preds = full_preds.set_index(KEY_COLUMNS)
    assert len(early_preds) > 0
    pd.testing.assert_frame_equal(
        early_preds, full_preds.loc[early_preds.index], rtol=1e-6
    )


def test_suggestions_beat_popularity_baseline(spark, event):
    texts = to_pandas(
        suggestions.build_labelled_texts(
            event.archived_tweets(), event.term_list("stop")
        )
    )
    training = texts[texts.ts < TRAINING_CUTOFF]
    held_out = texts[texts.ts >= TRAINING_CUTOFF]
    ranked = to_pandas(queries.hashtag_suggestion(spark, event.folder))
    suggested = ranked.groupby("id").entity.agg(set)
    assert set(suggested.index) == set(held_out.id) and set(suggested.map(len)) == {5}
    popularity = training.labels.explode().value_counts()
    assert set().union(*suggested) <= set(popularity.index)
    labelled = [row for row in held_out.itertuples() if len(row.labels)]
    hit_rate = np.mean(
        [not suggested[row.id].isdisjoint(row.labels) for row in labelled]
    )
    baseline_hit_rate = np.mean(
        [popularity.index[:5].isin(row.labels).any() for row in labelled]
    )
    assert hit_rate >= baseline_hit_rate + 0.3


def test_suggestions_ignore_hashtags_in_input_tweet(spark):
    training = [tweet(0, "#sail", text="boat sail")] + [
        tweet(0, "#bake", text="flour bake")
    ] * 2
    held_out = [
        tweet(9, "#bake", text="Boat #bake @flour"),
        tweet(9, "#sail", text=None),
    ]
    tweets_df = archived_tweets(
        make_archive_df(spark, [(0, document) for document in training + held_out])
    )
    assert rows(suggestions.suggest_hashtags(tweets_df, at(5))) == [
        *[(4, 1, "#sail"), (4, 2, "#bake")],
        *[(5, 1, "#bake"), (5, 2, "#sail")],
    ]


def test_shape_clusters_are_compact_with_exact_centroid_distances(spark, event):
    occurrences = to_pandas(event.occurrences())
    clusters = to_pandas(queries.entity_shape_clusters(spark, event.folder)).set_index(
        "entity"
    )
    totals = occurrences.entity.value_counts()
    assert clusters.cnt.to_dict() == totals[totals >= 5].to_dict()
    profiles = pd.crosstab(
        occurrences.entity, occurrences.ts.dt.hour, normalize="index"
    ).loc[clusters.index]
    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    )
    assigned_distances = distances[
        np.arange(len(profiles)), centroids.index.get_indexer(clusters.cluster_id)
    ]
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_topics_separate_vocabularies_and_timeline_includes_untagged_tweets(
    themed_tweets,
):
    assignments_df = topics.assign_topics(themed_tweets, topics=6)
    topic_by_word = {
        word: name for name, (_, words) in TOPICS.items() for word in words
    }
    words = to_pandas(assignments_df).explode("words")
    assert words.words.map(topic_by_word).groupby(words.topic_id).nunique().max() == 1
    timeline = to_pandas(topics.topic_timeline(assignments_df))
    assert timeline.tweets.sum() == 601 and 0 < timeline.untagged.sum() < 601
    assert timeline.share.sum() == pytest.approx(1)


def test_topics_cover_most_recorded_tweets_and_dominant_topic_varies(event):
    tweets_df = event.archived_tweets()
    timeline = to_pandas(queries.tweet_topics(event.spark, event.folder))
    topic_totals = timeline.groupby("topic_id").tweets.sum()
    assert 0.8 * tweets_df.count() <= topic_totals.sum() <= tweets_df.count()
    bucket_maxima_sum = timeline.groupby("bucket_start").tweets.max().sum()
    assert bucket_maxima_sum >= 1.3 * topic_totals.max()


def test_rare_hashtag_retains_association_with_common_word(spark):
    texts = (
        [("#usual", "show")] * 300
        + [("#other", "quiet")] * 700
        + [("#rare", "show")] * 4
    )
    training = [tweet(0, tag, text=text) for tag, text in texts]
    documents = [(0, document) for document in [*training, tweet(9, text="show")]]
    ranked_df = suggestions.suggest_hashtags(
        archived_tweets(make_archive_df(spark, documents)), at(5)
    )
    assert [entity for *_, entity in rows(ranked_df)] == ["#usual", "#rare", "#other"]


def test_entities_that_never_cooccur_are_related_by_shared_vocabulary(themed_tweets):
    vectors_df = embeddings.embed_entities(themed_tweets)
    related = to_pandas(neighbours.with_related_entities(vectors_df, k=2))
    assert len(related) == 10 and set(related.related.map(len)) == {2}
    assert np.linalg.norm(np.stack(related.embedding), axis=1) == pytest.approx(
        1, abs=1e-5
    )
    topic_entities = related[related.entity != "#bare"]
    actual_groups = {
        frozenset([row.entity, *row.related]) for row in topic_entities.itertuples()
    }
    assert actual_groups == {frozenset(tags) for tags, _ in TOPICS.values()}


def test_neighbour_search_covers_all_recorded_entities_with_high_recall(event):
    vectors_df = embeddings.embed_entities(event.archived_tweets())
    related = to_pandas(neighbours.with_related_entities(vectors_df, block_size=128))
    assert sorted(related.entity) == sorted(set(to_pandas(event.occurrences()).entity))
    matrix = np.stack(related.embedding)
    cosines = matrix @ matrix.T - 2 * np.eye(len(matrix))
    fifth_best = np.sort(cosines, axis=1)[:, [-5]]
    assert (np.stack(related.similarities) >= fifth_best - 1e-5).mean() >= 0.9


@pytest.mark.parametrize("size", [0, 1, 4, 2100])
def test_related_entities_match_brute_force_for_any_block_count(spark, size):
    # Random-sign unit vectors give low cosine similarities with no rounding error and many ties.
    matrix = np.random.default_rng(1).choice([-1, 1], (size, 64)) / 8
    names = np.array([f"#e{i:04d}" for i in range(size)])
    records = list(zip(names.tolist(), matrix.tolist()))[::-1]
    vectors_df = make_df(spark, "entity string, embedding array<float>", records)
    actual = sorted(
        neighbours.with_related_entities(vectors_df, recall=1, block_size=32).collect()
    )
    cosines = matrix @ matrix.T - 3 * np.eye(size)
    top_indices = np.argsort(-cosines, kind="stable")[:, : min(5, size - 1)]
    assert [row.entity for row in actual] == names.tolist()
    assert [row.related for row in actual] == names[top_indices].tolist()
    assert [row.similarities for row in actual] == np.take_along_axis(
        cosines, top_indices, 1
    ).tolist()


def test_ann_index_maintains_recall_with_subquadratic_comparisons(spark, monkeypatch):
    original_nearest = neighbours._nearest
    comparisons = []

    def spy_on_nearest(query_df, candidate_df, *args):
        comparisons[-1] += (
            query_df.select("cell").join(candidate_df.select("cell"), "cell").count()
        )
        return original_nearest(query_df, candidate_df, *args)

    monkeypatch.setattr(neighbours, "_nearest", spy_on_nearest)
    for size in (1500, 6000, 24_000):
        # Synthetic clusters of 20 vectors. The sample used to fit the cells may include only a few of each.
        rng = np.random.default_rng(size)
        matrix = rng.normal(rng.normal(size=(size // 20, 48)).repeat(20, axis=0))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        records = [(str(i), vector) for i, vector in enumerate(matrix.tolist())]
        comparisons.append(0)
        vectors_df = make_df(spark, "entity string, embedding array<float>", records)
        related_df = neighbours.with_related_entities(vectors_df, sample_size=8000)
        sampled_rows = (
            related_df.where("int(entity) % 50 = 0")
            .select("entity", "related")
            .collect()
        )
        exact_neighbours = (
            np.argsort(matrix @ matrix[int(row.entity)])[-6:-1].astype(str)
            for row in sampled_rows
        )
        assert (
            np.mean(
                [
                    np.isin(expected, row.related)
                    for expected, row in zip(exact_neighbours, sampled_rows)
                ]
            )
            >= 0.9
        )
    assert comparisons[2] < 16**1.6 * comparisons[0] and comparisons[2] < 24_000**2 / 10


def test_thousands_of_equally_frequent_entities_get_full_neighbour_lists(spark):
    # About a third of the entities share the same text, so one bucket exceeds the block size.
    texts = [f"{'abcdefghij'[n % 10] * 4} {'klmnopq'[n % 7] * 4}" for n in range(3900)]
    texts += ["same words"] * 2100
    documents = [(0, tweet(0, f"#e{i}", text=text)) for i, text in enumerate(texts)]
    vectors_df = embeddings.embed_entities(
        archived_tweets(make_archive_df(spark, documents))
    )
    related = to_pandas(neighbours.with_related_entities(vectors_df))
    assert len(related) == 6000 and set(related.related.map(len)) == {5}
    assert np.stack(related.similarities).min() > 0.999
