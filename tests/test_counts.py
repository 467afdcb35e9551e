"""Test window counts and leaderboards against a brute-force reference for several window specs."""

import json
import random
from collections import Counter, defaultdict

import pytest

from tagtide.functions.terms import TermList
from tagtide.functions.windows import Windows
from tagtide.operators import counts, leaderboards, tweets
from tagtide.streaming.aggregates import window_counts
from tests.builders import (
    make_archive_df,
    at,
    make_df,
    make_occurrence_df,
    rows,
    tweet,
    window_ends,
)

WINDOW_SPECS = [
    Windows(600, 10),
    Windows(25, 10),
    Windows(7, 7),
    Windows(3000, 1),
    Windows(100, 35),
]


def reference_top_ten(scores):
    by_window = defaultdict(list)
    for (end, entity), score in scores.items():
        by_window[end].append((-score, entity))
    return sorted(
        (end, rank, entity)
        for end, scored_entities in by_window.items()
        for rank, (_, entity) in enumerate(sorted(scored_entities)[:10], 1)
    )


@pytest.fixture(scope="module")
def uses():
    """Generate occurrences dense enough for the ranking thresholds to prune most of the long tail."""
    rng = random.Random(3)
    return [
        (
            rng.randrange(-3000, 3000) / 2,
            f"#e{int(rng.paretovariate(0.5))}",
            f"u{rng.randrange(30)}",
        )
        for _ in range(2500)
    ]


@pytest.fixture(scope="module")
def occurrences(spark, uses):
    records = [(at(time), entity, author) for time, entity, author in uses]
    return make_df(
        spark, "ts timestamp, entity string, author string", records
    ).checkpoint()


def reference_window_counts(uses, windows, shift=0):
    return Counter(
        (end, entity)
        for time, entity, _ in uses
        for end in window_ends(time + shift, windows)
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_sliding_counts_and_top_ten(occurrences, uses, windows):
    expected = reference_window_counts(uses, windows)
    actual = rows(counts.sliding_counts(occurrences, windows))
    assert actual == sorted((*key, count) for key, count in expected.items())
    ranked_df = leaderboards.top_entities(occurrences, windows=windows)
    assert rows(ranked_df.drop("cnt")) == reference_top_ten(expected)


@pytest.mark.parametrize("windows", WINDOW_SPECS[:2], ids=str)
def test_top_ten_by_authors_and_by_gain(occurrences, uses, windows):
    distinct_keys = {
        (end, *entity_author)
        for time, *entity_author in uses
        for end in window_ends(time, windows)
    }
    by_authors_df = leaderboards.top_by_authors(occurrences, windows=windows)
    assert rows(by_authors_df.drop("authors")) == reference_top_ten(
        Counter(key[:2] for key in distinct_keys)
    )
    gains = reference_window_counts(uses, windows) - reference_window_counts(
        uses, windows, shift=windows.size
    )
    rising_df = leaderboards.rising_entities(occurrences, windows=windows)
    assert rows(rising_df.drop("cnt", "previous_cnt")) == reference_top_ten(gains)


@pytest.mark.parametrize(
    ("windows", "bundle"),
    [(WINDOW_SPECS[0], 7), (WINDOW_SPECS[1], 1), (WINDOW_SPECS[4], 2)],
)
def test_bundled_window_counts_match_sliding_counts(occurrences, windows, bundle):
    counts_df = occurrences.selectExpr("*", "1 AS cnt", "bigint(NULL) AS closed_until")
    bundled_df = window_counts(counts_df, windows, bundle)
    assert rows(bundled_df) == rows(counts.sliding_counts(occurrences, windows))


def test_quoted_tweet_is_counted_in_windows_of_quoting_tweet(spark):
    first_tweet = tweet(5.207, "@Host", "#Gala")
    quoted = json.loads(tweet(5.207, "@Studio", "#Gala", "#writing", "#Stage", "#chat"))
    later_tweets = [
        tweet(157.302, "#film", quoted_status=quoted),
        tweet(157.302, "#Gala"),
    ]
    archive_df = make_archive_df(
        spark, [(0, document) for document in (first_tweet, *later_tweets)]
    )
    count_rows = rows(
        counts.sliding_counts(tweets.occurrences(tweets.archived_tweets(archive_df)))
    )
    assert (len(count_rows), sum(count for *_, count in count_rows)) == (435, 9 * 60)
    gala_counts = [count for _, entity, count in count_rows if entity == "#gala"]
    assert gala_counts == [1] * 15 + [3] * 45 + [2] * 15


def test_occurrence_on_window_boundary_belongs_to_later_windows(spark):
    boundary_df = make_occurrence_df(spark, [(10, "#a")])
    assert rows(counts.sliding_counts(boundary_df)) == [
        (end, "#a", 1) for end in range(20, 611, 10)
    ]
    assert rows(counts.tumbling_counts(boundary_df)) == [(20, "#a", 1)]


def test_cutoff_is_inclusive(spark):
    occurrences_df = make_occurrence_df(
        spark, [(-10.001, "#a"), (-10, "#a"), (0, "#a")]
    )
    assert rows(counts.sliding_counts_from_cutoff(occurrences_df, at(590))) == [
        (590, "#a", 2),
        (600, "#a", 1),
    ]


def test_window_with_only_stop_listed_entities_has_no_leaderboard(spark):
    occurrences_df = make_occurrence_df(
        spark, [(0, "#stop"), (10, "#stop"), (10, "#a")]
    )
    ranked_df = leaderboards.top_entities(
        occurrences_df, TermList("#Stop"), Windows.fixed(10)
    )
    assert rows(leaderboards.board_lines(ranked_df)) == [
        (20, "2024-10-19T22:00:20.000Z,#a,1")
    ]


@pytest.mark.parametrize(("size", "slide"), [(10, 0), (10, 11), (-10, -10)])
def test_rejects_invalid_window_specs(size, slide):
    with pytest.raises(ValueError):
        Windows(size, slide)
