"""Tests for sketch error bounds, on inputs large enough that the sketches are approximate."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tagtide.functions.windows import Windows
from tagtide.operators import counts, sketches
from tagtide.plans.event import EventDataset
from tagtide.plans.sketches import queries
from tests.builders import make_df, rows


@pytest.fixture(scope="module")
def occurrences(spark):
    """Generate three hours of skewed data: one hot entity, a power law and a long uniform tail."""
    return (
        spark.range(600_000)
        .selectExpr(
            "timestamp_seconds(pmod(hash(id, 1), 10800)) AS ts",
            "concat('#', if(id % 4 = 0, id, 1000000 div (1 + pmod(hash(id, 2), 1000000)))) entity",
            "nullif(concat('u', pmod(hash(id, 3), 150000)), 'u0') AS author",
        )
        .checkpoint()
    )


@pytest.fixture(scope="module")
def table(occurrences):
    hourly = occurrences.selectExpr(
        "unix_seconds(ts) div 3600 AS hour", "entity", "author"
    )
    return hourly.toArrow().to_pandas()


def to_hourly_pandas(df):
    return (
        df.selectExpr("unix_seconds(hour_start) div 3600 AS hour", "*")
        .toArrow()
        .to_pandas()
    )


def assert_close(estimates, exact):
    assert len(estimates) > 0
    assert (np.abs(estimates - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_hourly_and_cumulative_reach(occurrences, table):
    reach = to_hourly_pandas(
        sketches.reach(sketches.build_hourly_author_sketches(occurrences))
    )
    reach = reach.set_index(["entity", "hour"]).sort_index()
    reference = table.dropna().sort_values("hour")
    reference = reference.assign(
        is_new=~reference.duplicated(["entity", "author"])
    ).groupby(["entity", "hour"])
    assert_close(reach.authors, reference.author.nunique())
    assert_close(
        reach.authors_so_far, reference.is_new.sum().groupby("entity").cumsum()
    )


def test_heavy_hitters_include_frequent_and_exclude_rare_entities(occurrences, table):
    heavy_hitters = to_hourly_pandas(
        sketches.find_heavy_hitters(occurrences)
    ).set_index(["hour", "entity"])
    exact = table.groupby(["hour", "entity"]).size()
    totals = table.groupby("hour").size()
    share = exact / totals
    assert (
        set(share.index[share >= 0.01])
        <= set(heavy_hitters.index)
        <= set(share.index[share >= 0.005])
    )
    assert (
        (heavy_hitters.estimate - exact[heavy_hitters.index]).abs()
        <= heavy_hitters.hour_total / 200
    ).all()
    assert heavy_hitters.hour_total.groupby("hour").max().equals(totals)


def test_count_min_never_underestimates_and_has_bounded_size(occurrences, table):
    sketch = sketches.build_count_min_sketch(occurrences).checkpoint()
    keys_df = occurrences.selectExpr(
        "explode(array(entity, entity || 'X')) AS entity"
    ).distinct()
    estimates = (
        sketches.estimate_counts(keys_df, sketch)
        .toArrow()
        .to_pandas()
        .set_index("entity")
    )
    overcount = estimates.estimate.sub(table.entity.value_counts(), fill_value=0)
    assert overcount.min() >= 0 and (overcount <= len(table) / 10_000).mean() >= 0.99
    assert sketch.count() <= sketches.COUNT_MIN_WIDTH * sketches.COUNT_MIN_DEPTH


def test_delay_percentiles_are_within_rank_error(spark):
    tweets = spark.range(200_000).selectExpr(
        "timestamp_seconds(1000) AS arrived_at",
        "timestamp_millis(1000500 - id * 7919 % 200000) AS ts",
    )
    for row in sketches.estimate_delay_percentiles(tweets).collect():
        assert row.tweets == 200_000
        assert row.delay_ms + 500 == pytest.approx(row.pct * 2000, abs=400)


def test_distinct_entities_per_window(occurrences):
    windows = Windows(1800, 300)
    exact = counts.sliding_counts(occurrences, windows).groupBy("window_end")
    exact = exact.agg(F.sum("cnt").alias("true_cnt"), count("*").alias("true_entities"))
    estimates = sketches.estimate_distinct_per_window(occurrences, windows)
    joined = estimates.join(exact, "window_end", "full").toPandas()
    assert joined.cnt.equals(joined.true_cnt)
    assert_close(joined.entities, joined.true_entities)


def test_audience_overlap(spark, occurrences, table):
    entities_df = make_df(
        spark,
        "entity string",
        [(name,) for name in ("#1", "#2", "#2", "#50", "#none", None)],
    )
    overlaps = sketches.estimate_audience_overlap(occurrences, entities_df).collect()
    assert sorted(row[:2] for row in overlaps) == [
        ("#1", "#2"),
        ("#1", "#50"),
        ("#2", "#50"),
    ]
    for row in overlaps:
        a, b = (set(table.author[table.entity == name].dropna()) for name in row[:2])
        assert row[2:] == pytest.approx((len(a | b), len(a & b)), abs=0.05 * len(a | b))


def test_audience_overlap_supports_many_entities(spark):
    df = spark.range(1001).selectExpr(
        "concat('#', id) AS entity", "string(id % 2) AS author"
    )
    overlaps = (
        sketches.estimate_audience_overlap(df, df).groupBy("shared_authors").count()
    )
    assert rows(overlaps) == [(0, 500 * 501), (1, 500 * 500)]


@pytest.fixture(scope="module")
def recorded_uses(spark, recorded):
    occurrences_pdf = EventDataset(spark, recorded).occurrences().toArrow().to_pandas()
    return occurrences_pdf.assign(hour_start=occurrences_pdf.ts.dt.floor("h"))


def collect_estimates(spark, recorded, query, *keys):
    return query(spark, recorded).toArrow().to_pandas().set_index(list(keys))


def test_recorded_reach_and_overlaps_are_within_tolerance(
    spark, recorded, recorded_uses
):
    with_author = recorded_uses.dropna(subset="author")
    reach = collect_estimates(
        spark, recorded, queries.approx_entity_reach, "entity", "hour_start"
    )
    exact = with_author.groupby(["entity", "hour_start"]).author.nunique()
    assert reach.authors.to_dict() == pytest.approx(exact.to_dict(), rel=0.05)
    authors = with_author.groupby("entity").author.agg(set)
    overlaps = collect_estimates(
        spark, recorded, queries.approx_audience_overlap, "entity_a", "entity_b"
    )
    exact_overlaps = [len(authors[a] & authors[b]) for a, b in overlaps.index]
    assert list(overlaps.shared_authors) == exact_overlaps


def test_recorded_heavy_hitters_and_distinct_counts_are_within_tolerance(
    spark, recorded, recorded_uses
):
    event = EventDataset(spark, recorded)
    filtered = recorded_uses[~recorded_uses.entity.isin(event.term_list("stop").terms)]
    shares = filtered.groupby("hour_start").entity.value_counts(normalize=True)
    heavy_hitters = collect_estimates(
        spark, recorded, queries.approx_top_entities, "hour_start", "entity"
    )
    assert set(shares[shares >= 0.01].index) <= set(heavy_hitters.index)
    assert (shares[heavy_hitters.index] > 0.005).all()
    estimates = queries.approx_window_entities(spark, recorded).select(
        "window_end", "entities"
    )
    exact = counts.sliding_counts(event.occurrences()).groupBy("window_end").count()
    assert dict(rows(estimates)) == pytest.approx(dict(rows(exact)), rel=0.05)


def test_recorded_frequencies_and_delays_are_within_tolerance(spark, recorded):
    tweets = EventDataset(spark, recorded).topic_tweets()[
        "entities", "ts", "arrived_at"
    ]
    tweets = tweets.toArrow().to_pandas()
    totals = collect_estimates(
        spark, recorded, queries.approx_entity_frequency, "entity"
    ).estimate
    exact = tweets.entities.explode().value_counts().reindex(totals.index, fill_value=0)
    assert (totals - exact).between(0, 1).all()
    delays = (tweets.arrived_at.dt.floor("ms") - tweets.ts) // timedelta(milliseconds=1)
    quantiles = collect_estimates(
        spark, recorded, queries.approx_lateness_quantiles, "hour_start", "pct"
    )
    for (hour, percent), delay in quantiles.delay_ms.items():
        hour_delays = delays[tweets.arrived_at.dt.floor("h") == hour]
        assert (
            (hour_delays < delay).mean() - 0.01
            <= percent / 100
            <= (hour_delays <= delay).mean() + 0.01
        )
