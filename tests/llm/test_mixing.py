"""Tests for per-source mixing targets and balanced sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tagtide.llm import mixing
from tests.builders import make_df, rows
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "sizes", [[5] * 9, [0] * 9, [90] + [3] * 8, [1, 2, 3, 5, 8, 9, 9, 34, 0]]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probs = np.array(sizes), np.linspace(0.1, 0.8, 9)
    samples = np.array(
        [
            mixing.run_flight_phase(probs, sizes, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    np.testing.assert_allclose(samples.sum(axis=1), probs.sum())
    np.testing.assert_allclose(samples @ sizes, probs @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.05)


def test_landing_phase_minimises_word_count_error():
    assert mixing.run_landing_phase(
        np.array([1, 0.6, 0.6]), np.array([9, 10, 100])
    ).tolist() == [1, 0, 1]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        "source string",
        [(source,) for source in ("é", None, "a", "Z", "a", "😀", "")],
    )
    expected = [("", 5), ("Z", 2), ("a", 1), ("é", 5), ("😀", 2), (None, 1)]
    assert rows(mixing.assign_cyclic_weights(docs_df, (5, 2, 1))) == expected


def test_shortfall_from_small_sources_is_redistributed(spark):
    sizes = {"tiny": 10, "small": 100, "large": 880, None: 0, "unweighted": 10}
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, source, "w " * size or None) for source, size in sizes.items()],
    )
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("tiny", 5), ("small", 2), ("large", 1), (None, 1)]
    )
    assert rows(mixing.plan_mix(docs_df, weights_df).drop("doc_id", "size")) == [
        ("large", 880, 670, 1),
        ("small", 100, 300, 3),
        ("tiny", 10, 30, 3),
        ("unweighted", 10, 0, 0),
        (None, 0, 0, 0),
    ]


def test_targets_match_iterative_redistribution(spark):
    rng, sizes = random.Random(4), Counter()
    docs = [
        (doc_id, f"s{int(rng.expovariate(0.4)):02d}", rng.randrange(200))
        for doc_id in range(900)
    ]
    docs.append((900, "s00", 30_000))
    for _, source, size in docs:
        sizes[source] += size
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, iterations = {}, 0
    while weights:
        share = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            src: 3 * sizes[src]
            for src in weights
            if share * weights[src] > 3 * sizes[src]
        }
        targets |= capped or {src: share * weight for src, weight in weights.items()}
        weights, iterations = {
            src: weights[src] for src in weights.keys() - targets
        }, iterations + 1
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, source, "w " * size) for doc_id, source, size in docs],
    )
    plan_df = mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert iterations > 2 and dict(rows(plan_df["source", "target"])) == pytest.approx(
        targets
    )


def test_multi_lane_source_is_balanced_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "cold", None], [6, 3, 1], k=1500)
    records = [
        (i, source, "w " * int(rng.lognormvariate(3, 1)))
        for i, source in enumerate(sources)
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, records)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("hot", 2), ("cold", 2), (None, 1)])
    plan_df = mixing.plan_mix(docs_df, weights_df, lane_size=32)
    assert rows(plan_df) == rows(
        mixing.plan_mix(docs_df.repartition(7), weights_df, lane_size=32)
    )
    plan_pdf = plan_df.toArrow().to_pandas()
    assert len(plan_pdf) == 1500
    for _, group in plan_pdf.groupby("source", dropna=False):
        expected_copies = group.target / group.source_size
        assert ((group.copies - expected_copies).abs() < 1).all()
        assert abs((group.copies - expected_copies).sum()) <= 2
        assert group.copies @ group["size"] == pytest.approx(
            group.target.max(), rel=0.005
        )


def test_source_meets_target_when_one_document_dominates_its_lane(spark):
    sizes = [5000, *(10 + i % 40 for i in range(900))]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(i, "a", "w " * size) for i, size in enumerate(sizes)]
    )
    plan_df = mixing.plan_mix(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1)]), budget=0.6, lane_size=32
    )
    sampled_words = plan_df.selectExpr("sum(size * copies)").first()[0]
    assert sampled_words == pytest.approx(0.6 * sum(sizes), abs=25)


def test_apply_mix_plan_replicates_rows_with_nulls_duplicates_and_conflicting_columns(
    spark,
):
    records = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, "x y"),
        (2, "a", None),
        (3, "b", "w " * 4),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records), "copies size row weight name"
    )
    plan_df = mixing.plan_mix(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1), (None, 1), ("b", 0)])
    )
    mixed_df = mixing.apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df)) == Counter(
        (*row, *["other"] * 5) for row in records[:4] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    plan_df = mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert rows(plan_df) == rows(mixing.apply_mix_plan(docs_df, plan_df)) == []
