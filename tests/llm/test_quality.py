"""Tests for the quality filter cascade: metrics, verdicts and rule ordering."""

import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error

from tagtide.llm import quality
from tagtide.llm.quality import Rule, CascadeStep
from tests.builders import column, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    split,
    with_conflicting_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "# "], k=size))
        for size in range(80)
    ]
    long_text = (
        f"{generate_text(1, 7)} {generate_text(2, 60_000)} {generate_text(1, 7)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        long_text,
        "a a a a a",
        "a a a a a a",
        "x\r\nx\nx \nx\n \n ",
    ]
    verdicts_df = quality.evaluate_quality(
        documents(spark, enumerate(texts)), report=METRIC_COLUMNS
    )
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(verdicts_df.select("doc_id", *METRIC_COLUMNS)) == expected
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts_df))


def test_rules_reject_violations_and_accept_values_at_threshold(spark):
    rule_by_text = {
        generate_text(1, 9): "too_short",
        generate_text(1, 10): None,
        f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}": "repetitive",
        f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}": None,
        generate_text(4, 20) + "######": "symbols",
        generate_text(4, 20) + "#####": None,
        " ".join("abcdefghijkl"): "word_length",
        "\n".join([generate_text(5, 40), *["menu"] * 5]): "repeated_lines",
        generate_text(6, 20).upper(): "shouting",
        " ".join(map(str, range(100, 120))): "numbers",
    }
    verdicts_df = quality.evaluate_quality(documents(spark, enumerate(rule_by_text)))
    expected = [
        (doc_id, rule, rule is None)
        for doc_id, rule in enumerate(rule_by_text.values())
    ]
    assert rows(verdicts_df.select("doc_id", "rejected_by", "kept")) == expected


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [Rule(name, None) for name in ("slow", "best", "shadowed", "rare", "idle")]
    outcome_counts = {
        (True, True, True, False, False): 50,
        (True, False, False, False, False): 30,
        (False, False, False, True, False): 5,
    }
    steps = quality.order_rules(rules, [10, 1, 2, 1, 1], outcome_counts)
    expected = [("best", 50), ("rare", 5), ("slow", 30), ("idle", 0), ("shadowed", 0)]
    assert [(step.rule.name, step.rejected) for step in steps] == expected


def test_first_rule_is_chosen_from_sampled_data(spark):
    uppercase_df = documents(
        spark, [(doc_id, generate_text(doc_id, 30).upper()) for doc_id in range(50)]
    )
    first_step = quality.plan_cascade(uppercase_df, sample_size=20)[0]
    assert first_step.rule.name == "shouting" and 0 < first_step.rejected <= 20


def test_cascade_short_circuits_after_first_rejection(spark):
    failing_rule = Rule(
        "failing", lambda metrics: raise_error("evaluated").cast("boolean")
    )
    steps = [CascadeStep(quality.TOO_SHORT, 1, 1), CascadeStep(failing_rule, 1, 0)]
    verdict = quality.first_rejection(steps, quality.build_text_metrics("text"))
    assert column(documents(spark, [(1, "short")]).repartition(1).select(verdict)) == [
        "too_short"
    ]


def test_shared_metric_is_computed_lazily_and_only_once(spark):
    metrics = quality.build_text_metrics("text") | {
        "costly": raise_error("evaluated").cast("long")
    }
    min_rule = Rule("few", lambda m: m["costly"] < 1)
    max_rule = Rule("many", lambda m: m["costly"] > 9)
    steps = [
        CascadeStep(rule, 1, 0) for rule in (quality.TOO_SHORT, min_rule, max_rule)
    ]
    docs_df = documents(spark, [(1, "short")]).repartition(1)
    verdicts_df = docs_df.select(quality.first_rejection(steps, metrics).alias("rule"))
    assert get_executed_plan(verdicts_df).count("raise_error") == 1
    assert column(verdicts_df) == ["too_short"]


def test_filtering_preserves_null_ids_duplicate_rows_and_conflicting_columns(spark):
    valid_text = generate_text(0, 30)
    docs_df = documents(
        spark,
        [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
    )
    docs_df = with_conflicting_columns(docs_df, "kept n_words")
    expected = [(doc_id, valid_text, "other", "other") for doc_id in (1, 1, None)]
    assert rows(quality.drop_low_quality(docs_df)) == expected
    verdicts_df = quality.evaluate_quality(docs_df, [quality.TOO_SHORT], ["n_words"])
    assert (
        rows(verdicts_df.select("n_words", "kept"))
        == [(0, False)] * 2 + [(30, True)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(quality.evaluate_quality(documents(spark, []))) == []
