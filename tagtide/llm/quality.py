"""Filter out low-quality documents with a short-circuit cascade of rules.

Each rule is timed on a sample, and the rules are ordered by how many of the sample's remaining
documents they reject per second. The cascade is a `CASE WHEN` chain, so evaluation stops at the
first rule that rejects a document, and metrics shared by several rules are computed only once.
Only built-in expressions are used, and the documents are not shuffled.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tagtide.frames import cached
from tagtide.llm.columns import count_matches, let, null_to_empty, extract_matches

REPEAT_NGRAM_SIZE = 5
SAMPLE_SIZE = 1000
_MIN_TIMING_SECONDS = 0.001

Metrics = Mapping[str, Column]


def _count_non_matching_chars(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _map_ngrams(
    words: Column, func: Callable[[list[Column], Column], Column]
) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    return transform(
        starts,
        lambda start: func(
            [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)], start
        ),
    )


def _repeated_ngram_starts(ordered: Column) -> Column:
    def is_repeated(ngram: Column, i: Column) -> Column:
        prev_words = get(ordered, i - 1)["words"]
        next_words = get(ordered, i + 1)["words"]
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    word_counts = transform(
        starts,
        lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE)),
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram. The sort is skipped if all n-gram hashes are distinct."""
    hashes = _map_ngrams(words, lambda ngram, start: xxhash64(*ngram))
    ngrams = _map_ngrams(
        words,
        lambda ngram, start: struct(
            concat_ws(" ", *ngram).alias("words"), start.alias("start")
        ),
    )
    num_covered = let(
        let(sort_array(ngrams), _repeated_ngram_starts), _count_covered_words
    )
    return (
        when(size(words) <= REPEAT_NGRAM_SIZE, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(num_covered)
    )


def build_text_metrics(text: Column | str) -> dict[str, Column]:
    """Build the text metric expressions available to rules. Unused metrics are never evaluated."""
    text = null_to_empty(text)
    metrics = {
        "n_words": count_matches(text),
        "word_chars": _count_non_matching_chars(text, r"\s+"),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_digits": count_matches(text, "[0-9]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_lines": size(_non_blank_lines(text)),
        "n_dup_lines": _count_duplicates(_non_blank_lines(text)),
        "n_repeat_words": let(extract_matches(text), _count_repeated_ngram_words),
    }
    return {name: value.cast("long") for name, value in metrics.items()}


@dataclass(frozen=True)
class Rule:
    """A named predicate on text metrics that rejects a text when true. Null does not reject."""

    name: str
    rejects: Callable[[Metrics], Column]

    @property
    def needs(self) -> list[str]:
        """Names of the metrics that the predicate depends on."""
        accessed = defaultdict(lambda: lit(0))
        self.rejects(accessed)
        return list(accessed)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("numbers", lambda m: 2 * m["n_digits"] > m["word_chars"]),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the full sample, and the number of sample rows it was first to reject."""

    rule: Rule
    seconds: float
    rejected: int


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by the number of remaining documents they reject per second.

    `outcomes` maps per-rule rejection flags to document counts, so a rule gets no credit for documents
    rejected by an earlier one. Rules with no additional rejections come last, cheapest first.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        gains = {
            i: sum(n for flags, n in outcomes.items() if flags[i]) for i in remaining
        }
        _, _, best = min((-gains[i] / seconds[i], seconds[i], i) for i in remaining)
        steps.append(CascadeStep(rules[best], seconds[best], gains[best]))
        remaining.remove(best)
        outcomes = {flags: n for flags, n in outcomes.items() if not flags[best]}
    return steps


def _with_metrics(docs: DataFrame, names: Sequence[str]) -> tuple[DataFrame, Metrics]:
    metrics = build_text_metrics("text")
    docs_with_metrics = docs.withColumns({name: metrics[name] for name in names})
    return docs_with_metrics, metrics | {name: col(name) for name in names}


def _time_expression(sample: DataFrame, expr: Column) -> float:
    writer = sample.select(expr).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    precomputed: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[CascadeStep]:
    """Order rules by their rejections per second on at most `sample_size` full texts.

    Metrics in `precomputed` are computed for all documents anyway, so rule timings exclude them.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select("text").sample(fraction, seed=0).limit(sample_size)
    sample, metrics = _with_metrics(texts, precomputed)
    predicates = [rule.rejects(metrics).eqNullSafe(True) for rule in rules]
    with cached(sample):
        outcomes = sample.groupBy(array(*predicates)).count().collect()
        overhead = _time_expression(sample, octet_length("text"))
        seconds = [
            max(_time_expression(sample, predicate) - overhead, _MIN_TIMING_SECONDS)
            for predicate in predicates
        ]
    return order_rules(rules, seconds, {tuple(flags): n for flags, n in outcomes})


def first_rejection(
    steps: Sequence[CascadeStep], metrics: Metrics, precomputed: Sequence[str] = ()
) -> Column:
    """Return the name of the first rule that rejects, or null. Later rules are not evaluated.

    A metric shared by several rules is computed once, on first use, unless it is in `precomputed`.
    """
    if not steps:
        return lit(None).cast("string")
    rule, later_steps = steps[0].rule, steps[1:]
    needed_later = {
        name for step in later_steps for name in step.rule.needs
    }.difference(precomputed)
    if name := next((name for name in rule.needs if name in needed_later), None):
        return let(
            metrics[name],
            lambda value: first_rejection(
                steps, {**metrics, name: value}, [*precomputed, name]
            ),
        )
    later_rejection = first_rejection(later_steps, metrics, precomputed)
    return when(rule.rejects(metrics), rule.name).otherwise(later_rejection)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics named in `report` to rows with a `text` column.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    empty input produces no rows. Null text is treated as empty: its metrics are 0 and it is too short.
    A value exactly at a threshold passes. Other columns may be null and are preserved unless
    overwritten by an output column of the same name. Timings only affect rule order: `kept` never
    depends on them, but `rejected_by` may name any of the rules that reject a text.
    """
    docs_with_metrics, metrics = _with_metrics(docs, report)
    steps = plan_cascade(docs, rules, report, sample_size)
    evaluated = docs_with_metrics.withColumn(
        "rejected_by", first_rejection(steps, metrics, report)
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, leaving all columns unchanged."""
    steps = plan_cascade(docs, rules, sample_size=sample_size)
    return docs.filter(first_rejection(steps, build_text_metrics("text")).isNull())
