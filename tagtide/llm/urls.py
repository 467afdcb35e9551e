"""Filter URLs by explicit rules, and by gradient-boosted trees where no rule fits.

The trees see only how a URL is spelled, and how its suffix and the letter sequences of its host
have fared among the labelled URLs. The features are built-in expressions, and the model runs in
the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tagtide.frames import broadcast_if_small, checkpoint
from tagtide.llm.columns import ascii_lower, count_matches, let, null_to_empty
from tagtide.llm.tables import bounded_sample

TRAINING_URLS = 50_000
MAX_MARKERS = 512
_PRIOR_URLS = 20
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A marker is four letters that are in the names of at least eight hosts, 95% of them blocked.
_MARKER_LETTERS = 4
_MARKER_HOSTS = 8
_MARKER_PURITY = 0.95


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty for a null URL or one without `://`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with `path` on `host` and on all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is written, such as `example.net/en/`."""
        return self.host + self.path


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """`(name, verdict)` of the longest rule that fits. Of equally long ones, a block wins."""
    found = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name)
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        found = found.when(fits, outcome)
    return found


def entropy(text: Column) -> Column:
    """The bits per character of a text's own character frequencies; 0 for the empty text."""

    def of_sorted(chars: Column) -> Column:
        def of_runs(ends: Column) -> Column:
            shares = transform(
                ends,
                lambda end, at: (end - coalesce(get(ends, at - 1), lit(0))) / total,
            )
            return aggregate(shares, lit(0.0), lambda bits, p: bits - p * log2(p))

        total = size(chars)
        last = transform(
            chars, lambda c, at: when(~c.eqNullSafe(get(chars, at + 1)), at + 1)
        )
        return let(F.filter(last, lambda end: end.isNotNull()), of_runs)

    return let(sort_array(split(text, "")), of_sorted)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a non-null URL is spelled."""
    query = regexp_extract(url, _URL_PARTS_PATTERN, 3)

    def share(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": share(url, "[0-9]"),
        "host_digit_ratio": share(host, "[0-9]"),
        "host_vowel_ratio": share(host, "[aeiou]"),
        "host_hyphens": count_matches(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": length(substring_index(host, ".", -1)),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _parse_urls(rows: DataFrame, *others: Column | str) -> DataFrame:
    url = null_to_empty("url")
    parts = rows.select(
        *others,
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parts.withColumn("suffix", substring_index("host", ".", -1))


def _host_ngrams(host: Column) -> Column:
    """The distinct short runs of a host without its suffix, where a dot ends each word."""
    name = concat(lit("."), regexp_replace(host, r"\.[^.]*\z", ""), lit("."))
    words = regexp_replace(name, "[^a-z]+", ".")
    return array_distinct(
        regexp_extract_all(words, lit(f"(?=(.{{{_MARKER_LETTERS}}}))"), 1)
    )


def _find_marker_ngrams(examples: DataFrame) -> tuple[str, ...]:
    """The commonest letter sequences that are next to unknown outside blocked hosts."""
    hosts = examples.groupBy("host").agg(F.min("label").alias("label"))
    sequences = hosts.select(
        "label", explode(_host_ngrams(col("host"))).alias("letters")
    )
    counted = sequences.groupBy("letters").agg(
        expr("count(*) hosts"), expr("avg(label) rate")
    )
    telling = counted.filter(f"hosts >= {_MARKER_HOSTS} AND rate >= {_MARKER_PURITY}")
    commonest = telling.orderBy(desc("hosts"), "letters").take(MAX_MARKERS)
    return tuple(row.letters for row in commonest)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the statistics they use. Without trees, all URLs get the base rate."""

    suffixes: DataFrame
    base_rate: float
    markers: tuple[str, ...] = ()
    trees: GBTClassificationModel | None = None

    def features(self) -> dict[str, Column]:
        """What the trees see of a parsed URL that has been joined with its suffix's counts."""
        seen = zeroifnull("suffix_urls")
        blocked = zeroifnull("suffix_blocked")
        marked = F.filter(
            _host_ngrams(col("host")), lambda run: run.isin(*self.markers)
        )
        return lexical_features(col("url"), col("host"), col("path")) | {
            "suffix_urls": log1p(seen),
            "suffix_rate": (blocked + _PRIOR_URLS * self.base_rate)
            / (seen + _PRIOR_URLS),
            "host_markers": size(marked),
        }

    def with_features(self, rows: DataFrame, *others: Column | str) -> DataFrame:
        """The other columns, the parts of each `url` and the vector of its `features`."""
        values = (value.cast("double") for value in self.features().values())
        parsed = _parse_urls(rows, *others).join(self.suffixes, "suffix", "left")
        return parsed.withColumn("features", array_to_vector(array(*values)))


def train_url_model(
    labelled: DataFrame, max_urls: int = TRAINING_URLS, trees: int = 20, depth: int = 5
) -> UrlModel:
    """Fit trees to at most `max_urls` of the rows `(url, blocked)`, chosen by their hash.

    The statistics cover all labelled URLs. Rows with a null are ignored and repeated rows count
    once. With a single class the model always gives that class, and without any rows it allows.
    """
    examples = labelled.select(
        "url", col("blocked").cast("boolean").cast("int").alias("label")
    )
    examples = checkpoint(_parse_urls(examples.dropna().distinct(), "label"))
    suffixes = broadcast_if_small(
        examples.groupBy("suffix").agg(
            count("*").alias("suffix_urls"), F.sum("label").alias("suffix_blocked")
        )
    )
    base_rate = (
        suffixes.agg(F.sum("suffix_blocked") / F.sum("suffix_urls")).first()[0] or 0.0
    )
    if base_rate in (0, 1):
        return UrlModel(suffixes, base_rate)
    model = UrlModel(suffixes, base_rate, _find_marker_ngrams(examples))
    sample = model.with_features(
        bounded_sample(examples, max_urls, "url", "label"), "label"
    )
    # The trees' split points depend on the order of the rows, so the bounded sample gets just one.
    ordered = sample.repartition(1).sortWithinPartitions("url", "label")
    learner = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return replace(
        model, trees=learner.fit(checkpoint(ordered.select("features", "label")))
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` to rows with a `url`.

    The longest rule that fits decides, and a block if two are equally long. Otherwise `rule` is
    null, and the URL is blocked if the model's score reaches the threshold. A null URL counts as
    empty; like one without `://` it has an empty host and path. Every row is judged by itself on
    its whole URL, and an empty table gives no rows. Other columns may be null and are passed on,
    unless a result of the same name replaces them.
    """
    others = pages.drop("host", "path", "rule", "verdict", "block_score")
    rows = model.with_features(others, struct("*").alias("page"))
    score = lit(model.base_rate)
    if model.trees is not None:
        rows = model.trees.transform(rows)
        score = vector_to_array(col("probability"))[1]
    rule = _match_longest_rule(col("host"), col("path"), rules)
    scored = rows.select(
        "page", "host", "path", rule.alias("rule"), score.alias("block_score")
    )
    learned = when(col("block_score") >= threshold, "block").otherwise("allow")
    verdict = coalesce("rule.verdict", learned).alias("verdict")
    name = col("rule.name").alias("rule")
    return scored.select("page.*", "host", "path", name, verdict, "block_score")
