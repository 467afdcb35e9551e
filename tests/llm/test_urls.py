"""Tests for URL parsing, rule matching and the trained classifier. All URLs are synthetic."""

import math
import re
from collections import Counter
from dataclasses import replace

import pytest

from tagtide.llm import urls
from tagtide.llm.queries import URL_RULES, url_verdicts
from tagtide.llm.url_examples import (
    ABUSE_SIGNALS,
    generate_example_rows,
    create_synthetic_labels,
)
from tests.builders import column, make_df, rows
from tests.llm.corpora import generate_text, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"


def host_of(example):
    return example["url"].split("/")[2]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = make_df(
        spark, LABELLED_URLS_SCHEMA, [(None, True), ("https://a.test/", None)]
    )
    train_df = create_synthetic_labels(spark).drop("flaw")
    return urls.train_url_model(
        with_conflicting_columns(
            train_df.union(edge_cases_df).union(train_df), "label features"
        )
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return urls.train_url_model(make_df(spark, LABELLED_URLS_SCHEMA, []))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/#/x": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, enumerate(expected)), untrained, URL_RULES
    )
    assert [row[2:6] for row in rows(classified_df)] == list(expected.values())


def test_block_rule_overrides_allow_rule_of_equal_length(spark, untrained):
    rules = [urls.UrlRule("allow", "a.test", "/"), urls.UrlRule("block", "test", "/x/")]
    classified_df = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/x/")]), untrained, rules
    )
    assert rows(classified_df.select("rule", "verdict")) == [("test/x/", "block")]


def test_entropy_is_in_bits_per_character(spark):
    texts = make_df(spark, "text string", [("",), ("aaa",), ("abab",), ("aab😀",)])
    assert column(texts.select(urls.entropy(texts["text"]))) == pytest.approx(
        [0, 0, 1, 1.5]
    )


def test_detects_every_abuse_signal_on_held_out_hosts(spark, model):
    training_hosts = set(map(host_of, generate_example_rows(4000)))
    held_out = [
        tuple(row.values())
        for row in generate_example_rows(3000, 1)
        if host_of(row) not in training_hosts
    ]
    classified_df = urls.classify_urls(
        make_df(spark, f"{LABELLED_URLS_SCHEMA}, flaw string", held_out), model
    )
    counts = Counter(rows(classified_df.select("flaw", "verdict")))
    for signal in ABUSE_SIGNALS:
        assert counts[signal, "block"] > 9 * counts[signal, "allow"]
    assert counts[None, "block"] <= 0.02 * sum(
        counts[signal, "block"] for signal in ABUSE_SIGNALS
    )
    assert model.trees.featureImportances.toArray().max() < 0.5


def test_classifies_hosts_by_keywords_not_hyphens(spark, model):
    hosts = ["city-library.example.org", "my-bakery.example.com"]
    hosts += ["casino.example.com", "porn.example.com"]
    pages = make_df(
        spark, PAGES_SCHEMA, enumerate(f"https://{host}/en/12" for host in hosts)
    )
    assert [row[5] for row in rows(urls.classify_urls(pages, model))] == [
        "allow"
    ] * 2 + ["block"] * 2


def reference_features(url, model, suffix_counts):
    host, path, query = re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)", url).groups()
    name, _, suffix = host.rpartition(".")
    words, (total, blocked) = re.sub("[^a-z]+", ".", f".{name}."), suffix_counts.get(
        suffix, (0, 0)
    )
    _, dot, extension = path.rpartition("/")[2].rpartition(".")

    def count_parts(text, separator):
        return sum(map(bool, text.split(separator)))

    def char_ratio(text, chars):
        return sum(char in chars for char in text) / len(text)

    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    return [
        *map(len, (url, host, path, query)),
        *(count_parts(host, "."), count_parts(path, "/")),
        *(
            char_ratio(url, "0123456789"),
            char_ratio(host, "0123456789"),
            char_ratio(host, "aeiou"),
        ),
        *(
            host.count("-"),
            entropy(url),
            entropy(host),
            count_parts(query, "&"),
            url.count("%"),
        ),
        *(len(suffix), len(dot and extension)),
        *(math.log1p(total), (blocked + 20 * model.base_rate) / (total + 20)),
        sum(marker in words for marker in model.markers),
    ]


def predict_with_tree(node, features):
    while node.numDescendants():
        split = node.split()
        is_left = features[split.featureIndex()] <= split.threshold()
        node = node.leftChild() if is_left else node.rightChild()
    return node.prediction()


def test_features_and_scores_match_python_reference(spark, model):
    sample_urls = [row["url"] for row in generate_example_rows(16, 2)] + [
        "http://a.b-c.unknown/x.y/z#?&"
    ]
    pages = make_df(spark, PAGES_SCHEMA, enumerate(sample_urls))
    suffix_counts = {suffix: counts for suffix, *counts in rows(model.suffixes)}
    vectors = dict(
        model.with_features(pages, "page_id").select("page_id", "features").collect()
    )
    roots = [tree._java_obj.rootNode() for tree in model.trees.trees]
    weighted_trees = list(zip(roots, model.trees.treeWeights))
    for page_id, url, *_, score in rows(urls.classify_urls(pages, model)):
        features = reference_features(url, model, suffix_counts)
        assert list(vectors[page_id]) == pytest.approx(features)
        margin = sum(
            predict_with_tree(root, features) * weight
            for root, weight in weighted_trees
        )
        assert score == pytest.approx(1 / (1 + math.exp(-2 * margin)))


def test_score_at_threshold_is_blocked(spark, untrained):
    classified_df = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "")]), replace(untrained, base_rate=0.5)
    )
    assert rows(classified_df.select("verdict", "block_score")) == [("block", 0.5)]


def test_scores_malformed_long_and_duplicate_urls_and_preserves_columns(spark, model):
    values = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "http://a.test/" + generate_text(0, 20_000)),
        (3, "://"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, values), "features suffix page verdict host"
    )
    classified_df = urls.classify_urls(pages, model).filter(
        "block_score BETWEEN 0 AND 1"
    )
    assert (
        rows(classified_df.select("features", "suffix", "page")) == [("other",) * 3] * 5
    )
    assert set(column(classified_df.select("verdict"))) <= {"allow", "block"}
    assert rows(urls.classify_urls(make_df(spark, PAGES_SCHEMA, []), model)) == []


def test_custom_labels_with_single_class_predict_that_class(spark, tmp_path):
    pages = make_df(
        spark, PAGES_SCHEMA, [(1, "http://museum.test/"), (2, "http://roads.test/map")]
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    labels = make_df(spark, LABELLED_URLS_SCHEMA, [("http://a.test/", True)])
    labels.write.parquet(str(tmp_path / "url_labels.parquet"))
    assert column(url_verdicts(spark, str(tmp_path)).select("verdict")) == [
        "block",
        "block",
    ]
