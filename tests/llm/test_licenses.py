"""Tests for license phrase matching and the template similarity join.

The license notices here are part of synthetic test documents.
"""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from tagtide.llm import licenses
from tagtide.llm.licenses import LicenseNotice
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    split,
    with_conflicting_columns,
)


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_similarity_join_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(5)]

    def sample_text(num_words):
        return " ".join(rng.choices(words, range(5, 0, -1), k=num_words))

    def get_bigrams(text):
        return set(pairwise(text.split()))

    templates = [LicenseNotice(f"t{i}", sample_text(i + 2)) for i in range(14)]
    doc_blocks = [
        [sample_text(rng.randrange(1, 30)) for _ in range(3)] for _ in range(60)
    ]
    docs_df = documents(spark, enumerate("\n\n".join(blocks) for blocks in doc_blocks))
    expected = [
        (doc_id, block_idx, template_idx, float(containment))
        for doc_id, blocks in enumerate(doc_blocks)
        for block_idx, block in enumerate(blocks)
        for template_idx, bigrams in enumerate(
            get_bigrams(template.wording) for template in templates
        )
        if (containment := Fraction(len(bigrams & get_bigrams(block)), len(bigrams)))
        >= Fraction(threshold)
    ]
    matches_df = licenses.match_templates(docs_df, templates, float(threshold))
    assert (
        rows(matches_df.select("doc_id", "block", "template", "containment"))
        == expected
    )


def test_scan_reports_phrase_positions_and_adds_template_labels(spark):
    wrapped_notice = (
        "# This is free and unencumbered\n# code released into the\n# public domain."
    )
    expected_by_text = {
        "The MIT\nLicense; cc-by CC_BY": (7, 3, 1, 5, "cc-by,mit", "cc-by,mit", 1),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1),
        wrapped_notice: (11, 0, None, None, "", "unlicense", 8 / 10),
        "All rights.\nReserved": (3, 0, None, None, "", "", 0),
        "summit license, mit licenseé, apache\u00a0license cc": (
            6,
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        generate_text(0, 50_000)
        + " apache license": (50_002, 1, 50_000, 50_000, "apache", "apache", 1),
    }
    scanned_df = licenses.scan_licenses(documents(spark, enumerate(expected_by_text)))
    assert [row[1:] for row in rows(scanned_df)] == list(expected_by_text.values())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def test_notice_matching_respects_word_order(spark):
    labels_by_text = {
        "The MIT student parked under a bridge without a driving license": "",
        "We reserved a table for all of us and talked about human rights": "",
        "Sent by Bob, cc Ann, from Raleigh, NC": "",
        "modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
        "// See the GNU Affero General\n// Public License for details": "agpl",
        "Shared as CC BY-NC-ND 4.0": "cc-by,cc-by-nc,cc-by-nc-nd",
        "Permission is hereby granted, free of charge, to any one obtaining a copy of this"
        " software and associated documentation files": "mit",
    }
    scanned_df = licenses.scan_licenses(documents(spark, enumerate(labels_by_text)))
    assert rows(scanned_df["doc_id", "labels"]) == list(
        enumerate(labels_by_text.values())
    )


def test_phrase_columns_match_brute_force_scan(spark):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "public",
        "License",
        "apache",
        "cc",
        "By",
        "mit",
        "é",
        "7",
    ]
    separators = [" ", " ", "-", "\n", "_", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in range(300)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = split(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in licenses.PHRASES
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        first_last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *first_last_pos, labels))
    scanned_df = licenses.scan_licenses(documents(spark, enumerate(texts)))
    assert rows(scanned_df.drop("labels", "score")) == expected


def test_edge_case_texts_have_word_counts_but_no_labels(spark):
    word_counts = [
        len(split(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
        for text in EDGE_CASE_TEXTS
    ]
    scanned_df = licenses.scan_licenses(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    assert rows(scanned_df) == [
        (i, n, 0, None, None, "", "", 0) for i, n in enumerate(word_counts)
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    notice = "All rights reserved."
    label = "all-rights-reserved"
    docs_df = documents(spark, [(1, notice), (1, notice), (1, "plain"), (None, notice)])
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(docs_df, "words score labels block text_hash")
    )
    assert rows(scanned_df["doc_id", "labels"]) == [
        (1, ""),
        (1, label),
        (1, label),
        (None, label),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(licenses.scan_licenses(documents(spark, []))) == []
