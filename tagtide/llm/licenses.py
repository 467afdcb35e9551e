"""Find license notices with an exact set-similarity join between text blocks and templates.

The join tokens are shingles (word bigrams), so matching is sensitive to word order. A block matches
a template if it contains enough of the template's distinct shingles. Shingles are sorted by block
frequency across the corpus, rarest first, and three lossless filters prune candidates before the
exact overlap is computed (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008):

- prefix: the block contains one of the template's first `size - needed + 1` shingles;
- length: the block contains at least `needed` shingles from the template vocabulary;
- position: both sides have at least `needed` shingles from their first common shingle onward.

Only built-in Spark expressions are used. Texts are never shuffled; only matches are.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.frames import broadcast_if_small, with_column_once
from tagtide.llm.columns import (
    ascii_lower,
    count_matches,
    let,
    null_to_empty,
    extract_matches,
)
from tagtide.llm.tables import store

CONTAINMENT_THRESHOLD = 0.8
# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# Split only at blank lines and sentence-ending line breaks, so a wrapped notice stays in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"


class LicenseNotice(NamedTuple):
    """The wording of a license notice and the label assigned to texts that contain it."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        """The notice's words, tokenized the same way as document text."""
        return re.findall(WORD_PATTERN, self.wording.encode().lower().decode())

    @property
    def shingles(self) -> list[str]:
        """The notice's distinct word bigrams."""
        return sorted(set(map(" ".join, pairwise(self.words))))


# License names, matched as exact word sequences.
PHRASES = (
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license"),
)

# Sentences from the standard notices of public licenses, and their usual short forms.
TEMPLATES = (
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("all-rights-reserved", "All rights reserved."),
    LicenseNotice("apache", "Apache License"),
    LicenseNotice("apache", "http://www.apache.org/licenses/LICENSE-2.0"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseNotice("cc-by", "Creative Commons Attribution"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenseNotice("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    LicenseNotice("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenseNotice("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseNotice("gpl", "GNU General Public License"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("lgpl", "GNU Library General Public License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseNotice("mit", "MIT License"),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _min_overlap(size: int, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * size)


def _extract_block_shingles(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each block's in-vocabulary shingles as `(doc_id, text_hash, block, shingles)`."""
    passages = posexplode(split(ascii_lower(null_to_empty("text")), BLOCK_END_PATTERN))
    blocks = docs.select("doc_id", xxhash64("text"), passages)
    blocks = blocks.toDF("doc_id", "text_hash", "block", "passage")
    first_words = sorted({shingle.partition(" ")[0] for shingle in vocabulary})

    def to_shingles(words: Column) -> Column:
        def build_shingle(word: Column, pos: Column) -> Column:
            return when(
                word.isin(first_words), concat(word, lit(" "), get(words, pos + 1))
            )

        return F.filter(
            transform(words, build_shingle), lambda shingle: shingle.isin(vocabulary)
        )

    shingles = array_distinct(
        let(extract_matches(col("passage"), WORD_PATTERN), to_shingles)
    )
    blocks = with_column_once(blocks, "shingles", shingles).drop("passage")
    return store(blocks.filter(F.size("shingles") > 0), "blocks")


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency, collecting one row per shingle."""
    counts = dict(blocks.select(explode("shingles")).groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda shingle: (counts.get(shingle, 0), shingle))


def _build_prefix_index(
    blocks: DataFrame,
    templates: Sequence[LicenseNotice],
    shingle_order: Column,
    threshold: float,
) -> DataFrame:
    """Return one row per template and prefix shingle, with its position in the sorted template."""
    rows = [
        struct(
            lit(template_id).alias("template"),
            lit(template.label).alias("label"),
            array_intersect(shingle_order, lit(template.shingles)).alias("wanted"),
            lit(_min_overlap(len(template.shingles), threshold)).alias("needed"),
        )
        for template_id, template in enumerate(templates)
    ]
    prefix = F.slice("wanted", 1, F.size("wanted") - col("needed") + 1)
    templates_df = blocks.sparkSession.range(1, numPartitions=1).select(
        inline(array(*rows))
    )
    return templates_df.select("*", posexplode(prefix).alias("template_at", "shingle"))


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return `(doc_id, text_hash, block, template, label, containment)` for each matching block.

    `containment` is the fraction of the template's distinct shingles found in the block, and must
    be at least `threshold`. Blocks and templates are numbered from 0. `text_hash` distinguishes
    different texts with the same `doc_id`. Duplicate rows produce duplicate matches.
    """
    if not (
        0 < threshold <= 1
        and templates
        and all(notice.shingles for notice in templates)
    ):
        raise ValueError(
            "Give a threshold above 0 and up to 1, and templates of two words or more"
        )
    vocabulary = sorted(
        {shingle for template in templates for shingle in template.shingles}
    )
    blocks = _extract_block_shingles(docs, vocabulary)
    shingle_order = split(
        lit(",".join(_sort_by_block_frequency(blocks, vocabulary))), ","
    )
    index = broadcast_if_small(
        _build_prefix_index(blocks, templates, shingle_order, threshold)
    )
    prefix_shingles = [
        row.shingle for row in index.select("shingle").distinct().collect()
    ]
    probes = (
        blocks.filter(exists("shingles", lambda shingle: shingle.isin(prefix_shingles)))
        .withColumn("shingles", array_intersect(shingle_order, "shingles"))
        .select("*", posexplode("shingles").alias("block_at", "shingle"))
    )
    length_filter = F.size("shingles") >= col("needed")
    position_filter = F.size("shingles") - col("block_at") >= col("needed")
    is_first_common = ~arrays_overlap(F.slice("wanted", 1, "template_at"), "shingles")
    overlap = F.size(array_intersect("wanted", "shingles"))
    return (
        probes.join(index, "shingle")
        .filter(
            length_filter
            & position_filter
            & is_first_common
            & (overlap >= col("needed"))
        )
        .withColumn("containment", overlap / F.size("wanted"))
        .select("doc_id", "text_hash", "block", "template", "label", "containment")
    )


def _places(words: Column, phrase: LicenseNotice) -> Column:
    phrase_words = lit(phrase.words)
    starts = F.filter(
        sequence(lit(0), F.size(words) - 1),
        lambda pos: (words[pos] == phrase.words[0])
        & (F.slice(words, pos + 1, len(phrase.words)) == phrase_words),
    )
    return transform(
        starts, lambda pos: struct(pos.alias("start"), lit(phrase.label).alias("label"))
    )


def _find_phrase_positions(text: Column, phrases: Sequence[LicenseNotice]) -> Column:
    """Return an array with a `(start, label)` struct for each phrase occurrence.

    A text is tokenized only if it contains the longest word of at least one phrase.
    Case-insensitive matching in Java regexes applies only to A to Z.
    """
    empty_array = array().cast("array<struct<start: int, label: string>>")
    prefilter_pattern = "|".join(
        sorted({max(phrase.words, key=len) for phrase in phrases})
    )
    positions = let(
        extract_matches(ascii_lower(text), WORD_PATTERN),
        lambda words: concat(
            empty_array, *(_places(words, phrase) for phrase in phrases)
        ),
    )
    return when(text.rlike(f"(?i){prefilter_pattern}"), positions).otherwise(
        empty_array
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseNotice] = PHRASES,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per document with the licenses named or quoted anywhere in its text.

    `n_base` counts phrase matches, `first_word` and `last_word` are their minimum and maximum start
    positions (null if none), and `base_labels` concatenates their labels. `labels` also includes
    the labels of all matching templates, including ties, and `score` is the highest containment of
    any match, or 0. Null text is treated as empty. Rows with a null or duplicate `doc_id` are
    scanned independently. Other columns are ignored, and an empty input returns no rows.
    """
    template_matches = (
        match_templates(docs, templates, threshold)
        .groupBy(col("doc_id").alias("match_id"), col("text_hash").alias("match_hash"))
        .agg(collect_set("label").alias("quoted"), F.max("containment").alias("score"))
    )
    text = null_to_empty("text")
    phrase_matches = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        count_matches(text, f"(?i){WORD_PATTERN}").alias("n_words"),
        _find_phrase_positions(text, phrases).alias("places"),
    )
    join_condition = expr("doc_id <=> match_id AND text_hash = match_hash")
    return phrase_matches.join(
        broadcast_if_small(template_matches), join_condition, "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _concat_distinct_labels(col("places.label")).alias("base_labels"),
        _concat_distinct_labels(
            concat("places.label", coalesce("quoted", array()))
        ).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
