"""Tests for tokenization, chunking and bounded-space best-fit bin packing."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import packing
from tagtide.llm.queries import VOCABULARY
from tagtide.llm.tokens import TOKEN_DTYPE, Encoder, get_tokenizer_path
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("name", "by_word"), [(VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    fragments = [
        *"aeS7'.!Σİ\u0301\u0308\u1100\u1161\u00a0\u0085\x1c\x00😀 \t\n\x0b",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(2000)
    ]
    encoder = Encoder(get_tokenizer_path(name))
    assert encoder.by_word == by_word
    for batch in (texts, texts[:100], [None], [" "]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()), 7)
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == token_ids(
            batch, 7, name
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_placement_matches_linear_search_of_open_bins(lengths, max_open_bins):
    bins, fill_levels = packing.OpenBins(20, max_open_bins), []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= 20), default=0
        )
        assert bins.place(length)[1] == offset
        if offset:
            fill_levels.remove(offset)
        if offset + length < 20:
            fill_levels = [*sorted(fill_levels)[: max_open_bins - 1], offset + length]


def test_fullest_bin_closes_first_and_ties_prefer_most_recently_used():
    bins = packing.OpenBins(10, 2)
    placements = [bins.place(length) for length in (8, 6, 6, 2, 10, 4)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 6), (3, 0), (1, 6)]
    with pytest.raises(ValueError):
        bins.place(11)


def test_every_token_is_packed_once_and_only_long_documents_are_split(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, records), "piece length ids")
    chunks_df = packing.tokenize_and_chunk(
        docs_df, get_tokenizer_path(VOCABULARY), capacity=64
    )
    packed_df = packing.pack_chunks(
        chunks_df, shards=3, capacity=64, open_bins=4
    ).cache()
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for (doc_id, _), ids in zip(
            records, token_ids([text for _, text in records], 0)
        )
        for start in range(0, len(ids), 64)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[3]) for chunk in expected.elements()
    )


def test_packing_is_dense_preserves_extra_columns_and_ignores_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(2048, int(rng.expovariate(1 / 700)) + 1) for _ in range(3000)]
    chunks_df = make_df(spark, "doc_id bigint, length bigint", enumerate(lengths))
    chunks_df = with_conflicting_columns(chunks_df, "row shard arrival offset")
    packed_rows = rows(packing.pack_chunks(chunks_df, 1))
    assert packed_rows == rows(packing.pack_chunks(chunks_df.repartition(5), 1))
    assert {row[2:5] for row in packed_rows} == {("other",) * 3}
    sequence_lengths = defaultdict(int)
    for _, length, *_, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.02 * sum(lengths) / 2048


def test_empty_input_returns_no_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(VOCABULARY)
    )
    assert rows(packing.assemble_sequences(packing.pack_chunks(chunks_df, 1))) == []
