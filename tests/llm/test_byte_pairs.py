"""Tests for byte-level BPE: parity with a naive reference and with tiktoken, and round trips."""

import random
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagtide.llm.batches import to_blobs
from tagtide.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tagtide.llm.infilling import InfillingSettings, Sentinels, fill_in_middle
from tagtide.llm.merging import TOMBSTONE, MergeTable
from tagtide.llm.queries import BYTE_RANKS
from tagtide.llm.tokens import TOKEN_DTYPE, get_tokenizer_path
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    byte_pair_encoder,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

BYTES = {bytes([value]): value for value in range(256)}
TEXT_FRAGMENTS = [
    *"aeSt7'.!é中́ \u0085\x1c\x00😀  \t\n\r",
    "'ll",
    "'s",
    "<|endoftext|>",
    " the",
]


def reference_bpe_encode(piece, ranks):
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while pairs := [
        (i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i, merged = min(pairs, key=lambda pair: ranks[pair[1]])
        parts[i : i + 2] = [merged]
    return [ranks[part] for part in parts]


def two_letter_texts(max_size, min_size=1):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(two_letter_texts(5, 2), unique=True),
    st.lists(two_letter_texts(32), min_size=1, max_size=6),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, pieces):
    ranks = BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    merges = MergeTable(ranks)
    lengths = np.array([len(piece) for piece in pieces])
    unbatched = [part for piece in pieces for part in merges.merge(list(piece))]
    expected = [part for piece in pieces for part in reference_bpe_encode(piece, ranks)]
    assert [part for part in unbatched if part != TOMBSTONE] == expected
    assert (
        merges.merge_in_step(np.array(list(b"".join(pieces))), lengths, 5).tolist()
        == unbatched
    )


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    rng = random.Random(0)
    ranks = read_ranks(get_tokenizer_path(name))
    base_texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(2000)),
    ]
    base_texts += [
        generate_text(0, 5000),
        generate_text(1, 5000).replace(" ", ""),
        " " * 999 + "x",
        "=" * 20_000,
    ]
    recent_unicode_texts = [
        "".join(fragments)
        for fragments in permutations(["࢏", "'s", " ", "\U000323b0", "é"])
    ]
    codec = BytePairCodec(ranks)
    encode = byte_pair_encoder(name)
    for texts in (base_texts, base_texts[:300] + recent_unicode_texts, [None], [""]):
        ids, offsets = codec.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            encode(t or "") for t in texts
        ]
        decoded = codec.decode(to_blobs(ids, offsets))
        assert decoded.to_pylist() == [(text or "").encode() for text in texts]


def test_piece_in_vocabulary_encodes_without_intermediate_merges():
    ids, _ = BytePairCodec(BYTES | {b"abc": 300}).encode(pa.array(["abc abc"]))
    assert ids.tolist() == [300, *b" abc"]
    with pytest.raises(ValueError):
        BytePairCodec({b"a": 0})


def test_special_tokens_match_tiktoken_and_apply_only_to_marked_texts():
    rng = random.Random(1)
    ranks = read_ranks(get_tokenizer_path(BYTE_RANKS))
    special = {"<|endoftext|>": 50256, "!.!": 50300}
    vocabulary = {"mergeable_ranks": ranks, "special_tokens": special}
    reference = tiktoken.Encoding("special", pat_str=SPLIT_PATTERN, **vocabulary)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *special, *special], k=i % 30))
        for i in range(900)
    ]
    marked = [rng.random() < 0.7 for _ in texts]
    codec = BytePairCodec(ranks, special=special)
    ids, offsets = codec.encode(pa.array(texts), marked)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        (
            reference.encode(text, allowed_special="all")
            if is_marked
            else reference.encode_ordinary(text)
        )
        for text, is_marked in zip(texts, marked)
    ]
    assert codec.decode(to_blobs(ids, offsets)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_special_tokens_use_longest_match_and_are_optional_in_marked_texts():
    codec = BytePairCodec(BYTES, special={"<a": 300, "<ab": 301})
    assert codec.encode(pa.array(["<ab<a"]), [True])[0].tolist() == [301, 300]
    ids, offsets = codec.encode(pa.array([None, "ab"]), [True, True])
    assert (ids.tolist(), offsets.tolist()) == ([*b"ab"], [0, 0, 2])


@pytest.mark.parametrize(
    "special", [{"": 300}, {"<a>": 7}, {"<a>": -1}, {"<a>": 300, "<b>": 300}]
)
def test_rejects_special_token_with_empty_string_or_invalid_id(special):
    with pytest.raises(ValueError):
        BytePairCodec(BYTES, special=special)


def test_sentinels_encode_as_single_ids_unless_present_in_source_text(spark):
    path = get_tokenizer_path(BYTE_RANKS)
    special = dict(zip(Sentinels(), range(50256, 50259)))
    texts = [generate_text(0, 500), "é\n😀\n", "quoted <M> here", None]
    fim_df = fill_in_middle(
        documents(spark, enumerate(texts)), InfillingSettings("character")
    )
    fim_df = with_conflicting_columns(
        fim_df.withColumnRenamed("output", "text"), "marked"
    )
    encoded_df = encode_texts(
        fim_df, path, special=special, marked=col("form") != "plain"
    )
    result = rows(decode_ids(encoded_df, path, special))
    assert [
        sum(np.frombuffer(ids, TOKEN_DTYPE) >= 50256) for _, _, ids, _ in result
    ] == [3, 3, 0, 0]
    assert [(row[0], row[-1].decode()) for row in result] == rows(
        fim_df["doc_id", "text"]
    )


def test_edge_case_long_and_duplicate_rows_round_trip(spark):
    path = get_tokenizer_path(BYTE_RANKS)
    encode = byte_pair_encoder()
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "a" * 100_001]
    records = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, "no id")]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, records), "ids n_tokens"), path
    )
    result_df = decode_ids(with_conflicting_columns(encoded_df, "decoded"), path)
    assert rows(result_df) == [
        (doc_id, len(ids), np.array(ids, TOKEN_DTYPE).tobytes(), (text or "").encode())
        for doc_id, text in records
        for ids in [encode(text or "")]
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_null_truncated_or_unknown_ids_decode_to_null(spark):
    path = get_tokenizer_path(BYTE_RANKS)
    lead_byte, unknown = (
        np.array([token_id], TOKEN_DTYPE).tobytes()
        for token_id in (read_ranks(path)[b"\xc3"], 2**31)
    )
    blobs = [None, lead_byte[:3], lead_byte + unknown, b"", lead_byte]
    decoded_df = decode_ids(
        make_df(spark, "number int, ids binary", enumerate(blobs)).coalesce(1), path
    )
    assert [row[-1] for row in rows(decoded_df)] == [None, None, None, b"", b"\xc3"]


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(BYTE_RANKS)
    assert rows(decode_ids(encode_texts(documents(spark, []), path), path)) == []
