"""Tests for lossless round trips and selective reads of token ID files."""

import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tagtide.llm.queries import VOCABULARY
from tagtide.llm.token_files import FileLayout, TokenFiles, with_checksums
from tagtide.llm.tokens import get_tokenizer_path
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    token_ids,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, 100) for seed in range(300)),
]
ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


def write(spark, output_dir, values, layout=FileLayout()):
    docs = with_conflicting_columns(documents(spark, values), "shard offset ids start")
    return TokenFiles(spark, str(output_dir)).write(
        docs, get_tokenizer_path(VOCABULARY), 1, layout
    )


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    shuffled = sorted(enumerate(TEXTS), key=lambda row: row[0] % 7)
    return write(
        spark,
        tmp_path_factory.mktemp("ids"),
        shuffled,
        FileLayout(documents_per_file=50),
    )


def test_round_trip_preserves_token_ids_offsets_and_checksums(files):
    ids = token_ids(TEXTS, 1)
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for doc_id, (start, tokens) in enumerate(zip(offsets, ids))
    ]
    assert rows(files.read()) == expected
    assert rows(with_checksums(files.read())) == [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3]))) for row in expected
    ]


def test_read_span_crosses_document_and_file_boundaries(files):
    stream = [token for ids in token_ids(TEXTS, 1) for token in ids]
    for start, stop in [
        (2, 9),
        (len(stream) - 40_000, len(stream) + 5),
        (10**9, 10**9 + 1),
    ]:
        slices = rows(files.read_span(start, stop).select("start", "ids"))
        assert [token for _, ids in slices for token in ids] == stream[start:stop]


def test_reading_offsets_uses_column_pruning_and_predicate_pushdown(files):
    plan = get_executed_plan(
        files.read().filter("doc_id = 20").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,20)" in plan and "ids:array" not in plan


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_files_are_sorted_with_expected_encoding_row_groups_and_indexes(
    spark, tmp_path, encoding
):
    texts = [generate_text(i % 5, 40) for i in range(900)]
    write(
        spark, tmp_path, enumerate(texts), FileLayout(encoding, row_group_bytes=16_000)
    )
    parts = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/part-*"))]
    assert [
        ids for part in parts for ids in part.read()["ids"].to_pylist()
    ] == token_ids(texts, 1)
    assert parts[0].num_row_groups > 1
    doc_id_metadata, ids_metadata = (
        parts[0].metadata.row_group(0).column(i) for i in (0, 4)
    )
    assert ENCODINGS[encoding] in ids_metadata.encodings
    assert doc_id_metadata.has_column_index and ids_metadata.has_offset_index


def test_write_sorts_null_doc_ids_first_and_preserves_duplicates(spark, tmp_path):
    token_files = write(
        spark, tmp_path, [(5, "a"), (5, "a"), (None, "a a"), (-1, None)]
    )
    assert rows(token_files.read().drop("ids")) == [
        (-1, 3, 1),
        (5, 4, 2),
        (5, 6, 2),
        (None, 0, 3),
    ]


def test_empty_corpus_reads_as_empty_and_cannot_be_overwritten(spark, tmp_path):
    assert rows(with_checksums(write(spark, tmp_path, []).read())) == []
    with pytest.raises(PySparkException, match="already exists"):
        write(spark, tmp_path, [(1, "a")])
