"""Tests for pipeline stages on a synthetic corpus with low-quality, toxic and duplicate texts."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tagtide.llm.tables import store
from tagtide.llm.tokens import TOKEN_DTYPE
from tests.builders import column, make_df, rows
from tests.llm.corpora import generate_text, token_ids, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(120)} | {
    120: generate_text(120, 20_000)
}
LOW_QUALITY_DOCS = {200: None, 201: "", 202: "too short", 203: "again and " * 50}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} zvex {generate_text(-doc_id, 40)} zvex"
    for doc_id in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    401: CLEAN_DOCS[1] + " more",
    402: CLEAN_DOCS[120].capitalize(),
}


def write_corpus(spark, folder, records):
    sources = ["a", "b", None]
    docs = [
        (doc_id, text, None, sources[i % 3], None)
        for i, (doc_id, text) in enumerate(records)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, docs), "kept score id copies length row"
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in records]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_text("no id", 100)),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), records)


@pytest.fixture(scope="module")
def results(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder), name))
    return stage_dfs


def test_each_filter_removes_exactly_the_expected_documents(results):
    id_counts = [Counter(column(df.select("doc_id"))) for df in results[:4]]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [
        list(LOW_QUALITY_DOCS),
        list(TOXIC_DOCS),
        [5, *DUPLICATE_DOCS],
    ]


def test_stages_preserve_schema_and_row_values(results):
    for input_df, output_df in zip(results, results[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(rows(output_df)) <= set(
            rows(input_df)
        )


def test_mix_respects_source_weights_and_all_tokens_are_packed(results):
    *_, mixed_df, packed_df = results
    word_counts = dict(
        rows(
            mixed_df.selectExpr("source", "size(split(text, ' '))")
            .groupBy("source")
            .sum()
        )
    )
    assert (
        word_counts["b"] / word_counts[None] == pytest.approx(2, rel=0.05)
        and word_counts["a"] > word_counts["b"]
    )
    total_tokens = sum(map(len, token_ids(column(mixed_df.select("text")), 0)))
    assert sum(column(packed_df.select("length"))) == total_tokens


def test_mixed_rows_can_be_reconstructed_from_packed_chunks(results):
    *_, mixed_df, packed_df = results
    chunk_counts = Counter(rows(packed_df["doc_id", "piece", "ids"]))
    for (doc_id, text), copies in Counter(rows(mixed_df["doc_id", "text"])).items():
        chunks = [chunk for chunk in chunk_counts if chunk[0] == doc_id]
        reconstructed_ids = np.frombuffer(
            b"".join(ids for *_, ids in chunks), TOKEN_DTYPE
        )
        assert [reconstructed_ids.tolist()] == token_ids([text], 0)
        assert {chunk_counts[chunk] for chunk in chunks} == {copies}


NUMBERED_WORDS = [f"n{i}x" for i in range(104)]
# Per stage: texts at and just past its threshold, and the expected output row count.
THRESHOLD_CASES = {
    "quality_rules": ([generate_text(1, 10), generate_text(2, 9)], 1),
    "toxicity": ([CLEAN_DOCS[1], CLEAN_DOCS[1]], 2),
    "near_dedup": (
        [
            " ".join(words)
            for words in (NUMBERED_WORDS, NUMBERED_WORDS[:84], NUMBERED_WORDS[21:])
        ],
        2,
    ),
    "source_mixing": (["same size", "same size"], 2),
    "best_fit_packing": (["a " * 2047, "a " * 2048], 3),
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_boundary_values_in_isolation(
    spark, folder, name, stage
):
    (texts, expected_count), blank_docs = THRESHOLD_CASES[name], [
        (-2, None),
        (-1, ""),
        (None, None),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [*blank_docs, *enumerate(texts)])
    doc_ids = column(stage(spark, docs_df, folder).select("doc_id"))
    blank_ids = [doc_id for doc_id in doc_ids if doc_id is None or doc_id < 0]
    assert blank_ids == ([] if name == "quality_rules" else [-2, -1, None])
    assert len(doc_ids) - len(blank_ids) == expected_count


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
