"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Its result is checkpointed as Parquet under
`spark.checkpoint.dir`, so losing an executor only requires recomputing part of one stage.

Every stage reads texts of any length without truncation and returns empty output for empty input.
All but the last leave row contents unchanged, so other columns may be null or share a name with an
operator's output columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.frames import repartition_small_scan
from tagtide.llm.mixing import apply_mix_plan
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.packing import pack_chunks, compute_num_shards
from tagtide.llm.quality import drop_low_quality
from tagtide.llm.queries import (
    plan_default_mix,
    read_table,
    build_default_chunks,
    train_default_toxicity_model,
)
from tagtide.llm.tables import chain
from tagtide.llm.toxicity import drop_toxic


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped.

    A value exactly at a threshold passes. Null or duplicate ids get no special treatment.
    """
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the corpus's labels.

    A score of exactly 0.5 is toxic; null or empty text is not. Only the text is scored, so
    duplicates get the same result regardless of id. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, train_default_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    The lowest id in each group is kept, and rows with the same id are reduced to one. Rows with a
    null id, null text or no words are never treated as duplicates.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids.

    Null counts as its own source, and null or empty text has zero words. Rows with the same id and
    source are sampled together. Ties are broken by hash, so the result is deterministic.
    """
    return apply_mix_plan(docs, plan_default_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into sequences.

    Null or empty text yields only the end token, and only texts over 2048 tokens are split. Rows
    with a null id are packed normally. Columns other than `doc_id` and `text` are ignored.
    """
    return pack_chunks(build_default_chunks(docs), compute_num_shards(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's `documents` table and return the packed chunks.

    A stage's temporary tables are released as soon as the next result is written.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return chain(read_table(spark, sf_dir, "documents"), steps)
