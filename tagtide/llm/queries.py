"""Queries that run each operator with its production settings on the full tables of a corpus folder.

The folder holds `documents`, `labels`, `pages`, `embeddings` and `benchmark` as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tagtide.frames import new_scratch_path, repartition_small_scan
from tagtide.llm import licenses, mixing, packing, quality, search, toxicity, urls
from tagtide.llm.byte_pairs import decode_ids, encode_texts
from tagtide.llm.infilling import fill_in_middle, restored
from tagtide.llm.language_model import NgramModel
from tagtide.llm.lexical import rank_documents
from tagtide.llm.near_duplicates import MinHashSettings, find_near_duplicates
from tagtide.llm.token_files import TokenFiles, with_checksums
from tagtide.llm.tokens import get_tokenizer_path
from tagtide.llm.url_examples import create_synthetic_labels
from tagtide.sources.folders import Folder

VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def train_default_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one of five folds."""
    labels = read_table(spark, folder, "labels").filter(~held_out(TOXICITY_FOLDS))
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights of 5, 2, 1 that preserves the corpus size."""
    return mixing.plan_mix(
        repartition_small_scan(docs), mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def build_default_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append end id 0 and split into chunks of at most 2048 tokens."""
    return packing.tokenize_and_chunk(
        repartition_small_scan(docs), get_tokenizer_path(VOCABULARY), end_id=0
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_table(spark, folder, "documents"), report=report
    )
    metrics = {name: col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a recurrent network trained on the labels."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    scored = toxicity.score_toxicity(docs, train_default_toxicity_model(spark, folder))
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per chunk with the CRC-32 of its ids."""
    docs = read_table(spark, folder, "documents")
    chunks = (
        build_default_chunks(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packing.pack_chunks(chunks, packing.compute_num_shards(docs))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a tree-based classifier.

    Trains on the corpus's `url_labels` table `(url, blocked)` if it exists, otherwise on synthetic labels.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    has_labels = Folder(spark, f"{folder}/url_labels.parquet").exists()
    labels = (
        read_table(spark, folder, "url_labels")
        if has_labels
        else create_synthetic_labels(spark)
    )
    model = urls.train_url_model(labels)
    return urls.classify_urls(pages, model, URL_RULES).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = search.quantise(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    return search.top_k(vectors.filter("id % 100 = 0"), vectors).withColumnRenamed(
        "id", "vec_id"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the balanced source mix."""
    plan = plan_default_mix(read_table(spark, folder, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, which share 80% of their pairs of words."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    return find_near_duplicates(docs, MinHashSettings(shingle_words=2))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document by name or quoted notice."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on 90% of the corpus."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    model = NgramModel(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, and read back each document's location, length and CRC-32."""
    files = TokenFiles(spark, new_scratch_path(spark, "token-files"))
    files.write(
        read_table(spark, folder, "documents"), get_tokenizer_path(VOCABULARY), end_id=1
    )
    return with_checksums(files.read())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    queries = read_table(spark, folder, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    ranked = rank_documents(
        repartition_small_scan(read_table(spark, folder, "documents")), queries
    )
    return ranked.withColumnRenamed("query_id", "item_id")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle to each document and return digests of the output and the restored text."""
    transformed = fill_in_middle(
        repartition_small_scan(read_table(spark, folder, "documents"))
    )
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored(col("output"), col("form")), 256),
    }
    return transformed.withColumns(digests).drop("output")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the ids and the decoded text."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
