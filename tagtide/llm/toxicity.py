"""Score toxicity with a bidirectional GRU and attention pooling.

Each word is represented by its hashed embedding concatenated with the sum of its character n-gram
embeddings, so the model generalises to unseen forms of known words. The network processes every
overlapping window of a text and outputs an attention weight and a logit per word. Attention pools
within and then across windows, so a few toxic words can outweigh pages of clean text.

Training runs in NumPy on a bounded sample. Scoring needs no shuffle, and the size of the broadcast
model is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    row_number,
    xxhash64,
)

from tagtide.llm.batches import (
    Words,
    lengths_to_offsets,
    from_blobs,
    hash_strings,
    ranges,
    splitmix64,
    configure_python_workers,
    iter_text_spans,
)
from tagtide.llm.recurrent import BiGru, sigmoid
from tagtide.llm.tables import bounded_sample

WINDOW, STRIDE = 32, 24
DOCUMENTS_PER_CLASS = 3000
BYTES_PER_CLASS = 6 << 20
BYTES_PER_TEXT = 128 << 10
TRAINING_STEPS = 250

_BUCKET_BITS, _WIDTH, _HIDDEN = 19, 4, 8
_NGRAM_SIZES = (3, 4, 5, 6)
_WINDOWS_PER_PASS, _TEXTS_PER_UPDATE = 512, 64
_RATE = 0.02
_EMBEDDING_RATE = 0.02
_WORD_DROPOUT = 0.2
_MEAN_STEP, _SQUARE_STEP = 0.1, 0.01
_STANDARD_ERRORS, _EVIDENCE_SCALE = 2.5, 0.2
_DECIMALS = 6
# Character n-grams use about 50 times as much memory as the text slice they come from.
_SLICE_BYTES = 1 << 20


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).astype(np.int32)


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram buckets for every byte of each space-prefixed word, and per-word offsets."""
    word_bytes, offsets = from_blobs(words, np.uint8)
    prefixed = np.insert(word_bytes, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(prefixed)
    )
    packed = np.zeros(len(prefixed), np.uint64)
    ngram_buckets = []
    for size in range(1, max(_NGRAM_SIZES) + 1):
        packed = (packed << 8) | np.where(
            remaining_bytes >= size, np.roll(prefixed, 1 - size), ord(" ")
        )
        if size in _NGRAM_SIZES:
            ngram_buckets.append(_buckets(splitmix64(packed)))
    return np.stack(ngram_buckets, axis=1).ravel(), offsets * len(ngram_buckets)


class _EncodedTexts:
    """Texts encoded as sliding windows of word ids, with embedding buckets per distinct word.

    Words are lowercased and stripped of non-alphanumeric characters. Windows are padded with -1.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
        )
        normalised = normalised.dictionary_encode()
        self.word_buckets = _buckets(hash_strings(normalised.dictionary))
        self.gram_buckets, self.gram_bounds = _hash_char_ngrams(normalised.dictionary)
        window_counts = np.maximum(-(-(words.lengths - WINDOW) // STRIDE), 0) + (
            words.lengths > 0
        )
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = (words.bounds[text_indices] + STRIDE * ranges(0, window_counts))[
            :, None
        ] + np.arange(WINDOW)
        word_ids = np.append(normalised.indices.to_numpy()[words.codes], np.int32(-1))
        self.windows = word_ids[
            np.where(positions < words.bounds[text_indices + 1, None], positions, -1)
        ]
        self.owners = text_indices
        self.window_bounds = lengths_to_offsets(window_counts)

    def buckets_of(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word buckets, n-gram buckets and per-word n-gram counts for `word_ids`."""
        starts = self.gram_bounds[word_ids]
        ngram_counts = self.gram_bounds[word_ids + 1] - starts
        return (
            self.word_buckets[word_ids],
            self.gram_buckets[ranges(starts, ngram_counts)],
            ngram_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU classifier with word and character n-gram embeddings of shape `(dimension, bucket)`."""

    words: np.ndarray
    characters: np.ndarray
    network: BiGru
    offset: np.ndarray

    def embed(self, encoded: _EncodedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Return one embedding column per word, plus a trailing zero column for padding."""
        word_buckets, ngram_buckets, ngram_counts = encoded.buckets_of(word_ids)
        char_embeddings = np.add.reduceat(
            self.characters.take(ngram_buckets, 1),
            lengths_to_offsets(ngram_counts)[:-1],
            axis=1,
        )
        return np.pad(
            np.concatenate([self.words[:, word_buckets], char_embeddings]),
            ((0, 0), (0, 1)),
        )

    def attend(
        self, embeddings: np.ndarray, windows: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalised attention weights and logits, each of shape `(timestep, window)`."""
        outputs = self.network.forward(
            embeddings.take(windows.T, 1).swapaxes(0, 1), cache
        )
        return (
            np.exp(outputs[:, 0], dtype=float) * (windows.T >= 0),
            outputs[:, 1] + self.offset,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, pooled over its windows, or 0 if it has none."""
        encoded = _EncodedTexts(texts)
        embeddings = self.embed(encoded, np.arange(len(encoded.word_buckets)))
        weight_sums, weighted_logits = np.zeros((2, len(texts)))
        for start in range(0, len(encoded.windows), _WINDOWS_PER_PASS):
            batch_slice = slice(start, start + _WINDOWS_PER_PASS)
            weights, logits = self.attend(embeddings, encoded.windows[batch_slice])
            np.add.at(weight_sums, encoded.owners[batch_slice], weights.sum(axis=0))
            np.add.at(
                weighted_logits,
                encoded.owners[batch_slice],
                (weights * logits).sum(axis=0),
            )
        return sigmoid(weighted_logits / np.where(weight_sums, weight_sums, 1)) * (
            weight_sums > 0
        )


def _log_ratio_lower_bounds(encoded: _EncodedTexts, labels: np.ndarray) -> np.ndarray:
    """Return a lower bound on the toxic-to-clean log frequency ratio per word and n-gram bucket."""
    doc_freqs = np.full((2, 2, 1 << _BUCKET_BITS), 0.5, np.float32)
    for label, (start, stop) in zip(
        labels, pairwise(encoded.window_bounds), strict=True
    ):
        word_ids = np.unique(encoded.windows[start:stop])
        word_buckets, ngram_buckets, _ = encoded.buckets_of(word_ids[word_ids >= 0])
        doc_freqs[label, 0, word_buckets] += 1
        doc_freqs[label, 1, ngram_buckets] += 1
    num_clean, num_toxic = np.bincount(labels, minlength=2) + 1
    log_ratio = np.log(doc_freqs[1] / num_toxic * num_clean / doc_freqs[0])
    return np.maximum(
        log_ratio - _STANDARD_ERRORS * np.sqrt((1 / doc_freqs).sum(axis=0)), 0
    )


def _minibatches(
    encoded: _EncodedTexts, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield minibatches of text indices indefinitely, using class-balanced sampling."""
    window_counts = np.diff(encoded.window_bounds)
    sample_weights = (window_counts > 0) / np.bincount(labels)[labels]
    while sample_weights.any():
        batch_indices = rng.choice(
            len(labels), _TEXTS_PER_UPDATE, p=sample_weights / sample_weights.sum()
        )
        yield batch_indices[
            lengths_to_offsets(window_counts[batch_indices])[:-1] < _WINDOWS_PER_PASS
        ]


def _pooling_gradient(
    weights: np.ndarray,
    logits: np.ndarray,
    text_indices: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss with respect to both network outputs."""
    attention = weights / np.bincount(text_indices, weights.sum(axis=0))[text_indices]
    pooled_logits = np.bincount(text_indices, (attention * logits).sum(axis=0))
    d_logits = attention * (sigmoid(pooled_logits) - labels)[text_indices] / len(labels)
    return np.stack(
        [d_logits * (logits - pooled_logits[text_indices]), d_logits], axis=1
    ).astype(np.float32)


def _train_step(
    model: ToxicityModel,
    encoded: _EncodedTexts,
    batch_indices: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Update a minibatch's embeddings in place and return the gradients of the other parameters.

    Embeddings use plain SGD, which keeps updates to rare words small and so limits overfitting.
    Word dropout adds further regularisation.
    """
    window_counts = np.diff(encoded.window_bounds)[batch_indices]
    windows = encoded.windows[
        ranges(encoded.window_bounds[batch_indices], window_counts)
    ]
    word_ids, windows[windows >= 0] = np.unique(
        windows[windows >= 0], return_inverse=True
    )
    keep_mask = rng.random(len(word_ids) + 1) >= _WORD_DROPOUT
    cache = []
    weights, logits = model.attend(
        model.embed(encoded, word_ids) * keep_mask, windows, cache
    )
    d_outputs = _pooling_gradient(
        weights, logits, np.arange(len(batch_indices)).repeat(window_counts), labels
    )
    d_network, d_sequences = model.network.backward(cache, d_outputs)

    deltas = np.zeros((2 * _WIDTH, len(keep_mask)), np.float32)
    for delta, d_feature in zip(deltas, d_sequences.swapaxes(0, 1), strict=True):
        np.add.at(delta, windows.T.ravel(), -_EMBEDDING_RATE * d_feature.ravel())
    deltas = (deltas * keep_mask)[:, :-1]
    word_buckets, ngram_buckets, ngram_counts = encoded.buckets_of(word_ids)
    for dim in range(_WIDTH):
        np.add.at(model.words[dim], word_buckets, deltas[dim])
        np.add.at(
            model.characters[dim],
            ngram_buckets,
            deltas[_WIDTH + dim].repeat(ngram_counts),
        )
    return [*d_network, d_outputs[:, 1].sum()]


def fit(
    texts: pa.Array, labels: np.ndarray, updates: int = TRAINING_STEPS, seed: int = 0
) -> ToxicityModel:
    """Train on full texts and their 0/1 labels using backpropagation through time and Adam.

    One embedding dimension is initialised from each bucket's toxic-to-clean log frequency ratio,
    because a document-level label gives little signal about which individual words are toxic.
    """
    rng = np.random.default_rng(seed)
    encoded = _EncodedTexts(texts)
    embedding_tables = np.zeros((2, _WIDTH, 1 << _BUCKET_BITS), np.float32)
    embedding_tables[:, 0] = _EVIDENCE_SCALE * _log_ratio_lower_bounds(encoded, labels)
    model = ToxicityModel(
        *embedding_tables, BiGru.random(2 * _WIDTH, _HIDDEN, 2, rng), np.array([-1.0])
    )
    params = [*model.network, model.offset]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, batch_indices in enumerate(
        islice(_minibatches(encoded, labels, rng), updates), 1
    ):
        bias_correction = (1 - (1 - _SQUARE_STEP) ** step) ** 0.5 / (
            1 - (1 - _MEAN_STEP) ** step
        )
        step_size = _RATE * min(1, 2 - 2 * step / updates) * bias_correction
        gradients = _train_step(
            model, encoded, batch_indices, labels[batch_indices], rng
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += _MEAN_STEP * (gradient - first_moment)
            second_moment += _SQUARE_STEP * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = DOCUMENTS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    bytes_per_text: int = BYTES_PER_TEXT,
    updates: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train a model on a sample of the documents with a `toxic` value of 0 or 1 in `labels`.

    Each class contributes at most `documents_per_class` full texts, of up to `bytes_per_text` each
    and `bytes_per_class` in total. Sampling is hash-based, so the model is independent of
    partitioning. Rows with a null id, text or label are excluded, and texts are deduplicated within
    each class. If there are no labels, the model classifies no text as toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    clean_labels, toxic_labels = (
        bounded_sample(
            labels.filter(col("toxic") == label), documents_per_class, "doc_id"
        )
        for label in (0, 1)
    )
    class_window = Window.partitionBy("toxic").orderBy(xxhash64("text"))
    text_bytes = octet_length("text")
    within_limits = (F.sum(text_bytes).over(class_window) <= bytes_per_class) & (
        row_number().over(class_window) <= documents_per_class
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .filter(text_bytes <= bytes_per_text)
        .select("text", "toxic", xxhash64("text", "toxic").alias("draw"))
        .distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
        .toArrow()
        .sort_by("draw")
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), updates)


def toxicity_probability(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str = "text"
) -> Column:
    """Return a column with the toxicity probability of each full text."""
    configure_python_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.score(texts[span])
            for span in iter_text_spans(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores).round(_DECIMALS))

    return toxicity(text_col)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    Each row is scored independently, using all windows of its `text` and no other column. Null
    texts and texts without words score 0, and empty input returns no rows. Other columns may be
    null and are passed through, except that existing `score` and `predicted` are overwritten.
    """
    scored_df = docs.withColumn("score", toxicity_probability(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return docs.filter(toxicity_probability(docs.sparkSession, model) < threshold)
