"""Tests for the bidirectional GRU and the toxicity classifier. The abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tagtide.llm import toxicity
from tagtide.llm.batches import splitmix64
from tagtide.llm.recurrent import BiGru
from tests.builders import column, make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def labelled_text(number):
    """Generate a text; every fourth contains three abusive words (`zvex` plus a random suffix)."""
    rng = random.Random(number)
    words = generate_text(number, rng.randrange(20, 120)).split()
    for i in range(0 if number % 4 else 3):
        words.insert(
            rng.randrange(len(words) + 1), "zvex" + generate_text((number, i), 1)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    texts = [(doc_id, labelled_text(doc_id)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    docs = documents(
        spark, [*texts, texts[0], (None, "x"), (300, None), (301, ""), (302, "x")]
    )
    edge_case_labels = [labels[0], (None, 1), (300, 1), (301, 0), (302, None), (303, 1)]
    return with_conflicting_columns(docs, "toxic draw"), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train_toxicity(*training, updates=100)


def reference_embedding(model, word):
    normalised = "".join(filter(str.isalnum, word.lower())).encode()
    padded = b" " + normalised
    ngrams = [
        padded[i:][:size].ljust(size)
        for i in range(len(padded))
        for size in (3, 4, 5, 6)
    ]
    buckets = (
        splitmix64(np.array([int.from_bytes(ngram) for ngram in ngrams], np.uint64))
        >> 45
    )
    word_embedding = model.words[:, xxh3_64_intdigest(normalised) >> 45]
    return np.concatenate(
        [word_embedding, sum(model.characters[:, bucket] for bucket in buckets)]
    )


def reference_gru_outputs(network, direction, inputs):
    w_input, w_hidden, bias, w_readout = (weight[direction] for weight in network)
    state = np.zeros(w_hidden.shape[1])
    for vector in inputs:
        input_proj, hidden_proj = np.split(w_input @ vector + bias[:, 0], 3), np.split(
            w_hidden @ state, 3
        )
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield w_readout @ state


def reference_score(model, text):
    embeddings = [reference_embedding(model, word) for word in text.split()]
    outputs = []
    for start in range(0, max(len(embeddings) - 8, 1), 24):
        window = embeddings[start : start + 32]
        padded = window + [np.zeros(8)] * (32 - len(window))
        forward = list(reference_gru_outputs(model.network, 0, padded))
        backward = list(reference_gru_outputs(model.network, 1, padded[::-1]))
        outputs += [forward[i] + backward[-1 - i] for i in range(len(window))]
    attention, logits = np.array(outputs).T
    return 1 / (
        1 + np.exp(-np.average(logits + model.offset, weights=np.exp(attention)))
    )


def test_scores_match_sliding_window_reference(model):
    texts = [
        *map(labelled_text, range(400, 408)),
        *(generate_text(0, n) for n in (1, 32, 33, 56, 57)),
    ]
    texts.append(generate_text(1, 200) + " ZVEXba! -- é")
    expected = [reference_score(model, text) for text in texts]
    np.testing.assert_allclose(model.score(pa.array(texts)), expected, rtol=1e-3)


def test_score_at_threshold_is_toxic(spark, model):
    zero_readout_network = model.network._replace(readout=0 * model.network.readout)
    constant_model = toxicity.ToxicityModel(
        model.words, model.characters, zero_readout_network, np.zeros(1)
    )
    docs = documents(spark, [(1, "any words")])
    assert rows(
        toxicity.score_toxicity(docs, constant_model)["score", "predicted"]
    ) == [(0.5, 1)]
    assert rows(toxicity.drop_toxic(docs, constant_model)) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(*(rng.normal(size=w.shape) for w in BiGru.random(3, 2, 2, rng)))
    inputs = rng.normal(size=(5, 3, 4))
    loss_weights = rng.normal(size=(5, 2, 4))
    tape = []
    loss = (network.forward(inputs, tape) * loss_weights).sum()
    d_network, d_inputs = network.backward(tape, loss_weights)
    for values, gradient in zip([*network, inputs], [*d_network, d_inputs]):
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                (network.forward(inputs) * loss_weights).sum() - loss
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_held_out_texts_without_shuffle(spark, model):
    docs = documents(
        spark, [(doc_id, labelled_text(doc_id)) for doc_id in range(1000, 1400)]
    )
    scored_df = toxicity.score_toxicity(docs, model)
    assert scored_df.filter("predicted = int(doc_id % 4 = 0)").count() >= 0.98 * 400
    assert "Exchange" not in get_executed_plan(scored_df)


def test_detects_abuse_anywhere_in_long_text(model):
    before = generate_text(1, 1500)
    after = generate_text(2, 1500)
    abuse = "Zvexba, ZVEXLO! zvexmi zvexka zvexdu"
    orderings = [
        (before, after),
        (abuse, before),
        (before, abuse, after),
        (after, abuse),
    ]
    texts = [" ".join(parts) for parts in orderings]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [False, True, True, True]


def test_scores_include_last_word_and_are_independent_of_batching(model):
    texts = [generate_text(size, size) + " last" for size in range(3 * toxicity.WINDOW)]
    scores = model.score(pa.array(texts))
    assert (
        model.score(pa.array([text[:-4] + "zvexba" for text in texts])) > scores
    ).all()
    unbatched_scores = [model.score(pa.array([text]))[0] for text in texts]
    np.testing.assert_allclose(scores, unbatched_scores, atol=1e-5)


def test_edge_case_scores_are_probabilities_and_blank_texts_score_zero(spark, model):
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000), "!!! |"])
    )
    scores = [row[2] for row in rows(toxicity.score_toxicity(docs, model))]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert rows(toxicity.score_toxicity(documents(spark, [(1, None)]), model)) == [
        (1, None, 0, 0)
    ]


def test_filtering_preserves_null_ids_duplicates_and_conflicting_columns(spark, model):
    clean_rows = [(1, labelled_text(1)), (1, labelled_text(1)), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (4, labelled_text(4))]), "score predicted"
    )
    assert rows(toxicity.drop_toxic(docs, model)) == [
        (*row, "other", "other") for row in clean_rows
    ]
    assert column(toxicity.score_toxicity(docs, model).select("predicted")) == [
        0,
        0,
        0,
        1,
    ]


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    limits = {"documents_per_class": 30, "bytes_per_class": 5000, "updates": 3}
    baseline_model = toxicity.train_toxicity(*training, **limits)
    repartitioned_model = toxicity.train_toxicity(
        *(df.repartition(5) for df in training), **limits
    )
    np.testing.assert_array_equal(
        baseline_model.characters, repartitioned_model.characters
    )


def test_untrained_model_drops_nothing_and_empty_input_returns_no_rows(spark, training):
    untrained = toxicity.train_toxicity(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert toxicity.drop_toxic(training[0], untrained).count() == training[0].count()
    assert rows(toxicity.score_toxicity(documents(spark, []), untrained)) == []
