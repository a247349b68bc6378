from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, generate_text, read_texts
from trailset.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from trailset.llm.queries import pseudo_likelihood
from trailset.llm.vocabulary import CONTEXT_COLUMNS, Vocabulary
from trailset.llm.window_network import NetworkShape, WindowNetwork

TRAINING_CONFIG = TrainingConfig(batch_size=256, shard_tokens=25_000)
SMALL_SHAPE = NetworkShape(inputs=12, embedding=3, hidden=5, classes=4)


def generate_sentences(seed: int, count: int = 30) -> list[str]:
    """Return the tokens of three-word sentences whose middle word is predictable from either neighbour."""
    topics = random.Random(seed).choices(range(8), k=count)
    return [f"{role}{topic}" for topic in topics for role in ("who", "does", "what")]


@pytest.fixture(scope="module")
def training(spark):
    return make_documents_df(
        spark, [(n, " ".join(generate_sentences(n))) for n in range(2500)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_masked_model(training, TRAINING_CONFIG)


def make_small_network() -> WindowNetwork:
    return WindowNetwork(
        SMALL_SHAPE,
        np.random.default_rng(6).normal(
            0, 0.4, sum(map(math.prod, SMALL_SHAPE.layers()))
        ),
    )


def test_every_document_is_scored(spark, corpus):
    rows = pseudo_likelihood(spark, corpus).collect()
    expected = [
        (doc_id, any(map(str.isalnum, text))) for doc_id, text in read_texts(corpus)
    ]
    assert sorted(((row.doc_id, row.n_tokens > 0) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    for row in rows:
        assert (row.log_likelihood < 0) == (row.n_tokens > 0)
        expected_perplexity = (
            pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
            if row.n_tokens
            else None
        )
        assert row.pseudo_perplexity == expected_perplexity


def test_held_out_texts_have_lower_perplexity_ordered_than_shuffled(spark, model):
    ordered = [generate_sentences(-seed - 10_000) for seed in range(20)]
    shuffled = [random.Random(7).sample(words, len(words)) for words in ordered]
    scored_df = score_documents(
        make_documents_df(spark, enumerate(map(" ".join, ordered + shuffled))), model
    ).orderBy("doc_id")
    perplexities = [row.pseudo_perplexity for row in scored_df.collect()]
    assert max(perplexities[:20]) < 3 and min(perplexities[20:]) > 24


def test_interleaving_languages_increases_perplexity(spark):
    rows = [(n, generate_text(n, 300, "aa" if n % 2 else "dd")) for n in range(600)]
    aa_words, dd_words = (
        generate_text("unseen", 300, lang).split() for lang in ("aa", "dd")
    )
    eval_rows = enumerate(
        [
            " ".join(aa_words + dd_words),
            " ".join(word for pair in zip(aa_words, dd_words) for word in pair),
        ]
    )
    scored_df = score_documents(
        make_documents_df(spark, eval_rows),
        train_masked_model(make_documents_df(spark, rows), TRAINING_CONFIG),
    )
    concatenated, interleaved = (
        row.pseudo_perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    assert interleaved > 1.3 * concatenated


def test_model_weights_are_independent_of_partitioning(training, model):
    np.testing.assert_allclose(
        train_masked_model(training.repartition(1), TRAINING_CONFIG).weights,
        model.weights,
        atol=1e-4,
    )


def test_context_is_bidirectional_within_document_and_masks_target_token():
    network = make_small_network()
    inputs = np.arange(1, 11)
    counts = np.array([6, 0, 4])
    before = network.log_probabilities(inputs, inputs % 4, counts)
    after = network.log_probabilities(
        np.where(inputs == 5, 11, inputs), inputs % 4, counts
    )
    assert np.flatnonzero(~np.isclose(before, after)).tolist() == [2, 3, 5]


def test_weight_update_matches_numerical_gradient():
    inputs = np.array([1, 2, 3])
    classes = np.array([0, 3, 1])
    counts = np.array([3])
    initial_weights = make_small_network().weights
    network = make_small_network()
    network.descend(
        np.array([[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0]]), classes, step=1.0
    )

    def log_likelihood(delta: np.ndarray) -> float:
        return (
            WindowNetwork(SMALL_SHAPE, initial_weights + delta)
            .log_probabilities(inputs, classes, counts)
            .sum()
        )

    gradient = np.array(
        [
            (log_likelihood(delta) - log_likelihood(-delta)) / 0.004
            for delta in 0.002 * np.eye(len(initial_weights))
        ]
    )
    gradient[:12] *= np.repeat(np.sqrt([12 / 6, 12 / 2, 12 / 2, 12 / 2]), 3)
    np.testing.assert_allclose(network.weights - initial_weights, gradient, atol=2e-3)


def test_token_probabilities_sum_to_one_per_class():
    token_counts = np.array([900, 300, 80, 40, 20, 9, 5, 5, 2])
    token_stats = pa.table(
        {
            "token": range(9),
            "uses": token_counts,
            **dict.fromkeys(CONTEXT_COLUMNS, range(9)),
        }
    )
    vocabulary = Vocabulary(
        token_stats, all_uses=token_counts.sum() + 6, all_tokens=13, classes=6
    )
    tokens_per_rank = np.append(np.ones(9), 13 - 9 + 1)
    totals = np.bincount(
        vocabulary.classes, tokens_per_rank * np.exp(vocabulary.log_share_of_class)
    )
    np.testing.assert_allclose(totals, 1)


def test_capped_vocabulary_keeps_most_frequent_tokens_and_total_count(spark):
    docs_df = make_documents_df(spark, [(n, f"word{n} " * n) for n in range(1, 61)])
    vocabulary = train_masked_model(
        docs_df, TrainingConfig(vocabulary_size=7, phases=1)
    ).vocabulary
    ranks, _ = vocabulary.ranks(
        pa.array([" ".join(f"word{n}" for n in range(60, 50, -1))])
    )
    assert ranks.tolist() == [0, 1, 2, 3, 4, 5, 6, 7, 7, 7] and vocabulary.uses == sum(
        range(61)
    )


def test_out_of_vocabulary_tokens_are_scored_by_frequency(spark):
    token_counts = {
        "first": 900,
        "second": 800,
        "tied": 800,
        "frequent": 700,
        "scarce": 9,
        "twice": 2,
        "once": 1,
    }
    model = train_masked_model(
        make_documents_df(
            spark, [(0, f"{word} " * count) for word, count in token_counts.items()]
        ),
        TrainingConfig(vocabulary_size=2, phases=1),
    )
    ranks, _ = model.vocabulary.ranks(pa.array(list(token_counts)))
    oov_counts = {
        word: token_counts[word] for word, rank in zip(token_counts, ranks) if rank == 2
    } | {"unseen": 1}

    def log_likelihood(text: str) -> float:
        ranks, counts = model.vocabulary.ranks(pa.array([text]))
        network = WindowNetwork(model.shape, model.weights)
        class_log_probs = network.log_probabilities(
            *model.vocabulary.for_network(ranks, model.shape.inputs), counts
        )
        return class_log_probs.sum() + sum(
            math.log(oov_counts[word] / sum(oov_counts.values()))
            for word in text.split()
            if word in oov_counts
        )

    texts = 2 * [*oov_counts, "scarce first scarce twice unseen frequent scarce"]
    eval_df = make_documents_df(spark, [(None, text) for text in texts])
    for docs_df in (eval_df, eval_df.select("text")):
        actual = [
            row.log_likelihood
            for row in score_documents(docs_df, model).orderBy("text").collect()
        ]
        assert actual == pytest.approx(
            [log_likelihood(text) for text in sorted(texts)], abs=1e-4
        )
