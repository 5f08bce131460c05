"""Tests for the window network and pseudo-likelihood scoring, using synthetic languages with known rules."""

from random import Random

import numpy as np
import pytest

from ordermill.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_pseudo_likelihood,
)
from ordermill.llm.queries import pseudo_likelihood_scores, read_table
from ordermill.llm.window_network import NUM_SYMBOLS, WindowNetwork
from tests.llm.support import (
    VOCABULARY,
    create_documents_df,
    random_sentence,
    tokenize_words,
)
from tests.support import collect_by_key

CYCLE_WORDS = VOCABULARY[:40]
TRAINING_CONFIG = TrainingConfig(passes=2, mask_rate=1.0, shard_windows=40_000)


def compute_log_likelihoods(spark, model, texts):
    rows = collect_by_key(
        score_pseudo_likelihood(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
    )
    return [rows[doc_id]["log_likelihood"] for doc_id in range(len(texts))]


@pytest.mark.parametrize("telling_place", [1, 2, 3, 4])
def test_network_learns_from_each_context_position_and_stays_normalised(telling_place):
    windows = (
        np.random.default_rng(16).integers(0, 30, (60_000, 5)).astype(np.int16) * 37
    )
    windows[:, 0] = windows[:, telling_place]
    network = WindowNetwork.unigram(
        np.bincount(windows[:, 0], minlength=NUM_SYMBOLS), 0
    ).trained(windows[1000:])
    assert network.log_probabilities(windows[:1000]).mean() > -0.1
    all_symbol_windows = np.column_stack(
        [np.arange(NUM_SYMBOLS), np.tile(windows[0, 1:], (NUM_SYMBOLS, 1))]
    )
    assert np.exp(network.log_probabilities(all_symbol_windows)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [
            (doc_id, " ".join((CYCLE_WORDS * 4)[doc_id % 40 :][:100]))
            for doc_id in range(600)
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, TRAINING_CONFIG)


def test_ordered_held_out_text_scores_higher_than_shuffled_text(spark, model):
    ordered_score, shuffled_score = compute_log_likelihoods(
        spark,
        model,
        [" ".join(CYCLE_WORDS), " ".join(Random(17).sample(CYCLE_WORDS, 40))],
    )
    assert ordered_score / 40 > -0.5 and shuffled_score / 40 < -np.log(40)


def test_model_is_independent_of_partitioning(corpus, model):
    assert np.array_equal(
        fit_language_model(corpus.repartition(5), TRAINING_CONFIG).network.vector,
        model.network.vector,
    )


def test_untrained_model_returns_unigram_probabilities_with_broadcast_or_joined_counts(
    spark,
):
    counts = {f"w{i}": 1 + 600 // (i + 1) for i in range(5000)}
    corpus_df = create_documents_df(
        spark, enumerate(f"{word} " * count for word, count in counts.items())
    )
    query_words = ["w0", "w70", "w599", "w4999", "unseen"]
    expected = [
        np.log(counts.get(word, 1) / (sum(counts.values()) + 1024))
        for word in query_words
    ]
    for max_common_words in (100, 1 << 22):
        model = fit_language_model(
            corpus_df,
            TrainingConfig(passes=1, mask_rate=0, max_common_words=max_common_words),
        )
        assert len(model.vocabulary.words) <= max_common_words
        assert compute_log_likelihoods(spark, model, query_words) == pytest.approx(
            expected, abs=0.01
        )


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "a b"),
        (4, "a b"),
        (None, "A, b"),
        (5, random_sentence(Random(18), 100_000)),
    ]
    results = sorted(
        score_pseudo_likelihood(create_documents_df(spark, rows), model).collect(),
        key=lambda row: row.n_words,
    )
    assert [row[1:] for row in results[:3]] == [(0, 0, None)] * 3
    assert [row.log_likelihood for row in results[3:5]] == pytest.approx(
        [results[5].log_likelihood] * 2
    )
    assert results[6].n_words == 100_000 and np.isfinite(results[6].perplexity)


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_language_model(create_documents_df(spark, []), TrainingConfig(passes=1))
    assert compute_log_likelihoods(spark, model, ["word"]) == pytest.approx(
        [-np.log(1024)], abs=0.01
    )
    assert compute_log_likelihoods(spark, model, []) == []


def test_scores_every_word_in_sample_documents(spark, tiny_dir):
    docs_df = read_table(spark, tiny_dir, "documents")
    for row in (
        pseudo_likelihood_scores(spark, tiny_dir)
        .join(docs_df, "doc_id", "full")
        .collect()
    ):
        assert row.n_words == len(tokenize_words(row.text)) and row.log_likelihood < 0
