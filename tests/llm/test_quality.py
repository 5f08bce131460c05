"""Tests for the conditional random field against brute-force enumeration, and for quality scores on held-out labels."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from ordermill.llm.crf import LinearChainCRF, ChainLayout
from ordermill.llm.quality import fit_quality_model, filter_by_quality, score_quality
from ordermill.llm.queries import train_quality_model, quality_scores, read_table
from tests.llm.support import create_documents_df, create_labels_df, random_sentence
from tests.support import collect_records


def compute_label_sequence_weights(model, features):
    """Return the unnormalised probability of every label sequence for a single chain."""
    padded = np.pad(features, [(1, 1), (0, 0)])
    emission_scores = sum(
        padded[shift : shift + len(features)] @ model.weights[:, shift]
        for shift in range(3)
    )
    return {
        labels: np.exp(
            emission_scores @ labels
            - model.switch_cost * sum(a != b for a, b in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([4, 0, 1, 7])
    model = LinearChainCRF(rng.normal(size=(3, 3)), 1.3)
    features = rng.normal(size=(12, 3))
    expected = []
    for chain in np.split(features, np.cumsum(chain_lengths)[:-1]):
        sequence_weights = compute_label_sequence_weights(model, chain)
        expected.extend(
            sum(
                np.array(labels) * weight for labels, weight in sequence_weights.items()
            )
            / sum(sequence_weights.values())
        )
    assert model.marginals(features, ChainLayout(chain_lengths)) == pytest.approx(
        expected
    )


def test_fit_reaches_local_maximum_of_penalised_likelihood():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(0, 2, 20), 3)
    features = rng.normal(size=(60, 2)) + labels[:, None]

    def compute_loss(model):
        weights_by_chain = [
            compute_label_sequence_weights(model, chain)
            for chain in np.split(features, 15)
        ]
        likelihoods = [
            weights[tuple(true_labels)] / sum(weights.values())
            for weights, true_labels in zip(weights_by_chain, np.split(labels, 15))
        ]
        return (
            -np.log(likelihoods).sum()
            + ((model.weights**2).sum() + model.switch_cost**2) / 2
        )

    fitted = LinearChainCRF.fit(features, labels, ChainLayout(np.full(15, 4)))
    for step in np.concatenate([np.eye(7), -np.eye(7)]) / 20:
        assert compute_loss(
            LinearChainCRF(
                fitted.weights + step[:6].reshape(2, 3), fitted.switch_cost + step[6]
            )
        ) > compute_loss(fitted)


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    held_out_df = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    predictions = held_out_df.collect()
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= min_recall
        )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def test_model_is_independent_of_held_out_labels_and_row_order(spark, data_dir, model):
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    retrained = train_quality_model(
        read_table(spark, data_dir, "documents").repartition(3), labels_df
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = Random(2)
    lines = [random_sentence(rng, 60) for _ in range(4)] + [" ".join(["spam"] * 40)] * 2
    (row,) = score_quality(
        create_documents_df(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    rng = Random(3)
    good_text = random_sentence(rng, 50)
    long_text = "\n".join(random_sentence(rng, 30) for _ in range(3000))
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (None, good_text),
            (4, good_text),
            (4, good_text),
            (5, long_text),
        ],
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3:5] == pytest.approx([scores[5]] * 2)
        and min(scores[3:]) > 0.5
    )
    assert (
        collect_records(filter_by_quality(docs_df, model))
        == collect_records(docs_df)[3:]
    )
    assert (
        score_quality(docs_df.limit(0), model).count()
        == filter_by_quality(docs_df.limit(3), model).count()
        == 0
    )


def test_lines_get_neutral_score_without_usable_labels(spark):
    docs_df = create_documents_df(spark, [(1, "A line."), (2, None)])
    model = fit_quality_model(
        docs_df, create_labels_df(spark, [(1, None), (None, 1), (2, 0), (9, 1)])
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0]
