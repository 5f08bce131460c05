"""Tests for the label model on simulated votes, and for the toxicity classifier. All abusive text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.label_model import LabelModel
from ordermill.llm.queries import read_table, toxicity_scores
from ordermill.llm.toxicity import fit_toxicity_model, score_toxicity
from ordermill.llm.voters import (
    BUILT_IN_LABELLING_FUNCTIONS,
    apply_labelling_functions,
    make_lexicon_function,
)
from tests.llm.support import create_documents_df, create_labels_df, random_sentence


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(19)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.1, 0.5],
        [0.01, 0.02, 0.02, 0.01, 0.1, 0.05],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 5] & (rng.random(len(votes)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    assert model.correlations[5, 6] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    correlated_pair_pattern = np.arange(7) >= 5
    assert model.posterior(correlated_pair_pattern[None])[0] == pytest.approx(
        true_labels[(votes == correlated_pair_pattern).all(1)].mean(), abs=0.02
    )


def test_labelling_functions_match_whole_words_stems_and_phrases():
    labelling_functions = (
        *BUILT_IN_LABELLING_FUNCTIONS,
        make_lexicon_function("own", ["zor+", "qua++"]),
    )
    cases = {
        "You, sir, are IDIOTS": {"insults", "name calling"},
        "Shut... up": {"dismissals"},
        "We will hurt them, f*ck": {"threats", "masked profanity"},
        "GET OUT!!": {"shouting"},
        "a scrap of foolproof zor quack": set(),
        "Zorba": {"own"},
        "quack and\nquail": {"own"},
        "": set(),
    }
    for votes, expected in zip(
        apply_labelling_functions(labelling_functions, pa.array(list(cases))),
        cases.values(),
    ):
        assert {
            lf.name for lf, vote in zip(labelling_functions, votes) if vote
        } == expected


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    predictions = held_out_df.collect()
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.toxic == label]
            )
            >= min_recall
        )


def test_classifier_generalises_beyond_labelling_functions_and_is_robust_to_near_duplicates(
    spark,
):
    rng = Random(20)
    texts = [random_sentence(rng, 40) for _ in range(500)]
    texts += [
        f"{random_sentence(rng, 40)} stupid idiot {'snarfle' * (i % 2)} scum"
        for i in range(20)
    ]
    texts += [
        f"{random_sentence(rng, 40)} snarfle {word} {word}"
        for word in ("moron", "cretin", "dimwit", "jerk", "fool")
    ]
    texts += [f"{random_sentence(rng, 40)} grolk{suffix}" for suffix in "abcdefgh"]
    labels = [(doc_id, int(doc_id >= 500)) for doc_id in range(300, len(texts))]
    duplicated_text = f"{random_sentence(rng, 200)} bystander stupid idiot"
    texts += [f"{duplicated_text} {i}" for i in range(200)]
    model = fit_toxicity_model(
        create_documents_df(spark, enumerate(texts)), create_labels_df(spark, labels)
    )

    long_text = random_sentence(rng, 50_000)
    clean_texts = [None, "", "a bystander", long_text]
    toxic_texts = ["grolkz", "snarfle", f"{long_text} stupid idiot scum"]
    results = score_toxicity(
        create_documents_df(
            spark, [(None, text) for text in clean_texts + toxic_texts + toxic_texts]
        ),
        model,
    ).collect()
    assert [row.score >= 0.3 for row in results] == [False] * 4 + [True] * 6


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "text"), (2, "")]])
def test_scores_are_low_without_votes_or_usable_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity_model(docs_df, create_labels_df(spark, [(1, None), (None, 1)]))
    assert [row.score < 0.1 for row in score_toxicity(docs_df, model).collect()] == [
        True
    ] * len(rows)
