"""A toxicity classifier trained with weak supervision.

1. Labelling functions (lexicons and patterns) vote on every document. Extra lexicons are mined from any known labels.
2. A label model estimates the functions' accuracies and correlations from their votes over the whole corpus.
3. A sparse logistic regression on words and stems is trained on that model's posterior labels.
   It generalises to terms that no labelling function covers, and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import to_list_array, combine_hashes, sizes_to_parent_indices
from ordermill.llm.documents import (
    sample_by_hash,
    get_valid_labels,
    map_texts,
    materialise,
    sanitised_text,
)
from ordermill.llm.label_model import LabelModel
from ordermill.llm.optimise import minimise, sigmoid
from ordermill.llm.terms import (
    STEM_MARKER,
    example_of,
    find_terms,
    select_discriminative_terms,
    build_term_matrix,
)
from ordermill.llm.voters import (
    BUILT_IN_LABELLING_FUNCTIONS,
    LabellingFunction,
    apply_labelling_functions,
    make_lexicon_function,
)
from ordermill.llm.words import TokenizedTexts

# One row per vote pattern is collected to the driver, so capping the labelling functions bounds the row count.
MAX_LABELLING_FUNCTIONS = 18
_MIN_GAIN = 3
# A term is unlikely to reach this support and precision by chance, even among a million candidates.
_SURE_DOCUMENTS, _SURE_PRECISION = 7, 0.9
_FALSE_POSITIVE_COST = 2
_L1_PENALTY = 0.25
_SKETCH_SIZE = 8


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's term ``weights`` and ``bias``, plus the labelling functions and label model used to train it."""

    weights: dict[str, float]
    bias: float
    voters: tuple[LabellingFunction, ...]
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = BUILT_IN_LABELLING_FUNCTIONS,
    max_docs: int = 12_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit the toxicity model on a corpus.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic), and may be partial or empty.
    Votes are counted over all documents. Lexicons are mined from up to ``max_docs`` labelled documents.
    The classifier is trained on those plus up to ``max_docs`` unlabelled ones, and has at most ``max_terms`` terms.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"from 1 to {MAX_LABELLING_FUNCTIONS} voters are needed; join related ones into one pattern"
        )
    labels = get_valid_labels(labels)
    sample = _sample_deduplicated_docs(docs, labels, max_docs)
    labelled_docs = sample.filter("label IS NOT NULL").withColumn(
        "target", F.col("label").cast("double")
    )
    labelling_functions = (
        *labelling_functions,
        *_mine_labelling_functions(labelled_docs, max_terms),
    )
    label_model = _fit_label_model(docs, labels, labelling_functions)

    def predict_posterior(texts: pa.StringArray) -> list[np.ndarray]:
        return [
            label_model.posterior(apply_labelling_functions(labelling_functions, texts))
        ]

    training_df = map_texts(
        sample, predict_posterior, "posterior double", ["order", "label", "text"]
    )
    training_df = materialise(
        training_df.selectExpr("order", "text", "coalesce(label, posterior) AS target")
    )
    terms = select_discriminative_terms(training_df, max_terms)
    targets, row_indices, term_indices = build_term_matrix(training_df, terms)
    # Add a synthetic example for each term. Words that always co-occur would otherwise share one weight.
    synthetic_texts = pa.array(map(example_of, terms), pa.string())
    _, extra_row_indices, extra_term_indices = find_terms(synthetic_texts, terms)
    row_indices = np.append(row_indices, len(targets) + extra_row_indices)
    term_indices = np.append(term_indices, extra_term_indices)
    *weights, bias = _fit_classifier(
        np.append(targets, predict_posterior(synthetic_texts)),
        row_indices,
        term_indices,
        len(terms),
    ).tolist()
    return ToxicityModel(
        dict(zip(terms, weights)), bias, labelling_functions, label_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being toxic, for each input row.

    Each term counts once wherever it occurs, so text length does not dilute the score. Null and empty
    texts get the minimum score, as does any text without a weighted term. Identical texts get the same score.
    """
    terms = list(model.weights)
    weights = np.array(list(model.weights.values()))
    bias = model.bias

    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        _, text_indices, term_indices = find_terms(texts, terms)
        return [
            sigmoid(bias + np.bincount(text_indices, weights[term_indices], len(texts)))
        ]

    return map_texts(docs, score_batch, "score double")


def _sample_deduplicated_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``order``, ``text`` and a nullable ``label`` for a bounded sample with near-duplicates removed.

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive.
    """
    doc_ids = materialise(
        docs.select("doc_id").distinct().join(labels, "doc_id", "left")
    )
    strata = (doc_ids.filter("label IS NOT NULL"), doc_ids.filter("label IS NULL"))
    labelled_ids, unlabelled_ids = (
        sample_by_hash(stratum, "doc_id", max_docs, among=stratum.count())
        for stratum in strata
    )
    sampled_docs = docs.select("doc_id", sanitised_text().alias("text")).join(
        F.broadcast(labelled_ids.union(unlabelled_ids)), "doc_id"
    )
    passthrough_columns = [F.xxhash64("doc_id", "text").alias("order"), "label", "text"]
    sketches_df = materialise(
        map_texts(
            sampled_docs, _compute_sketches, "sketch array<long>", passthrough_columns
        )
    )
    minhashes_df = sample_by_hash(
        sketches_df.drop("text").distinct(), "order", 2 * max_docs
    ).selectExpr("*", "explode(sketch) AS value")
    ranked_df = minhashes_df.selectExpr(
        "order",
        "rank() OVER (PARTITION BY value ORDER BY isnull(label), order) AS rank",
    )
    deduplicated_keys = (
        ranked_df.groupBy("order")
        .agg(F.expr("avg(int(rank > 1)) AS copied"))
        .filter("copied < 0.5")
    )
    return materialise(
        sketches_df.join(F.broadcast(deduplicated_keys), "order", "semi")
        .drop("sketch")
        .dropDuplicates(["order"])
    )


def _compute_sketches(texts: pa.StringArray) -> list[pa.Array]:
    shingles, sizes = TokenizedTexts.of(texts).shingles(5)
    minhashes = np.full((_SKETCH_SIZE, len(texts)), np.iinfo(np.int64).max)
    text_indices = sizes_to_parent_indices(sizes)
    for seed, values in enumerate(minhashes):
        np.minimum.at(
            values, text_indices, combine_hashes(shingles, seed).view(np.int64)
        )
    return [to_list_array(minhashes.T.ravel(), np.full(len(texts), _SKETCH_SIZE))]


def _mine_labelling_functions(
    labelled_docs: DataFrame, max_terms: int
) -> list[LabellingFunction]:
    """Mine one lexicon per term type from high-confidence terms and a greedy set cover of the remaining toxic rows."""
    terms = np.array(
        select_discriminative_terms(labelled_docs, max_terms), dtype=object
    )
    targets, row_indices, term_indices = build_term_matrix(
        labelled_docs, terms.tolist()
    )
    term_types = np.array([term.count(STEM_MARKER) for term in terms])
    false_positives = np.bincount(term_indices, 1 - targets[row_indices], len(terms))
    true_positives = np.bincount(term_indices, targets[row_indices], len(terms))
    high_confidence = (true_positives >= _SURE_DOCUMENTS) & (
        true_positives >= _SURE_PRECISION * (true_positives + false_positives)
    )
    labelling_functions = []
    for term_type, name in enumerate(
        ("mined words", "mined stems", "mined repeated stems")
    ):
        eligible = term_types == term_type
        uncovered = targets.copy()
        selected = np.flatnonzero(eligible & high_confidence).tolist()
        uncovered[row_indices[np.isin(term_indices, selected)]] = 0
        while eligible.any():
            gains = eligible * (
                np.bincount(term_indices, uncovered[row_indices], len(terms))
                - _FALSE_POSITIVE_COST * false_positives
            )
            if gains.max() < _MIN_GAIN:
                break
            selected.append(gains.argmax())
            uncovered[row_indices[term_indices == selected[-1]]] = 0
        if selected:
            labelling_functions.append(make_lexicon_function(name, terms[selected]))
    return labelling_functions


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> LabelModel:
    bitmasks = 1 << np.arange(len(labelling_functions))
    vote_patterns = map_texts(
        docs,
        lambda texts: [
            apply_labelling_functions(labelling_functions, texts) @ bitmasks
        ],
        "ballot long",
    )
    pattern_counts = (
        vote_patterns.join(labels, "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    votes = pattern_counts["ballot"].to_numpy()[:, None] & bitmasks > 0
    return LabelModel.fit(
        votes,
        pattern_counts["count"].to_numpy(),
        pattern_counts["label"].cast(pa.float64()).to_numpy(),
    )


def _fit_classifier(
    targets: np.ndarray,
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    num_terms: int,
) -> np.ndarray:
    """Fit an L1-regularised logistic regression and return the term weights followed by the bias.

    Weights are parameterised as squares, which keeps them non-negative and makes the L1 penalty smooth.
    """
    sum_by_row = partial(np.bincount, row_indices, minlength=len(targets))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, bias = params[:-1], params[-1]
        # Append a non-toxic row with no terms to keep the bias finite.
        log_odds = np.append(bias + sum_by_row(sqrt_weights[term_indices] ** 2), bias)
        augmented_targets = np.append(targets, 0.01)
        errors = sigmoid(log_odds) - augmented_targets
        loss = (
            np.logaddexp(log_odds, 0).sum()
            - log_odds @ augmented_targets
            + _L1_PENALTY * (sqrt_weights @ sqrt_weights)
        )
        return loss, np.append(
            2
            * sqrt_weights
            * (np.bincount(term_indices, errors[row_indices], num_terms) + _L1_PENALTY),
            errors.sum(),
        )

    params = minimise(objective, np.append(np.full(num_terms, 0.5), -3.0))
    return np.append(params[:-1] ** 2, params[-1])
