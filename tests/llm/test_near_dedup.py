"""Tests for DartMinHash guarantees, and for clustering against an all-pairs comparison of synthetic documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from ordermill.llm.arrays import mix64
from ordermill.llm.darts import dart_minhash
from ordermill.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    jaccard_similarity,
    random_sentence,
    brute_force_connected_components,
    word_shingles,
)
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (3, 0.01), (20, 1), (20, 500), (2000, 1)]
)
def test_minhashes_collide_independently_with_weighted_jaccard_probability(size, scale):
    rng = np.random.default_rng(13)
    num_pairs = 150
    num_hashes = 64
    weights_a = scale * rng.exponential(size=size)
    weights_b = weights_a * rng.uniform(0.5, 1.5, size)
    elements = mix64(np.arange(num_pairs * size, dtype=np.uint64))
    offsets = size * np.arange(num_pairs + 1)
    signatures_a, signatures_b = (
        dart_minhash(elements, np.tile(weights, num_pairs), offsets, num_hashes)
        for weights in (weights_a, weights_b)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert signatures_a.all() and estimates.mean() == pytest.approx(
        similarity, abs=0.02
    )
    assert estimates.var() == pytest.approx(
        similarity * (1 - similarity) / num_hashes, rel=0.4
    )


def test_signature_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(9, dtype=np.uint64))
    weights = np.arange(1.0, 10)
    batch_signatures = dart_minhash(elements, weights, np.array([0, 4, 4, 9]), 32)
    assert np.array_equal(
        batch_signatures[2],
        dart_minhash(elements[4:], weights[4:], np.array([0, 5]), 32)[0],
    )
    assert not batch_signatures[1].any()


def test_clusters_match_brute_force_with_chains_and_one_large_cluster(spark):
    rng = Random(14)
    texts = [random_sentence(rng, rng.randint(40, 150)) for _ in range(15)]
    texts += [apply_random_edits(rng, texts[0], rng.randrange(5)) for _ in range(50)]
    while len(texts) < 140:
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:15] + texts[65:]), rng.randrange(4)
            )
        )
    texts += ["ha " * 100, "ha " * 90, "ha " * 50]
    rng.shuffle(texts)
    shingle_counts = {
        doc_id: Counter(word_shingles(text, 5)) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_connected_components(
        shingle_counts, lambda a, b: jaccard_similarity(a, b) >= 0.8
    )
    assert (
        dict(
            cluster_near_duplicates(
                create_documents_df(spark, enumerate(texts))
            ).collect()
        )
        == expected
    )
    assert 15 < len(set(expected.values())) < len(set(texts)) - 20


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = random_sentence(Random(15), 100_000)
    expected_rows = [
        (1, None),
        (3, "!!"),
        (4, "??"),
        (5, "Two words"),
        (5, "Two words"),
        (6, "other"),
        (None, "!!"),
        (7, long_text),
    ]
    duplicate_rows = [(2, ""), (6, "two, WORDS"), (8, f"{long_text} more"), (9, "!!")]
    assert_same_rows(
        collect_records(
            drop_near_duplicates(
                create_documents_df(spark, duplicate_rows + expected_rows)
            )
        ),
        collect_records(create_documents_df(spark, expected_rows)),
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
