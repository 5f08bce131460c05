"""Tests for union-find and exact similarity matching within large LSH buckets."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import linking
from ordermill.llm.components import connected_components
from ordermill.llm.documents import CountedDataFrame
from ordermill.llm.line_dedup import LineDedupConfig
from ordermill.llm.near_dedup import NearDedupConfig
from ordermill.operators import skew
from ordermill.sources.small_tables import create_small_dataframe
from tests.llm.support import (
    apply_random_edits,
    jaccard_similarity,
    random_sentence,
    brute_force_connected_components,
)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = Random(9).sample(range(-20, 20), 40)
    edges = [*pairwise(path), *((300, leaf) for leaf in range(100, 500))]
    edges += [(600, 600), (None, 601), (603, 602), (602, 603)]
    results = connected_components(
        CountedDataFrame(
            create_small_dataframe(spark, edges, "a long, b long"), len(edges)
        )
    ).rows.collect()
    expected = [
        *((node, -20) for node in range(-19, 20)),
        *((node, 100) for node in range(101, 500)),
        (603, 602),
    ]
    assert sorted(map(tuple, results)) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_match_brute_force_when_all_texts_share_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    rng = Random(10)
    texts = [random_sentence(rng, num_words) for num_words in (9, 30, 60, 200)]
    while len(texts) < 120:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(8)))
    items_df = linking.with_fingerprint(
        create_small_dataframe(spark, enumerate(texts), "place long, text string")
    )
    similarity_spec = linking.SimilaritySpec(
        lambda df: df.selectExpr(
            "id", "split(text, ' ') AS content", "size(content) AS size"
        ),
        "transform({content}, word -> xxhash64(word))",
        0.8,
    )
    signatures_df = linking.dedup_by_fingerprint(items_df).withColumn(
        "bands", F.array(F.lit(1))
    )
    result_df = linking.with_representatives(
        items_df,
        linking.find_cluster_representatives(items_df, signatures_df, similarity_spec),
    ).select("place", "leader")
    word_sets = {pos: Counter(set(text.split())) for pos, text in enumerate(texts)}
    assert dict(result_df.collect()) == brute_force_connected_components(
        word_sets, lambda a, b: jaccard_similarity(a, b) >= 0.8
    )


@pytest.mark.parametrize("texts_per_probe", [1, 50, 10**9])
def test_returns_only_colliding_bands_regardless_of_sample_rate(
    spark, monkeypatch, texts_per_probe
):
    monkeypatch.setattr(linking, "TEXTS_PER_PROBE", texts_per_probe)
    band_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 1600 THEN id div 2 ELSE id END"
    bands_df = skew.with_salt(
        spark.range(5000).selectExpr(
            "id", f"shiftleft(xxhash64({band_expr}), 7) AS bucket"
        ),
        ["id"],
    )
    expected_df = bands_df.filter("id < 1600").select("bucket", skew.SALT)
    assert sorted(linking._find_colliding_bands(bands_df, 5000).collect()) == sorted(
        expected_df.collect()
    )


def test_each_distinct_shingle_flips_one_sketch_bit(spark):
    rng = Random(13)
    shingles = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(900)]
    cases = [(0, 16, []), (1, 16, shingles[:5] * 2), (2, 32, shingles)]
    input_df = create_small_dataframe(
        spark, cases, "id long, width int, content array<long>"
    )
    sketches_df = linking._compute_parity_sketches(
        input_df,
        input_df.drop("width"),
        linking.SimilaritySpec(lambda df: df, "{content}", 0.8),
    )
    for (item_id, width, content), row in zip(
        cases, sorted(sketches_df.collect()), strict=True
    ):
        expected_sketch = [0] * width
        for shingle in set(content):
            expected_sketch[(shingle + (1 << 63)) * width >> 64] ^= 1 << shingle % 64
        assert (row.id, row.size, [word % (1 << 64) for word in row.sketch]) == (
            item_id,
            len(set(content)),
            expected_sketch,
        )


def test_default_bands_have_low_miss_probability_at_threshold():
    for config, max_miss_probability in (
        (LineDedupConfig(), 0.002),
        (NearDedupConfig(), 0.0004),
    ):
        assert (
            linking.miss_probability(config.threshold, config.bands, config.rows)
            < max_miss_probability
        )
