"""Tests that random forest training limits Spark ML's caching and reads without changing the model."""

from threading import get_ident

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from ordermill.ml import forest
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.model import TrainingSet


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id", "sin(id) AS x", "cos(7 * id) AS y"
    )
    return TrainingSet.unweighted(
        df, FeatureEncoder.fit(df, FeatureSet(("x", "y"))), F.expr("x + y"), "id"
    )


def nodes(model):
    return [subforest.toDebugString.splitlines()[1:] for subforest in model.instalments]


def test_subforests_are_fit_sequentially_when_cache_limit_is_exceeded(
    examples, monkeypatch
):
    expected = forest.fit_forests(examples, [2, 4, 6], 3)[-1]
    thread_ids = set()
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *args: thread_ids.add(get_ident()) or original_fit(*args),
    )
    monkeypatch.setattr(forest, "MAX_CACHED_SLOTS", 1000)
    assert nodes(forest.fit_forests(examples, [2, 4, 6], 3)[-1]) == nodes(expected)
    assert len(thread_ids) == 1


def test_shallow_trees_do_not_cache_node_ids(examples, monkeypatch):
    (uncached_model,) = forest.fit_forests(examples, [4], 6)
    assert not uncached_model.instalments[0].getCacheNodeIds()
    monkeypatch.setattr(forest, "MAX_WALKED_DEPTH", 0)
    (cached_model,) = forest.fit_forests(examples, [4], 6)
    assert cached_model.instalments[0].getCacheNodeIds() and nodes(
        cached_model
    ) == nodes(uncached_model)
