"""Tests that forests trained from compact blocks for large datasets match Spark ML's trees exactly."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from ordermill.ml import forest
from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.ml.large_forest import fit_large_forest
from ordermill.ml.model import OUTPUTS, TrainingSet

# ``mirrored`` and the two levels of ``side`` produce splits that are tied except for floating-point rounding.
FEATURES = FeatureSet(("x", "mirrored", "rare", "fixed"), ("kind", "side"), ("seller",))


def create_synthetic_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "round(sin(id), 1) AS x",
        "-x AS mirrored",
        "if(id % 9 = 0, cos(id), NULL) AS rare",
        "1D AS fixed",
        "if(id = 7, 'once', string(pmod(hash(id), 11))) AS kind",
        "string(id % 2) AS side",
        "string(pmod(hash(id, 1), 300)) AS seller",
        "x + id % 2 + int(kind = '3') + cos(7 * id) AS amount",
        "int(least(greatest(amount + 2, 1), 5)) AS stars",
    )


def nodes(*models):
    return [model.toDebugString.splitlines()[1:] for model in models]


def assert_same_forest_without_dense_rows(
    monkeypatch, estimator_cls, df, training_set, max_depth
):
    (expected,) = forest.fit_forests(training_set, [7], max_depth)
    monkeypatch.setattr(forest, "MIN_LARGE_ROWS", training_set.size)
    monkeypatch.setattr(
        estimator_cls, "fit", lambda *_: pytest.fail("the rows were made dense")
    )
    (actual,) = forest.fit_forests(training_set, [7], max_depth)
    assert nodes(*actual.instalments) == nodes(*expected.instalments)
    assert (actual.description, actual.weights()) == (
        expected.description,
        expected.weights(),
    )
    encoded_df = training_set.encoder.encode(df.filter("id < 200"))
    outputs = [
        dict(model.predict(encoded_df).select("id", OUTPUTS).collect())
        for model in (actual, expected)
    ]
    assert outputs[0] == outputs[1]


@pytest.mark.parametrize("size", [2, 900, 16_000])
def test_large_forest_classifier_matches_spark_ml(spark, monkeypatch, size):
    df = create_synthetic_df(spark, size)
    training_set = TrainingSet.balanced(
        df, FeatureEncoder.fit(df, FEATURES), "stars", "id"
    )
    assert_same_forest_without_dense_rows(
        monkeypatch, RandomForestClassifier, df, training_set, 12
    )


def test_nodes_are_deferred_when_aggregates_exceed_memory_limit(spark):
    df = create_synthetic_df(spark, 6000)
    training_set = TrainingSet.balanced(
        df, FeatureEncoder.fit(df, FEATURES), "stars", "id"
    )
    estimator = RandomForestClassifier(
        weightCol="weight", featureSubsetStrategy="sqrt", maxMemoryInMB=1
    )
    estimator.setParams(numTrees=50, maxDepth=7, seed=3)
    assert nodes(fit_large_forest(estimator, training_set)) == nodes(
        estimator.fit(training_set.rows)
    )


@pytest.mark.parametrize("size", [1, 900, 16_000])
def test_large_forest_regressor_matches_spark_ml(spark, monkeypatch, size):
    df = create_synthetic_df(spark, size)
    training_set = TrainingSet.unweighted(
        df, FeatureEncoder.fit(df, FEATURES), F.col("amount"), "id"
    )
    assert_same_forest_without_dense_rows(
        monkeypatch, RandomForestRegressor, df, training_set, 6
    )


def test_empty_partition_does_not_change_forest(spark, monkeypatch):
    df = create_synthetic_df(spark, 6000)
    training_set = TrainingSet.unweighted(
        df, FeatureEncoder.fit(df, FEATURES), F.col("amount"), "fixed"
    )
    assert_same_forest_without_dense_rows(
        monkeypatch, RandomForestRegressor, df, training_set, 2
    )


def test_rejects_infinite_target(spark):
    df = create_synthetic_df(spark, 100)
    training_set = TrainingSet.unweighted(
        df,
        FeatureEncoder.fit(df, FEATURES),
        F.expr("if(id = 5, double('inf'), x)"),
        "id",
    )
    with pytest.raises(Exception, match="must be finite"):
        fit_large_forest(
            RandomForestRegressor(featureSubsetStrategy="onethird", seed=1),
            training_set,
        )
