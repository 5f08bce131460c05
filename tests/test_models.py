"""Tests for the feature encoder, models and model explanations on small synthetic datasets."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordermill.ml import linear, ridge
from ordermill.ml.encoder import SLOTS, VALUES, FeatureEncoder, FeatureSet, LevelTable
from ordermill.ml.forest import Forest, fit_forests
from ordermill.ml.linear import fit_logistic
from ordermill.ml.model import IMPACTS, OUTPUTS, TrainingSet
from ordermill.ml.ridge import fit_ridges
from ordermill.sources.small_tables import create_small_dataframe
from tests.brute_force import shapley_values
from tests.support import collect_by_key

FEATURES = FeatureSet(numeric=("x", "y", "flat"), onehot=("colour",), ordinal=("shop",))
SCHEMA = "id string, x double, y double, flat double, colour string, shop string, amount double, stars int"
NUM_FEATURES = len(FEATURES.columns)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    records = []
    for index in range(900):
        x, y = rng.normal(size=2).tolist()
        colour = ("red", "blue", None)[index % 3]
        shop = f"s{rng.geometric(0.3)}"
        amount = np.sin(3 * x) * (y > 0) + 2 * (colour == "red") + (shop == "s1")
        stars = (1, 3, 5)[int(amount) % 3]
        records.append(
            (
                f"{index:03d}",
                x,
                y if index % 50 else None,
                0.1,
                colour,
                shop,
                amount,
                stars,
            )
        )
    return create_small_dataframe(spark, records, SCHEMA)


@pytest.fixture(scope="module")
def encoder(rows):
    return FeatureEncoder.fit(rows, FEATURES)


@pytest.fixture(scope="module")
def regressor(rows, encoder):
    return fit_forests(
        TrainingSet.unweighted(rows, encoder, F.col("amount"), "id"), [3, 5], 7
    )[1]


@pytest.fixture(scope="module")
def classifier(rows, encoder):
    return fit_forests(TrainingSet.balanced(rows, encoder, "stars", "id"), [6], 7)[0]


def predict_coalitions(spark, model, encoded_rows):
    """Return model outputs for every row and feature coalition, with excluded features set to zero."""
    masked_rows = [
        (
            row["id"],
            list(mask),
            row[SLOTS],
            [value * keep for value, keep in zip(row[VALUES], mask)],
        )
        for row in encoded_rows
        for mask in product((0, 1), repeat=NUM_FEATURES)
    ]
    masked_df = create_small_dataframe(
        spark,
        masked_rows,
        f"id string, kept array<int>, {SLOTS} array<int>, {VALUES} array<double>",
    )
    return {
        (row.id, frozenset(np.flatnonzero(row.kept))): row[OUTPUTS]
        for row in model.predict(masked_df).collect()
    }


def test_reloaded_encoder_handles_unseen_and_missing_values(spark, encoder, folder):
    encoder.save(folder)
    loaded = FeatureEncoder.load(folder)
    assert loaded.slot_names == [
        "x",
        "y",
        "flat",
        "colour___missing__",
        "colour_blue",
        "colour_red",
        "shop",
    ]
    records = [
        ("new", None, None, 2.1, "green", "unknown", 0.0, 1),
        ("old", None, None, 0.1, None, "s1", 0.0, 1),
    ]
    vectors = collect_by_key(
        loaded.with_vector(
            loaded.encode(create_small_dataframe(spark, records, SCHEMA))
        ),
        "id",
    )
    assert vectors["new"]["features"].toArray()[2:] == pytest.approx(
        [2, 0, 0, 0, loaded.codes["shop"].size]
    )
    assert vectors["old"]["features"].toArray()[2:].tolist() == [0, 1, 0, 0, 0]


def test_high_cardinality_feature_uses_level_table_and_supports_ridge_fit(
    spark, folder
):
    level_expr = "format_string('%04d', id % 5000) AS level"
    df = spark.range(10_000, numPartitions=2).selectExpr(
        "id", level_expr, "double(id % 5000) AS amount"
    )
    FeatureEncoder.fit(df, FeatureSet((), onehot=("level",))).save(folder)
    encoder = FeatureEncoder.load(folder)
    assert isinstance(encoder.levels["level"], LevelTable)
    expected_names = [f"level_{index:04d}" for index in range(5000)]
    assert (
        [row.feature for row in sorted(encoder.slot_table(spark).collect())]
        == encoder.slot_names
        == expected_names
    )
    encoded_df = encoder.encode(df.union(spark.sql("SELECT -1, 'unseen', 0")))
    active_slots = dict(encoded_df.select("id", encoder.hot_slots()).collect())
    assert active_slots == {
        -1: [],
        **{row_id: [row_id % 5000] for row_id in range(10_000)},
    }
    (model,) = fit_ridges(
        encoder.encode(df), encoder, {"amount": F.col("amount")}
    ).values()
    assert model.coefficients[0] == pytest.approx((np.arange(5000) - 2499.5) * 2 / 3)


def test_ridge_coefficients_match_for_collected_and_distributed_cross_products(
    rows, monkeypatch
):
    encoder = FeatureEncoder.fit(rows, FeatureSet(("x",), ("colour",)))
    (collected,) = fit_ridges(
        encoder.encode(rows), encoder, {"amount": F.col("amount")}
    ).values()
    monkeypatch.setattr(ridge, "MAX_COLLECTED_SUMS", 3)
    (distributed,) = fit_ridges(
        encoder.encode(rows), encoder, {"amount": F.col("amount")}
    ).values()
    assert distributed.coefficients == pytest.approx(collected.coefficients)


def test_logistic_fit_raises_when_not_converged(rows, encoder, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 3)
    with pytest.raises(ValueError, match="not converged after 3 iterations"):
        fit_logistic(TrainingSet.balanced(rows, encoder, "stars", "id"))


def test_forest_is_independent_of_cluster_size(spark, monkeypatch):
    def compute_importances(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        df = spark.range(20_000, numPartitions=num_cores).selectExpr(
            "id", "sin(id) AS x", "cos(7 * id) AS y"
        )
        encoder = FeatureEncoder.fit(df, FeatureSet(("x", "y")))
        return fit_forests(
            TrainingSet.unweighted(df, encoder, F.expr("x + y"), "id"), [4], 3
        )[0].importances()

    assert compute_importances(2) == pytest.approx(compute_importances(4), abs=1e-9)


def test_forest_is_reproducible_after_repartition_and_reload(
    rows, encoder, regressor, folder
):
    shuffled_df = rows.repartition(5).sortWithinPartitions("x")
    small_forest, refit_forest = fit_forests(
        TrainingSet.unweighted(shuffled_df, encoder, F.col("amount"), "id"), [3, 5], 7
    )
    refit_forest.save(folder)
    expected, actual = (
        collect_by_key(model.predict(encoder.encode(rows)), "id")
        for model in (regressor, Forest.load(folder, encoder))
    )
    assert (
        expected
        == actual
        != collect_by_key(small_forest.predict(encoder.encode(rows)), "id")
    )
    assert (small_forest.n_trees, refit_forest.n_trees) == (3, 5)
    assert (
        regressor.importances().sum() == pytest.approx(1)
        and regressor.weights()["importances"]["flat"] == 0
    )


def test_single_class_models_predict_probability_one_with_zero_impacts(rows, encoder):
    training_set = TrainingSet.balanced(
        rows.filter("stars = 3"), encoder, "stars", "id"
    )
    for model in (fit_logistic(training_set), *fit_forests(training_set, [2], 3)):
        row = model.explain(model.predict(encoder.encode(rows))).first()
        assert (model.classes, row[OUTPUTS], row[IMPACTS]) == (
            (3,),
            [1.0],
            [0.0] * NUM_FEATURES,
        )


def test_binary_forest_predicts_in_session_with_observed_metrics(rows, encoder):
    rows.observe(Observation(), F.count("*")).count()
    (forest,) = fit_forests(
        TrainingSet.balanced(rows.filter("stars < 5"), encoder, "stars", "id"), [2], 3
    )
    assert sum(forest.predict(encoder.encode(rows)).first()[OUTPUTS]) == pytest.approx(
        1
    )


def test_fit_raises_on_empty_training_set(rows, encoder):
    empty_df = encoder.encode(rows.limit(0))
    with pytest.raises(ValueError, match="no train rows"):
        fit_ridges(empty_df, encoder, {"amount": F.col("amount")})
    with pytest.raises(ValueError, match="no train rows"):
        TrainingSet.balanced(rows.limit(0), encoder, "stars", "id")
