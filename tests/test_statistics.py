"""Tests for correlation, collinearity, mutual information and metrics on small tables with known results."""

from decimal import Decimal
from itertools import combinations
from math import inf, log

import numpy as np
import pandas as pd
import pytest

from ordermill.operators import regression
from ordermill.operators.classification import ClassificationMetrics
from ordermill.operators.correlation import pair_moments, spearman
from ordermill.sources.small_tables import create_small_dataframe
from tests.support import collect_by_key, collect_records

STAR_CLASSIFICATION = ClassificationMetrics("truth", "guess", (1, 2, 3, 4, 5))


def create_numeric_df(spark, columns):
    rows = [
        [None if np.isnan(value) else float(value) for value in row]
        for row in zip(*columns.values())
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=400)
    with_missing = np.where(
        base > 0.8, np.nan, np.round(base**3 + rng.normal(size=400))
    )
    columns = {
        "offset": base + 1e6,
        "gappy": with_missing,
        "flag": np.where(rng.random(400) < 0.2, np.nan, base > 0),
        "constant_beside_gappy": np.where(np.isnan(with_missing), base, 0.1),
        "empty": np.full(400, np.nan),
    }
    df = create_numeric_df(spark, columns)
    pdf = pd.DataFrame(columns)
    moments = pair_moments(df, list(combinations(columns, 2)))
    spearman_corrs = spearman(df, list(columns))
    for pair in combinations(columns, 2):
        complete_pdf = pdf[list(pair)].dropna()
        assert moments[pair].n == len(complete_pdf)
        if complete_pdf.nunique().min() < 2:
            assert moments[pair].correlation is None and spearman_corrs[pair] is None
        else:
            assert moments[pair].correlation == pytest.approx(
                complete_pdf.corr().iloc[0, 1], abs=1e-9
            )
            assert spearman_corrs[pair] == pytest.approx(
                complete_pdf.rank().corr().iloc[0, 1], abs=1e-9
            )


def test_macro_f1_averages_only_observed_classes(spark):
    df = create_small_dataframe(
        spark,
        [("g", 1, 1), ("g", 1, 2), ("g", 5, 5)],
        "part string, truth int, guess int",
    )
    report = collect_by_key(STAR_CLASSIFICATION.class_report(df, ["part"]), "truth")
    assert report[1]["predicted_as"] == [1, 1, 0, 0, 0]
    assert [
        report[label]["class_f1"] for label in STAR_CLASSIFICATION.classes
    ] == pytest.approx([2 / 3, 0, 0, 0, 1])
    assert (report[3]["macro_f1"], report[3]["weighted_f1"]) == pytest.approx(
        (5 / 9, 7 / 9)
    )
    matrix = collect_by_key(
        STAR_CLASSIFICATION.confusion_matrix(df, ["part"]), "truth", "guess"
    )
    assert (
        len(matrix) == 25
        and matrix[1, 2]["share_of_true"] == 0.5
        and matrix[3, 3]["share_of_true"] == 0
    )


def test_overall_metrics_for_known_confusion_matrix(spark):
    # Order counts by true score (rows) and predicted score (columns) for a five-class classifier with known metrics.
    counts = [
        [345, 73, 136, 182, 285],
        [90, 20, 59, 65, 117],
        [127, 70, 178, 256, 353],
        [193, 156, 459, 676, 1229],
        [597, 468, 1386, 2421, 4434],
    ]
    rows = [
        ("g", true_index + 1, pred_index + 1)
        for (true_index, pred_index), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    (metrics,) = STAR_CLASSIFICATION.overall(
        create_small_dataframe(spark, rows, "part string, truth int, guess int"),
        ["part"],
    ).collect()
    assert metrics[1:] == pytest.approx((14375, 0.39325, 0.24305, 0.43464), abs=5e-6)


def test_auc_matches_pairwise_concordance(spark):
    rng = np.random.default_rng(5)
    y_true = rng.integers(1, 5, 300)
    scores = rng.integers(0, 6, (300, 5)) + np.eye(5)[y_true - 1]
    rows = zip(["g"] * 300, y_true.tolist(), scores.tolist())
    metrics = collect_by_key(
        STAR_CLASSIFICATION.roc_auc(
            create_small_dataframe(spark, rows, "g string, truth int, s array<double>"),
            ["g"],
            "s",
        ),
        "truth",
    )
    for label in (1, 2, 3, 4):
        margins = np.subtract.outer(
            scores[y_true == label, label - 1], scores[y_true != label, label - 1]
        )
        assert metrics[label]["auc"] == pytest.approx((np.sign(margins).mean() + 1) / 2)
    assert metrics[5]["auc"] is None and metrics[1]["macro_auc"] is None


def create_forecast_df(spark, **groups):
    rows = [
        (
            name,
            float(actual),
            float(predicted),
            Decimal(str(actual)) - Decimal(str(predicted)),
        )
        for name, pairs in groups.items()
        for actual, predicted in pairs
    ]
    return create_small_dataframe(
        spark,
        rows,
        "part string, actual double, predicted double, residual decimal(12,2)",
    )


def test_r_squared_of_degenerate_groups(spark):
    forecast_df = create_forecast_df(
        spark,
        one=[(3, 1)],
        exact=[(0.1, 0.1)] * 3,
        off=[(0.1, 0.2)] * 3,
        zero=[(0, -1), (-2, 1)],
    )
    metrics = collect_by_key(regression.error_metrics(forecast_df, ["part"]), "part")
    assert [metrics[name]["r2"] for name in ("one", "exact", "off")] == [None, 1, 0]
    assert metrics["zero"]["mape_true"] is None and metrics["zero"][
        "mape_pred"
    ] == pytest.approx(200)


def test_histogram_uses_exact_bin_edges_and_expands_zero_width_range(spark):
    forecast_df = create_forecast_df(
        spark, steps=[(step / 10, 0) for step in range(16)], flat=[(2, 1)] * 2
    )
    histogram = collect_by_key(
        regression.residual_histogram(forecast_df, "part", 15), "part", "bin_index"
    )
    assert [histogram["steps", index]["n"] for index in range(15)] == [1] * 14 + [2]
    assert (
        histogram["flat", 0]["bin_lo"],
        histogram["flat", 14]["bin_hi"],
        histogram["flat", 7]["n"],
    ) == (0.5, 1.5, 2)


def test_largest_errors_includes_or_excludes_ties_as_a_group(spark):
    forecast_df = create_forecast_df(
        spark,
        fits=[(9, 0), (5, 0), (0, 5), (5, 0), (1, 0)],
        spills=[(9, 0)] + [(5, 0)] * 500,
    )
    error_ranks = sorted(
        (row["part"], row["error_rank"])
        for row in collect_records(regression.largest_errors(forecast_df, "part", 3))
    )
    assert error_ranks == [
        ("fits", 1),
        ("fits", 3),
        ("fits", 3),
        ("fits", 3),
        ("spills", 1),
    ]
