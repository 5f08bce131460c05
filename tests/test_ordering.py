"""Tests for quantiles, row numbering and the time-based split, checked against in-memory sorting."""

from collections import Counter
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.operators import order_statistics
from ordermill.operators.order_statistics import column_quantiles, quantiles
from ordermill.operators.ranking import (
    MAX_TOP_K,
    mean_ranks,
    with_counts_below,
    with_position,
)
from ordermill.operators.time_split import SplitFractions, split_sizes, with_time_split
from ordermill.sources.small_tables import create_small_dataframe

PROBABILITIES = (0, 0.01, 0.25, 0.33, 0.5, 0.9, 1)


@pytest.mark.parametrize("cells_per_pass", [order_statistics.CELLS_PER_PASS, 256])
def test_quantiles_are_exact_across_distributions(spark, monkeypatch, cells_per_pass):
    monkeypatch.setattr(order_statistics, "CELLS_PER_PASS", cells_per_pass)
    rng = np.random.default_rng(1)
    series = {
        "narrow": 4 + rng.random(3000) * 1e-9,
        "wide": rng.standard_cauchy(3000) * 10.0 ** rng.integers(-200, 200, 3000),
        "one hot value": np.concatenate(
            [np.full(2000, 7.25), rng.integers(0, 1500, 1000) / 100]
        ),
        "single": np.array([-3.0]),
    }
    rows = [(name, float(value)) for name, values in series.items() for value in values]
    df = create_small_dataframe(
        spark, [*rows, ("single", None), ("none", nan)], "series string, value double"
    )
    actual = quantiles(df, PROBABILITIES)
    assert actual.keys() == series.keys()
    for name, values in series.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12, abs=0
        )


def test_quantile_at_integer_position_is_not_interpolated(spark):
    # In floating point, 0.07 * 100 is slightly more than 7.
    assert column_quantiles(spark.range(101), "id", [0.07]) == [7.0]


def test_quantiles_handle_empty_input_and_infinities(spark):
    assert column_quantiles(spark.range(0), "id", [0.5, 0.9]) == [None, None]
    df = create_small_dataframe(spark, [(-inf,), (1.0,), (inf,)], "x double")
    assert column_quantiles(df, "x", [0, 0.5, 1]) == [-inf, 1.0, inf]


def test_positions_are_contiguous_across_range_partitions(spark, many_partitions):
    df = spark.range(5000).selectExpr("id", "id % 7 AS weight")
    numbered_df, row_count = with_position(df, [F.desc("weight"), F.asc("id")], "place")
    assert row_count == 5000 and numbered_df.rdd.getNumPartitions() > 1
    assert [
        row.place
        for row in sorted(numbered_df.collect(), key=lambda row: (-row.weight, row.id))
    ] == list(range(5000))


def test_counts_below_accumulate_across_range_partitions(spark, many_partitions):
    counts_df = spark.range(3000).selectExpr(
        "if(id < 2500, 'large', 'small') AS kind", "double(id) AS value", "2 AS n"
    )
    actual = with_counts_below(counts_df, ["kind"], "value", ["n"]).collect()
    assert len(actual) == 3000
    assert all(row.n_below == 2 * (row.value % 2500) for row in actual)


def test_mean_ranks():
    assert mean_ranks([0.1, 0.7, 0.1, 0.3]) == [3.5, 1, 3.5, 2]


def create_orders_df(spark, timestamps):
    keys = [f"é'{key}" for key in Random(3).sample(range(10**6), len(timestamps))]
    return create_small_dataframe(
        spark, zip(keys, timestamps), "id string, t timestamp_ntz"
    )


START_TIME = datetime(1969, 12, 30)
TIMESTAMP_DISTRIBUTIONS = {
    "spread": [START_TIME + timedelta(hours=index) for index in range(90)],
    "one second": [START_TIME] * 90,
    "mostly without time": [START_TIME + timedelta(days=index) for index in range(30)]
    + [None] * 60,
    "far apart": [datetime(1, 1, 2)] * 62 + [datetime(9999, 12, 30)] * 28,
}


@pytest.mark.parametrize("layout", TIMESTAMP_DISTRIBUTIONS)
def test_split_orders_by_timestamp_then_key(spark, layout):
    rows = with_time_split(
        create_orders_df(spark, TIMESTAMP_DISTRIBUTIONS[layout]), "t", "id"
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row.t or datetime.max, row.id))
    assert [row.split for row in sorted_rows] == ["train"] * 62 + ["val"] * 14 + [
        "test"
    ] * 14


def test_split_finds_boundary_beyond_top_k_limit_within_tied_timestamps(spark):
    df = spark.range(96470).selectExpr(
        "format_string('%06d', id) AS id", "timestamp_ntz '2024-01-01 00:00:00' AS t"
    )
    split_df = with_time_split(df, "t", "id")
    assert split_sizes(split_df) == {"train": 67529, "val": 14470, "test": 14471}
    assert (
        int(split_df.filter("split = 'val'").agg(F.min("id")).first()[0])
        == 67529
        > MAX_TOP_K
    )


@pytest.mark.parametrize(
    ("size", "fractions", "expected"),
    [
        (0, (0.7, 0.15), {}),
        (1, (0.7, 0.15), {"test": 1}),
        (10, (0.5, 0.5), {"train": 5, "val": 5}),
    ],
)
def test_splits_may_be_empty(spark, size, fractions, expected):
    split_df = with_time_split(
        create_orders_df(spark, TIMESTAMP_DISTRIBUTIONS["spread"][:size]),
        "t",
        "id",
        SplitFractions(*fractions),
    )
    assert Counter(row.split for row in split_df.collect()) == expected


def test_rejects_split_fractions_summing_above_one():
    with pytest.raises(ValueError, match="at most 1"):
        SplitFractions(0.9, 0.2)
