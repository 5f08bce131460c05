"""Edge case tests for column expressions."""

from datetime import datetime
from math import inf, nan, pi

import pytest
from pyspark.sql import functions as F

from ordermill.functions import geography, literals, numbers, times
from ordermill.functions.buckets import bucket_label
from ordermill.sources.small_tables import create_small_dataframe


def evaluate(spark, column, rows, schema):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(column)
        .collect()
    ]


def test_parse_timestamp_returns_null_for_malformed_or_invalid_values(spark):
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-1-1 0:0:0",
    ]
    invalid += [
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:00\n",
        "2023-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate(
        spark,
        times.parse_timestamp("t"),
        [(text,) for text in ["2024-03-10 02:30:00", *invalid]],
        "t string",
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30)] + [None] * len(invalid)


def test_elapsed_time_ignores_daylight_saving_time(spark):
    rows = [(datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12))]
    assert evaluate(
        spark,
        times.elapsed_time("a", "b", times.HOUR, 2),
        rows,
        "a timestamp_ntz, b timestamp_ntz",
    ) == [24.0]


def test_epoch_seconds_round_up_before_and_after_1970(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 5),
        datetime(1970, 1, 1, 0, 0, 5, 1),
        datetime(1969, 12, 31, 23, 59, 58, 1),
    ]
    seconds = F.expr(times.epoch_second_sql("t"))
    assert evaluate(
        spark, seconds, [(timestamp,) for timestamp in timestamps], "t timestamp_ntz"
    ) == [5, 6, -1]


def test_rounded_quotient_uses_exact_half_up_rounding(spark):
    rows = [(1, 8), (-1, 8), (1005, 1000), (10**14 // 8 - 1, 10**14), (1, None)]
    quotients = evaluate(
        spark, numbers.rounded_quotient("a", "b", 2), rows, "a bigint, b bigint"
    )
    assert quotients == [0.13, -0.13, 1.01, 0.12, None]


def test_rounded_product_is_exact_and_does_not_overflow(spark):
    rows = [(2.01, 0.5), (-2.01, 0.5), (None, 3.0), (1e300, 2.0)]
    assert evaluate(
        spark, numbers.rounded_product("a", "b"), rows, "a double, b double"
    ) == [1.01, -1.01, 0.0, 2e300]


def test_buckets_are_right_closed_and_include_lowest_edge(spark):
    rows = [(value,) for value in (-0.1, 0.0, 1.0, 1.1, 2.0, 2.1, None)]
    labels = evaluate(
        spark, bucket_label("x", [0, 1, 2], ["a", "b", "spare"]), rows, "x double"
    )
    assert labels == [None, "a", "a", "b", "b", None, None]
    with pytest.raises(ValueError, match="need 2 labels"):
        bucket_label("x", [0, 1, 2], ["a"])


def test_state_comparison_is_case_insensitive_and_does_not_trim(spark):
    rows = [("sp", "SP"), ("sã", "SÃ"), ("SP ", "SP"), (None, None)]
    assert evaluate(
        spark, geography.same_state("a", "b"), rows, "a string, b string"
    ) == [1, 1, 0, 0]
    assert evaluate(
        spark, geography.state_to_region("a"), rows, "a string, b string"
    ) == ["SE", "other", "other", "other"]


def test_haversine_distance(spark):
    rows = [
        (-23.5, -46.6, -23.5, -46.6),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 1.0, 1.0),
    ]
    distance = geography.haversine_km("a", "b", "c", "d")
    actual = evaluate(spark, distance, rows, "a double, b double, c double, d double")
    assert actual == [0.0, pytest.approx(pi * 6371), None]


def test_distance_buckets(spark):
    rows = [(km,) for km in (None, 0.0, 500.0, 500.1, 1500.0, 1500.1)]
    labels = evaluate(spark, geography.distance_bucket("km"), rows, "km double")
    assert labels == [
        "d_unknown",
        "d_0_500",
        "d_0_500",
        "d_500_1500",
        "d_500_1500",
        "d_1500_plus",
    ]


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "\U0001f381",
    ]
    doubles = [0.1, -0.0, 5e-324, 1.7976931348623157e308, -inf, nan]
    row = (
        spark.range(1)
        .selectExpr(literals.string_array_sql(strings), literals.doubles_sql(doubles))
        .first()
    )
    assert row[0] == strings
    assert row[1] == pytest.approx(doubles, rel=0, abs=0, nan_ok=True)
