"""Tests for history features and the as-of join, compared with a brute-force scan of prior rows."""

from datetime import datetime, timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from ordermill.operators.asof import asof_join
from ordermill.operators.history import POOLS_BY_SPLIT, HistorySpec, with_history
from ordermill.operators.running import BLOCK, SALT, TICK, with_time_blocks
from ordermill.sources.small_tables import create_small_dataframe
from tests.support import assert_same_rows, collect_by_key, collect_records

HISTORY_SPEC = HistorySpec("key", "past", {"mean": "amount", "large": "amount > 5"})
SCHEMA = "id string, key string, t timestamp_ntz, amount double, split string"


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: half share one key, a third share one timestamp, and some have a null key or timestamp."""
    rng = Random(5)
    rows = []
    for index in range(600):
        offset_seconds = 40 if index % 3 == 0 else rng.randrange(100)
        timestamp = (
            None
            if index % 31 == 0
            else datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)
        )
        key = rng.choice(["hot"] * 5 + ["a", "b", "c", f"rare{index}", None])
        split = rng.choice(["train", "val", "test"])
        rows.append((f"{index:04d}", key, timestamp, rng.randrange(1000) / 100, split))
    return create_small_dataframe(spark, rows, SCHEMA)


def add_history_features(df):
    return with_history(
        df,
        "t",
        ["id"],
        [HISTORY_SPEC],
        POOLS_BY_SPLIT,
        usable="key IS NOT NULL AND t IS NOT NULL",
    )


def test_history_aggregates_strictly_earlier_rows_from_allowed_splits(events):
    rows = collect_records(events)
    expected = []
    for row in rows:
        allowed_splits = ("train", "val") if row["split"] == "test" else ("train",)
        eligible_rows = [
            other
            for other in rows
            if other["split"] in allowed_splits and other["key"] and other["t"]
        ]
        prior_rows = [
            other
            for other in eligible_rows
            if row["t"] and other["key"] == row["key"] and other["t"] < row["t"]
        ]
        amounts = [other["amount"] for other in prior_rows or eligible_rows]
        expected.append(
            {
                **row,
                "past": len(prior_rows),
                "mean": fmean(amounts),
                "large": fmean(a > 5 for a in amounts),
            }
        )
    assert_same_rows(collect_records(add_history_features(events)), expected)


def test_history_does_not_leak_test_split_current_or_future_outcomes(events):
    cutoff = "timestamp_ntz '2024-01-01 00:00:40'"
    modified_df = events.withColumn(
        "amount", F.expr(f"if(split = 'test' OR t >= {cutoff}, 99, amount)")
    )
    before_df, after_df = (
        add_history_features(df).filter(f"t <= {cutoff} AND past > 0").drop("amount")
        for df in (events, modified_df)
    )
    assert collect_by_key(before_df, "id") == collect_by_key(after_df, "id")


def test_salted_time_blocks_stay_small_under_skew(spark):
    df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, 500, id % 1000) AS {TICK}"
    )
    max_block_size = (
        with_time_blocks(df, ["id"])
        .groupBy(BLOCK, SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 60_000 / 10


def test_asof_join_matches_latest_row_at_or_before_timestamp(events):
    left_df = events.filter("split != 'train'")
    right_df = events.filter("split != 'test'").drop("split")
    right_rows = [row for row in collect_records(right_df) if row["key"] and row["t"]]
    joined = collect_by_key(
        asof_join(left_df, right_df, ["key"], "t", "id", {"seen": "1"}), "id"
    )
    assert len(joined) == left_df.count()
    for row in joined.values():
        candidates = [
            right
            for right in right_rows
            if row["t"] and right["key"] == row["key"] and right["t"] <= row["t"]
        ]
        latest = max(
            candidates, key=lambda right: (right["t"], right["id"]), default=None
        )
        assert row["match"] == (
            latest and {name: latest[name] for name in ("t", "id", "amount")}
        )
        assert row["seen"] == len(candidates)
