"""Tests that skewed joins return correct results and spread a hot key (a third of the rows) across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.ml.encoder import FeatureEncoder, FeatureSet
from ordermill.operators.correlation import mean_rank_columns
from ordermill.operators.skew import lookup_join, bloom_prefilter, with_group_totals
from ordermill.plans.orders.summaries import summarise_items
from ordermill.streaming.inbox import Inbox
from tests.support import collect_by_key, get_physical_plan, create_source_df

pytestmark = pytest.mark.usefixtures("no_broadcasts", "many_partitions")


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN null ELSE string(id % 50) END AS key"
    )
    return spark.range(3000, numPartitions=2).selectExpr("id", key_expr)


def assert_hot_keys_are_spread(result_rows):
    for key in ("hot", None):
        rows_per_task = Counter(row["task"] for row in result_rows if row["key"] == key)
        assert rows_per_task.total() == 1000 and max(rows_per_task.values()) < 400


def test_lookup_join_and_group_totals_handle_skewed_keys(rows):
    counts_df = rows.groupBy("key").count()
    actual = (
        lookup_join(rows, counts_df, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_hot_keys_are_spread(actual)
    expected = {row_id: (1000, None, 20)[row_id % 3] for row_id in range(3000)}
    assert {row.id: row["count"] for row in actual} == expected
    totals_df = with_group_totals(rows, ["key"], ["id"], ["count(*) AS n"]).select(
        "id", "n"
    )
    assert dict(totals_df.collect()) == {
        row_id: count for row_id, count in expected.items() if count
    }


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(rows):
    hashed_df = rows.withColumn("hash", F.xxhash64("id"))
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            hashed_df, hashed_df.filter("id < 100"), "hash", 100
        ).collect()
    }
    assert set(range(100)) <= candidate_ids and len(candidate_ids) < 200


def test_streaming_encoding_spreads_hot_and_null_keys_and_matches_batch(
    spark, rows, folder
):
    encoder = FeatureEncoder.fit(rows, FeatureSet((), ordinal=("key",)))
    source = Inbox(folder / "inbox")
    source.folder.write_table("rows", rows)
    encoded_df = encoder.encode(source.read(dict(rows.dtypes))).withColumn(
        "task", F.spark_partition_id()
    )
    writer = encoded_df.writeStream.format("parquet").option(
        "path", folder.table_path("out")
    )
    source.start(writer, folder).awaitTermination()
    assert_hot_keys_are_spread(folder.read_table("out").collect())
    assert collect_by_key(
        folder.read_table("out").drop("task"), "id"
    ) == collect_by_key(encoder.encode(rows), "id")


def test_ranking_shuffle_count_is_independent_of_column_count(spark):
    def count_shuffles(num_columns):
        df = spark.range(50, numPartitions=1).selectExpr(
            *(f"id % {index + 2} AS c{index}" for index in range(num_columns))
        )
        return get_physical_plan(
            mean_rank_columns(df, df.columns, {"all_rows": "true"})
        ).count(") Exchange")

    assert 0 < count_shuffles(2) == count_shuffles(14)


def test_aqe_splits_skewed_partition_in_product_join(spark):
    columns = (
        "1 AS order_item_id",
        "'s' AS seller_id",
        "1.0 AS price",
        "1.0 AS freight_value",
    )
    product_expr = "if(id % 3 = 0, 'hot', string(id)) AS product_id"
    items_df = spark.range(12_000, numPartitions=6).selectExpr(
        "md5(string(id)) AS order_id", product_expr, *columns
    )
    size_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    settings = {
        f"spark.sql.adaptive.{name}": value for name, value in size_settings.items()
    }
    settings["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = "2"
    for setting in settings.items():
        spark.conf.set(*setting)
    try:
        summary_df = summarise_items(
            items_df, create_source_df(spark, "products", [{"product_id": "hot"}])
        )
        assert len(summary_df.collect()) == 12_000 and "skew=true" in get_physical_plan(
            summary_df
        )
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_ranking_keeps_partition_size_bounded_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr("ordermill.operators.correlation.MAX_VALUES_PER_TASK", 200)
    df = spark.range(4000, numPartitions=2).selectExpr("id AS rising", "id % 2 AS flag")
    ranked_rows = (
        mean_rank_columns(df, df.columns, {"all_rows": "true"})
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in ranked_rows) == [
        (row_id + 1, 1000.5 + 2000 * (row_id % 2)) for row_id in range(4000)
    ]
    assert max(Counter(row[2] for row in ranked_rows).values()) < 150
