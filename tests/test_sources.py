"""Tests for source ingestion, versioned publishing and upserts."""

import gzip
from datetime import datetime

import pytest

from ordermill import Marketplace
from ordermill.plans.orders.tables import base_table, publish_base_table
from ordermill.sources import versions
from ordermill.sources.csv_folder import ingest_csv_folder
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.schemas import OPTIONAL_TABLES, SOURCE_TABLES
from ordermill.sources.scratch import create_scratch_folder, stage
from ordermill.sources.small_tables import collect_bounded, create_small_dataframe
from tests.support import collect_by_key, money, create_source_df

# Synthetic test data with intentionally malformed records and files.
CSV_FILES = {
    "category_translation.csv": '\ufeff"product_category_name",product_category_name_english\r\nmóveis,furniture\r\n',
    "order_reviews.csv": (
        'order_id,extra,review_id,review_comment_message\no1,x,007," a ""b"" \\\n\U0001f381,"\no1,x,8,\n'
    ),
    "payments_2024.csv": "order_id,payment_sequential,payment_value\no1,1,9.90\no2,1,1.00,surplus\no3,one,2.00\no4\n",
    "products.csv": "",
    "market_customers.csv.gz": "this is not gzip",
    "order_items.csv": "\x00\x01 not a table",
    "broken.csv": "",
}


def test_csv_ingest_preserves_text_quarantines_bad_records_and_skips_bad_files(
    spark, folder, tmp_path, caplog
):
    (tmp_path / "csv").mkdir()
    for name, text in CSV_FILES.items():
        (tmp_path / "csv" / name).write_bytes(text.encode())
    (tmp_path / "csv" / "sellers.csv.gz").write_bytes(
        gzip.compress(b"seller_id,seller_zip_code_prefix\ns1,01037\n")
    )
    version = ingest_csv_folder(
        folder / "csv", folder / "tables", {"payments_2024": "order_payments"}
    )
    tables = Marketplace(spark, version.path).source_tables()

    assert tables.keys() == {
        "category_translation",
        "order_reviews",
        "order_payments",
        "sellers",
    }
    assert tuple(tables["category_translation"].first()) == ("móveis", "furniture")
    assert tuple(tables["sellers"].first()) == ("s1", "01037", None, None)
    reviews = collect_by_key(tables["order_reviews"], "review_id")
    assert [reviews[key]["review_comment_message"] for key in ("007", "8")] == [
        ' a "b" \\\n\U0001f381,',
        None,
    ]
    assert [
        (row.order_id, row.payment_value) for row in tables["order_payments"].collect()
    ] == [("o1", money(990))]
    quarantined = (version / "quarantine").read_table("order_payments").collect()
    assert sorted(row.record.strip() for row in quarantined) == [
        "o2,1,1.00,surplus",
        "o3,one,2.00",
        "o4",
    ]
    skipped = {
        entry["source"]
        for entry in version.read_json("report.json")
        if entry["skipped_because"]
    }
    assert skipped == {
        "products.csv",
        "market_customers.csv.gz",
        "order_items.csv",
        "broken.csv",
    }
    assert all(name in caplog.text for name in skipped)


def test_missing_inputs_raise_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest_csv_folder(folder / "nowhere", folder / "tables")
    with pytest.raises(FileNotFoundError, match="no readable marketplace table"):
        ingest_csv_folder(folder, folder / "tables")
    with pytest.raises(FileNotFoundError, match="market_orders"):
        base_table(Marketplace(spark, folder.path))


def test_order_table_builds_without_optional_tables_and_is_replaced_on_rerun(
    spark, folder
):
    def publish_order(order_id):
        tables = {
            name: create_source_df(spark, name, [])
            for name in SOURCE_TABLES.keys() - OPTIONAL_TABLES
        }
        order = {
            "order_id": order_id,
            "order_purchase_timestamp": "2024-01-01 10:00:00",
        }
        tables["market_orders"] = create_source_df(spark, "market_orders", [order])
        publish_base_table(Marketplace(spark, tables=tables), folder)

    publish_order("first")
    publish_order("second")
    (row,) = versions.latest_version(folder).read_table("order_table").collect()
    assert (row.order_id, row.purchase_ts, row.item_count) == (
        "second",
        datetime(2024, 1, 1, 10),
        0,
    )
    assert row.customer_zip_code_prefix is None and row.seller_zip_code_prefix is None


def test_readers_ignore_incomplete_versions(folder):
    with versions.publish(folder) as first:
        first.write_json("note.json", 1)
    with pytest.raises(InterruptedError), versions.publish(folder) as second:
        second.write_json("note.json", 2)
        raise InterruptedError
    assert versions.latest_version(folder) == first
    with versions.publish(folder) as third:
        third.write_json("note.json", 3)
    assert [
        version.read_json("note.json")
        for version in versions.iter_complete_versions(folder)
    ] == [3, 1]


def test_upserts_replace_rows_by_key_across_compactions(spark, folder):
    table = KeyedTable(folder, "key", compact_after=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": None}, {}, {"a": 4, "c": 4}, {"c": 5}]
    ):
        table.upsert(
            create_small_dataframe(spark, updates.items(), "key string, value int"),
            batch_id,
        )
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
        assert table.position() == batch_id


def test_small_upserts_preserve_base_version_and_remove_superseded_deltas(
    spark, folder
):
    table = KeyedTable(folder, "id")
    table.upsert(
        spark.range(50_000, numPartitions=1).selectExpr("id", "xxhash64(id) AS value"),
        0,
    )
    base_version = versions.latest_version(folder)
    for batch_id in range(1, 41):
        table.upsert(
            create_small_dataframe(
                spark, [(batch_id % 30, batch_id)], "id long, value long"
            ),
            batch_id,
        )
    oldest_version, *deltas = folder.children()
    assert (
        oldest_version == base_version
        and sum(version.size() for version in deltas) < base_version.size() / 10
        and len(deltas) < 30
    )
    updated_values = dict(table.read().filter("value BETWEEN 0 AND 40").collect())
    assert (
        updated_values == {batch_id % 30: batch_id for batch_id in range(1, 41)}
        and table.read().count() == 50_000
    )


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    scratch_path = create_scratch_folder(spark, "probe").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
