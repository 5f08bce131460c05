"""Tests that streaming output matches batch output regardless of micro-batch boundaries, crashes and restarts."""

from pathlib import Path

import pytest

from ordermill import Folder, Marketplace
from ordermill.ml.store import ModelStore
from ordermill.plans.delivery.training import latest_or_baseline_run
from ordermill.plans.review.features import feature_rows, standard_config
from ordermill.plans.review.training import TREES, train_and_save_best
from ordermill.streaming.inbox import Inbox
from ordermill.streaming.latest_reviews import start_latest_reviews, read_latest_reviews
from ordermill.streaming.scoring import start_scoring, deduplicate_within_batches
from tests.support import assert_same_rows, collect_records, stated


def run_stream_with_restart(batches, start_query, folder):
    """Run two micro-batches, simulate a crash before the second commits, then restart with a third."""
    source = Inbox(folder / "inbox", files_per_batch=1)
    output = folder / "output"
    source.folder.write_tables(
        {"first": batches[0].coalesce(1), "second": batches[1].coalesce(1)}
    )
    start_query(source, output).awaitTermination()
    commit_files = list(Path(output.path, "progress", "commits").glob("*1*"))
    assert commit_files
    for file in commit_files:
        file.unlink()
    source.folder.write_table("third", batches[2].coalesce(1))
    restarted_query = start_query(source, output)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    return output


def split_into_thirds(df):
    return df.randomSplit([1.0, 1.0, 1.0], seed=3)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Folder(spark, str(tmp_path_factory.mktemp("runs")))


@pytest.fixture(scope="module")
def delivery_run(spark, tiny_dir, workspace):
    return latest_or_baseline_run(Marketplace(spark, tiny_dir), workspace)


@pytest.fixture(scope="module")
def review_run(spark, tiny_dir, workspace):
    market = Marketplace(spark, tiny_dir)
    config = standard_config(market)
    return train_and_save_best(feature_rows(market, config), config, workspace, [TREES])


def test_latest_reviews_stream_matches_batch_after_restart(spark, odd_dir, folder):
    output = run_stream_with_restart(
        split_into_thirds(Marketplace(spark, odd_dir).table("order_reviews")),
        start_latest_reviews,
        folder,
    )
    assert_same_rows(
        collect_records(read_latest_reviews(output)),
        stated(odd_dir, "order_review_summary"),
    )


def test_deduplicates_within_batches_without_losing_requests(spark):
    requests_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 100 = 0, id, -1) AS request_id"
    )
    remaining_ids = [
        row.request_id for row in deduplicate_within_batches(requests_df).collect()
    ]
    assert sorted(remaining_ids) == [-1] * 3 + list(range(0, 9000, 100))


def test_stream_rejects_restart_with_different_model_run(
    spark, tiny_dir, folder, delivery_run
):
    source = Inbox(folder / "inbox")
    source.folder.write_table(
        "requests", Marketplace(spark, tiny_dir).table("delivery_requests").limit(0)
    )
    start_scoring(source, delivery_run, folder / "output").awaitTermination()
    store = ModelStore(folder, delivery_run.record["target"])
    other_run = store.save_run(
        delivery_run.model, "copy", {}, delivery_run.config, {"target_cap": None}
    )
    with pytest.raises(ValueError, match="holds the answers of run"):
        start_scoring(source, other_run, folder / "output")
