"""Monitor a review model in production by joining its stored predictions with incoming reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import year_month
from ordermill.ml.store import Run
from ordermill.operators.time_split import IS_TRAIN
from ordermill.plans.orders.summaries import IS_VALID_SCORE, summarise_reviews
from ordermill.plans.review.config import TARGET, ReviewConfig
from ordermill.plans.review.features import feature_rows
from ordermill.plans.review.training import SCORE_METRICS, predict_scores
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.marketplace import Marketplace
from ordermill.sources.schemas import SOURCE_TABLES
from ordermill.streaming.inbox import Inbox

_METRIC_COLUMNS = (TARGET, "support", "predicted_as", "class_recall", "macro_f1")


def store_predictions(market: Marketplace, run: Run, output: Folder) -> None:
    """Publish the run's predicted scores for validation and test orders, unless ``output`` already has predictions."""
    if versions.latest_version(output / "predictions"):
        return
    holdout_df = feature_rows(market, ReviewConfig.from_document(run.config)).filter(
        f"NOT {IS_TRAIN}"
    )
    month = F.coalesce(year_month("purchase_ts"), F.lit("unknown")).alias("purchase_ym")
    predictions = predict_scores(run.model, run.encoder.encode(holdout_df)).select(
        "order_id", month, "predicted_score"
    )
    with versions.publish(output / "predictions") as version:
        version.write_table("rows", predictions)


def start_review_monitoring(inbox: Inbox, output: Folder) -> StreamingQuery:
    """Start a stream that updates monthly confusion matrices, recall and macro F1 from each order's latest review."""
    version = versions.latest_version(output / "predictions")
    if version is None:
        raise FileNotFoundError(f"no predictions have been stored in {output.path}")
    summary_df = summarise_reviews(inbox.read(SOURCE_TABLES["order_reviews"]))
    scores = summary_df.selectExpr("order_id", f"latest_score AS {TARGET}")
    process_batch = partial(
        _apply,
        version.table_path("rows"),
        KeyedTable(output / "orders", "order_id"),
        _monthly_metrics_table(output),
    )
    return inbox.start(
        scores.writeStream.outputMode("update").foreachBatch(process_batch), output
    )


def read_review_monitoring(output: Folder) -> DataFrame:
    """Return five rows, one per true score, for each purchase month with reviews, as of the last micro-batch."""
    return (
        _monthly_metrics_table(output)
        .read()
        .selectExpr("purchase_ym", "inline(scores)")
    )


def _apply(
    predictions: str,
    orders: KeyedTable,
    metrics_table: KeyedTable,
    scores: DataFrame,
    batch: int,
) -> None:
    """Upsert the micro-batch's orders with their new and previous scores, then adjust the monthly counts.

    Each table applies a micro-batch only once, so replays are idempotent wherever the stream was interrupted.
    """
    if orders.position() == batch:
        # Force evaluation: the state store only advances if the micro-batch is computed.
        scores.count()
    else:
        previous_df = scores.limit(0) if orders.position() is None else orders.read()
        updates_df = scores.join(
            scores.sparkSession.read.parquet(predictions), "order_id"
        )
        updates_df = updates_df.join(
            previous_df.selectExpr("order_id", f"{TARGET} AS replaced_score"),
            "order_id",
            "left",
        )
        orders.upsert(updates_df.withColumn("batch", F.lit(batch).cast("long")), batch)
    if metrics_table.position() != batch:
        metrics_table.upsert(
            _update_monthly_metrics(
                metrics_table, orders.read().filter(F.col("batch") == batch)
            ),
            batch,
        )


def _update_monthly_metrics(
    metrics_table: KeyedTable, updates_df: DataFrame
) -> DataFrame:
    deltas_expr = f"stack(2, {TARGET}, 1L, replaced_score, -1L) AS ({TARGET}, n)"
    counts_df = updates_df.selectExpr("purchase_ym", "predicted_score", deltas_expr)
    if metrics_table.position() is not None:
        metrics_df = metrics_table.read().selectExpr("purchase_ym", "inline(scores)")
        confusion_df = metrics_df.select(
            "*", F.posexplode("predicted_as").alias("place", "n")
        )
        counts_df = counts_df.union(
            confusion_df.selectExpr("purchase_ym", "place + 1", TARGET, "n")
        )
    # Give invalid scores zero weight rather than filtering them out, since their month must still be written.
    counts_df = counts_df.withColumn("n", F.expr(f"if({IS_VALID_SCORE}, n, 0)"))
    report_df = SCORE_METRICS.class_report(counts_df, ["purchase_ym"], weight="n")
    class_metrics = F.when(
        F.sum("support") > 0, F.sort_array(F.collect_list(F.struct(*_METRIC_COLUMNS)))
    )
    return report_df.groupBy("purchase_ym").agg(class_metrics.alias("scores"))


def _monthly_metrics_table(output: Folder) -> KeyedTable:
    return KeyedTable(output / "by_month", "purchase_ym")
