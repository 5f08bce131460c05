"""Maintain the latest review for each order, even when reviews arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.plans.orders.summaries import summarise_reviews
from ordermill.sources.folder import Folder
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.schemas import SOURCE_TABLES
from ordermill.streaming.inbox import Inbox


def start_latest_reviews(inbox: Inbox, output: Folder) -> StreamingQuery:
    """Start a stream that upserts the review summary for every order in a micro-batch.

    Counts are kept in the state store and whole rows are upserted, so
    replaying a micro-batch after a restart is idempotent.
    """
    summary_df = summarise_reviews(inbox.read(SOURCE_TABLES["order_reviews"]))
    return inbox.start(
        summary_df.writeStream.outputMode("update").foreachBatch(_table(output).upsert),
        output,
    )


def read_latest_reviews(output: Folder) -> DataFrame:
    """Return one row per reviewed order, as of the last micro-batch."""
    return _table(output).read()


def _table(output: Folder) -> KeyedTable:
    return KeyedTable(output / "latest_reviews", "order_id")
