"""Incrementally update monthly delivery metrics as delivered orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.plans.delivery.features import IS_DELIVERED_WITH_DURATION
from ordermill.plans.delivery.target import monthly_figures
from ordermill.plans.orders.timeline import with_timeline
from ordermill.sources.folder import Folder
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.schemas import SOURCE_TABLES
from ordermill.streaming.inbox import Inbox


def start_monthly_drift(inbox: Inbox, output: Folder) -> StreamingQuery:
    """Start a stream that upserts metrics for every purchase month in a micro-batch, however old the month."""
    delivered_df = with_timeline(inbox.read(SOURCE_TABLES["market_orders"])).filter(
        IS_DELIVERED_WITH_DURATION
    )
    writer = (
        monthly_figures(delivered_df)
        .writeStream.outputMode("update")
        .foreachBatch(_table(output).upsert)
    )
    return inbox.start(writer, output)


def read_monthly_drift(output: Folder) -> DataFrame:
    """Return one row of metrics per purchase month, as of the last micro-batch."""
    return _table(output).read()


def _table(output: Folder) -> KeyedTable:
    return KeyedTable(output / "by_month", "purchase_ym")
