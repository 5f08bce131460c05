"""Read incoming files as a stream and start streaming queries on them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.sources.folder import Folder
from ordermill.sources.schemas import to_ddl


@dataclass(frozen=True)
class Inbox:
    """A streaming source for Parquet files arriving in a folder or its subfolders.

    With a ``poll_interval`` such as '1 minute', the query keeps polling for new files. Without
    one, it processes the available files and stops, which suits scheduled runs.
    """

    folder: Folder
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""
        reader = self.folder.spark.readStream.schema(to_ddl(columns)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def start(self, writer: DataStreamWriter, output: Folder) -> StreamingQuery:
        """Start or resume a query, checkpointing its offsets and state under ``output``."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", (output / "progress").path)
            .trigger(**trigger)
            .start()
        )
