"""Score incoming prediction requests with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.ml.store import Run
from ordermill.plans.models import jobs_of
from ordermill.plans.request_log import OUTCOME, RESULTS
from ordermill.sources import versions
from ordermill.sources.folder import Folder
from ordermill.sources.schemas import REQUEST_LOG_SCHEMA, to_ddl
from ordermill.streaming.inbox import Inbox

_STREAM_METADATA_FILE = "stream.json"


def start_scoring(inbox: Inbox, run: Run, output: Folder) -> StreamingQuery:
    """Start a stream that scores requests with a saved review or delivery run and quarantines invalid ones.

    The state store retains every request ID, so duplicate requests are never
    rescored, and the file sink commits each micro-batch once, even across restarts.
    An output folder is bound to one run: resuming with a different run raises ValueError.
    """
    outcomes_df = jobs_of(run).answer_requests(
        deduplicate_within_batches(inbox.read(REQUEST_LOG_SCHEMA)), run
    )
    _bind_output_to_run(output, run, outcomes_df)
    writer = (
        outcomes_df.writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("path", output.table_path(RESULTS))
    )
    return inbox.start(writer, output)


def read_outcomes(output: Folder) -> DataFrame:
    """Read all predictions and quarantined requests committed by the stream."""
    version = versions.latest_version(output / "served_by")
    if version is None:
        raise FileNotFoundError(f"no scoring stream has written to {output.path}")
    return output.read_table(
        RESULTS, to_ddl(version.read_json(_STREAM_METADATA_FILE)["columns"])
    )


def deduplicate_within_batches(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by request ID within each Arrow batch, before any shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` does no map-side partial
    aggregation, so every copy of a heavily duplicated request would go to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_ids = batch["request_id"]
            yield batch.take(pc.index_in(pc.unique(request_ids), value_set=request_ids))

    return requests_df.mapInArrow(deduplicate, requests_df.schema)


def _bind_output_to_run(output: Folder, run: Run, outcomes_df: DataFrame) -> None:
    version = versions.latest_version(output / "served_by")
    if version is None:
        with versions.publish(output / "served_by") as new_version:
            new_version.write_json(
                _STREAM_METADATA_FILE,
                {"run_id": run.run_id, "columns": dict(outcomes_df.dtypes)},
            )
    elif (run_id := version.read_json(_STREAM_METADATA_FILE)["run_id"]) != run.run_id:
        raise ValueError(
            f"{output.path} holds the answers of run {run_id}; give run {run.run_id} a new folder"
        )
