"""Request log deduplication, validation and quarantine, shared by both prediction services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.validation import Field, validate_requests
from ordermill.sources import versions
from ordermill.sources.folder import Folder

# Results are one table partitioned by this column, so accepted and quarantined rows are committed together.
OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
RESULTS = "requests"


def deduplicate_and_validate(log_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Deduplicate a batch or streaming log by ``request_id`` and add the typed fields, ``faults`` and ``valid``."""
    return validate_requests(log_df.dropDuplicates(["request_id"]), fields)


def with_outcome(validated_df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Add the outcome column, keeping ``result_cols`` for valid requests and the body and faults for invalid ones."""
    return validated_df.selectExpr(
        "request_id",
        "received_at",
        "valid",
        *(f"if(valid, {name}, null) AS {name}" for name in result_cols),
        "if(valid, null, body) AS body",
        "faults",
        f"if(valid, '{ACCEPTED}', '{QUARANTINED}') AS {OUTCOME}",
    )


def publish_outcomes(outcomes_df: DataFrame, output: Folder) -> DataFrame:
    """Write accepted and quarantined requests to their partitions in one pass, then read the table back."""
    with versions.publish(output) as version:
        return version.write_table(RESULTS, outcomes_df, partition_by=[OUTCOME])


def validate_log(
    log_df: DataFrame, fields: Sequence[Field], output: Folder
) -> DataFrame:
    """Publish the typed fields of valid requests and quarantine invalid requests."""
    return publish_outcomes(
        with_outcome(
            deduplicate_and_validate(log_df, fields), [field.name for field in fields]
        ),
        output,
    )
