"""Shared Spark helpers for applying kernels to text and for materialising, sampling and filtering rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermill.operators.skew import broadcast_if_small
from ordermill.sources.scratch import stage

SLICE_BYTES = 2 << 20
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Hashes and texts have high cardinality, so dictionary encoding is wasted work.
    "parquet.enable.dictionary": "false",
}

Kernel = Callable[[pa.StringArray], Sequence[pa.Array | np.ndarray]]


class CountedDataFrame(NamedTuple):
    """A materialised DataFrame and its row count, which joins use to decide whether to broadcast it."""

    rows: DataFrame
    size: int


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def text_hash() -> Column:
    """Hash the ``text`` column to distinguish rows with the same ``doc_id`` but different text."""
    return F.xxhash64("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_idx: int = -1, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the given column holds at most ``size`` bytes plus one row, bounding kernel memory usage."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch.column(column_idx))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        _, starts, counts = np.unique(
            (np.cumsum(lengths) - lengths) // size,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def map_texts(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Apply ``kernel`` to the texts, returning ``passthrough_cols`` followed by its output columns for each row."""
    input_df = docs.select(*passthrough_cols, sanitised_text().alias("_text"))
    kernel_fields = StructType.fromDDL(schema).fields
    output_schema = StructType([*input_df.schema.fields[:-1], *kernel_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in kernel_fields]

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, texts = batch.columns
            computed = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(
                    kernel(texts.cast(pa.string())), arrow_types
                )
            ]
            yield pa.record_batch([*passthrough, *computed], names=output_schema.names)

    return input_df.mapInArrow(apply_kernel, output_schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.StringArray], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies a vectorised predicate, unchanged and without a shuffle."""

    @F.arrow_udf("boolean")
    def apply_predicate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch([texts], names=["text"]) for texts in arrays
        ):
            yield pa.array(predicate(batch.column(0).cast(pa.string())))

    return docs.filter(apply_predicate(sanitised_text()))


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id`` and ``version`` (the text hash)."""
    excluded_keys = broadcast_if_small(
        *materialise_counted(excluded_docs.select("doc_id", "version"))
    )
    return docs.join(
        excluded_keys,
        docs.doc_id.eqNullSafe(excluded_keys.doc_id)
        & (text_hash() == excluded_keys.version),
        "anti",
    )


def sample_by_hash(rows: DataFrame, key: str, limit: int, among: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``, so the sample is deterministic across clusters.

    Pass the number of keys as ``among`` to filter out hashes too large to be selected before the final top-k task.
    """
    num_candidates = 2 * limit + 1000
    if among > num_candidates:
        rows = rows.filter(
            F.xxhash64(key) < (num_candidates << 64) // among - (1 << 63)
        )
    return rows.orderBy(F.xxhash64(key), key).limit(limit)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep labels of 0 or 1 and deduplicate them by non-null ``doc_id``, resolving conflicts to 0."""
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and clean up its shuffle files immediately.

    By default Spark keeps those files until the next garbage collection, so several
    shuffled copies of a corpus could accumulate on executor disks.
    """
    conf = rows.sparkSession.conf
    unset_keys = [key for key in _MATERIALISE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _MATERIALISE_CONF[key])
    try:
        return stage(rows)
    finally:
        for key in unset_keys:
            conf.unset(key)


def materialise_counted(rows: DataFrame, counting: str = "true") -> CountedDataFrame:
    """Materialise all rows and, in the same pass, count those that satisfy the SQL condition ``counting``."""
    observation = Observation()
    return CountedDataFrame(
        materialise(rows.observe(observation, F.expr(f"count_if({counting}) AS size"))),
        observation.get["size"],
    )
