"""Corpus preprocessing pipeline: quality filter, line dedup, near-dedup, decontamination and BPE.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.documents import materialise
from ordermill.llm.line_dedup import dedup_lines
from ordermill.llm.near_dedup import drop_near_duplicates
from ordermill.llm.quality import filter_by_quality
from ordermill.llm.queries import (
    MIN_QUALITY,
    load_default_merge_list,
    train_quality_model,
    read_table,
    token_digests,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the ``labels`` table."""
    return filter_by_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute ``n_chars`` if present."""
    deduped_df = dedup_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return token_digests(docs, load_default_merge_list(spark))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialise(apply_stage(spark, docs, sf_dir))
    return docs
