"""Queries that run each operator with its production settings on the tables in a data folder.

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe, chat, neighbours
from ordermill.llm.crf import LinearChainCRF
from ordermill.llm.decontamination import find_contamination
from ordermill.llm.language_model import fit_language_model, score_pseudo_likelihood
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.line_dedup import dedup_lines
from ordermill.llm.merge_list import MergeList
from ordermill.llm.near_dedup import cluster_near_duplicates
from ordermill.llm.quality import fit_quality_model, score_quality
from ordermill.llm.toxicity import fit_toxicity_model, score_toxicity
from ordermill.sources.folder import Folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return Folder(spark, data_dir).read_table(name)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the formatted output.

    Each digest covers a whole conversation, so unlike formatting, this requires each conversation to fit in one row.
    """
    samples = chat.format_conversations(turns)
    parsed_df = samples.select(
        "conv_id",
        "part",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    serialised_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )

    def hash_parts(text: Column) -> Column:
        return F.sha2(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", text.alias("text")))).text,
                "",
            ),
            256,
        )

    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_parts(F.array_join(serialised_turns, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts(F.col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> LinearChainCRF:
    """Train the quality model on ``labels.quality``, holding out one third of the labels."""
    return fit_quality_model(
        docs, _get_training_labels(labels, "quality", _is_quality_holdout())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return _apply_threshold(scores, _is_quality_holdout(), MIN_QUALITY)


def load_default_merge_list(spark: SparkSession) -> MergeList:
    """Load the byte-level BPE tokenizer from the local directory given by ``TOKENIZER_DIR``."""
    return bpe.load_merge_list(
        spark, f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"
    )


def token_digests(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Encode and decode documents, returning ``token_ids`` and SHA-256 digests of the ids and decoded text."""
    decoded_df = bpe.decode(bpe.encode(docs, merges), merges)
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
    return decoded_df.selectExpr("doc_id", "n_tokens", *digest_exprs, "token_ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return token_digests(
        read_table(spark, data_dir, "documents"), load_default_merge_list(spark)
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, matched items and a contamination flag."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and count the removals per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs, count_column="n_removed_lines")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-log-likelihood and perplexity under a model fitted on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_language_model(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    labels = _get_training_labels(
        read_table(spark, data_dir, "labels"), "toxic", is_holdout
    )
    return _apply_threshold(
        score_toxicity(docs, fit_toxicity_model(docs, labels)), is_holdout, MIN_TOXICITY
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest ``doc_id``."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(
        index,
        queries,
        NUM_NEIGHBOURS,
        neighbours.calibrate_search_budget(index, queries, NUM_NEIGHBOURS),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the position of each match."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _get_training_labels(
    labels: DataFrame, label_column: str, is_holdout: Column
) -> DataFrame:
    return labels.filter(~is_holdout).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _apply_threshold(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
