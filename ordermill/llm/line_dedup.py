"""Fuzzy line deduplication with MinHash over character shingles, using only native Spark expressions."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import materialise, text_hash
from ordermill.llm.linking import (
    SimilaritySpec,
    with_fingerprint,
    dedup_by_fingerprint,
    followers,
)

# Pack several shingles into each exploded row to amortise the per-row aggregation cost.
_SHINGLES_PER_ROW = 16
# The top four bits of a hash select its bin.
_BINS = 16
_BIN_WIDTH = 1 << 60
_LOWEST = -(1 << 63)
_EMPTY_BIN = f"{_LOWEST + _BIN_WIDTH}L"


@dataclass(frozen=True)
class LineDedupConfig:
    """MinHash LSH settings for line deduplication.

    Lines are near-duplicates if the Jaccard similarity of their character shingle sets is at least ``threshold``.
    The default bands detect a pair at the threshold with probability 0.998. Recall is lower for very short
    lines, whose bins share values: 0.997 at twenty shingles, 0.986 at ten and 0.95 at five.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    rows: int = 4


def find_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the lines to remove as ``doc_id``, ``version``, ``line`` (0-based), ``kept_doc_id`` and ``kept_line``.

    Text is split on line feeds. Exact and near-duplicate lines, within or across documents, are
    clustered into connected components, and the first line of each by ``doc_id`` and position is kept.
    Blank lines are always kept. A line shorter than a shingle matches only exact duplicates.
    Rows with a null text or id are ignored. Duplicate rows count as one document; rows with
    the same id but different text are ordered by text hash.
    """
    versioned = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .withColumn("version", text_hash())
    )
    lines = versioned.select(
        "doc_id",
        "version",
        F.posexplode(_split_lines(versioned.text)).alias("line", "text"),
    )
    non_blank = lines.filter(F.ltrim("text", F.lit(string.whitespace)) != "")
    items = with_fingerprint(
        non_blank.selectExpr("struct(doc_id, version, line) AS place", "text")
    )
    duplicates = followers(
        items,
        _compute_lsh_bands(dedup_by_fingerprint(items, "text"), config),
        _build_similarity_spec(config),
    )
    return duplicates.selectExpr(
        "place.*", "leader.doc_id AS kept_doc_id", "leader.line AS kept_line"
    )


def dedup_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    count_column: str | None = None,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each row's ``text``.

    If ``count_column`` is given, the number of removed lines is written to that column.
    A document whose lines are all removed is kept with an empty text. A null text stays null.
    """
    duplicates = (
        find_duplicate_lines(docs, config)
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("lines"))
    )
    duplicates = materialise(duplicates)
    df = docs.select(
        F.struct("*").alias("document"), "doc_id", text_hash().alias("version")
    )
    df = df.join(duplicates, ["doc_id", "version"], "left")
    df = df.withColumn(
        "old", F.when(F.col("lines").isNotNull(), _split_lines(F.col("document.text")))
    )
    kept_lines = F.expr(
        "transform(array_except(sequence(0, size(old) - 1), lines), line -> old[line])"
    )
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    document = F.col("document").withField("text", text)
    if count_column:
        document = document.withField(
            count_column, F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
        )
    return df.select(F.inline(F.array(document)))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _build_similarity_spec(config: LineDedupConfig) -> SimilaritySpec:
    """Build the similarity spec for lines, using fixed-width UTF-32 for constant-time substring access."""
    shingle_bytes = 4 * config.shingle_chars
    starts = f"sequence(1, greatest(length(encoded) - {shingle_bytes - 1}, 1), 4)"
    # Bind the encoded line to a lambda argument so it is encoded once instead of once per shingle.
    hashes = f"transform({starts}, start -> xxhash64(substring(encoded, start, {shingle_bytes})))"
    return SimilaritySpec(
        contents=lambda lines: lines.selectExpr(
            "id", "text AS content", "length(text) AS size"
        ),
        shingles=f"transform(array(encode({{content}}, 'UTF-32')), encoded -> {hashes})[0]",
        threshold=config.threshold,
    )


def _compute_lsh_bands(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Replace ``text`` with its LSH ``bands``. Runs under codegen and needs no shuffle after ``dedup_by_fingerprint``.

    Uses one-permutation MinHash with densification (Shrivastava and Li, 2014): the range of each hash
    function is split into bins, each bin keeps its minimum hash, and an empty bin copies the value
    of the next non-empty one. Bins are assigned to bands round-robin.
    """
    key_columns = [name for name in lines.columns if name != "text"]
    signature_length = config.bands * config.rows
    slots = range(_SHINGLES_PER_ROW)
    hash_indices = range(math.ceil(signature_length / _BINS))

    def compute_bin_minima(hash_idx: int) -> Column:
        # Each XOR mask flips the top bits so that only one bin's hashes fall below the empty-bin sentinel.
        masks = range(_LOWEST, -_LOWEST, _BIN_WIDTH)
        masked_hashes = (
            ", ".join(f"hash_{hash_idx}_{slot} ^ {mask}L" for slot in slots)
            for mask in masks
        )
        return F.array(
            *(F.expr(f"min(least({_EMPTY_BIN}, {hashes}))") for hashes in masked_hashes)
        ).alias(f"bins_{hash_idx}")

    def densify(bins: str) -> Column:
        next_non_empty = f"array_remove(slice(concat({bins}, {bins}), place + 1, {_BINS}), {_EMPTY_BIN})[0]"
        densified = f"transform({bins}, (bin, place) -> if(bin = {_EMPTY_BIN}, {next_non_empty}, bin))"
        return F.expr(f"if(array_contains({bins}, {_EMPTY_BIN}), {densified}, {bins})")

    hashed = _explode_shingles(lines, config)
    for hash_idx in hash_indices[1:]:
        rehash_exprs = (
            f"xxhash64(hash_{hash_idx - 1}_{slot}) AS hash_{hash_idx}_{slot}"
            for slot in slots
        )
        hashed = hashed.selectExpr("*", *rehash_exprs)
    binned = hashed.groupBy(*key_columns).agg(*map(compute_bin_minima, hash_indices))
    signatures = binned.select(
        *key_columns,
        F.concat(*(densify(f"bins_{hash_idx}") for hash_idx in hash_indices)).alias(
            "signature"
        ),
    )
    band_indices = (
        range(band, signature_length, config.bands) for band in range(config.bands)
    )
    band_exprs = (
        f"xxhash64({indices[0]}, {', '.join(f'signature[{i}]' for i in indices)})"
        for indices in band_indices
    )
    return signatures.selectExpr(
        *key_columns, f"array({', '.join(band_exprs)}) AS bands"
    )


def _explode_shingles(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Explode each line into rows of ``_SHINGLES_PER_ROW`` shingle hashes, padding the last row with the last shingle.

    These shingles are only used for candidate generation, so they use the cheaper UTF-16 encoding,
    in which a character above U+FFFF counts as two.
    """
    shingle_bytes = 2 * config.shingle_chars
    encoded = lines.withColumn(
        "encoded", F.expr("coalesce(encode(text, 'UTF-16BE'), X'')")
    )
    encoded = encoded.withColumn(
        "last", F.expr(f"greatest(length(encoded) - {shingle_bytes - 1}, 1)")
    )
    exploded = encoded.withColumn(
        "start", F.expr(f"explode(sequence(1, last, {2 * _SHINGLES_PER_ROW}))")
    )
    starts = {
        slot: f"least(start | {2 * slot}, last)" for slot in range(_SHINGLES_PER_ROW)
    }
    hash_exprs = (
        f"xxhash64(substring(encoded, {start}, {shingle_bytes})) AS hash_0_{slot}"
        for slot, start in starts.items()
    )
    return exploded.selectExpr("*", *hash_exprs)
