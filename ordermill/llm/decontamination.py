"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window of ``span`` words, the k-gram with the minimum hash is selected as a fingerprint.
The selection depends only on the window, so a window shared by a document and a benchmark item
always yields the same fingerprint for both. Candidates are found by joining on the fingerprint, then
extended word by word in both directions, so the result is exact and unaffected by hash collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    combine_hashes,
    enumerate_lists,
    run_starts,
)
from ordermill.llm.documents import map_texts, materialise, text_hash, without
from ordermill.llm.words import TokenizedTexts, ngram_hashes
from ordermill.operators.skew import lookup_join

MAX_SIEVE_WORDS = 1 << 22
_BLOOM_WORDS_PER_FINGERPRINT = 64
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint:long,span:int,position:long,before:array<string>,onward:array<string>>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A window is ``span`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    is contaminated if matching windows cover at least 1 / ``tolerance`` of its words.
    ``gram`` is the k-gram length used for fingerprints; it affects performance but not the result.
    """

    span: int = 13
    tolerance: int = 20
    gram: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of ASCII alphanumeric and
    non-ASCII characters, with only A-Z lowercased. ``spans`` are the maximal ranges of matched words, from
    ``start`` (zero-based) to ``end`` (exclusive). Null and empty texts have no words, and duplicate rows
    get identical results. ``item_ids`` is deduplicated; items with a null id still match words but are
    not listed. An empty benchmark matches nothing.
    """
    return _compute_contamination(docs, benchmark, config).drop("version")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    return without(
        docs, _compute_contamination(docs, benchmark, config).filter("contaminated")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    item_fingerprints = map_texts(
        benchmark,
        partial(_fingerprint_items, config),
        _FINGERPRINTS_SCHEMA,
        ["item_id"],
    )
    item_fingerprints = materialise(
        item_fingerprints.selectExpr("item_id", "inline(prints)")
        .drop("position")
        .distinct()
    )
    counts_by_span = dict(item_fingerprints.groupBy("span").count().collect())
    bloom_filter = _build_bloom_filter(item_fingerprints, sum(counts_by_span.values()))

    kernel = partial(
        _fingerprint_documents, config, sorted(counts_by_span), bloom_filter
    )
    doc_key = F.struct("doc_id", text_hash().alias("version")).alias("document")
    doc_fingerprints = materialise(
        map_texts(docs, kernel, f"n_words long, {_FINGERPRINTS_SCHEMA}", [doc_key])
    )

    matches = _find_matches(
        doc_fingerprints.selectExpr("document", "inline(prints)"),
        item_fingerprints,
        sum(counts_by_span.values()) * config.span,
    )
    doc_matches = doc_fingerprints.join(matches, "document", "left").selectExpr(
        "document.*",
        "n_words",
        "coalesce(words, array()) AS words",
        "coalesce(item_ids, array()) AS item_ids",
    )
    next_positions = "transform(words, word -> word + 1)"
    starts = f"array_except(words, {next_positions})"
    ends = f"array_except({next_positions}, words)"
    return doc_matches.selectExpr(
        "doc_id",
        "version",
        "n_words",
        "bigint(size(words)) AS n_hit",
        "item_ids",
        f"zip_with({starts}, {ends}, (first, past) -> named_struct('start', first, 'end', past)) AS spans",
        f"size(words) > 0 AND {config.tolerance:d}L * size(words) >= n_words AS contaminated",
    )


def _find_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, num_item_words: int
) -> DataFrame:
    """Return each document's matched word positions (``words``) and matching ``item_ids``, both sorted."""

    def common_prefix_length_sql(column: str) -> str:
        equality_sql = (
            f"zip_with({column}, item_{column}, (ours, theirs) -> ours <=> theirs)"
        )
        return f"(array_position(array_append({equality_sql}, false), false) - 1)"

    item_lookup = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    candidates = lookup_join(
        doc_fingerprints,
        item_lookup,
        ["fingerprint", "span"],
        ["document"],
        at_most=num_item_words,
    ).selectExpr(
        "document",
        "item_id",
        "span",
        f"position - {common_prefix_length_sql('before')} AS first",
        f"position + {common_prefix_length_sql('onward')} AS past",
    )
    ranges_sql = "transform(collect_set(struct(first, past)), stretch -> sequence(stretch.first, stretch.past - 1))"
    return (
        candidates.filter("past - first >= span")
        .groupBy("document")
        .agg(
            F.expr(f"sort_array(array_distinct(flatten({ranges_sql}))) AS words"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )


def _build_bloom_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB that prunes most corpus fingerprints before the join.

    There are no false negatives. A larger benchmark only increases the false positive rate.
    """
    size = min(
        1 << (num_fingerprints * _BLOOM_WORDS_PER_FINGERPRINT).bit_length(),
        MAX_SIEVE_WORDS,
    )
    grouped = item_fingerprints.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {size - 1} AS word")
    )
    bitmasks = grouped.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def winnow(
    words: TokenizedTexts, word_hashes: np.ndarray, span: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of the minimum k-gram in each window of ``span`` words (leftmost on ties)."""
    gram_size = min(gram_size, span)
    gram_hashes = ngram_hashes(word_hashes, gram_size)
    index_mask = np.uint64(0xFFFFFFFF)
    sort_keys = gram_hashes & ~index_mask | np.arange(len(gram_hashes), dtype=np.uint64)
    num_windows = max(len(word_hashes) - span + 1, 0)
    min_keys = sort_keys[:num_windows].copy()
    for offset in range(1, span - gram_size + 1):
        np.minimum(min_keys, sort_keys[offset : offset + num_windows], out=min_keys)
    min_keys = min_keys[words.run_starts(span)]
    word_idx = (min_keys[run_starts(min_keys)] & index_mask).astype(np.int64)
    return word_idx, combine_hashes(gram_hashes[word_idx], span).view(np.int64)


def _fingerprint_items(
    config: ContaminationConfig, texts: pa.StringArray
) -> list[pa.Array]:
    words = TokenizedTexts.of(texts, ascii_only=True)
    word_hashes = words.hashes()
    spans = np.repeat(np.minimum(words.counts, config.span), words.counts)
    span_fingerprints = []
    for span in np.unique(spans).tolist():
        word_idx, fingerprints = winnow(words, word_hashes, span, config.gram)
        has_span = spans[word_idx] == span
        span_fingerprints.append((span, word_idx[has_span], fingerprints[has_span]))
    return [_with_context(words, span_fingerprints, config.gram)]


def _fingerprint_documents(
    config: ContaminationConfig,
    spans: Sequence[int],
    bloom_filter: np.ndarray,
    texts: pa.StringArray,
) -> list[pa.Array | np.ndarray]:
    words = TokenizedTexts.of(texts, ascii_only=True)
    word_hashes = words.hashes()
    span_fingerprints = []
    for span in spans:
        word_idx, fingerprints = winnow(words, word_hashes, span, config.gram)
        is_candidate = (
            bloom_filter[(fingerprints >> 6) & (len(bloom_filter) - 1)]
            >> (fingerprints & 63)
            & 1
            == 1
        )
        span_fingerprints.append(
            (span, word_idx[is_candidate], fingerprints[is_candidate])
        )
    return [words.counts, _with_context(words, span_fingerprints, config.gram)]


def _with_context(
    words: TokenizedTexts,
    span_fingerprints: Sequence[tuple[int, np.ndarray, np.ndarray]],
    gram_size: int,
) -> pa.ListArray:
    """Group fingerprints by text and attach the words that an enclosing window can cover, nearest first."""
    blocks = [
        np.stack([np.full_like(word_idx, span), word_idx, fingerprints])
        for span, word_idx, fingerprints in span_fingerprints
    ]
    table = np.concatenate([np.zeros((3, 0), np.int64), *blocks], axis=1)
    spans, word_idx, fingerprints = table[:, np.argsort(table[1], kind="stable")]
    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    positions = word_idx - words.bounds[text_idx]

    def get_context_words(
        sizes: np.ndarray, start_offset: int, step: int
    ) -> pa.ListArray:
        fingerprint_idx, distances = enumerate_lists(sizes)
        return to_list_array(
            words.strings(word_idx[fingerprint_idx] + start_offset + step * distances),
            sizes,
        )

    left_context = get_context_words(
        np.minimum(np.maximum(spans - gram_size, 0), positions), -1, -1
    )
    right_context = get_context_words(
        np.minimum(spans, words.bounds[text_idx + 1] - word_idx), 0, 1
    )
    fields = [
        pa.array(fingerprints),
        pa.array(spans, pa.int32()),
        pa.array(positions),
        left_context,
        right_context,
    ]
    structs = pa.StructArray.from_arrays(
        fields, ["fingerprint", "span", "position", "before", "onward"]
    )
    return to_list_array(structs, np.bincount(text_idx, minlength=len(words.counts)))
