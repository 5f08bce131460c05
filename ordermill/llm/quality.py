"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

The features describe line structure rather than vocabulary, so they transfer across languages.
A document's score is the expected fraction of its characters that belong to good lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    combine_hashes,
    distinct,
    sizes_to_parent_indices,
    run_starts,
)
from ordermill.llm.crf import LinearChainCRF, ChainLayout
from ordermill.llm.documents import (
    sample_by_hash,
    filter_texts,
    get_valid_labels,
    map_texts,
    text_hash,
)
from ordermill.llm.words import TokenizedTexts

# Characters are classified by the first byte of their UTF-8 encoding.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "stop": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
# Each metric is in [0, 1] and is expanded into piecewise linear features at these knots.
_KNOTS = np.array([0.04, 0.12, 0.35, 1.0])
_NUM_LINE_METRICS = len(_CHAR_CLASSES) + 6
_TRAINING_CHAIN_LINES = 16


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 200
) -> LinearChainCRF:
    """Fit the CRF on up to ``max_docs`` documents that have at most ``max_lines`` lines.

    ``labels`` has ``doc_id`` and ``label`` (1 for good), and lines inherit their document's label.
    Documents are concatenated in random order and split into chains regardless of document
    boundaries, so the model also sees label transitions within a chain.
    If there are no valid labels, the model predicts 0.5 for every line.
    """
    valid_labels = get_valid_labels(labels).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = sample_by_hash(
        valid_labels, "doc_id", max_docs, among=valid_labels.count()
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sort_key = F.xxhash64("doc_id", text_hash()).alias("order")
    metrics_df = map_texts(
        labelled_docs,
        _compute_line_metrics,
        "measures array<float>",
        [sort_key, "label"],
    )
    sample = sample_by_hash(
        metrics_df.filter(F.size("measures") <= max_lines * _NUM_LINE_METRICS),
        "order",
        max_docs,
    ).toArrow()

    metrics = (
        pc.list_flatten(sample["measures"]).to_numpy().reshape(-1, _NUM_LINE_METRICS)
    )
    line_counts = (
        pc.list_value_length(sample["measures"]).to_numpy() // _NUM_LINE_METRICS
    )
    chains = ChainLayout(np.bincount(np.arange(len(metrics)) // _TRAINING_CHAIN_LINES))
    return LinearChainCRF.fit(
        _build_features(metrics),
        np.repeat(sample["label"].to_numpy(), line_counts),
        chains,
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` in [0, 1] and ``line_scores`` for each input row.

    ``line_scores`` holds the probability that each non-blank line is good. Null, empty and blank
    texts score 0. Scores depend only on the text, so duplicate rows get the same score.
    """
    return map_texts(
        docs, partial(_score_texts, model), "score double, line_scores array<double>"
    )


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``."""
    return filter_texts(docs, lambda texts: _score_texts(model, texts)[0] >= min_score)


@dataclass(frozen=True)
class _LineBatch:
    """The non-blank lines in a batch: line count per text, and character count and metrics per line."""

    sizes: np.ndarray
    chars: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> _LineBatch:
        split_texts = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(split_texts.flatten())
        non_blank = pc.binary_length(lines).to_numpy() > 0
        lines = lines.filter(non_blank)
        text_indices = pc.list_parent_indices(split_texts).to_numpy()[non_blank]
        char_counts = pc.utf8_length(lines).to_numpy()
        metrics = np.column_stack(
            [
                *_compute_char_metrics(lines, char_counts),
                *_compute_word_metrics(lines, char_counts, text_indices),
            ]
        )
        return cls(
            np.bincount(text_indices, minlength=len(texts)),
            char_counts,
            metrics.astype(np.float32),
        )


def _compute_char_metrics(
    lines: pa.StringArray, char_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute each line's character class ratios, inverse square root of length and terminal punctuation flag."""
    data, offsets = get_bytes_and_offsets(lines)
    num_classes = len(_CHAR_CLASSES) + 1
    flat_indices = np.repeat(np.arange(len(lines)) * num_classes, np.diff(offsets))
    flat_indices += np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    counts = np.bincount(flat_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    return [
        counts[:, :-1] / char_counts[:, None],
        1 / np.sqrt(char_counts),
        np.isin(data[offsets[1:] - 1], list(b'.!?"')),
    ]


def _compute_word_metrics(
    lines: pa.StringArray, char_counts: np.ndarray, text_indices: np.ndarray
) -> list[np.ndarray]:
    """Compute word-level metrics for each line.

    These are words per character, the fractions of repeated and consecutively repeated words,
    and whether the line duplicates an earlier one in the same text.
    """
    words = TokenizedTexts.of(lines)
    hashes = words.hashes()
    line_indices = sizes_to_parent_indices(words.counts)
    denominator = np.maximum(words.counts, 1)
    line_word_pairs = distinct(
        line_indices << 32 | (hashes >> np.uint64(32)).astype(np.int64)
    )
    repeats = words.counts - np.bincount(line_word_pairs >> 32, minlength=len(lines))
    consecutive_repeats = np.bincount(
        line_indices[~run_starts(line_indices, hashes)], minlength=len(lines)
    )
    line_hashes = np.diff(sizes_to_offsets(hashes.view(np.int64))[words.bounds]).view(
        np.uint64
    )
    is_duplicate_line = np.ones(len(lines))
    is_duplicate_line[
        np.unique(combine_hashes(line_hashes, text_indices), return_index=True)[1]
    ] = 0
    return [
        words.counts / char_counts,
        repeats / denominator,
        consecutive_repeats / denominator,
        is_duplicate_line,
    ]


def _build_features(metrics: np.ndarray) -> np.ndarray:
    lower_bounds = np.append(0, _KNOTS[:-1])
    features = np.ones((len(metrics), _NUM_LINE_METRICS * len(_KNOTS) + 1))
    for knot_index, (start, end) in enumerate(zip(lower_bounds, _KNOTS)):
        features[:, knot_index : -1 : len(_KNOTS)] = np.clip(
            (metrics - start) / (end - start), 0, 1
        )
    return features


def _compute_line_metrics(texts: pa.StringArray) -> list[pa.Array]:
    lines = _LineBatch.of(texts)
    return [to_list_array(lines.measures.ravel(), lines.sizes * _NUM_LINE_METRICS)]


def _score_texts(
    model: LinearChainCRF, texts: pa.StringArray
) -> tuple[np.ndarray, pa.Array]:
    lines = _LineBatch.of(texts)
    chains = ChainLayout(lines.sizes)
    line_scores = model.marginals(_build_features(lines.measures), chains)
    sum_by_text = partial(np.bincount, chains.owners, minlength=len(texts))
    return sum_by_text(line_scores * lines.chars) / np.maximum(
        sum_by_text(lines.chars), 1
    ), to_list_array(line_scores, lines.sizes)
