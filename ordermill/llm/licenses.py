"""Detect license text in documents using MinHash LSH over sliding windows.

A template matches a span of text that is at most 25% longer than the template and contains enough of its
word shingles. Templates are bucketed by length. Each bucket scans a text in windows of two strides, so
every such span lies within one window, whose Jaccard similarity to the template then has a known
lower bound. The number of bands is derived from that bound and the allowed false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    distinct,
    enumerate_lists,
    mix64,
)
from ordermill.llm.documents import map_texts
from ordermill.llm.license_templates import BUILT_IN_TEMPLATES, LicenseTemplate
from ordermill.llm.words import TokenizedTexts

# The full template index is sent to every task, so its size is capped.
MAX_TEMPLATES = 5000
MAX_TEMPLATE_CHARS = 10_000_000
_MAX_SPAN_RATIO = 1.25
_VALUES_PER_BATCH = 1 << 21
_MATCHES_SCHEMA = "matches array<struct<license:string,template:int,containment:double,start:long,end:long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for template matching.

    A match must contain at least a ``containment`` fraction of the template's shingles. ``miss`` is the
    allowed false negative rate of LSH retrieval, and ``rows`` is the number of rows per band.
    """

    shingle_words: int = 3
    containment: float = 0.8
    miss: float = 1e-4
    rows: int = 2

    def needed(self, shingles: int) -> int:
        """Return the minimum number of a template's distinct shingles that a match must contain."""
        return math.ceil(self.containment * shingles - 1e-9)

    def bands(self, shingles: int, window: int) -> int:
        """Return the number of LSH bands needed to retrieve a template from the least similar matching window."""
        min_overlap = self.needed(shingles)
        min_similarity = min_overlap / (window + shingles - min_overlap)
        return math.ceil(math.log(self.miss) / math.log1p(-(min_similarity**self.rows)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BUILT_IN_TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` found, and their ``matches`` in text order for each input row.

    Each match has the ``license``, the ``template`` index, the exact ``containment``, and a word range from
    ``start`` (zero-based) to ``end`` (exclusive). When matches overlap, the one with the highest score (matched
    minus missing shingles) is kept, with ties going to the earlier template. Case and punctuation are ignored.
    Null and empty texts have no matches, and identical texts get identical results. No shuffle is required.
    """
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"scan for at most {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARS} characters at a time"
        )
    doc_matches = map_texts(
        docs, _TemplateIndex(templates, config).scan, _MATCHES_SCHEMA
    )
    return doc_matches.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


class _Match(NamedTuple):
    """A template match. The field order sorts matches by text index, then from best to worst."""

    text: int
    shortfall: int
    template: int
    start: int
    end: int
    containment: float


class _StrideIndex:
    """A MinHash LSH index of the templates whose matches fit within one ``stride``."""

    def __init__(
        self, stride: int, shingle_sets: dict[int, np.ndarray], config: MatchConfig
    ) -> None:
        self.stride = stride
        num_bands = max(
            config.bands(len(shingles), 2 * stride)
            for shingles in shingle_sets.values()
        )
        self._orders = (
            mix64(np.arange(num_bands * config.rows, dtype=np.uint64)) | np.uint64(1)
        ).reshape(num_bands, -1)
        band_keys = np.concatenate(
            [self._bands(shingles[None]).ravel() for shingles in shingle_sets.values()]
        )
        sort_order = np.argsort(band_keys)
        self._keys = band_keys[sort_order]
        self._templates = np.repeat(list(shingle_sets), num_bands)[sort_order]
        self.shingles = distinct(np.concatenate(list(shingle_sets.values())))

    def retrieve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and template indices of the candidate pairs that share at least one band."""
        band_keys = self._bands(windows).ravel()
        bucket_starts = np.searchsorted(self._keys, band_keys)
        matched_idx = np.flatnonzero(
            self._keys.take(bucket_starts, mode="clip") == band_keys
        )
        hit_idx, bucket_offsets = enumerate_lists(
            np.searchsorted(self._keys, band_keys[matched_idx], "right")
            - bucket_starts[matched_idx]
        )
        pairs = distinct(
            matched_idx[hit_idx] // len(self._orders) << 32
            | self._templates[bucket_starts[matched_idx][hit_idx] + bucket_offsets]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    @property
    def windows_per_step(self) -> int:
        """The number of windows per batch when computing signatures."""
        return max(_VALUES_PER_BATCH // (2 * self.stride * self._orders.size), 1)

    def _bands(self, shingle_rows: np.ndarray) -> np.ndarray:
        minhashes = (shingle_rows[:, :, None, None] * self._orders).min(axis=1)
        return mix64(minhashes).sum(axis=-1, dtype=np.uint64)


class _TemplateIndex:
    def __init__(
        self, templates: Sequence[LicenseTemplate], config: MatchConfig
    ) -> None:
        words = TokenizedTexts.of(
            pa.array([template.text for template in templates], pa.string())
        )
        if (words.counts < config.shingle_words).any():
            raise ValueError(
                f"every template needs at least {config.shingle_words} words"
            )
        shingles, sizes = words.shingles(config.shingle_words)
        offsets = sizes_to_offsets(sizes)
        self._matching = config
        self._licenses = [template.license for template in templates]
        self._sets = [
            distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        self._needed = np.array(
            [config.needed(len(shingle_set)) for shingle_set in self._sets]
        )
        self._stretches = np.ceil(_MAX_SPAN_RATIO * sizes).astype(int)
        self._known = pd.Index(distinct(shingles))
        self._memberships = pd.Index(
            distinct(combine_hashes(shingles, enumerate_lists(sizes)[0]))
        )
        strides = [
            1 << (max_span - 1).bit_length() for max_span in self._stretches.tolist()
        ]
        self._shelves = [
            _StrideIndex(
                stride,
                {
                    i: shingle_set
                    for i, shingle_set in enumerate(self._sets)
                    if strides[i] == stride
                },
                config,
            )
            for stride in sorted(set(strides))
        ]

    def scan(self, texts: pa.StringArray) -> list[list[list[dict]]]:
        """Return a single column with the non-overlapping matches of each text in the batch."""
        shingles, sizes = TokenizedTexts.of(texts).shingles(
            self._matching.shingle_words
        )
        known_idx = np.flatnonzero(self._known.get_indexer(shingles) >= 0)
        all_matches = {
            match
            for stride_index in self._shelves
            for match in self._matches(
                stride_index, shingles, sizes_to_offsets(sizes), known_idx
            )
        }
        matches_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, matches in groupby(sorted(all_matches), lambda match: match.text):
            is_covered = np.zeros(sizes[text_idx] + self._matching.shingle_words, bool)
            for match in matches:
                if not is_covered[match.start : match.end].any():
                    is_covered[match.start : match.end] = True
                    matches_by_text[text_idx].append(
                        {"license": self._licenses[match.template], **match._asdict()}
                    )
            matches_by_text[text_idx].sort(key=lambda match: match["start"])
        return [matches_by_text]

    def _matches(
        self,
        stride_index: _StrideIndex,
        shingles: np.ndarray,
        offsets: np.ndarray,
        known_idx: np.ndarray,
    ) -> Iterator[_Match]:
        # Skip windows that have no shingle in this index, since they cannot share a MinHash value with it.
        positions = known_idx[np.isin(shingles[known_idx], stride_index.shingles)]
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        stride_starts = positions - (positions - text_starts) % stride_index.stride
        window_starts = distinct(
            np.concatenate(
                [
                    stride_starts,
                    np.maximum(stride_starts - stride_index.stride, text_starts),
                ]
            )
        )
        for batch_offset in range(0, len(window_starts), stride_index.windows_per_step):
            starts = window_starts[
                batch_offset : batch_offset + stride_index.windows_per_step
            ]
            window_text_idx = np.searchsorted(offsets, starts, "right") - 1
            window_positions = starts[:, None] + np.arange(2 * stride_index.stride)
            text_ends = offsets[window_text_idx + 1, None]
            windows = shingles[np.minimum(window_positions, text_ends - 1)]
            window_idx, template_idx = stride_index.retrieve(windows)
            in_template = (
                self._memberships.get_indexer(
                    combine_hashes(windows[window_idx], template_idx[:, None]).ravel()
                )
                >= 0
            )
            is_hit = (
                in_template.reshape(len(window_idx), 2 * stride_index.stride)
                & (window_positions < text_ends)[window_idx]
            )
            for pair in np.flatnonzero(
                is_hit.sum(axis=1) >= self._needed[template_idx]
            ):
                text_idx = window_text_idx[window_idx[pair]]
                hit_positions = window_positions[window_idx[pair], is_hit[pair]]
                yield from self._verified(
                    int(text_idx),
                    int(template_idx[pair]),
                    hit_positions - offsets[text_idx],
                    shingles[hit_positions].tolist(),
                )

    def _verified(
        self,
        text_idx: int,
        template_idx: int,
        positions: np.ndarray,
        shingles: list[int],
    ) -> Iterator[_Match]:
        """Yield a match for each span that starts at a template shingle and meets the containment threshold."""
        template_size = len(self._sets[template_idx])
        min_overlap = self._needed[template_idx]
        span_ends = np.searchsorted(
            positions, positions + self._stretches[template_idx]
        )
        for start_idx in np.flatnonzero(
            span_ends - np.arange(len(positions)) >= min_overlap
        ):
            first_seen = {
                shingles[i]: i for i in reversed(range(start_idx, span_ends[start_idx]))
            }
            if len(first_seen) >= min_overlap:
                end = (
                    int(positions[max(first_seen.values())])
                    + self._matching.shingle_words
                )
                yield _Match(
                    text_idx,
                    template_size - 2 * len(first_seen),
                    template_idx,
                    int(positions[start_idx]),
                    end,
                    len(first_seen) / template_size,
                )
