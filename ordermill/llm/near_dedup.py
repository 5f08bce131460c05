"""Near-duplicate document clustering with DartMinHash LSH and exact weighted Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    combine_hashes,
    enumerate_lists,
    sizes_to_parent_indices,
    run_starts,
)
from ordermill.llm.darts import dart_minhash
from ordermill.llm.documents import (
    map_texts,
    materialise,
    text_hash,
    sanitised_text,
    without,
)
from ordermill.llm.linking import (
    FINGERPRINT,
    SimilaritySpec,
    find_cluster_representatives,
    with_fingerprint,
    dedup_by_fingerprint,
    with_representatives,
)
from ordermill.llm.words import TokenizedTexts
from ordermill.operators.skew import SALT


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings for document deduplication.

    Documents are near-duplicates if the weighted Jaccard similarity of their word shingles is at least
    ``threshold``. Shingles are weighted by occurrence count; case and punctuation are ignored. The default
    bands detect a pair with probability 0.9996 at the threshold and 0.99999 at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    rows: int = 5


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    A text shorter than a shingle is treated as one shingle. A text with no words matches only exact
    duplicates, and null is treated as empty. Rows with a null id are not clustered and get a null ``class_id``.
    Rows that share an id are each clustered by their own text, so duplicate rows get the same result.
    """
    return _assign_clusters(docs, config).drop("version")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep all rows of the document with the smallest id in each cluster, plus any rows with a null id."""
    return without(docs, _assign_clusters(docs, config).filter("doc_id != class_id"))


def _assign_clusters(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    df = docs.select("doc_id", "text")
    items = with_fingerprint(
        df.select(
            df.doc_id.alias("place"),
            text_hash().alias("version"),
            sanitised_text().alias("text"),
        )
    )
    passthrough_columns = ["place", "version", *FINGERPRINT, SALT]
    signatures = materialise(
        map_texts(
            items, partial(_bands, config), "bands array<long>", passthrough_columns
        )
    )

    def shingle_texts(texts: DataFrame) -> DataFrame:
        return map_texts(
            texts,
            partial(_enumerate_shingle_occurrences, config),
            "content array<long>, size long",
            ["id"],
        )

    distinct_texts = dedup_by_fingerprint(
        signatures.filter("place IS NOT NULL"), "bands"
    )
    representatives = find_cluster_representatives(
        items,
        distinct_texts,
        SimilaritySpec(shingle_texts, "{content}", config.threshold),
    )
    clustered = with_representatives(signatures, representatives)
    return clustered.selectExpr(
        "place AS doc_id", "version", "nvl2(place, leader, NULL) AS class_id"
    )


def _count_shingles(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their counts as flat arrays, plus per-text offsets into them."""
    shingles, sizes = TokenizedTexts.of(texts).shingles(shingle_words)
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    unique_idx = np.flatnonzero(run_starts(sizes_to_parent_indices(sizes), shingles))
    return (
        shingles[unique_idx],
        np.diff(unique_idx, append=len(shingles)),
        np.searchsorted(unique_idx, offsets),
    )


def _bands(config: NearDedupConfig, texts: pa.StringArray) -> list[pa.Array]:
    shingles, counts, offsets = _count_shingles(texts, config.shingle_words)
    has_words = np.diff(offsets) > 0
    signatures = dart_minhash(
        shingles, counts.astype(float), offsets, config.bands * config.rows
    )
    # A dart's hash also determines its signature position, so a band's sum identifies both its index and its values.
    bands = signatures[has_words].reshape(-1, config.rows).sum(axis=1, dtype=np.uint64)
    return [to_list_array(bands.view(np.int64), has_words * config.bands)]


def _enumerate_shingle_occurrences(
    config: NearDedupConfig, texts: pa.StringArray
) -> list[pa.Array | np.ndarray]:
    """Hash each shingle with its occurrence index, so plain Jaccard on the resulting sets equals weighted Jaccard."""
    shingles, counts, offsets = _count_shingles(texts, config.shingle_words)
    shingle_idx, occurrence_idx = enumerate_lists(counts)
    sizes = np.diff(sizes_to_offsets(counts)[offsets])
    return [
        to_list_array(
            combine_hashes(shingles[shingle_idx], occurrence_idx).view(np.int64), sizes
        ),
        sizes,
    ]
