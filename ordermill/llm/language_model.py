"""Score documents by masked pseudo-log-likelihood: the sum of log P(word | left and right context) over all words.

Each frequent word has its own symbol in the window network. Other words are hashed by prefix into shared
symbols, and split a symbol's probability in proportion to their corpus counts. This gives every word
its own probability while the full vocabulary stays in a table of arbitrary size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    combine_hashes,
    enumerate_lists,
    sizes_to_parent_indices,
)
from ordermill.llm.documents import (
    map_texts,
    materialise,
    slice_batches,
    sanitised_text,
)
from ordermill.llm.window_network import (
    WINDOW_OFFSETS,
    PADDING_ID,
    NUM_SYMBOLS,
    WindowNetwork,
)
from ordermill.llm.words import TokenizedTexts

RARE_WORD_BUCKETS = 1024
_SHAPE_BYTES = 4
_WINDOW_BYTES = len(WINDOW_OFFSETS) * np.dtype(np.int16).itemsize
# Parameters are summed in fixed point so that their mean does not depend on task order.
_FIXED_POINT_SCALE = 2.0**20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for language model training.

    Each of the ``passes`` masks a different ``mask_rate`` fraction of the words, spread across every document.
    Each shard of about ``shard_windows`` masked words trains a replica of the network, and the replicas
    are averaged. Sharding depends only on the data, so the model is reproducible across clusters.
    Words with a corpus frequency of at least 1 / ``max_common_words`` (so at most ``max_common_words``
    words) are sent to every task; the counts of all other words are looked up with a join.
    """

    passes: int = 3
    mask_rate: float = 0.05
    shard_windows: int = 1 << 18
    max_common_words: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The common words in descending order of frequency, their ``counts``, and the total count per symbol."""

    words: pd.Index
    counts: np.ndarray
    symbol_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank (-1 if it is not a common word) and its symbol."""
        ranks = self.words.get_indexer(keys)
        has_own_symbol = (ranks >= 0) & (ranks < NUM_SYMBOLS - RARE_WORD_BUCKETS)
        return ranks, np.where(
            has_own_symbol, RARE_WORD_BUCKETS + ranks, keys & (RARE_WORD_BUCKETS - 1)
        ).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and the ``count`` of every ``word`` in the training corpus."""

    network: WindowNetwork
    vocabulary: Vocabulary
    word_counts: DataFrame


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train the network on all documents. A corpus with no words yields a uniform model."""
    partial_counts = docs.select(sanitised_text()).mapInArrow(
        _count_words, "word long, count long"
    )
    word_counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts, config.max_common_words)

    epoch_cols = [f"pass_{epoch}" for epoch in range(config.passes)]
    sort_key = F.xxhash64("doc_id", "text").alias("order")
    schema = ", ".join(f"{name} binary" for name in epoch_cols)
    masked_windows = materialise(
        map_texts(
            docs, partial(_build_masked_windows, vocabulary, config), schema, [sort_key]
        )
    )
    num_shards = (
        1
        + int(vocabulary.symbol_counts.sum() * config.mask_rate) // config.shard_windows
    )
    network = WindowNetwork.unigram(vocabulary.symbol_counts, config.seed)
    for name in epoch_cols:
        windows = masked_windows.select(
            F.pmod("order", F.lit(num_shards)).alias("shard"),
            "order",
            F.col(name).alias("windows"),
        )
        network = _train_epoch(network, windows, config.seed)
    return LanguageModel(network, vocabulary, word_counts)


def score_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` (natural log) and per-word ``perplexity`` for each row.

    Out-of-vocabulary words are given a count of 1. Null texts and texts with no words have a
    log-likelihood of 0 and a null perplexity. Identical texts get identical scores.
    """
    kernel = partial(_score_texts, model.network, model.vocabulary)
    scored = map_texts(
        docs, kernel, "n_words long, partial double, rare_words array<long>"
    )
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_counts = scored.selectExpr("row", "explode(rare_words) AS word").join(
        model.word_counts.filter("count > 1"), "word"
    )
    corrections = rare_word_counts.groupBy("row").agg(
        (
            F.sum(F.floor(F.log("count") * _FIXED_POINT_SCALE + 0.5))
            / _FIXED_POINT_SCALE
        ).alias("rest")
    )
    totals = scored.join(corrections, "row", "left").withColumn(
        "log_likelihood", F.expr("partial + nvl(rest, 0)")
    )
    perplexity_sql = "exp(try_divide(-log_likelihood, n_words)) AS perplexity"
    return totals.selectExpr("doc_id", "n_words", "log_likelihood", perplexity_sql)


def _keys(words: TokenizedTexts) -> np.ndarray:
    """Hash each word, storing its prefix bucket (the shared symbol used for infrequent words) in the low bits."""
    bucket_mask = np.uint64(RARE_WORD_BUCKETS - 1)
    return (
        words.hashes() & ~bucket_mask | words.hashes(_SHAPE_BYTES) & bucket_mask
    ).view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        keys, counts = np.unique(
            _keys(TokenizedTexts.of(batch[0].cast(pa.string()))), return_counts=True
        )
        yield pa.record_batch({"word": keys, "count": counts})


def _build_vocabulary(word_counts: DataFrame, max_common_words: int) -> Vocabulary:
    # Reserve a pseudocount of 1 in each shared symbol for out-of-vocabulary words.
    symbol_counts = np.zeros(NUM_SYMBOLS)
    symbol_counts[:RARE_WORD_BUCKETS] = 1
    for symbol, count in (
        word_counts.groupBy(F.col("word").bitwiseAND(RARE_WORD_BUCKETS - 1))
        .sum("count")
        .collect()
    ):
        symbol_counts[symbol] += count
    common_words = word_counts.filter(
        F.col("count") >= float(symbol_counts.sum()) / max_common_words
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = common_words["word"].to_numpy()
    counts = common_words["count"].to_numpy()
    top_ranks = np.arange(min(len(words), NUM_SYMBOLS - RARE_WORD_BUCKETS))
    np.subtract.at(
        symbol_counts, words[top_ranks] & (RARE_WORD_BUCKETS - 1), counts[top_ranks]
    )
    symbol_counts[RARE_WORD_BUCKETS + top_ranks] = counts[top_ranks]
    return Vocabulary(pd.Index(words), counts, symbol_counts)


def _build_context_windows(
    symbols: np.ndarray, text_idx: np.ndarray, target_idx: np.ndarray | slice
) -> np.ndarray:
    """Return the symbols of each target word and its context, padded at text boundaries."""
    radius = max(WINDOW_OFFSETS)
    padded_idx = np.arange(len(symbols)) + radius * (text_idx + 1)
    padded = np.full(padded_idx.max(initial=0) + radius + 1, PADDING_ID, np.int16)
    padded[padded_idx] = symbols
    return np.column_stack(
        [padded[padded_idx[target_idx] + offset] for offset in WINDOW_OFFSETS]
    )


def _build_masked_windows(
    vocabulary: Vocabulary, config: TrainingConfig, texts: pa.StringArray
) -> list[pa.Array]:
    words = TokenizedTexts.of(texts)
    keys = _keys(words)
    _, symbols = vocabulary.look_up(keys)
    text_idx, positions = enumerate_lists(words.counts)
    text_hashes = np.full(len(texts), config.seed, np.uint64)
    np.add.at(text_hashes, text_idx, keys.view(np.uint64))
    sampling_hashes = combine_hashes(text_hashes[text_idx], positions)
    mask_threshold = min(int(config.mask_rate * 2**64), 2**64 - 1)
    columns = []
    for _ in range(config.passes):
        masked_idx = np.flatnonzero(sampling_hashes <= mask_threshold)
        offsets = np.searchsorted(masked_idx, words.bounds) * len(WINDOW_OFFSETS)
        columns.append(
            to_binary_array(
                _build_context_windows(symbols, text_idx, masked_idx).ravel(), offsets
            )
        )
        sampling_hashes -= np.uint64(mask_threshold)
    return columns


def _train_epoch(
    network: WindowNetwork, windows: DataFrame, seed: int
) -> WindowNetwork:
    def train_shard(shard: pa.Table) -> pa.Table:
        data, _ = get_bytes_and_offsets(
            shard.sort_by("order")["windows"].combine_chunks().cast(pa.binary())
        )
        examples = np.frombuffer(data.tobytes(), np.int16).reshape(
            -1, len(WINDOW_OFFSETS)
        )
        params = network.trained(
            examples[np.random.default_rng(seed).permutation(len(examples))]
        ).vector
        return pa.table(
            {
                "place": np.arange(len(params)),
                "value": np.rint(params * _FIXED_POINT_SCALE).astype(np.int64),
            }
        )

    shards = windows.filter(F.length("windows") >= _WINDOW_BYTES).groupBy("shard")
    shard_params = shards.applyInArrow(train_shard, "place long, value long")
    mean_params = (
        shard_params.groupBy("place")
        .agg((F.sum("value") / F.count("*") / _FIXED_POINT_SCALE).alias("value"))
        .toArrow()
    )
    return (
        WindowNetwork(mean_params.sort_by("place")["value"].to_numpy())
        if len(mean_params)
        else network
    )


def _score_texts(
    network: WindowNetwork, vocabulary: Vocabulary, texts: pa.StringArray
) -> list[pa.Array | np.ndarray]:
    """Return each text's word count, log-likelihood (assuming a count of 1 for rare words) and rare word keys."""
    words = TokenizedTexts.of(texts)
    keys = _keys(words)
    text_idx = sizes_to_parent_indices(words.counts)
    ranks, symbols = vocabulary.look_up(keys)
    prob_given_symbol = (
        np.append(vocabulary.counts, 1)[ranks] / vocabulary.symbol_counts[symbols]
    )
    log_probabilities = network.log_probabilities(
        _build_context_windows(symbols, text_idx, slice(None))
    ) + np.log(prob_given_symbol)
    is_rare = ranks < 0
    rare_words = to_list_array(
        keys[is_rare], np.bincount(text_idx[is_rare], minlength=len(texts))
    )
    return [
        words.counts,
        np.bincount(text_idx, log_probabilities, len(texts)),
        rare_words,
    ]
