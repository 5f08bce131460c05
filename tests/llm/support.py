"""Synthetic documents and reference implementations for the corpus operator tests."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations
from random import Random
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.small_tables import create_small_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """_salt _text bands class_id document high id label leader line lines low n_words old order place
    score token_ids version""".split()

_random = Random(0)
VOCABULARY = [
    "".join(_random.choices(string.ascii_lowercase, k=_random.randint(2, 9)))
    for _ in range(1500)
]


def random_sentence(rng: Random, n_words: int) -> str:
    """Generate a sentence of random words from the synthetic vocabulary."""
    return " ".join(rng.choices(VOCABULARY, k=n_words)).capitalize() + "."


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return (
        create_small_dataframe(spark, rows, "doc_id long, text string")
        .withColumns(extra_columns)
        .coalesce(3)
    )


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def word_shingles(text: str | None, length: int) -> list[tuple[str, ...]]:
    words = tokenize_words(text)
    return [
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_connected_components(
    nodes: Mapping[Hashable, Any], has_edge: Callable[[Any, Any], bool]
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    components = {key: {key} for key in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
