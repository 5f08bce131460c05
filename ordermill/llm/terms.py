"""Term extraction and feature selection. A term is a word or a stem (word prefix).

The term 'fool+' matches a text with a longer word starting with 'fool'; 'fool++' requires at least two distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    distinct,
    sizes_to_parent_indices,
    run_starts,
)
from ordermill.llm.documents import map_texts, slice_batches
from ordermill.llm.words import TokenizedTexts

STEM_MARKER = "+"
STEM_LENGTHS = range(3, 10)


def find_terms(
    texts: pa.StringArray, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms, plus the text index and term index of each match, sorted by text.

    If ``vocabulary`` is omitted, all candidate terms derived from the texts are used.
    """
    words = TokenizedTexts.of(texts)
    encoded_words = words.strings().dictionary_encode()
    forms = _expand_with_stems(encoded_words.dictionary)
    terms = None if vocabulary is None else pa.array(vocabulary, pa.string())
    base_terms = (
        forms.drop_null()
        if terms is None
        else pc.replace_substring(terms, 2 * STEM_MARKER, STEM_MARKER)
    ).unique()
    form_to_term = (
        pc.index_in(forms, base_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )

    word_ids = encoded_words.indices.to_numpy()
    has_term = (form_to_term >= 0).any(axis=0)[word_ids]
    text_word_pairs = distinct(
        sizes_to_parent_indices(words.counts)[has_term] << 32 | word_ids[has_term]
    )
    base_term_indices = form_to_term[:, text_word_pairs & 0xFFFFFFFF]
    text_term_pairs = np.sort(
        (text_word_pairs >> 32 << 32 | base_term_indices)[base_term_indices >= 0]
    )
    text_term_pairs = distinct(
        np.where(
            run_starts(text_term_pairs),
            text_term_pairs,
            text_term_pairs + len(base_terms),
        )
    )
    candidate_terms = pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, STEM_MARKER, "")]
    )
    if terms is None:
        return candidate_terms, text_term_pairs >> 32, text_term_pairs & 0xFFFFFFFF
    term_indices = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()[text_term_pairs & 0xFFFFFFFF]
    )
    return (
        terms,
        text_term_pairs[term_indices >= 0] >> 32,
        term_indices[term_indices >= 0],
    )


def _expand_with_stems(words: pa.StringArray) -> pa.StringArray:
    """Return the words followed by their stems of each length; a stem is null unless it is shorter than its word."""
    forms = [words]
    word_lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        longer_words = pc.if_else(pc.greater(word_lengths, length), words, None)
        forms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer_words, 0, length), STEM_MARKER, ""
            )
        )
    return pa.concat_arrays(forms)


def example_of(term: str) -> str:
    """Build a minimal text that matches the term."""
    stem = term.rstrip(STEM_MARKER)
    return (
        " ".join(f"{stem}{suffix}" for suffix in range(term.count(STEM_MARKER))) or term
    )


def select_discriminative_terms(sample: DataFrame, limit: int) -> list[str]:
    """Select up to ``limit`` terms whose mean ``target`` (in [0, 1]) most significantly exceeds the base rate."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, text_indices, term_indices = find_terms(
                batch["text"].cast(pa.string())
            )
            # Round to integer thousandths so the sum does not depend on aggregation order.
            weights = np.rint(1000 * batch["target"].to_numpy())[text_indices]
            target_sums = np.bincount(term_indices, weights, len(terms)).astype(
                np.int64
            )
            doc_counts = np.bincount(term_indices, minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "rows": doc_counts, "marked": target_sums}
            ).filter(pa.array(doc_counts > 0))

    base_rate = min(
        max(sample.agg(F.round(F.avg("target"), 6)).first()[0] or 0, 1e-6), 1 - 1e-6
    )
    partial_counts = sample.select("target", "text").mapInArrow(
        count_terms, "term string, rows long, marked long"
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.expr("sum(rows) AS n"), F.expr("sum(marked) / 1000D / sum(rows) AS share")
    )
    log_likelihood_ratio = f"n * (share * ln(share / {base_rate}D) + nvl((1 - share) * ln((1 - share) / {1 - base_rate}D), 0))"
    candidates = term_stats.filter(
        f"n * share >= 2.5 AND share >= {(1 + 2 * base_rate) / 3}D"
    )
    ranked_df = candidates.orderBy(
        F.expr(log_likelihood_ratio).desc(), F.length("term").desc(), "term"
    )
    return [row.term for row in ranked_df.select("term").limit(limit).collect()]


def build_term_matrix(
    sample: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect a bounded sample's targets and the row and term indices of its sparse document-term matrix."""

    def extract_term_indices(texts: pa.StringArray) -> list[pa.Array]:
        _, text_indices, term_indices = find_terms(texts, terms)
        return [
            to_list_array(
                term_indices.astype(np.int32),
                np.bincount(text_indices, minlength=len(texts)),
            )
        ]

    table = (
        map_texts(sample, extract_term_indices, "terms array<int>", ["order", "target"])
        .toArrow()
        .sort_by("order")
    )
    row_indices = sizes_to_parent_indices(
        pc.list_value_length(table["terms"]).to_numpy()
    )
    return (
        table["target"].to_numpy(),
        row_indices,
        pc.list_flatten(table["terms"]).to_numpy(),
    )
