"""Vectorised tokenization and hashing of text batches, without creating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    combine_hashes,
    enumerate_lists,
    mix64,
)

_SPACE = ord(" ")
_WORD_CHARACTERS = string.ascii_letters + string.digits
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in _WORD_CHARACTERS else _SPACE
    for byte in range(256)
).lower()
# Non-ASCII punctuation and whitespace from Latin-1 and the General and CJK Punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def normalise_texts(texts: pa.StringArray, ascii_only: bool = False) -> pa.StringArray:
    """Lowercase each text, replace non-word characters with spaces and append a trailing space.

    With ``ascii_only``, non-ASCII characters are left unchanged and treated as letters.
    """
    if not ascii_only:
        texts = pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
        )
    data, offsets = get_bytes_and_offsets(pc.binary_join_element_wise(texts, "", " "))
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8), offsets
    ).view(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Token i is ``data[starts[i]:ends[i]]``. Text j contains tokens ``bounds[j]`` to ``bounds[j + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, ascii_only: bool = False) -> TokenizedTexts:
        """Normalise the texts and split them into alphanumeric tokens."""
        data, text_offsets = get_bytes_and_offsets(normalise_texts(texts, ascii_only))
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the tokens at ``indices`` as strings, or all tokens by default."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        tokens_and_separators = to_binary_array(self.data, offsets).view(pa.string())
        return tokens_and_separators.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)

        def hash_chunks(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(uint64_view[offsets] & masks[np.minimum(lengths, 8)])

        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        hashes = hash_chunks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_tokens] - 1) >> 3
        parent_indices, chunk_indices = enumerate_lists(tail_chunk_counts)
        tokens = long_tokens[parent_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        tail_hashes = combine_hashes(
            hash_chunks(
                self.starts[tokens] + byte_offsets, lengths[tokens] - byte_offsets
            ),
            byte_offsets,
        )
        hashes[long_tokens] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1]
        )
        return hashes

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting token index of every n-gram that fits within a single text."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return np.arange(ngram_counts.sum()) + np.repeat(
            (self.bounds - sizes_to_offsets(ngram_counts))[:-1], ngram_counts
        )

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``ngram_size`` tokens, and the shingle count per text.

        A non-empty text with fewer tokens is padded to form a single shingle.
        """
        token_counts = self.counts
        padded_counts = np.where(
            token_counts > 0, np.maximum(token_counts, ngram_size), 0
        )
        hashes = np.insert(
            self.hashes(), np.repeat(self.bounds[1:], padded_counts - token_counts), 0
        )
        ngram_counts = np.maximum(padded_counts - ngram_size + 1, 0)
        starts = np.arange(ngram_counts.sum()) + np.repeat(
            sizes_to_offsets(padded_counts - ngram_counts)[:-1], ngram_counts
        )
        return ngram_hashes(hashes, ngram_size)[starts], ngram_counts


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` token hashes, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
