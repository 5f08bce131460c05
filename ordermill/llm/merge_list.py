"""Byte-level BPE vocabulary: merge rules, their lookahead bound, and vectorised encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa

from ordermill.llm.arrays import sizes_to_offsets, run_starts


@dataclass(frozen=True)
class MergeList:
    """A BPE vocabulary and its ranked merge rules.

    ``tokens`` maps each id to its bytes. The merge of rank r combines the ids in ``pairs[r]`` into ``results[r]``.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    special_ids: Mapping[bytes, int]
    lookahead: int

    @classmethod
    def from_definition(cls, definition: Mapping[str, Any]) -> MergeList:
        """Build a merge list from parsed tokenizer JSON. Raises ValueError unless it is plain byte-level BPE."""
        _check_supported(definition)
        vocabulary = definition["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"]
            for token in definition.get("added_tokens", [])
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        tokens.update({token_id: content for content, token_id in special_ids.items()})
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([vocabulary[char] for char in alphabet], np.int32),
            pairs=pd.Index(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
                dtype="int64",
            ),
            results=np.array(
                [vocabulary[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            lookahead=sufficient_lookahead(merges),
        )

    def encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte pieces, returning the token ids and the token count of each piece.

        Each iteration applies the lowest-ranked merge within every piece, from left to right.
        """
        output_ids = np.full(len(data), -1, np.int32)
        no_merge_rank = len(self.results)
        ids = self.byte_ids[data]
        byte_offsets = np.arange(len(data), dtype=np.int32)
        sizes = np.diff(offsets)
        ranks = np.full(len(data), no_merge_rank, np.int32)
        changed_idx = np.arange(len(data) - 1)
        while len(ids):
            piece_offsets = sizes_to_offsets(sizes)
            pair_ranks = self.pairs.get_indexer(
                ids[changed_idx].astype(np.int64) << 32 | ids[changed_idx + 1]
            )
            ranks[changed_idx] = np.where(pair_ranks < 0, no_merge_rank, pair_ranks)
            ranks[piece_offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, piece_offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            active = target_ranks < no_merge_rank
            output_ids[byte_offsets[~active]] = ids[~active]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == target_ranks))
            )
            ids[merge_idx] = self.results[ranks[merge_idx]]
            ranks[merge_idx] = -1
            active[merge_idx + 1] = False
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, piece_offsets)))[
                min_ranks < no_merge_rank
            ]
            active_idx = np.flatnonzero(active)
            ids = ids[active_idx]
            byte_offsets = byte_offsets[active_idx]
            ranks = ranks[active_idx]
            changed_idx = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
        token_starts = np.flatnonzero(output_ids >= 0)
        return output_ids[token_starts], np.diff(np.searchsorted(token_starts, offsets))


def sufficient_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return how many bytes of lookahead past a token's end guarantee that further input cannot change it.

    Compare the tokenization of the input with that of any extension of it. They agree left of a boundary,
    initially the end of the input. A merge moves the boundary left only by combining the last common token
    with one that starts at the boundary, so these merges form a chain of increasing rank. ``max_shift``
    holds the longest such chain, in bytes, after which a given token can start at the boundary.

    Raises ValueError unless every merged token is produced exactly once, before it is used.
    """
    max_shift: dict[str, int] = {}
    for left, right in merges:
        if left + right in max_shift or any(
            len(part) > 1 and part not in max_shift for part in (left, right)
        ):
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        max_shift[left] = max_shift[left + right] = max(
            max_shift.get(left, 0), max_shift.get(right, 0) + len(left)
        )
    return max(max_shift.values(), default=0)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the first."""
    indices = np.arange(len(positions))
    run_start_idx = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start_idx) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table used by vocabulary files.

    Visible Latin-1 characters map to themselves, and other bytes to code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _check_supported(definition: Mapping[str, Any]) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition.get("added_tokens", [])
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space, affixes or dropout is supported"
        )
