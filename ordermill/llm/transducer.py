"""Streaming BPE encoder (with bounded lookahead) and decoder, both with constant-size state."""

from __future__ import annotations

import codecs
import re

import numpy as np
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    enumerate_lists,
)
from ordermill.llm.merge_list import MergeList

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# A piece boundary depends on at most five characters on either side, and on special tokens.
_SPLIT_CONTEXT_BYTES = 20


class StreamEncoder:
    """Encodes arbitrarily chunked UTF-8 texts into the same token ids as encoding each text whole.

    A token is emitted as soon as no later input can change it. Only the bytes within the merge list's
    lookahead are buffered between chunks, regardless of text or word length.
    """

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._token_bytes = pc.binary_length(merges.tokens).to_numpy()
        self._margin = _SPLIT_CONTEXT_BYTES + max(
            map(len, merges.special_ids), default=0
        )
        longest_first = sorted(merges.special_ids, key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known_kinds: dict[bytes, int] = {}
        self._ascii_kinds = bytes(self._kind(bytes([byte])) for byte in range(256))
        self._emitted = self._held = b""

    @property
    def state_bytes(self) -> int:
        """The number of bytes buffered for the next chunk."""
        return len(self._emitted) + len(self._held)

    def feed(
        self, chunk: bytes, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a chunk and return the finalised token ids and each text's end offset within them.

        ``text_ends`` holds the byte offsets at which texts end in ``chunk``.
        """
        buffer = self._emitted + self._held + chunk
        context_length = len(self._emitted)
        text_ends = text_ends + self.state_bytes
        is_start = self._piece_starts(buffer, text_ends)[context_length:]
        is_start[[0, -1]] = True
        ids = self._encode(
            np.frombuffer(buffer, np.uint8)[context_length:], np.flatnonzero(is_start)
        )

        token_offsets = context_length + sizes_to_offsets(self._token_bytes[ids])
        stable_end = max(
            len(buffer) - self._margin - self._merges.lookahead,
            text_ends.max(initial=context_length),
        )
        num_stable_tokens = np.searchsorted(token_offsets, stable_end, "right") - 1
        split_offset = token_offsets[num_stable_tokens]
        text_start = text_ends.max(initial=0)
        self._emitted, self._held = (
            buffer[max(split_offset - self._margin, text_start) : split_offset],
            buffer[split_offset:],
        )
        return ids[:num_stable_tokens], np.searchsorted(token_offsets, text_ends)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode consecutive pieces into token ids, applying the merges once per distinct piece."""
        pieces = to_binary_array(data, offsets).dictionary_encode()
        ids, sizes = self._merges.encode_pieces(
            *get_bytes_and_offsets(pieces.dictionary)
        )
        for special_token, special_id in self._merges.special_ids.items():
            piece_index = pieces.dictionary.index(special_token).as_py()
            if piece_index >= 0:
                start = sizes[:piece_index].sum()
                ids = np.concatenate(
                    [
                        ids[:start],
                        np.int32([special_id]),
                        ids[start + sizes[piece_index] :],
                    ]
                )
                sizes[piece_index] = 1
        return to_list_array(ids, sizes).take(pieces.indices).flatten().to_numpy()

    def _piece_starts(self, buffer: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return a mask of where the byte-level pre-tokenizer starts a piece; merges never cross these boundaries.

        A piece is a special token, an English contraction, whitespace, or a run of letters, of numbers
        or of other characters with an optional leading space.
        """
        data = np.frombuffer(buffer + bytes(4), np.uint8)
        special_spans = self._special_spans(buffer, text_ends)
        is_hard_boundary = np.zeros(len(data), bool)
        is_hard_boundary[0] = is_hard_boundary[text_ends] = is_hard_boundary[
            special_spans
        ] = True

        char_classes = self._kinds(data)
        is_start = np.append(True, char_classes[1:] != char_classes[:-1])
        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        is_last_space = np.append(
            (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_hard_boundary[1:], False
        )
        is_start[1:] &= ~(is_last_space & (data == ord(" ")))[:-1]
        is_continuation = data & 0xC0 == 0x80
        while (is_last_space & is_continuation).any():
            is_last_space = is_last_space & ~is_continuation | np.roll(
                is_last_space & is_continuation, -1
            )
        is_start |= is_last_space | is_hard_boundary

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[
                    (data[matches + offset] == contraction[offset])
                    & ~is_hard_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start[: len(buffer) + 1]

    def _special_spans(self, buffer: bytes, text_ends: np.ndarray) -> np.ndarray:
        offsets = (
            [0, *text_ends.tolist(), len(buffer)]
            if any(map(buffer.__contains__, self._merges.special_ids))
            else []
        )
        spans = [
            match.span()
            for text_span in zip(offsets, offsets[1:])
            for match in self._specials.finditer(buffer, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        char_indices, offsets = enumerate_lists(sizes)
        byte_positions = lead_positions[char_indices] + offsets
        characters = to_binary_array(
            data[byte_positions], sizes_to_offsets(sizes)
        ).dictionary_encode()
        class_lookup = np.array(
            [self._kind(character) for character in characters.dictionary.to_pylist()],
            np.uint8,
        )
        char_classes[byte_positions] = class_lookup[characters.indices.to_numpy()][
            char_indices
        ]
        return char_classes

    def _kind(self, character: bytes) -> int:
        """Classify a character with the tokenizers library, because its Unicode version differs from Python's."""
        if character not in self._known_kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            text = character.decode(errors="replace")
            matching_classes = (
                char_class
                for char_class, probe in zip((_LETTER, _NUMBER, _OTHER), "a1!")
                if len(pre_tokenize(probe + text)) == 1
            )
            self._known_kinds[character] = next(matching_classes, _SPACE)
        return self._known_kinds[character]


class StreamDecoder:
    """Decodes chunks of token ids into text, buffering at most three bytes of an incomplete character.

    Unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, merges: MergeList) -> None:
        self._tokens = merges.tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode a chunk of token ids and return the newly completed characters."""
        data, _ = get_bytes_and_offsets(self._tokens.take(ids[ids < len(self._tokens)]))
        return self._utf8.decode(data.tobytes())

    def finish(self) -> str:
        """Flush any buffered bytes at the end of a text and reset the decoder for the next one."""
        return self._utf8.decode(b"", final=True)
