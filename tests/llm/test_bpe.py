"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import bpe
from ordermill.llm.merge_list import sufficient_lookahead
from ordermill.llm.queries import (
    TOKENIZER_FILE,
    bpe_round_trip,
    load_default_merge_list,
    read_table,
)
from ordermill.llm.transducer import StreamDecoder, StreamEncoder
from tests.llm.support import create_documents_df

# Synthetic fragments covering every rule of the split pattern, plus letters added in recent Unicode versions.
FRAGMENTS = (
    *(
        "a",
        "the",
        "s",
        "ll",
        "re",
        "é",
        "中文",
        "1",
        "٣",
        "²",
        "'",
        "'s",
        "'ll",
        "'S",
        "!",
        "-",
        "🎁",
        "́",
        "\x00",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "Ᲊ",
        "࢏",
        "<|endoftext|>",
        "<|endof",
    ),
)
EMPTY_END_OFFSETS = np.zeros(0, np.int64)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def merges(spark):
    return load_default_merge_list(spark)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk_bytes", [997, bpe.CHUNK_BYTES])
def test_edge_case_texts_match_reference_ids_and_round_trip(
    spark, library, merges, chunk_bytes
):
    rng = Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        None,
        "",
        "<|endof",
        "text|>",
        "a" * 5001,
        " " * 5000 + "x",
        "".join(rng.choices(FRAGMENTS, k=20_000)),
    ]
    docs_df = create_documents_df(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(texts)]
    )
    rows = bpe.decode(
        bpe.encode(docs_df, merges, chunk_bytes), merges, chunk_bytes
    ).collect()
    for row, text in zip(rows, texts, strict=True):
        expected = encode_with_reference(library, text)
        assert np.frombuffer(row.token_ids, bpe.ID_TYPE).tolist() == expected, text
        assert (row.n_tokens, row.text) == (len(expected), text or "")
    assert bpe.decode(bpe.encode(docs_df.limit(0), merges), merges).count() == 0


@pytest.mark.parametrize("letters", ["etaoinshr", "中文é", "0123456789", "-=*'"])
def test_encodes_very_long_word_in_constant_memory(library, merges, letters):
    text = "".join(Random(5).choices(letters, k=12_000))
    data = text.encode()
    encoder = StreamEncoder(merges)
    ids = []
    for start in range(0, len(data), 1999):
        ids.extend(encoder.feed(data[start : start + 1999], EMPTY_END_OFFSETS)[0])
        assert encoder.state_bytes < merges.lookahead + 200 < 3000
    ids.extend(encoder.feed(b"", np.array([0]))[0])
    assert ids == encode_with_reference(library, text) and encoder.state_bytes == 0


def get_bpe_token_boundaries(text, rules):
    tokens = list(text)
    for left, right in rules:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
            pos += 1
    return set(np.cumsum(list(map(len, tokens))))


def test_appending_text_preserves_token_boundaries_outside_lookahead():
    rng = Random(6)
    for _ in range(25):
        tokens, rules = ["a", "b"], []
        while len(rules) < 4:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                rules.append((left, right))
                tokens.append(left + right)
        stable_offsets = set(range(7 - sufficient_lookahead(rules) + 1))
        for letters in product("ab", repeat=9):
            assert (
                get_bpe_token_boundaries(letters[:7], rules) & stable_offsets
                == get_bpe_token_boundaries(letters, rules) & stable_offsets
            )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="out of order"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_incremental_decoding_matches_reference_on_invalid_utf8(library, merges):
    rng = np.random.default_rng(7)
    decoder = StreamDecoder(merges)
    for ids in rng.choice([*range(94, 256), 50256, 60000], (200, 8)):
        text = (
            "".join(decoder.feed(ids[i : i + 1]) for i in range(8)) + decoder.finish()
        )
        assert text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="only byte-level BPE"):
        bpe.load_merge_list(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_round_trip_digests_match_reference_on_sample_documents(
    spark, tiny_dir, library
):
    rows = (
        bpe_round_trip(spark, tiny_dir)
        .join(read_table(spark, tiny_dir, "documents"), "doc_id", "full")
        .collect()
    )
    for row in rows:
        assert (
            row.ids_sha256
            == sha256(
                np.array(encode_with_reference(library, row.text), "<u4")
            ).hexdigest()
        )
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()
