"""Tests for shared operator utilities: word tokenization, hashing, batch slicing and materialisation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import documents
from ordermill.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("abAB1 _\n\x00é\U0001f381", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_uniquely_identify_words(texts):
    expected = [re.findall(r"[ab1é\U0001f381]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string()).slice(1), ascii_only=True
    )
    expected_words = [word for text_words in expected for word in text_words]
    assert tokenized.strings().to_pylist() == expected_words
    assert tokenized.counts.tolist() == list(map(len, expected))
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_shingles_ignore_case_and_punctuation_and_never_span_two_texts():
    shingles, shingle_counts = TokenizedTexts.of(
        pa.array(["Één b c d", "", "«één» B—c", "b", "b!", "c d"])
    ).shingles(3)
    assert shingle_counts.tolist() == [2, 0, 1, 1, 1, 1]
    assert (
        shingles[0] == shingles[2]
        and shingles[3] == shingles[4]
        and len(set(shingles)) == 4
    )


def test_slice_batches_bounds_size_without_dropping_rows():
    batch = pa.record_batch(
        {"text": ["aaaa", None, "b" * 30, "", "cccc", "dddd", "eeee"]}
    )
    assert [
        len(batch_slice)
        for batch_slice in documents.slice_batches([batch, batch.slice(0, 0)], size=10)
    ] == [3, 3, 1]


def test_materialise_enables_shuffle_cleanup_and_restores_session_config(
    spark, monkeypatch
):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    monkeypatch.setattr(documents, "stage", lambda _: spark.conf.get(cleanup_key))
    assert (documents.materialise(spark.range(1)), spark.conf.get(cleanup_key)) == (
        "true",
        "false",
    )
