"""End-to-end tests of every pipeline stage, using the sample documents plus a few synthetic ones."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from ordermill.llm.bpe import ID_TYPE
from ordermill.llm.documents import materialise
from ordermill.llm.queries import load_default_merge_list, read_table
from ordermill.llm.transducer import StreamDecoder
from ordermill.sources.small_tables import create_small_dataframe
from tests.llm.support import random_sentence
from tests.support import collect_by_key

ORIGINAL, JUNK, QUOTING, REWRAPPED, LEAKED, BLANK = range(-6, 0)


@pytest.fixture(scope="module")
def outputs(spark, tiny_dir):
    rng = Random(26)
    lines = [random_sentence(rng, 40) for _ in range(5)]
    synthetic_texts = {
        ORIGINAL: "\n".join(lines[:4]),
        JUNK: "spam " * 200,
        QUOTING: f"{lines[0]} Indeed.\n{lines[4]}",
        REWRAPPED: " ".join(lines[:4]),
        LEAKED: f"{random_sentence(rng, 60)} {read_table(spark, tiny_dir, 'benchmark').first().text}",
        BLANK: None,
    }
    synthetic_df = create_small_dataframe(
        spark, synthetic_texts.items(), "doc_id long, text string"
    )
    docs_df = read_table(spark, tiny_dir, "documents").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialise(
            apply_stage(spark, docs_df, tiny_dir)
        )
    return stage_outputs


def test_each_stage_removes_expected_documents_and_lines(outputs):
    remaining_ids = [
        {row.doc_id for row in df.filter("doc_id < 0").collect()}
        for df in outputs.values()
    ]
    clean_ids = {ORIGINAL, QUOTING}
    assert remaining_ids == [
        clean_ids | {REWRAPPED, LEAKED},
        clean_ids | {REWRAPPED, LEAKED},
        clean_ids | {LEAKED},
        clean_ids,
        clean_ids,
    ]
    deduped_docs = collect_by_key(outputs["line_dedup"], "doc_id")
    assert [
        deduped_docs[doc_id]["text"].count("\n") for doc_id in (ORIGINAL, QUOTING)
    ] == [3, 0]
    assert all(row["n_chars"] == len(row["text"]) for row in deduped_docs.values())


def test_preserves_document_schema_until_tokenization(spark, tiny_dir, outputs):
    *filtered_dfs, tokens_df = outputs.values()
    assert all(
        df.dtypes == read_table(spark, tiny_dir, "documents").dtypes
        for df in filtered_dfs
    )
    decoder = StreamDecoder(load_default_merge_list(spark))
    decoded = {
        row.doc_id: decoder.feed(np.frombuffer(row.token_ids, ID_TYPE))
        for row in tokens_df.collect()
    }
    assert decoded == dict(filtered_dfs[-1].select("doc_id", "text").collect())


def test_handles_empty_input_tables(spark, tiny_dir, folder):
    for name in ("documents", "labels", "benchmark"):
        folder.write_table(name, read_table(spark, tiny_dir, name).limit(0))
    assert corpus_pipeline.run(spark, folder.path).count() == 0
