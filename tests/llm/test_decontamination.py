"""Tests that winnowing matches a brute-force comparison of all windows. Documents and benchmark items are synthetic."""

from importlib.resources import files
from random import Random

import duckdb
import pytest

from ordermill.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from ordermill.llm.queries import benchmark_contamination, read_table
from ordermill.sources.small_tables import create_small_dataframe
from tests.llm.support import VOCABULARY, create_documents_df
from tests.support import assert_same_rows, collect_records

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(30))


def create_benchmark_items_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def assert_matches_sql_reference(spark, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, read_table(spark, data_dir, name).toArrow())
    query = (
        files("ordermill.llm").joinpath("sql/benchmark_contamination.sql").read_text()
    )
    expected = connection.sql(query).to_arrow_table().to_pylist()
    assert_same_rows(
        collect_records(benchmark_contamination(spark, data_dir)), expected
    )
    assert {row["contaminated"] for row in expected} == {False, True}


def test_matches_sql_reference_on_sample_documents(spark, data_dir):
    assert_matches_sql_reference(spark, data_dir)


@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_reference_with_hash_ties_and_short_items(spark, folder):
    rng = Random(8)

    def random_text(num_words):
        words = rng.choices(["a", "A", "b", "É", "é"], [8, 8, 8, 1, 1], k=num_words)
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [
        random_text(num_words) for num_words in (0, 7, 8, 9, 12, 13, 14, 40, 60)
    ] + [None, "É é É", "a " * 30]
    docs = [random_text(rng.randrange(80)) for _ in range(300)] + [
        None,
        "",
        "a " * 3000,
    ]
    folder.write_table("benchmark", create_benchmark_items_df(spark, enumerate(items)))
    folder.write_table("documents", create_documents_df(spark, enumerate(docs)))
    assert_matches_sql_reference(spark, folder.path)


@pytest.mark.parametrize("gram", [1, 8, 13])
def test_detects_13_word_overlaps_and_ignores_12_word_overlaps(spark, gram):
    words = BENCHMARK_TEXT.split()
    rows = [
        (size, f"x y {' '.join(words[start : start + size])} z")
        for size in (12, 13)
        for start in range(18)
    ]
    results = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_items_df(spark, [(5, BENCHMARK_TEXT)]),
        ContaminationConfig(gram=gram),
    ).collect()
    actual = sorted(
        (row.doc_id, row.item_ids, list(map(tuple, row.spans))) for row in results
    )
    assert actual == [(12, [], [])] * 18 + [(13, [5], [(2, 15)])] * 18


def test_drops_rows_at_five_percent_overlap_regardless_of_null_or_duplicate_ids(spark):
    at_threshold, below_threshold = (
        " ".join([BENCHMARK_TEXT, *VOCABULARY[:count]]) for count in (570, 571)
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, below_threshold),
            (1, below_threshold),
            (None, None),
            (1, at_threshold),
            (None, BENCHMARK_TEXT),
            (2, BENCHMARK_TEXT),
            (2, BENCHMARK_TEXT),
        ],
    )
    benchmark_df = create_benchmark_items_df(
        spark, [(None, BENCHMARK_TEXT), (3, BENCHMARK_TEXT), (3, BENCHMARK_TEXT)]
    )
    assert_same_rows(
        collect_records(drop_contaminated(docs_df, benchmark_df)),
        collect_records(docs_df)[:3],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 7
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
