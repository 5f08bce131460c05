"""Tests for fuzzy line deduplication against an all-pairs comparison of synthetic lines."""

import re
from random import Random

import pytest

from ordermill.llm import documents as shared
from ordermill.llm.line_dedup import dedup_lines
from ordermill.sources.scratch import stage
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    random_sentence,
    brute_force_connected_components,
)
from tests.support import assert_same_rows, get_physical_plan, collect_records


def test_keeps_first_line_per_component_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        shared, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    rng = Random(11)
    lines = [random_sentence(rng, rng.randint(6, 60)) + " é🎁" for _ in range(40)]
    while len(lines) < 300:
        lines.append(apply_random_edits(rng, rng.choice(lines[-30:]), rng.randrange(4)))
    lines += ["short", "short", "shorts"]
    rng.shuffle(lines)
    lines_by_position = {divmod(i, 5): line for i, line in enumerate(lines)}
    shingle_sets = {
        pos: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for pos, line in lines_by_position.items()
    }
    representatives = brute_force_connected_components(
        shingle_sets, lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    assert len(set(representatives.values())) < len(set(lines)) - 50

    def build_texts(positions):
        return {
            doc_id: "\n".join(
                lines_by_position[pos] for pos in positions if pos[0] == doc_id
            )
            for doc_id in range(61)
        }

    result_df = dedup_lines(
        create_documents_df(spark, build_texts(lines_by_position).items())
    )
    assert dict(result_df.select("doc_id", "text").collect()) == build_texts(
        sorted(set(representatives.values()))
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result_df)]),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = random_sentence(Random(12), 30_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "a\n\n \n\na\n", "a\n\n \n\n", 1),
        (3, "a\n\n \n\na\n", "a\n\n \n\n", 1),
        (None, "a\na", "a\na", 0),
        (4, "a\nb", "b", 1),
        (4, "c\na", "c", 1),
        (5, long_text, long_text, 0),
        (6, f"{long_text} more", "", 1),
        (7, "\n".join(["again"] * 30_000), "again", 29_999),
        (8, "tick tock " * 20, "tick tock " * 20, 0),
        (9, "tick tock " * 50, "", 1),
    ]
    result_df = dedup_lines(
        create_documents_df(spark, [case[:2] for case in cases]), count_column="removed"
    )
    expected = collect_records(
        create_documents_df(spark, [(doc_id, text) for doc_id, _, text, _ in cases])
    )
    assert_same_rows(
        collect_records(result_df),
        [{**row, "removed": case[3]} for row, case in zip(expected, cases)],
    )


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    result_df = dedup_lines(docs_df)
    assert (result_df.columns, result_df.count()) == (docs_df.columns, 0)
