"""Tests for chat formatting. All conversations are synthetic."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from ordermill.llm.chat import format_conversations, extract_loss_texts, parse_turns
from ordermill.llm.queries import conversation_digests
from ordermill.sources.small_tables import create_small_dataframe
from tests.support import collect_by_key, get_physical_plan

FRAGMENTS = (
    "<s>",
    "</s>",
    "[ROLE]",
    "[/ROLE]",
    "[SEP]",
    "&",
    "amp;",
    "lt;",
    "#91;",
    "<",
    "[",
    "s>",
    "SEP]",
    "\n",
    "🎁",
)


def create_turns_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(name) for name in ("part", "parts", "turns", "first", "formatted")}
    )


def test_template_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "</s>"),
        (1, 0, "user", "a < b [INST]"),
        (1, 1, "assistant", "é🎁"),
        (1, 3, "user", ""),
    ]
    (sample,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert sample.formatted == (
        "<s>[ROLE]user[/ROLE]a < b &#91;INST]</s>[ROLE]assistant[/ROLE]é🎁[SEP]&lt;/s></s>[ROLE]user[/ROLE]</s>"
    )
    assert [sample.formatted[start:end] for start, end in sample.loss_spans] == [
        "é🎁",
        "&lt;/s>",
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    samples_df = format_conversations(
        create_turns_df(spark, rng.sample(rows, len(rows)))
    )
    formatted = samples_df.formatted
    parsed_df = samples_df.select(
        "conv_id",
        parse_turns(formatted),
        extract_loss_texts(formatted, samples_df.loss_spans),
    )
    assert {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    } == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(parsed_df))


def test_digests_handle_nulls_ties_duplicates_and_long_text(spark):
    long_text = "x" * 500_000
    rows = [
        (None, None, "user", "last"),
        (None, 0, "assistant", long_text),
        (None, 0, None, None),
        (None, 0, None, None),
    ]
    (row,) = conversation_digests(create_turns_df(spark, rows)).collect()
    assert (row.conv_id, row.n_turns, row.loss_chars) == (None, 4, len(long_text))
    assert (
        row.turns_sha256
        == sha256(f"\n\n\n\nassistant\n{long_text}\nuser\nlast\n".encode()).hexdigest()
    )
    assert row.loss_sha256 == sha256(long_text.encode()).hexdigest()
    assert conversation_digests(create_turns_df(spark, [])).count() == 0


def test_splits_long_conversation_evenly_without_dropping_turns(spark):
    rows = [(7, 1000 * i, "user", str(i)) for i in range(100)] + [
        (8, 10**15, "user", "alone")
    ]
    samples_df = format_conversations(create_turns_df(spark, rows), part_turns=25)
    parts = collect_by_key(
        samples_df.withColumn("turns", parse_turns(samples_df.formatted)),
        "conv_id",
        "part",
    )
    assert parts.keys() == {(7, 0), (7, 1), (7, 2), (7, 3), (8, 0)}
    for part in range(4):
        assert [int(turn["text"]) for turn in parts[7, part]["turns"]] == list(
            range(25 * part, 25 * part + 25)
        )
