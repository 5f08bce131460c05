"""Format conversations as training text with a loss mask, using only Spark expressions.

The chat template is ``<s>[ROLE]user[/ROLE]text</s>[ROLE]assistant[/ROLE]text</s>``. Consecutive turns
with the same role are merged into one message, separated by ``[SEP]``. In roles and texts,
``&``, ``<`` and ``[`` are escaped as character references wherever they could start a control
token of this or another template. This prevents turn injection and keeps every text recoverable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import materialise, sanitised_text

BEGIN = "<s>"
END = "</s>"
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
SEPARATOR = "[SEP]"

# (character, lookahead pattern, character reference). The ampersand comes first to avoid double escaping.
_ESCAPES = (
    ("&", "amp;|lt;|#91;", "&amp;"),
    ("<", r"/?s>|\||</?SYS>>", "&lt;"),
    ("[", r"/?[A-Z_]+\]", "&#91;"),
)


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", part_turns: int = 1000
) -> DataFrame:
    """Format rows ``(conv_id, turn, role, text)`` as ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` holds the zero-based ``start`` and ``end`` offsets of each ``loss_role`` text in
    ``formatted``, in code points, excluding control tokens. Conversations with more than ``part_turns``
    rows are split evenly by turn number into parts of about that size, each a complete sample.
    All other conversations have a single part, numbered 0.

    Null roles and texts become empty strings. Null turn numbers sort last. Ties are ordered by
    role and text and stay in the same part. Duplicate rows are kept. Rows with a null ``conv_id``
    form one conversation, and other columns are ignored.
    """
    input_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        sanitised_text().alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn").alias("last"), "turn", "role", "text"))
    )
    parts_df = (
        _assign_parts(input_df, part_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    messages_df = parts_df.select(
        "conv_id", "part", _merge_consecutive_turns(F.col("turns")).alias("messages")
    )
    rendered = F.transform(
        "messages",
        lambda message: F.concat(
            _role_header(message.role),
            F.array_join(message.texts, SEPARATOR),
            F.lit(END),
        ),
    )
    return messages_df.select(
        "conv_id",
        "part",
        F.concat(F.lit(BEGIN), F.array_join(rendered, "")).alias("formatted"),
        _loss_spans(F.col("messages"), escape(F.lit(loss_role))).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's original ``role`` and ``text``, splitting merged turns."""

    def split_message(role_and_texts: Column) -> Column:
        return F.transform(
            F.split(role_and_texts[1], re.escape(SEPARATOR)),
            lambda text: F.struct(
                unescape(role_and_texts[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    segments = F.split(
        F.replace(formatted, F.lit(END), F.lit("")), re.escape(ROLE_OPEN)
    )
    messages = F.transform(
        F.filter(segments, lambda _, i: i > 0),
        lambda segment: F.split(segment, re.escape(ROLE_CLOSE)),
    )
    return F.flatten(F.transform(messages, split_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def escape(text: Column) -> Column:
    """Escape any substring that could be parsed as a control token."""
    for character, lookahead, reference in _ESCAPES:
        text = F.regexp_replace(
            text, f"{re.escape(character)}(?={lookahead})", reference
        )
    return text


def unescape(text: Column) -> Column:
    """Restore the original text by reversing ``escape``."""
    for character, _, reference in reversed(_ESCAPES):
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    turn_ranges_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.count("*") / part_turns).alias("parts"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    joined_df = turns_df.join(
        materialise(turn_ranges_df.filter("parts > 1")),
        F.expr("conv_id <=> long_id"),
        "left",
    )
    part_sql = "int(coalesce(floor(parts * (turn - first) / (last - first + 1)), parts - 1, 0)) AS part"
    return joined_df.selectExpr(*turns_df.columns, part_sql)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into escaped ``(role, texts)`` messages."""

    def collect_run_starts(starts: Column, index: Column) -> Column:
        is_same_role = turns[index].role.eqNullSafe(F.get(turns, index - 1).role)
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, message_index: Column) -> Column:
            message_turns = F.slice(
                turns,
                start + 1,
                F.coalesce(F.get(starts, message_index + 1), F.size(turns)) - start,
            )
            texts = F.transform(message_turns, lambda turn: escape(turn.text))
            return F.struct(
                escape(turns[start].role).alias("role"), texts.alias("texts")
            )

        return F.transform(starts, build_message)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        collect_run_starts,
        build_messages,
    )


def _role_header(role: Column) -> Column:
    return F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_CLOSE))


def _loss_spans(messages: Column, loss_role: Column) -> Column:
    def get_segment_lengths(message: Column, message_index: Column) -> Column:
        prefix_length = F.when(message_index == 0, len(BEGIN)).otherwise(
            len(END)
        ) + F.length(_role_header(message.role))
        return F.transform(
            message.texts,
            lambda text, index: F.struct(
                F.when(index == 0, prefix_length)
                .otherwise(len(SEPARATOR))
                .alias("markers"),
                F.length(text).alias("chars"),
                (message.role == loss_role).alias("learned"),
            ),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + segment.markers
        span = F.struct(start.alias("start"), (start + segment.chars).alias("end"))
        spans = F.when(segment.learned, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(span.end.alias("position"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("position"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(
        F.flatten(F.transform(messages, get_segment_lengths)),
        initial,
        accumulate_spans,
        lambda acc: acc.spans,
    )
