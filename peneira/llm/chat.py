"""Spark expressions that render conversations as training text with a loss mask, and parse that text back.

A message is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a newline. Adjacent turns with the same role
share a message, with ``<|im_next|>`` between their texts. Roles and texts are escaped by doubling
backslashes and inserting one after the first character of each control string (``<\\/s>``). Escaping is
lossless and prevents a text from ending its turn or starting another.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from peneira.llm.frames import SPANS_DDL, with_struct_fields


class ChatTemplate(NamedTuple):
    """The control strings and trained roles of a chat format.

    Control strings must have at least two characters and no backslash. The four markers must not overlap.
    """

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between_turns: str = "<|im_next|>"
    end: str = "<|im_end|>"
    # Strings that other common templates and tokenizers treat as control tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        control_tokens = (
            self.start,
            self.after_role,
            self.between_turns,
            self.end,
            *self.reserved,
        )
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `formatted` and `loss_spans`.

    `loss_spans` covers exactly the texts of the trained roles, as end-exclusive code point offsets. Part
    n starts at turn ``n * turns_per_part``, so a very long conversation is split across rows and tasks;
    most have only part 0. Concatenating the parts in order gives the full conversation.

    A null text or role is treated as empty, and long texts are not truncated. Turns with a null number
    come last, in a null part. Ties are broken by role and text, and duplicate rows are kept. Rows with a
    null `conv_id` form one conversation. Other columns are ignored. Empty input gives an empty result.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    part = floor(col("turn") / turns_per_part).alias("part")
    keyed_df = turns_df.select(
        "conv_id", part, struct("turn", role, text).alias("turn")
    )
    chats_df = keyed_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def escape_turn(turn: Column) -> Column:
        return struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        )

    chats_df = with_struct_fields(
        chats_df,
        struct(
            _merge_adjacent_turns(transform("turns", escape_turn)).alias("messages")
        ),
    )
    formatted = array_join(
        transform("messages", lambda message: _render_message(message, template)), ""
    )
    loss_spans = _compute_loss_spans(col("messages"), template)
    return chats_df.select(
        "conv_id", "part", formatted.alias("formatted"), loss_spans.alias("loss_spans")
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of (`role`, `text`) structs."""

    def split(text: Column, marker: str) -> Column:
        return F.split(text, re.escape(marker))

    def parse_message(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = split(
            substring_index(fields[1], template.end, 1), template.between_turns
        )
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    messages = F.filter(
        split(formatted, template.start), lambda _, position: position > 0
    )
    return flatten(
        transform(
            transform(messages, lambda message: split(message, template.after_role)),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages, each with a `role` and its `texts`."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        with_merged_message = array_append(
            F.slice(messages, 1, size(messages) - 1), merged_message
        )
        with_new_message = array_append(
            messages,
            struct(turn["role"].alias("role"), array(turn["text"]).alias("texts")),
        )
        return when(
            last_message["role"] == turn["role"], with_merged_message
        ).otherwise(with_new_message)

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.start), message["role"], lit(template.after_role))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    body = array_join(message["texts"], template.between_turns)
    return concat(_render_header(message, template), body, lit(f"{template.end}\n"))


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def build_accumulator(position: Column, spans: Column) -> Column:
        return struct(
            position.cast("long").alias("position"),
            spans.cast(SPANS_DDL).alias("spans"),
        )

    def add_text(acc: Column, text: Column) -> Column:
        end = acc["position"] + length(text)
        span = struct(acc["position"].alias("start"), end.alias("end"))
        return build_accumulator(
            end + len(template.between_turns), array_append(acc["spans"], span)
        )

    def add_message(acc: Column, message: Column) -> Column:
        body_acc = build_accumulator(
            acc["position"] + length(_render_header(message, template)), acc["spans"]
        )
        updated_spans = aggregate(message["texts"], body_acc, add_text)["spans"]
        spans = when(
            message["role"].isin(*template.trained_roles), updated_spans
        ).otherwise(acc["spans"])
        return build_accumulator(
            acc["position"] + length(_render_message(message, template)), spans
        )

    return aggregate(messages, build_accumulator(lit(0), array()), add_message)["spans"]
