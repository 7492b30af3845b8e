"""Turning conversations into one training example per reply, with built-in functions."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lead,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from farelake.llm.columns import column, sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    These markers and the `reserved` strings, which tokenizers commonly treat as special, cannot be
    forged by a text: a backslash is put after their first character, and backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        nested = sum(one in other for one, other in product(markers, markers)) > len(
            markers
        )
        ends = [marker[cut:] for marker in markers for cut in range(1, len(marker))]
        if nested or any(
            marker.startswith(end) for marker, end in product(markers, ends)
        ):
            raise ValueError("Markers must not contain or overlap each other")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openings = [
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, each with its original role and text."""

        def turn(written: Column) -> Column:
            unmarked = substr(written, lit(len(self.turn_start) + 1))
            role, text = (
                substring_index(unmarked, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pieces = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(pieces, lambda piece: piece != ""), turn)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One example per reply: all turns up to it as context, and only the reply as trainable.

    Returns conv_id, n_turns (in the example), text, and the loss mask as loss_start and loss_end
    (code points from 0, end exclusive). With `train_turn_end`, the mask takes in the marker after
    the reply. With `keep_unanswered`, a conversation that ends without a reply gives one more
    example with an empty mask, so that no turn is lost.

    Turns are shuffled once. A conversation is written once, into a text no longer than its last
    example, and the examples are cut from that as they are consumed.

    A null text or role is empty. Turns are ordered by number (null last), then role and text, and
    repeated rows are repeated turns. Rows without an id form one conversation. Nothing is cut
    short, other columns are ignored, and an empty table gives no rows.
    """
    rows = turns.select(
        column(id_col).alias("conv_id"),
        column(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    body = template.escape(col("text"))
    written = rows.withColumn("body", body).withColumn(
        "written", concat(template.header(col("role")), "body", lit(template.turn_end))
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = written.select(
        "conv_id",
        "written",
        when(col("role") == reply_role, length("body")).alias("reply_length"),
        row_number().over(in_order).cast("long").alias("n_turns"),
        F.sum(length("written")).over(so_far).alias("end"),
        lead(lit(False), 1, True).over(in_order).alias("is_last"),
    )
    is_reply = isnotnull("reply_length")
    ends_example = is_reply | (col("is_last") & lit(keep_unanswered))
    ordered_turns = sort_array(collect_list(struct("n_turns", "written")))
    cut = when(ends_example, struct("n_turns", "end", "reply_length"))
    conversations = placed.groupBy("conv_id").agg(
        array_join(ordered_turns["written"], "").alias("whole"),
        collect_list(cut).alias("cuts"),
    )
    end = col("end")
    reply_end = end - len(template.turn_end)
    return conversations.select("conv_id", "whole", inline("cuts")).select(
        "conv_id",
        "n_turns",
        left("whole", end.cast("int")).alias("text"),
        when(is_reply, reply_end - col("reply_length"))
        .otherwise(end)
        .alias("loss_start"),
        when(is_reply & lit(not train_turn_end), reply_end)
        .otherwise(end)
        .alias("loss_end"),
    )


def reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Restore conversations from the texts and masks of their examples, to audit a training set.

    Returns conv_id, turns (parsed from the longest example), trained_text (all that is under the
    loss masks, unescaped and in order), n_examples and formatted_chars (of all examples).
    """
    masked = expr("substring(text, INT(loss_start) + 1, INT(loss_end - loss_start))")
    replies = collect_list(
        struct("loss_start", template.unescape(masked).alias("reply"))
    )
    conversations = examples.groupBy("conv_id").agg(
        max_by("text", "n_turns").alias("longest"),
        array_join(sort_array(replies)["reply"], "").alias("trained_text"),
        count("*").alias("n_examples"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    turns = template.parse(col("longest")).alias("turns")
    return conversations.select(
        "conv_id", turns, "trained_text", "n_examples", "formatted_chars"
    )
