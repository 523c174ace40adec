"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each example is the conversation up to and including a reply, and the loss mask covers only that
reply. A turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and another
newline. Roles and texts are escaped by inserting a backslash after any ``<`` followed by ``|`` or
a backslash. This prevents marker injection and is fully reversible.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillhouse.operators.sizing import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LINE_BREAK_IN_ROLE = "<|newline|>"
REPLIES_PER_BATCH = 32


def build_prefix_examples(
    turns: DataFrame,
    *,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Return ``conv_id``, ``n_turns``, ``text``, ``loss_start`` and ``loss_end`` per example.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. The loss mask is the code
    point range ``[loss_start, loss_end)``. ``is_whole`` flags examples that contain the full
    conversation. Turns after the last reply are dropped unless ``keep_unanswered`` is set, in
    which case they end one extra example with an empty mask.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.

    Nothing is truncated. The last example holds its conversation as one string, which must fit in
    task memory. Output size is quadratic in the number of turns, so the examples of a long
    conversation are distributed across tasks.
    """
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    normalised_turns = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    conversations = _format_conversations(
        normalised_turns, trainable_role, keep_unanswered
    )

    batch_ids = sequence(lit(1), ((size("stops") - 1) / REPLIES_PER_BATCH).cast("int"))
    first_batch = conversations.withColumn("batch", lit(0))
    remaining_batches = (
        conversations.where(size("stops") > REPLIES_PER_BATCH)
        .withColumn("batch", explode(batch_ids))
        .transform(_slice_stops_for_batch)
        .repartition(get_shuffle_partitions(turns), "conv_id", "batch")
    )
    all_batches = _slice_stops_for_batch(first_batch).union(remaining_batches)
    return all_batches.select("conv_id", "transcript", inline("stops")).select(
        "conv_id",
        "n_turns",
        left("transcript", col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        "is_whole",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        role = replace(parts[0], lit(LINE_BREAK_IN_ROLE), lit("\n"))
        body = substring_index(parts[1], TURN_END, 1)
        return struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    raw_turns = split(text, re.escape(TURN_START))
    return transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def extract_masked_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by the loss mask."""
    return _unescape(
        text.substr((loss_start + 1).cast("int"), (loss_end - loss_start).cast("int"))
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples built with ``keep_unanswered`` and compute checksums per conversation.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. ``loss_sha256`` and
    ``loss_chars`` cover the masked texts in order. ``formatted_chars`` sums all example lengths.
    """
    text = col("text")
    turn_strings = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_df = examples.select(
        "conv_id",
        when(col("is_whole"), parse_turns(text)).alias("turns"),
        struct(
            "n_turns",
            extract_masked_text(text, col("loss_start"), col("loss_end")).alias("text"),
        ).alias("reply"),
        length(text).alias("chars"),
    )
    summary_df = parsed_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(turn_strings, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return summary_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_conversations(
    turns: DataFrame, trainable_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's formatted ``transcript`` and its example offsets (``stops``)."""
    role = replace(_escape(col("role")), lit("\n"), lit(LINE_BREAK_IN_ROLE))
    body = _escape(col("text"))
    formatted_turn = concat(lit(TURN_START), role, lit("\n"), body, lit(TURN_END))
    is_reply = col("role") == trainable_role

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    turns_with_offsets = turns.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("bigint"),
            "end": F.sum(length(formatted_turn)).over(cumulative_window),
            "is_whole": lead("role").over(turn_window).isNull(),
        }
    )
    loss_end = col("end") - len(TURN_END)
    loss_start = loss_end - when(is_reply, length(body)).otherwise(0)
    example_offsets = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | (col("is_whole") & lit(keep_unanswered))
    sorted_turns = sort_array(
        collect_list(struct("n_turns", formatted_turn.alias("text")))
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(sorted_turns["text"], "").alias("transcript"),
        sort_array(collect_list(when(ends_example, example_offsets))).alias("stops"),
    )


def _slice_stops_for_batch(conversations: DataFrame) -> DataFrame:
    batch_start = col("batch") * REPLIES_PER_BATCH + 1
    return conversations.withColumn(
        "stops", F.slice("stops", batch_start, REPLIES_PER_BATCH)
    )


def _escape(text: Column) -> Column:
    backslash_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslash_escaped, lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))
