"""Build training examples from conversations with any number of speakers. Runs entirely in the JVM.

Each conversation is rendered once per participant. That participant's turns get the assistant role
and are the only ones trained on; all other participants appear as named users.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from facetwire.llm.rows import text_or_empty
from facetwire.operators.ranking import rank_all
from facetwire.operators.skew import SkewAwareJoin
from facetwire.scratch import materialize

# Approximate per-message overhead of the delimiters, header and span.
MESSAGE_OVERHEAD_BYTES = 64
# File writers buffer at least 100 rows before checking their size, so examples from conversations
# over LONG_CONVERSATION_BYTES are repartitioned into tasks that each render about TASK_BYTES.
LONG_CONVERSATION_BYTES = 256 * 1024
TASK_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `{opening}{role}{naming}{name}\\n{content}{closing}\\n`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    naming: str = " name="

    def header(self, role: Column, name: Column) -> Column:
        return concat(lit(self.opening), concat_ws(self.naming, role, name), lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape each delimiter by inserting a space after its first character, to prevent message injection."""
        for delimiter in (self.opening, self.closing):
            text = replace(
                text, lit(delimiter), lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    narrators: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    bytes_per_part: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Render one example per `conv_id` and `perspective` from rows of `conv_id`, `turn`, speaker and `text`.

    `text` is the full rendered conversation. `messages` holds each turn's role, name, `trained` flag,
    and the `start` and `end` of its content plus closing delimiter, as zero-based code point offsets.
    `loss_spans` is the loss mask: the spans of the trained turns. `narrators` always get the system role.

    An example is normally one row with `part` 0. If it exceeds `bytes_per_part` or the optional
    `turns_per_part`, it is split into several rows based on its average turn size. Every participant gets
    every part and parts do not overlap, so concatenating a perspective's texts in `part` order
    reproduces the full example exactly. Span offsets are relative to their own row.

    Turns are ordered by number, speaker and text, nulls last. Duplicate rows produce duplicate messages.
    Null text is treated as empty. A null speaker is an unnamed user with no perspective. A conversation
    with no participants is rendered once, with a null perspective and an empty mask. Rows with a null
    `conv_id` form one conversation. Other columns are ignored.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    if bytes_per_part < 1:
        raise ValueError("a part needs at least one byte")
    content = template.defused(text_or_empty()).alias("text")
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    normalized = turns.select(
        conversation_key, "turn", col(speaker).cast("string").alias("speaker"), content
    )
    normalized = normalized.withColumn(
        "narrates", coalesce(col("speaker").isin(list(narrators)), lit(False))
    )
    perspectives = _explode_perspectives(normalized, turns_per_part, bytes_per_part)
    rendered = perspectives.withColumn(
        "rendered", transform("turns", lambda turn: _render_message(turn, template))
    )
    trained_messages = F.filter("messages", lambda message: message["trained"])
    return rendered.withColumn("messages", _compute_spans(col("rendered"))).select(
        "conversation.conv_id",
        "part",
        "perspective",
        array_join(col("rendered")["text"], "").alias("text"),
        "messages",
        transform(
            trained_messages,
            lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
        ).alias("loss_spans"),
    )


def _explode_perspectives(
    turns: DataFrame, turns_per_part: int | None, bytes_per_part: int
) -> DataFrame:
    """Return one row of `turns` per `conversation`, `part` and `perspective`."""
    long_conversations = materialize(
        _find_long_conversations(turns, turns_per_part, bytes_per_part)
    )
    skew_join = SkewAwareJoin.measure(turns, long_conversations, ["conversation"])
    joined = skew_join.join(
        turns, long_conversations.select("conversation", "part_turns"), "left"
    )
    short_parts = _group_turns_into_parts(joined.filter(isnull("part_turns")))
    # Use conversation-level participants so that a speaker with no turns in a part still gets that part.
    long_parts = skew_join.join(
        _group_turns_into_parts(joined.filter(isnotnull("part_turns"))).drop(
            "participants"
        ),
        long_conversations,
    )
    output_cols = (
        "conversation",
        "part",
        "turns",
        explode_outer("participants").alias("perspective"),
    )
    num_partitions = (
        1
        + (long_conversations.agg(F.sum("rendered_bytes")).first()[0] or 0)
        // TASK_BYTES
    )
    long_perspectives = long_parts.select(*output_cols).repartition(
        num_partitions, "conversation", "part", "perspective"
    )
    return short_parts.select(*output_cols).unionByName(long_perspectives)


def _find_long_conversations(
    turns: DataFrame, turns_per_part: int | None, bytes_per_part: int
) -> DataFrame:
    """Find conversations that produce large rows or need splitting, with their turns per part as `part_turns`."""
    stats = turns.groupBy("conversation").agg(
        count("*").alias("n"),
        F.sum(octet_length("text") + MESSAGE_OVERHEAD_BYTES).alias("size"),
        _collect_participants(),
    )
    max_turns_by_size = greatest(
        floor(col("n") * (bytes_per_part / col("size"))), lit(1)
    )
    part_turns = least(max_turns_by_size, lit(turns_per_part))
    rendered_bytes = col("size") * greatest(size("participants"), lit(1))
    return stats.filter(
        (col("size") > LONG_CONVERSATION_BYTES) | (col("n") > part_turns)
    ).select(
        "conversation",
        "participants",
        part_turns.alias("part_turns"),
        rendered_bytes.alias("rendered_bytes"),
    )


def _group_turns_into_parts(turns: DataFrame) -> DataFrame:
    """Collect the ordered `turns` and the participants of each `part`. A null `part_turns` yields a single part."""
    ranked = rank_all(
        turns,
        ["conversation"],
        [asc_nulls_last(name) for name in ("turn", "speaker", "text")],
    )
    part = coalesce(floor((col("rank") - 1) / col("part_turns")), lit(0))
    return ranked.groupBy("conversation", part.cast("int").alias("part")).agg(
        sort_array(collect_list(struct("rank", "speaker", "narrates", "text"))).alias(
            "turns"
        ),
        _collect_participants(),
    )


def _collect_participants() -> Column:
    return collect_set(when(~col("narrates"), col("speaker"))).alias("participants")


def _render_message(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn as a message, assigning its role based on the row's `perspective`."""
    is_assistant = coalesce(turn["speaker"] == col("perspective"), lit(False))
    role = (
        when(is_assistant, "assistant")
        .when(turn["narrates"], "system")
        .otherwise("user")
    )
    name = when(
        role == "user",
        regexp_replace(template.defused(turn["speaker"]), r"(?U)\s+", "_"),
    )
    header = template.header(role, name)
    return struct(
        role.alias("role"),
        name.alias("name"),
        is_assistant.alias("trained"),
        char_length(header).alias("header_length"),
        concat(header, turn["text"], lit(f"{template.closing}\n")).alias("text"),
    )


def _compute_spans(messages: Column) -> Column:
    def build_span(message: Column, end_offset: Column) -> Column:
        return struct(
            message["role"].alias("role"),
            message["name"].alias("name"),
            (
                end_offset - char_length(message["text"]) + message["header_length"]
            ).alias("start"),
            (end_offset - 1).alias("end"),
            message["trained"].alias("trained"),
        )

    lengths = transform(messages, lambda message: char_length(message["text"]))
    return zip_with(messages, _prefix_sums(lengths), build_span)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with doubling strides (Hillis-Steele scan) to avoid copying the array once per element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )
