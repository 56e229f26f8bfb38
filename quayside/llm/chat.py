"""Minimum-cost role repair and rendering of conversations for training.

Long conversations are split into parts by turn number, so no task holds their full text. Each part
is reduced to a 4x4 cost table, the tables determine the states at the part boundaries, and the
parts are then repaired and rendered independently. The result is identical to repairing the
conversation as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quayside.llm import roles
from quayside.llm.roles import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    SYSTEM,
    UNKNOWN,
    USER,
    EditCosts,
)
from quayside.operators.arrow_batches import flat_map_rows, flat_map_sorted_groups
from quayside.operators.partitioning import broadcast_if_small
from quayside.workspace import materialize

TURNS_PER_PART = 1024

_MAX_TURN_NUMBER = 2**63 - 1

# Common aliases for each role in chat logs.
_ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_RENDERED_SCHEMA = (
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double, "
    "messages array<struct<role: string, text: string, continued: boolean>>, rendered string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    `joiner` separates merged turns. `defuse` is an (old, new) replacement pair that escapes special
    tokens in the text, so that a turn cannot inject a message of its own.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    defuse: tuple[str, str] = ("<|im_", "< |im_")


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    alias_map = F.create_map(*map(F.lit, chain(*_ROLE_ALIASES.items())))
    role = F.try_element_at(alias_map, F.lower(F.trim(F.col("role").cast("string"))))
    return conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_NUMBER)).alias("turn"),
        F.coalesce(role, F.lit(UNKNOWN)).alias("role"),
        F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
            "text"
        ),
    )


def _assign_turn_ranges(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a `span` key to each turn: its conversation ID and, for conversations with more than
    `part_turns` turns, the index of its equal-width bucket of turn numbers."""
    turns = turns.withColumn("chat", F.struct("conv_id"))
    turn = F.col("turn").cast("double")
    max_turn = F.max(F.when(F.col("turn") != _MAX_TURN_NUMBER, turn))
    width = (
        (F.coalesce(max_turn, F.min(turn)) - F.min(turn) + 1)
        * part_turns
        / F.count("*")
    )
    chat_stats = turns.groupBy("chat").agg(
        F.count("*").alias("n"), F.min(turn).alias("first"), width.alias("width")
    )
    long_chats = broadcast_if_small(
        materialize(chat_stats.filter(F.col("n") > part_turns))
    )
    span_index = F.floor((turn - F.col("first")) / F.col("width"))
    return turns.join(long_chats, "chat", "left").select(
        F.struct("conv_id", span_index.alias("n")).alias("span"), "turn", "role", "text"
    )


def _assign_turn_chunks(turns: DataFrame, part_turns: int) -> DataFrame:
    """Deduplicate turns and add `lot`, the index of each chunk of `part_turns` turns in a span.

    Rows are numbered within range partitions, so no span has to be shuffled to a single task.
    """
    sort_columns = ["turn", "role", "text"]
    partitioned = turns.distinct().repartitionByRange("span", *sort_columns)
    partitioned = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    running_total = F.sum("count").over(Window.partitionBy("span").orderBy("range_no"))
    sizes = partitioned.groupBy("span", "range_no").count()
    offsets = materialize(
        sizes.select(
            "span", "range_no", (running_total - F.col("count")).alias("n_before")
        )
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("span", "range_no").orderBy(*sort_columns)
        )
        - 1
    )
    chunk_index = F.floor((F.col("n_before") + row_index) / part_turns)
    with_offsets = partitioned.join(broadcast_if_small(offsets), ["span", "range_no"])
    return with_offsets.select("span", *sort_columns, chunk_index.alias("lot"))


def _group_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect the sorted `turns` of each part, with a `key` that orders a conversation's parts.

    Each span is normally one part. Spans skewed by duplicate or uneven turn numbers are split
    further, preserving turn order.
    """
    turns = _assign_turn_ranges(turns, part_turns)
    sizes = turns.groupBy("span").count()
    skewed_spans = materialize(
        sizes.filter(F.col("count") > 2 * part_turns).select("span")
    )
    if skewed_spans.isEmpty():
        turns = turns.withColumn("lot", F.lit(None).cast("long"))
    else:
        skewed_spans = broadcast_if_small(skewed_spans)
        chunked = _assign_turn_chunks(
            turns.join(skewed_spans, "span", "left_semi"), part_turns
        )
        non_skewed = turns.join(skewed_spans, "span", "left_anti")
        turns = non_skewed.unionByName(chunked, allowMissingColumns=True)
    return turns.groupBy(F.struct("span", "lot").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )


def _compute_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the index, entry state and end state of each part of a split conversation."""

    def compute_part_costs(turn_roles: list[int]) -> Iterator[tuple]:
        yield (roles.build_cost_table(turn_roles, costs),)

    def resolve_boundaries(part_costs: Iterator[tuple]) -> Iterator[tuple]:
        keys = []

        def iter_cost_tables() -> Iterator[list]:
            for key, cost_table in part_costs:
                keys.append(key)
                yield cost_table

        states = roles.find_boundary_states(iter_cost_tables(), costs)
        for i, key in enumerate(keys):
            yield key, i, states[i], states[i + 1], i + 1 == len(keys)

    split_parts = parts.filter(F.col("key.span.n").isNotNull()).select(
        F.struct("key.span.conv_id").alias("chat"),
        "key",
        F.col("turns.role").alias("roles"),
    )
    cost_schema = DataType.fromDDL("costs array<array<array<double>>>")
    boundary_schema = DataType.fromDDL("part long, entry int, end int, is_last boolean")
    return flat_map_sorted_groups(
        flat_map_rows(
            split_parts,
            compute_part_costs,
            given=["roles"],
            adding=cost_schema,
            dropping=["roles"],
        ),
        resolve_boundaries,
        key="chat",
        order=["key"],
        given=["key", "costs"],
        adding=StructType([parts.schema["key"], *boundary_schema]).toNullable(),
    ).drop("chat")


def _repair_and_render(
    costs: EditCosts,
    template: ChatTemplate,
    turns: list[dict],
    entry: int,
    end: int | None,
    is_last: bool,
) -> Iterator[tuple]:
    cost, edits = roles.find_min_cost_edits(
        [turn["role"] for turn in turns], costs, entry, end
    )
    closing_roles = roles.closing_roles(edits[-1].role) if is_last else ()
    message_buffers: list[tuple[int, list[str], bool]] = []
    for turn, edit in zip(turns, edits):
        if edit.inserted is not None:
            message_buffers.append((edit.inserted, [], False))
        if not (edit.merged and message_buffers):
            message_buffers.append((edit.role, [], edit.merged))
        message_buffers[-1][1].append(turn["text"].replace(*template.defuse))
    message_buffers += [(role, [], False) for role in closing_roles]
    messages = [
        (ROLE_NAMES[role], template.joiner.join(texts), continued)
        for role, texts, continued in message_buffers
    ]

    # Defer each closing tag until the next message starts, as the next part may continue this one.
    rendered = []
    for role, text, continued in messages:
        prev_closing = template.closing if rendered or entry != START else ""
        prefix = (
            template.joiner
            if continued
            else prev_closing + template.opening.format(role=role)
        )
        rendered.append(prefix + text)
    yield (
        len(turns),
        sum(edit.merged for edit in edits),
        sum(edit.role != turn["role"] for turn, edit in zip(turns, edits)),
        sum(edit.inserted is not None for edit in edits) + len(closing_roles),
        cost + costs.insert * len(closing_roles),
        messages,
        "".join(rendered) + (template.closing if is_last else ""),
    )


def format_chats(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `conv_id` and zero-based `part` of about `part_turns` turns, with `n_turns`,
    `n_merged`, `n_relabelled`, `n_inserted`, the edit `cost`, the repaired `messages` and the
    `rendered` text. Concatenating the rendered parts in order gives the full conversation. A
    message is `continued` if it carries over from the previous part. Turns are never dropped or
    truncated, and a conversation of up to `part_turns` rows is always a single part.

    Input rows are deduplicated. Null text is treated as empty, null or unknown roles are assigned
    the lowest-cost role, null turn numbers sort last, and rows with a null `conv_id` form one
    conversation. Turns with the same number are ordered by role (system, user, assistant), then by
    text. Ties between equal-cost repairs are broken deterministically, so `part_turns` affects
    neither the concatenated text nor the cost. Empty input returns an empty DataFrame.
    """
    parts = _group_into_parts(_normalize_turns(conversations), part_turns)
    with_states = parts.join(
        materialize(_compute_boundary_states(parts, costs)), "key", "left"
    )
    with_states = with_states.fillna({"part": 0, "entry": START, "is_last": True})
    input_columns = ["turns", "entry", "end", "is_last"]
    return flat_map_rows(
        with_states.select("key.span.conv_id", "part", *input_columns),
        partial(_repair_and_render, costs, template),
        given=input_columns,
        adding=DataType.fromDDL(_RENDERED_SCHEMA),
        dropping=input_columns,
    )
