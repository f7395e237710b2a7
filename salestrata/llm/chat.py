"""Render conversations for training after a minimum-cost repair of their role sequences.

A conversation is normally aggregated into one row. Oversized conversations are split into parts.
Each part is reduced to a matrix of minimum costs between automaton states. The matrices determine
the boundary states, so the parts can be repaired in parallel with the same total repair cost as
the unsplit conversation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salestrata.llm.columns import null_to_empty
from salestrata.llm.role_repair import START_STATE, TurnRules, find_min_cost_path
from salestrata.llm.workers import distribute_library
from salestrata.operators.skew import left_join_lookup
from salestrata.storage.workspace import materialize, materialize_with_stats

_RESULT_SCHEMA = (
    "conv_id long, part int, text string, n_turns long, roles array<string>, merges long, "
    "relabels long, insertions long, repair_cost long, answers array<struct<start:long, end:long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, the separator for merged turns, and the role to train on."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    answering_role: str = "assistant"


class _Transcript:
    """Text builder for one part. A message stays open until the next, so merges can extend it."""

    def __init__(self, template: ChatTemplate, continues: bool):
        self._template = template
        self._is_open = continues
        self._length = 0
        self.fragments = []
        self.roles = []
        self.answers = []

    def write(self, text: str, role: str | None = None) -> None:
        if text and role == self._template.answering_role:
            self.answers.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self.fragments.append(text)
        self._length += len(text)

    def open(self, *roles: str) -> None:
        for role in roles:
            self.close()
            self.write(self._template.opening.format(role=role))
            self.roles.append(role)
            self._is_open = True

    def close(self) -> None:
        if self._is_open:
            self.write(self._template.closing)


def _render_part(part: dict, rules: TurnRules, template: ChatTemplate) -> dict:
    turns = part["turns"]
    is_last = part["leaves_in"] is None
    step_costs = [rules.step_costs(turn["role"]) for turn in turns]
    exit_costs = np.array(
        [0 if s == part["leaves_in"] else math.inf for s in range(len(rules.states))]
    )
    states = find_min_cost_path(
        step_costs, part["enters_in"], rules.ending_costs if is_last else exit_costs
    )
    transcript = _Transcript(template, continues=states[0] != START_STATE)
    transitions, relabels = [], 0
    for turn, (from_state, to_state) in zip(turns, pairwise(states), strict=True):
        transition, role = rules.moves[from_state][to_state], rules.states[to_state]
        if transition.merges:
            transcript.write(template.joiner)
        else:
            transcript.open(*transition.inserted, role)
        transcript.write(turn["text"], role)
        transitions.append(transition)
        relabels += role != turn["role"]
    cost = sum(
        matrix[pair] for matrix, pair in zip(step_costs, pairwise(states), strict=True)
    )
    if is_last:
        transitions.append(rules.endings[states[-1]])
        cost += transitions[-1].cost
        transcript.open(*transitions[-1].inserted)
        transcript.close()
    return {
        "conv_id": part["chat"]["conv_id"],
        "part": part["part"],
        "text": "".join(transcript.fragments),
        "n_turns": len(turns),
        "roles": transcript.roles,
        "merges": sum(transition.merges for transition in transitions),
        "relabels": relabels,
        "insertions": sum(len(transition.inserted) for transition in transitions),
        "repair_cost": int(cost),
        "answers": transcript.answers,
    }


def _collect_sorted(column: Column | str) -> Column:
    return sort_array(collect_list(column))


def _group_whole_chats(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy("chat").agg(_collect_sorted("turn").alias("turns"))
    return grouped.withColumns(
        {
            "part": lit(0),
            "enters_in": lit(START_STATE),
            "leaves_in": lit(None).cast("int"),
        }
    )


def _split_chats(turns: DataFrame, rules: TurnRules, part_turns: int) -> DataFrame:
    """Split chats into parts of at most ``part_turns`` turns, each with entry and exit states."""

    @arrow_udf("array<double>")
    def compute_part_costs(parts: pa.Array) -> pa.Array:
        matrices = [rules.run_costs(roles.as_py()).ravel() for roles in parts]
        return pa.array(matrices, pa.list_(pa.float64()))

    @arrow_udf("array<int>")
    def find_entry_states(chats: pa.Array) -> pa.Array:
        shape = (-1, len(rules.states), len(rules.states))
        chat_matrices = (costs.values.to_numpy().reshape(shape) for costs in chats)
        paths = [
            find_min_cost_path(matrices, START_STATE, rules.ending_costs)[:-1]
            for matrices in chat_matrices
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    sorted_turns = turns.repartitionByRange("chat", "turn").sortWithinPartitions(
        "chat", "turn"
    )
    indexed_turns = materialize(
        sorted_turns.withColumn("place", monotonically_increasing_id())
    )
    part_key = col("place") - col("place") % part_turns
    parts = indexed_turns.groupBy("chat", part_key.alias("stretch")).agg(
        _collect_sorted("turn").alias("turns")
    )
    part_costs = parts.select(
        "chat", "stretch", compute_part_costs("turns.role").alias("costs")
    )
    chats = part_costs.groupBy("chat").agg(
        _collect_sorted(struct("stretch", "costs")).alias("parts")
    )
    chat_states = chats.withColumn("states", find_entry_states(flatten("parts.costs")))
    boundaries = chat_states.select(
        "chat", "states", posexplode("parts.stretch").alias("part", "stretch")
    )
    state_columns = {
        "enters_in": get("states", "part"),
        "leaves_in": get("states", col("part") + 1),
    }
    return parts.join(
        boundaries.withColumns(state_columns).drop("states"), ["chat", "stretch"]
    ).drop("stretch")


def format_chats(
    conversations: DataFrame,
    *,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 5000,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``. No turn is dropped.

    Each output row has ``conv_id``, ``part``, the rendered ``text``, ``n_turns``, the message
    ``roles``, counts of ``merges``, ``relabels`` and ``insertions``, their ``repair_cost``, and
    ``answers``: the code-point spans of the assistant's text, for a loss mask. A conversation
    yields one row (part 0) unless it exceeds ``part_turns`` turns, in which case concatenating
    its parts gives the full text.

    Turns are sorted by number (nulls last), role and text; duplicate rows count as separate turns.
    Roles are trimmed and lowercased, and unknown or null roles get the lowest-cost valid role.
    Null text is treated as empty. Rows with a null ``conv_id`` form one conversation. Empty input
    returns an empty DataFrame.
    """
    distribute_library(conversations.sparkSession)
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        lower(trim("role")).alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    chat_key = struct(col("conv_id").cast("long").alias("conv_id"))
    turns = conversations.select(chat_key.alias("chat"), turn.alias("turn"))
    oversized_chats = materialize_with_stats(
        turns.groupBy("chat").count().where(col("count") > part_turns)
    )
    if oversized_chats.row_count:
        flagged_turns = left_join_lookup(turns, oversized_chats, ["chat"])
        is_oversized = col("count").isNotNull()
        split_parts = _split_chats(
            flagged_turns.where(is_oversized).drop("count"), rules, part_turns
        )
        parts = _group_whole_chats(flagged_turns.where(~is_oversized)).unionByName(
            split_parts
        )
    else:
        parts = _group_whole_chats(turns)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def repair_and_render(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [
                _render_part(part, rules, template) for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, schema)

    return parts.mapInArrow(repair_and_render, _RESULT_SCHEMA)
