"""Repair the role sequences of conversations at minimum cost, and render them for training.

A finite automaton defines the allowed role transitions. Dynamic programming finds the cheapest way
to make a conversation valid by merging a turn into the previous one, relabelling it, or inserting
empty turns. No text is dropped. A conversation too large for one row is repaired in chunks, with
boundary states chosen by a max-plus scan so that the total cost is still minimal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, permutations
from math import inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm.corpus import map_records, read_table
from stayfold.llm.kernels.semiring import viterbi_decode, product
from stayfold.llm.max_plus import FAN_IN, compute_boundary_states
from stayfold.operators.keyed import lookup
from stayfold.operators.running import next_value, running_sum, with_window_columns
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize

# Automaton transitions. OUTSIDE is the start and end state; the other states are the roles.
OUTSIDE = "outside"
ALLOWED_TRANSITIONS = {
    OUTSIDE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": (OUTSIDE, "user", "tool"),
    "tool": ("assistant",),
}
STATES = tuple(ALLOWED_TRANSITIONS)
# Common aliases mapped to canonical role names.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TURN_SORT_COLUMNS = ["position", "given", "text_hash"]
_CHARS_PER_TURN = 100
_SCHEMA = """
    conv_id bigint, part bigint, n_turns int, n_merges int, n_relabels int, n_insertions int,
    cost double, roles array<string>, text string,
    assistant_spans array<struct<start bigint, end bigint>>"""


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. ``guess`` applies to relabelling a null or unknown role."""

    merge: float = 3
    insert: float = 4
    relabel: float = 5
    guess: float = 1


@dataclass(frozen=True)
class ChatTemplate:
    """The message format, ChatML by default. ``marker`` in message text is escaped as ``defused``."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    marker: str = "<|"
    defused: str = "< |"


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as valid ChatML and report the repairs applied."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    *,
    part_chars: int = 1_000_000,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the rendered ``text``, ``roles`` and repair counts for each ``conv_id``.

    A conversation longer than about ``part_chars`` is split across rows ordered by ``part``.
    ``assistant_spans`` holds the character ranges of the assistant's message content.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and then by text hash.
    Duplicate rows are dropped. Null text is treated as empty, null or unknown roles are inferred,
    and null ids form a single conversation. Empty input produces no rows.
    """
    normalized_df = _normalize_turns(turns_df)
    sizes_df = normalized_df.groupBy("sequence").agg(
        *alias_columns(total="sum(weight)")
    )
    oversized_df = materialize(
        sizes_df.filter(f"total > {part_chars}"), "conversations"
    )
    flagged_df = attach(
        normalized_df, oversized_df, "sequence", spread_by="position, text_hash"
    )
    chunks_df = (
        flagged_df.filter("total IS NULL")
        .groupBy("sequence")
        .agg(*alias_columns(turns=_collect_sorted_turns_sql("collect_set")))
        .transform(derive, chunk="0L", closes="true", entry="0", exit="0")
    )
    automaton = _RepairAutomaton(costs, template)
    if not oversized_df.isEmpty():
        split_df = _split_conversations(
            flagged_df.filter("total IS NOT NULL").drop("total"), part_chars
        )
        chunks_df = chunks_df.unionByName(
            _with_boundary_states(split_df, automaton, fan_in)
        )

    def render_batches(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        return ([automaton.render(chunk) for chunk in batch] for batch in batches)

    return map_records(chunks_df, render_batches, _SCHEMA, heavy="turns")


class _RepairAutomaton:
    """Max-plus transition matrices of negated costs: one per input role, one for the end state."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate):
        self._template = template
        self._inserted = [
            [_find_shortest_role_path(start, end) for end in STATES] for start in STATES
        ]
        insertion_costs = [
            inf if path is None else costs.insert * len(path)
            for path in chain(*self._inserted)
        ]
        transition_costs = np.reshape(insertion_costs, (len(STATES), len(STATES)))
        self._merges = costs.merge <= transition_costs.diagonal()
        np.fill_diagonal(
            transition_costs, np.minimum(transition_costs.diagonal(), costs.merge)
        )
        state_ids = np.arange(len(STATES))
        relabel_costs = [
            costs.guess,
            *(costs.relabel * (state_ids != role_id) for role_id in state_ids[1:]),
        ]
        self._of_role = [
            np.where(state_ids > 0, -transition_costs - cost, -inf)
            for cost in relabel_costs
        ]
        self._closing = np.where(state_ids == 0, -transition_costs, -inf)

    def matrices(self, chunk: dict) -> list[np.ndarray]:
        transitions = [self._of_role[turn["given"]] for turn in chunk["turns"]]
        return [*transitions, self._closing] if chunk["closes"] else transitions

    def render(self, chunk: dict) -> dict:
        matrices = self.matrices(chunk)
        turns = chunk["turns"]
        states = viterbi_decode(matrices, chunk["entry"], chunk["exit"])
        fragments = []
        roles = []
        spans = []
        offset = 0
        merges = 0
        insertions = 0
        for prev_state, state, turn in zip(states, states[1:], [*turns, {"text": ""}]):
            if prev_state == state and self._merges[state]:
                prefix, merges = self._template.joint, merges + 1
            else:
                inserted_roles = self._inserted[prev_state][state]
                prefix = self._lead(prev_state, inserted_roles, state)
                insertions = insertions + len(inserted_roles)
                roles += [*inserted_roles, STATES[state]] if state else inserted_roles
            text = turn["text"].replace(self._template.marker, self._template.defused)
            fragments += [prefix, text]
            offset += len(prefix) + len(text)
            if text and STATES[state] == "assistant":
                spans.append((offset - len(text), offset))
        return {
            "conv_id": chunk["sequence"],
            "part": chunk["chunk"],
            "n_turns": len(turns),
            "n_merges": merges,
            "n_relabels": sum(
                turn["given"] != state for turn, state in zip(turns, states[1:])
            ),
            "n_insertions": insertions,
            "cost": 0.0
            - sum(
                matrix[src, dst]
                for matrix, src, dst in zip(matrices, states, states[1:])
            ),
            "roles": roles,
            "text": "".join(fragments),
            "assistant_spans": spans,
        }

    def _lead(self, before: int, inserted_roles: tuple[str, ...], state: int) -> str:
        """Render the delimiters and any inserted empty turns between two consecutive messages."""
        format_opening = self._template.opening.format
        closing = self._template.closing
        empty_turns = "".join(
            format_opening(role=role) + closing for role in inserted_roles
        )
        return (
            (closing if before else "")
            + empty_turns
            + (format_opening(role=STATES[state]) if state else "")
        )


def _find_shortest_role_path(start: str, end: str) -> tuple[str, ...] | None:
    """Return the shortest valid sequence of roles between two states, or None if there is none."""
    for length in range(len(STATES)):
        for roles in permutations(STATES[1:], length):
            if all(
                role in ALLOWED_TRANSITIONS[prev_role]
                for prev_role, role in pairwise([start, *roles, end])
            ):
                return roles
    return None


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Fill null positions and text, and encode each role as state index ``given`` (0 if unknown)."""
    role_mapping = {role: role for role in STATES[1:]} | ROLE_ALIASES
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {STATES.index(role)}"
        for name, role in role_mapping.items()
    )
    return turns_df.selectExpr(
        "bigint(conv_id) AS sequence",
        f"coalesce(bigint(turn), {2**63 - 1}) AS position",
        f"CASE lower(trim(role)) {when_clauses} ELSE 0 END AS given",
        "make_valid_utf8(coalesce(text, '')) AS text",
    ).transform(
        derive, text_hash="xxhash64(text)", weight=f"length(text) + {_CHARS_PER_TURN}L"
    )


def _collect_sorted_turns_sql(agg_function: str) -> str:
    return f"sort_array({agg_function}(({', '.join(_TURN_SORT_COLUMNS)}, text)))"


def _split_conversations(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Chunk large conversations using a distributed running sum, avoiding a single-task bottleneck."""
    window_columns = {"reached": running_sum("weight"), "next": next_value("weight")}
    windowed_df = with_window_columns(
        materialize(turns_df.distinct(), "turns"),
        ["sequence"],
        _TURN_SORT_COLUMNS,
        window_columns,
    )
    chunks_df = (
        derive(windowed_df, chunk=f"(reached - weight) DIV {part_chars}")
        .groupBy("sequence", "chunk")
        .agg(
            *alias_columns(
                turns=_collect_sorted_turns_sql("collect_list"),
                closes="bool_or(next IS NULL)",
            )
        )
    )
    return materialize(chunks_df, "parts")


def _with_boundary_states(
    chunks_df: DataFrame, automaton: _RepairAutomaton, fan_in: int
) -> DataFrame:
    def compute_transfer_matrices(
        batches: Iterator[list[dict]],
    ) -> Iterator[list[dict]]:
        for batch in batches:
            matrices = (reduce(product, automaton.matrices(chunk)) for chunk in batch)
            yield [
                chunk | {"matrix": matrix.tolist()}
                for chunk, matrix in zip(batch, matrices)
            ]

    schema = "sequence bigint, chunk bigint, matrix array<array<double>>"
    states_df = compute_boundary_states(
        map_records(chunks_df, compute_transfer_matrices, schema, heavy="turns"), fan_in
    )
    return lookup(chunks_df, states_df, ["sequence", "chunk"])
