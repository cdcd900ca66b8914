"""Parallel Viterbi decoding of sequences too long for one task, using a max-plus scan.

The sequence is split into chunks. A chunk's transfer matrix holds the best score from each entry
state to each exit state. Matrix multiplication in the max-plus semiring is associative, so an
up-sweep combines the matrices in a tree, and a down-sweep assigns every chunk its boundary states.
Each chunk can then be backtraced independently.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from stayfold.functions.columns import derive, alias_columns
from stayfold.llm.corpus import map_records
from stayfold.llm.kernels.semiring import viterbi_decode, product
from stayfold.operators.keyed import lookup
from stayfold.sources.scratch import materialize

FAN_IN = 128


def compute_boundary_states(chunks: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Compute ``entry`` and ``exit`` states per ``sequence`` and ``chunk`` from each ``matrix``.

    Chunk numbers increase within a sequence and may have gaps. Each path starts and ends in
    state 0. No task holds more than ``fan_in`` matrices of a sequence at a time.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    nodes = materialize(
        chunks.selectExpr(
            "sequence", f"chunk DIV {fan_in} AS chunk", "(chunk, matrix) AS child"
        )
        .groupBy("sequence", "chunk")
        .agg(*alias_columns(children="sort_array(collect_list(child))")),
        "scan",
    )
    if nodes.filter("chunk > 0").isEmpty():
        with_states = derive(nodes, entry="0", exit="0")
    else:
        combined = _map_nodes(nodes, _combine, "matrix array<array<double>>")
        with_states = lookup(
            nodes, compute_boundary_states(combined, fan_in), ["sequence", "chunk"]
        )
    return _map_nodes(with_states, _propagate_states, "entry int, exit int")


def _map_nodes(
    nodes: DataFrame, step: Callable[..., list[dict]], schema: str
) -> DataFrame:
    def apply_step(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
        for batch in batches:
            yield [
                node | result
                for node in batch
                for result in step(
                    node, [np.array(child["matrix"]) for child in node["children"]]
                )
            ]

    return map_records(
        nodes, apply_step, f"sequence bigint, chunk bigint, {schema}", heavy="children"
    )


def _combine(node: dict, matrices: list[np.ndarray]) -> list[dict]:
    return [{"matrix": reduce(product, matrices).tolist()}]


def _propagate_states(node: dict, matrices: list[np.ndarray]) -> list[dict]:
    states = viterbi_decode(matrices, node["entry"], node["exit"])
    return [
        {"chunk": child["chunk"], "entry": entry_state, "exit": exit_state}
        for child, entry_state, exit_state in zip(node["children"], states, states[1:])
    ]
