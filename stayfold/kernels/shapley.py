"""Exact path-dependent Shapley values of tree ensembles (Lundberg, Erion and Lee, 2018).

A leaf's contribution to the value of a coalition of inputs is the leaf value times one factor per
input on its path. For an input in the coalition, the factor indicates whether the row satisfies its
split conditions; otherwise it is the fraction of training rows that did. A leaf's attributions
therefore depend only on which conditions a row satisfies, and can be precomputed for all rows
(Yang, 2021, "Fast TreeSHAP"). Adjacent leaves have most splits in common, so they share one lookup
table and each row needs only one lookup per group of leaves.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayfold.kernels.trees import Ensemble, Node, columns_to_list_array

ADDITIVITY_TOLERANCE = 1e-6
# A leaf's lookup table has 2^n columns for n distinct inputs on its path.
MAX_INPUTS_ON_PATH = 12
CUTS_PER_TABLE = 8

# (input name, exclusive lower bound, inclusive upper bound)
_SplitCondition = tuple[str, float | None, float | None]


class Bounds(NamedTuple):
    """A path's bounds on one input, and the fraction of training rows that pass those splits."""

    above: float | None = None
    at_most: float | None = None
    share: float = 1.0


class Leaf(NamedTuple):
    value: float
    path: dict[str, Bounds]


def iter_leaves(ensemble: Ensemble) -> Iterator[Leaf]:
    for tree in ensemble.trees:
        yield from _iter_subtree_leaves(tree, 0, {})


def compute_expected_score(ensemble: Ensemble) -> float:
    """Return the value of the empty coalition, which is the mean score of the training rows."""
    weighted_values = (
        leaf.value * np.prod([bounds.share for bounds in leaf.path.values()])
        for leaf in iter_leaves(ensemble)
    )
    return float(ensemble.base_value + sum(weighted_values))


def make_batch_explainer(ensemble: Ensemble) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps a feature batch to each row's score and per-input attributions."""
    expected_score = compute_expected_score(ensemble)
    tables = [
        _build_contribution_table(group) for group in _group_adjacent_leaves(ensemble)
    ]

    def explain_batch(batch: pa.Array) -> pa.Array:
        values = ensemble.input_values(batch)
        attributions = {name: np.zeros(len(batch)) for name in values}
        for conditions, table in tables:
            bitmask = _compute_condition_bitmask(conditions, values, len(batch))
            for name, contributions in table.items():
                attributions[name] += contributions.take(bitmask)
        scores = ensemble.scores(values, len(batch))
        if not np.allclose(
            expected_score + sum(attributions.values()),
            scores,
            1e-12,
            ADDITIVITY_TOLERANCE,
        ):
            raise ArithmeticError("Attributions do not add up to the predictions")
        fields = [pa.array(scores), columns_to_list_array(list(attributions.values()))]
        return pa.StructArray.from_arrays(fields, names=["score", "attributions"])

    return explain_batch


def _iter_subtree_leaves(
    tree: Sequence[Node], node_index: int, path: dict[str, Bounds]
) -> Iterator[Leaf]:
    node = tree[node_index]
    if node.input_name is None:
        yield Leaf(node.leaf_value, path)
        return
    lower, upper, cover_fraction = path.get(node.input_name, Bounds())
    threshold = node.threshold
    branches = (
        (node.left_child, lower, threshold if upper is None else min(upper, threshold)),
        (
            node.right_child,
            threshold if lower is None else max(lower, threshold),
            upper,
        ),
    )
    for child, child_lower, child_upper in branches:
        bounds = Bounds(
            child_lower, child_upper, cover_fraction * tree[child].cover / node.cover
        )
        yield from _iter_subtree_leaves(tree, child, path | {node.input_name: bounds})


def _cuts(leaves: Sequence[Leaf]) -> list[tuple[str, float]]:
    """Return the distinct (input name, threshold) splits on the paths to the leaves."""
    splits = (
        (name, threshold)
        for leaf in leaves
        for name, bounds in leaf.path.items()
        for threshold in bounds[:2]
    )
    return [
        (name, threshold)
        for name, threshold in dict.fromkeys(splits)
        if threshold is not None
    ]


def _group_adjacent_leaves(ensemble: Ensemble) -> list[list[Leaf]]:
    """Group consecutive leaves with at most ``CUTS_PER_TABLE`` distinct splits per group.

    A leaf that exceeds the limit by itself gets its own group.
    """
    groups = []
    for leaf in iter_leaves(ensemble):
        if groups and len(_cuts([*groups[-1], leaf])) <= CUTS_PER_TABLE:
            groups[-1].append(leaf)
        else:
            groups.append([leaf])
    return groups


def _build_contribution_table(
    leaves: Sequence[Leaf],
) -> tuple[list[_SplitCondition], dict[str, np.ndarray]]:
    """Return the leaves' split conditions and per-input contributions indexed by bitmask."""
    splits, path = _cuts(leaves), leaves[0].path
    if len(splits) > CUTS_PER_TABLE:
        return [(name, *path[name][:2]) for name in path], dict(
            zip(path, _compute_leaf_contributions(leaves[0]))
        )
    bitmasks, table = np.arange(1 << len(splits)), {}
    goes_left = {split: bitmasks >> bit & 1 for bit, split in enumerate(splits)}
    for leaf in (leaf for leaf in leaves if leaf.path):
        leaf_bitmasks = sum(
            (goes_left.get((name, upper), 1) & ~goes_left.get((name, lower), 0)) << bit
            for bit, (name, (lower, upper, _)) in enumerate(leaf.path.items())
        )
        for name, contributions in zip(leaf.path, _compute_leaf_contributions(leaf)):
            table[name] = table.get(name, 0.0) + contributions.take(leaf_bitmasks)
    return [(name, None, threshold) for name, threshold in splits], table


def _compute_condition_bitmask(
    conditions: Sequence[_SplitCondition], values: dict[str, np.ndarray], rows: int
) -> np.ndarray:
    """Return a bitmask per row, with bit n set if the row satisfies condition n."""
    bitmask = np.zeros(rows, np.uint16)
    for bit, (name, lower, upper) in enumerate(conditions):
        in_bounds = values[name] <= upper if lower is None else values[name] > lower
        if lower is not None and upper is not None:
            in_bounds &= values[name] <= upper
        bitmask += in_bounds * np.uint16(1 << bit)
    return bitmask.astype(np.intp)


def _compute_leaf_contributions(leaf: Leaf) -> np.ndarray:
    """Return a leaf's contributions, with one row per path input and one column per bitmask.

    In a product game, a player's Shapley value is the change in its own factor times the mean
    product of the other factors as they are linearly interpolated from absent to present (Owen,
    1972). That product is a polynomial, so Gauss-Legendre quadrature gives its mean exactly.
    """
    num_inputs = len(leaf.path)
    if num_inputs > MAX_INPUTS_ON_PATH:
        raise ValueError(
            f"A path tests {num_inputs} inputs; at most {MAX_INPUTS_ON_PATH} are supported"
        )
    cover_fractions = np.array([bounds.share for bounds in leaf.path.values()])[:, None]
    deltas = (
        np.arange(1 << num_inputs) >> np.arange(num_inputs)[:, None] & 1
    ) - cover_fractions
    points, weights = _QUADRATURE[num_inputs // 2]
    factors = cover_fractions[..., None] + deltas[..., None] * (points + 1) / 2
    return leaf.value * deltas * (factors.prod(axis=0) / factors @ weights) / 2


_QUADRATURE = [
    np.polynomial.legendre.leggauss(n + 1) for n in range(MAX_INPUTS_ON_PATH // 2 + 1)
]
