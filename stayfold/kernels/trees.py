"""The model registry's representation of boosted trees, and vectorised batch scoring."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ModelInput(NamedTuple):
    """A numeric feature, or a one-hot indicator if ``category`` is set. Nulls become ``fill``."""

    name: str
    feature: str
    category: str | None
    fill: float | None

    @property
    def field(self) -> str:
        """The name of the batch field that holds this input's numeric or text feature."""
        return f"{self.feature}_{'number' if self.category is None else 'text'}"

    def values(self, batch: pa.StructArray) -> np.ndarray:
        column = batch.field(self.field)
        if self.category is not None:
            column = pc.equal(column, self.category).cast(pa.float64())
        numeric_values = column.to_numpy(zero_copy_only=False)
        return np.where(np.isnan(numeric_values), self.fill or 0.0, numeric_values)


class Node(NamedTuple):
    """A split that routes values <= ``threshold`` left, or a leaf if ``input_name`` is None."""

    input_name: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: int


class Ensemble(NamedTuple):
    """A tree ensemble scored as ``base_value`` plus one leaf value per tree. Node 0 is the root."""

    base_value: float
    inputs: tuple[ModelInput, ...]
    trees: tuple[tuple[Node, ...], ...]

    def input_values(self, batch: pa.StructArray) -> dict[str, np.ndarray]:
        return {
            model_input.name: model_input.values(batch) for model_input in self.inputs
        }

    def scores(self, values: dict[str, np.ndarray], rows: int) -> np.ndarray:
        total = np.full(rows, self.base_value)
        for tree in self.trees:
            leaf_values = np.array([node.leaf_value or 0.0 for node in tree])
            total += leaf_values.take(_find_leaf_indices(tree, 0, values))
        return total


def make_batch_scorer(ensembles: Sequence[Ensemble]) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps a feature batch to each row's scores, one per ensemble."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return columns_to_list_array(
            [e.scores(e.input_values(batch), len(batch)) for e in ensembles]
        )

    return score_batch


def columns_to_list_array(columns: Sequence[np.ndarray]) -> pa.Array:
    """Combine equal-length columns into an Arrow array with one list per row."""
    flat = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, flat.size + 1, len(columns), dtype=np.int32), flat
    )


def _find_leaf_indices(
    tree: Sequence[Node], node_index: int, values: dict[str, np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index in a subtree.

    Uses small-integer arithmetic, which is faster than selecting the rows for each branch.
    """
    node = tree[node_index]
    if node.input_name is None:
        return np.min_scalar_type(-len(tree)).type(node_index)
    left = _find_leaf_indices(tree, node.left_child, values)
    right = _find_leaf_indices(tree, node.right_child, values)
    return right + (values[node.input_name] <= node.threshold).view(np.int8) * (
        left - right
    )
