import numpy as np
import pyarrow as pa
import pytest

from stayfold.kernels import shapley
from stayfold.kernels.trees import Ensemble, ModelInput, Node

FEATURE_NAMES = "abcdef"


def make_full_tree(depth: int) -> tuple[Node, ...]:
    rng = np.random.default_rng(depth)
    num_splits = 2**depth - 1
    nodes = [
        Node(None, None, None, None, rng.normal(), 1 + n % 7)
        for n in range(2 * num_splits + 1)
    ]
    for n in reversed(range(num_splits)):
        cover = nodes[2 * n + 1].cover + nodes[2 * n + 2].cover
        nodes[n] = Node(
            FEATURE_NAMES[rng.integers(6)],
            rng.random(),
            2 * n + 1,
            2 * n + 2,
            None,
            cover,
        )
    return tuple(nodes)


@pytest.mark.parametrize(("depth", "most_tables"), [(0, 1), (5, 8), (9, 512)])
def test_shared_and_per_leaf_tables_give_same_attributions(
    monkeypatch, depth, most_tables
):
    inputs = tuple(ModelInput(name, name, None, 0.0) for name in FEATURE_NAMES)
    ensemble = Ensemble(0.0, inputs, (make_full_tree(depth),))
    columns = np.random.default_rng(0).random((len(FEATURE_NAMES), 500))
    batch = pa.StructArray.from_arrays(
        list(columns), [model_input.field for model_input in inputs]
    )

    def compute_attributions() -> np.ndarray:
        return (
            shapley.make_batch_explainer(ensemble)(batch)
            .field("attributions")
            .flatten()
            .to_numpy()
        )

    assert len(shapley._group_adjacent_leaves(ensemble)) <= most_tables
    shared_table_attributions = compute_attributions()
    monkeypatch.setattr(shapley, "CUTS_PER_TABLE", 0)
    assert shared_table_attributions == pytest.approx(compute_attributions(), abs=1e-12)
