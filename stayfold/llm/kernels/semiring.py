"""Matrix operations in the max-plus semiring, where max is addition and plus is multiplication."""

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_decode(
    matrices: Sequence[np.ndarray], entry: int, exit_state: int
) -> list[int]:
    """Return the best state sequence, including both endpoints. Ties go to the lower state."""
    scores, backpointers = matrices[0][entry], []
    for matrix in matrices[1:]:
        path_scores = scores[:, None] + matrix
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0)
    states = [exit_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return [entry, *reversed(states)]
