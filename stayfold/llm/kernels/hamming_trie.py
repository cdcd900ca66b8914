"""Self-join binary tries of 64-bit keys to connect keys within a small Hamming distance."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stayfold.llm.kernels.ragged import lengths_to_offsets

_PAIRS_PER_BATCH = 2**16


class _Tries(NamedTuple):
    """Path-compressed tries over runs of sorted keys. Node i is the root of run i.

    The keys under a node share all but their last ``open_bits`` bits with the key at index
    ``first``. Its children are ``child`` and ``child + 1``, unless ``open_bits`` is 0 (a leaf).
    """

    first: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray


def find_components(
    keys: np.ndarray,
    offsets: np.ndarray,
    is_bipartite: np.ndarray,
    max_distance: int | Sequence[int],
) -> np.ndarray:
    """Label each key with the index of the first key of its connected component within its run.

    Each run must be sorted and deduplicated. A node pair is pruned once its Hamming distance
    exceeds ``max_distance``, which may be given per depth from 0 to 64. For runs flagged in
    ``is_bipartite``, only edges between the root's two subtrees are considered. Components are
    merged as edges are found, so the pairs of a dense cluster are never fully materialized.
    """
    root = np.arange(len(keys))
    max_distances = np.full(65, max_distance, np.uint8)
    for left, right in _iter_edges(
        keys, _build_tries(keys, offsets), is_bipartite, max_distances
    ):
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    return root


def _build_tries(keys: np.ndarray, offsets: np.ndarray) -> _Tries:
    n_nodes = len(offsets) - 1
    first, end, child = np.zeros((3, 2 * len(keys)), np.int64)
    open_bits = np.zeros(2 * len(keys), np.uint8)
    first[:n_nodes], end[:n_nodes] = offsets[:-1], offsets[1:]
    active = np.arange(n_nodes)
    for bit in reversed(range(64)):
        active = active[end[active] - first[active] > 1]
        if not len(active):
            break
        ones_before = lengths_to_offsets((keys >> bit & 1).astype(bool))
        split = end[active] - (ones_before[end[active]] - ones_before[first[active]])
        is_branch = (first[active] < split) & (split < end[active])
        parents = active[is_branch]
        left = n_nodes + 2 * np.arange(is_branch.sum())
        open_bits[parents], child[parents] = bit + 1, left
        first[left], end[left] = first[parents], split[is_branch]
        first[left + 1], end[left + 1] = split[is_branch], end[parents]
        active = np.concatenate([active[~is_branch], left, left + 1])
        n_nodes = n_nodes + 2 * len(left)
    return _Tries(first, open_bits, child)


def _iter_edges(
    keys: np.ndarray, tries: _Tries, is_bipartite: np.ndarray, max_distances: np.ndarray
) -> Iterator[np.ndarray]:
    """Traverse node pairs depth-first in bounded batches, yielding index pairs of matching keys."""
    first, open_bits, child = tries
    roots = np.arange(len(is_bipartite))
    stack = [np.where(is_bipartite, [child[roots], child[roots] + 1], roots)]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        suffix_bits = open_bits[pairs].max(axis=0)
        distance = np.bitwise_count(np.bitwise_xor(*keys[first[pairs]]) >> suffix_bits)
        within_limit = distance <= max_distances[64 - suffix_bits]
        yield first[pairs[:, within_limit & (suffix_bits == 0)]]
        pairs = pairs[:, within_limit & (suffix_bits > 0)]
        if pairs.size:
            shallow, deep = np.where(np.greater(*open_bits[pairs]), pairs, pairs[::-1])
            is_self_pair = shallow == deep
            self_left = child[shallow[is_self_pair]]
            left = child[shallow[~is_self_pair]]
            other = deep[~is_self_pair]
            self_join_pairs = [
                [self_left, self_left],
                [self_left, self_left + 1],
                [self_left + 1, self_left + 1],
            ]
            stack.append(
                np.hstack([*self_join_pairs, [left, other], [left + 1, other]])
            )
