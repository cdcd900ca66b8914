"""Adaptive prediction by partial matching (PPM): counts start at zero and update after each byte.

No trie is maintained. A node's counts at any position are its earlier occurrences in the text, so
they are computed for all bytes at once by binary search over the sorted occurrences.
"""

import numpy as np

from stayfold.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_row_ids,
    iter_batch_slices,
    concat_ranges,
)


def compute_adaptive_scores(
    ngrams: np.ndarray, offsets: np.ndarray, order: int, restart_bytes: int
) -> np.ndarray:
    """Return each text's log10 probability, resetting the model every ``restart_bytes``."""
    counts = -(-np.diff(offsets) // restart_bytes)
    text_ids = offsets_to_row_ids(lengths_to_offsets(counts))
    block_offsets = np.append(
        offsets[text_ids] + restart_bytes * concat_ranges(0 * counts, counts),
        offsets[-1],
    )
    scores = np.zeros(len(counts))
    for chunk in iter_batch_slices(np.diff(block_offsets), restart_bytes):
        bounds = block_offsets[chunk.start : chunk.stop + 1]
        block_ids = offsets_to_row_ids(bounds)
        log_probs = _compute_log_probs(ngrams[bounds[0] : bounds[-1]], block_ids, order)
        np.add.at(scores, text_ids[chunk], np.bincount(block_ids, log_probs))
    return scores


class _OccurrenceIndex:
    """Index of the positions where each key occurs, sorted by key and then position."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray, size: int):
        self._size = size
        self._sorted = np.sort(keys * size + positions)
        self.keys, self.places = np.divmod(self._sorted, size)

    def first(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)

    def count_before(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._sorted, keys * self._size + positions
        ) - self.first(keys)


def _compute_log_probs(
    ngrams: np.ndarray, block_ids: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given prior n-grams in its block."""
    size = len(ngrams)
    symbols = ngrams & 255
    levels = [block_ids]
    for level in range(1, order + 1):
        children = 256 * levels[-1] + (ngrams >> 8 * level & 255)
        levels.append(np.unique(children, return_inverse=True)[1])
    pending = positions = np.arange(size)
    scores = np.zeros(size)
    excluded = symbols[:0]
    n_excluded = np.zeros(size, np.int64)
    for node in reversed(levels):
        visits = _OccurrenceIndex(node, positions, size)
        edges = _OccurrenceIndex(256 * node + symbols, positions, size)
        novel = edges.places[np.diff(edges.keys, prepend=-1) > 0]
        first_seen = _OccurrenceIndex(node[novel], novel, size)
        contexts = node[pending]
        counts = edges.count_before(256 * contexts + symbols[pending], pending)
        n_distinct = first_seen.count_before(contexts, pending)
        row_ids = offsets_to_row_ids(lengths_to_offsets(n_excluded))
        excluded_counts = edges.count_before(
            256 * contexts[row_ids] + excluded, pending[row_ids]
        )
        totals = visits.count_before(contexts, pending) - np.bincount(
            row_ids, excluded_counts, len(pending)
        )
        escapes = n_distinct - n_excluded
        # A context with no symbols left after exclusion escapes with probability 1.
        probs = np.maximum(np.where(counts > 0, counts, escapes), 1) / np.maximum(
            totals + escapes, 1
        )
        scores[pending] += np.log10(probs)
        pending = pending[counts == 0]
        n_excluded = n_distinct[counts == 0]
        excluded = symbols[
            first_seen.places[
                concat_ranges(first_seen.first(node[pending]), n_excluded)
            ]
        ]
    scores[pending] -= np.log10(256 - n_excluded)
    return scores
