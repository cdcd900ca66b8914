"""Sparse term-count matrix with one row per overlapping passage of hashed words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayfold.llm.kernels.byte_grams import find_runs
from stayfold.llm.kernels.ragged import (
    Ragged,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

STRIDE = 8
PASSAGE_WORDS = 2 * STRIDE

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ROWS_PER_BATCH = 512


def hash_words(texts: pa.Array) -> Ragged:
    """Split on whitespace and punctuation, and hash each lowercased word to an odd 64-bit value.

    Chinese and Japanese are written without spaces, so each character is treated as a word.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data > 127)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # UTF-8 lead bytes of non-ASCII spaces, quotes, dashes and symbols.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    cjk_starts = np.flatnonzero(data - np.uint8(0xE3) <= 0xE9 - 0xE3)
    starts, ends = find_runs(
        in_word, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_lane(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        value = (
            byte_windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) * _HASH_MULTIPLIER + remaining.view(np.uint64)
        return (value ^ value >> 32) * _HASH_MULTIPLIER

    hashes = hash_lane(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_lanes = (ends - starts - 1)[long_words] // 8
    word_ids = np.repeat(long_words, extra_lanes)
    lane = concat_ranges(np.ones_like(extra_lanes), extra_lanes)
    np.add.at(hashes, word_ids, hash_lane(starts[word_ids] + 8 * lane, ends[word_ids]))
    return hashes | 1, np.searchsorted(starts, offsets)


def hash_to_column(word_hashes: np.ndarray, n_columns: int) -> np.ndarray:
    """Map each word hash to a column index. Padding (hash 0) maps to column ``n_columns``."""
    columns = np.where(word_hashes, (word_hashes >> 32) * n_columns >> 32, n_columns)
    return columns.astype(np.min_scalar_type(n_columns))


class Passages:
    """The passage-term count matrix of a batch of texts.

    Texts are padded to whole blocks of ``STRIDE`` words, with an empty block before and after each.
    Each pair of adjacent blocks is a passage, so every word is in two passages and no passage
    spans two texts.
    """

    def __init__(self, texts: pa.Array, n_columns: int):
        word_hashes, offsets = hash_words(texts)
        self.lengths = np.diff(offsets)
        self.starts = STRIDE * (1 + lengths_to_offsets(-(-self.lengths // STRIDE) + 1))
        self.words = np.zeros(self.starts[-1], np.uint64)
        self.words[concat_ranges(self.starts[:-1], self.lengths)] = word_hashes
        self._n_columns = n_columns
        self._blocks = hash_to_column(self.words, n_columns).reshape(-1, STRIDE)

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each column, then the total passage count."""
        rows = np.sort(
            np.hstack([self._blocks[:-1], self._blocks[1:]], dtype=np.int32), axis=1
        )
        rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = self._n_columns
        counts = np.bincount(rows.ravel(), minlength=self._n_columns + 1)
        counts[-1] = np.count_nonzero(rows[:, 0] < self._n_columns)
        return counts

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``counts @ matrix``. ``matrix`` has a row per column and a zero padding row."""
        block_sums = _sum_rows(matrix, self._blocks)
        return block_sums[:-1] + block_sums[1:]

    def add_gram_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add ``counts.T @ counts @ matrix`` to ``total`` in place."""
        rows = self.times(matrix)
        block_sums = np.zeros((len(self._blocks) + 1, matrix.shape[1]), np.float32)
        block_sums[:-2] = rows
        block_sums[1:-1] += rows
        columns = self._blocks.ravel()
        counts = np.bincount(columns, minlength=self._n_columns + 1)[:-1]
        nonzero_columns = np.flatnonzero(counts)
        block_ids = np.argsort(columns, stable=True)[: counts.sum()] // STRIDE
        total[nonzero_columns] += _sum_groups(
            block_sums, block_ids, counts[nonzero_columns]
        )


def _sum_groups(
    matrix: np.ndarray, row_ids: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum each group of rows, ``STRIDE`` at a time. The last row of ``matrix`` must be zeros."""
    n_blocks = -(-group_sizes // STRIDE)
    starts = lengths_to_offsets(n_blocks)[:-1]
    is_large = n_blocks > 1
    padded_ids = np.full(STRIDE * (n_blocks.sum() + 1), len(matrix) - 1)
    padded_ids[concat_ranges(STRIDE * starts, group_sizes)] = row_ids
    partial_sums = _sum_rows(matrix, padded_ids.reshape(-1, STRIDE))
    sums = partial_sums[starts]
    if is_large.any():
        sums[is_large] = _sum_groups(
            partial_sums,
            concat_ranges(starts[is_large], n_blocks[is_large]),
            n_blocks[is_large],
        )
    return sums


def _sum_rows(matrix: np.ndarray, groups: np.ndarray) -> np.ndarray:
    sums = np.empty((len(groups), matrix.shape[1]), np.float32)
    for start in range(0, len(groups), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        matrix.take(groups[batch].T, axis=0).sum(axis=0, out=sums[batch])
    return sums
