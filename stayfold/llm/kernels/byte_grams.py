"""Extract the byte n-grams and words that the language models count."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayfold.llm.kernels.ragged import (
    Ragged,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

MAX_ORDER = 6
# This byte never occurs in UTF-8. It marks the end of each text and left-pads the initial context.
BOUNDARY = 0xFF


def to_lowercase_bytes(texts: pa.Array) -> Ragged:
    return flatten_bytes(pc.ascii_lower(texts))


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> Ragged:
    """Pack each byte and end-of-text marker with its ``order`` preceding bytes into one integer."""
    starts = offsets + np.arange(len(offsets))
    symbols = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
    )
    ngrams = np.ndarray(starts[-1], ">i8", symbols, strides=1) & 256 ** (order + 1) - 1
    for context_len in range(order):
        positions = starts[:-1] + context_len
        ngrams[positions[positions < starts[1:]]] |= 256 ** (order + 1) - 256 ** (
            context_len + 1
        )
    return ngrams, starts


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and append an empty word as an end-of-text marker."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    starts, ends = find_runs(in_word, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    words = to_binary_array(
        data[in_word], lengths_to_offsets(np.insert(ends - starts, word_offsets[1:], 0))
    )
    return words.cast(pa.binary()), word_offsets + np.arange(len(word_offsets))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values. Runs never cross text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def sum_scores_and_find_misses(
    scores: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-text sums of ``scores[indices]``, and the positions and offsets of misses (-1)."""
    missing = np.flatnonzero(indices < 0)
    sums = np.add.reduceat(np.append(scores, 0)[indices], offsets[:-1])
    return sums, missing, np.searchsorted(missing, offsets)
