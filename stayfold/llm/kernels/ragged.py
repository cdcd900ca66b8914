"""Ragged arrays in Arrow's layout: a flat array of values and the offset of each sequence."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(sequences: Sequence[np.ndarray]) -> Ragged:
    return np.concatenate(sequences), lengths_to_offsets(
        [len(seq) for seq in sequences]
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the first item, is under ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def flatten_bytes(texts: pa.Array | Sequence[bytes]) -> Ragged:
    """Return the bytes and offsets of ``texts``, which must have no nulls. Zero-copy for Arrow."""
    if not isinstance(texts, pa.Array):
        return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
            [len(text) for text in texts]
        )
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each sequence's raw bytes as one value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class SegmentEncoder:
    """Encodes texts to token ids segment by segment, caching the results for repeated segments.

    ``encode`` returns the ids of a list of segments. The cache holds about ``capacity`` at most.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], Ragged], capacity: int = 400_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, is_segment_start: np.ndarray
    ) -> Ragged:
        """Return the token ids of each text, given a mask of the bytes that start a segment."""
        is_boundary = np.append(is_segment_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, byte_offsets = flatten_bytes(encoded.take(segments.indices))
        return (
            packed.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, segments: list[bytes]) -> pa.Array:
        cache = self._known
        if len(cache) > self._capacity:
            cache.clear()
        if misses := [segment for segment in segments if segment not in cache]:
            ids, offsets = self._encode(misses)
            packed = to_binary_array(ids.astype(np.int32), offsets)
            cache.update(zip(misses, packed.to_numpy(zero_copy_only=False)))
        return pa.array([cache[segment] for segment in segments], pa.large_binary())
