"""Pack unsigned integers at a fixed bit width, least significant bit first.

Eight values always end on a byte boundary, so every eighth value has the same bit offset. An array
of any length can therefore be packed or unpacked with eight strided operations.
"""

import numpy as np

MAX_BITS = 32


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def get_byte_range(start_index: int, count: int, bits: int) -> tuple[int, int]:
    """Return the byte offset and length of ``count`` values starting at ``start_index``."""
    start_byte = start_index * bits // 8
    return start_byte, ((start_index + count) * bits + 7) // 8 - start_byte


def pack(ids: np.ndarray, bits: int) -> bytes:
    if (
        not 1 <= bits <= MAX_BITS
        or len(ids)
        and not 0 <= ids.min() <= int(ids.max()) < 2**bits
    ):
        raise ValueError(
            f"The ids do not fit in {bits} bits, or that is more than {MAX_BITS}"
        )
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        start_byte, length = get_byte_range(lane, 1, bits)
        shifted = lanes[:, lane] << lane * bits % 8
        for byte in range(length):
            packed[:, start_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: get_byte_range(0, len(ids), bits)[1]]


def unpack(data: bytes, start_index: int, count: int, bits: int) -> np.ndarray:
    """Unpack ``count`` values from ``start_index``, given only their ``get_byte_range`` bytes."""
    n_groups = (count + 7) // 8
    padded = data + bytes(bits + 9)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        start_byte, shift = divmod(start_index * bits % 8 + lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, start_byte, bits) >> shift & 2**bits - 1
        )
    return ids.ravel()[:count]
