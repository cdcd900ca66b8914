"""Parse a SentencePiece model file into the lookup tables used for lattice search."""

import struct
from collections.abc import Iterator

import numpy as np

SPACE = "▁"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES = 1
_TRAINER = 2
_TEXT = 1
_SCORE = 2
_KIND = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_NORMAL = 1
_UNKNOWN = 2
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNIGRAM, _BPE = 1, 2


def build_lattice_tables(model: bytes) -> dict:
    """Build the tables of decoded pieces, their scores, their trie and, for BPE, their merges.

    If the model has no byte fallback, synthetic byte pieces are added with ids from ``n_pieces``.
    """
    fields = list(_iter_protobuf_fields(model))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field, value in fields
        if field == _PIECES
    ]
    trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or _UNKNOWN not in kinds:
        raise ValueError("Only SentencePiece's unigram and BPE models are supported")
    if {_USER_DEFINED, _UNUSED} & set(kinds) or trainer_spec.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            "User-defined pieces, unused pieces and trailing spaces are not supported"
        )
    n_pieces = len(entries)
    if _BYTE not in kinds:
        entries += [{_TEXT: b"<0x%02X>" % byte} for byte in range(256)]
        kinds += [_BYTE] * 256
    pieces = [_decode_piece(entry[_TEXT], kind) for entry, kind in zip(entries, kinds)]
    ids = {
        pieces[piece_id]: piece_id
        for piece_id, kind in enumerate(kinds)
        if kind == _NORMAL
    }
    if any(character.encode() not in ids for character in set(b"".join(ids).decode())):
        raise ValueError("Every character of a piece must also be a piece of its own")
    fallback = sorted(
        (pieces[piece_id], piece_id)
        for piece_id, kind in enumerate(kinds)
        if kind == _BYTE
    )
    scores = [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    tables = {
        "spelled": pieces,
        "ids": ids,
        "byte_ids": np.array([piece_id for _, piece_id in fallback]),
    }
    tables |= {"scores": np.array(scores), "model": model, **_build_trie(ids)}
    tables |= {"n_pieces": n_pieces, "unknown_id": kinds.index(_UNKNOWN)}
    return tables | (_build_merge_histories(ids, scores) if model_type == _BPE else {})


def _decode_piece(piece: bytes, kind: int) -> bytes:
    """Decode a piece to bytes. Byte pieces look like ``<0x0A>``; control symbols are empty."""
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return piece.replace(SPACE.encode(), b" ") if kind == _NORMAL else b""


def _build_trie(ids: dict[bytes, int]) -> dict:
    """Build a trie rooted at node 0. Transition i, keyed ``256 * node + byte``, leads to i + 1."""
    prefixes = sorted({piece[:end] for piece in ids for end in range(len(piece) + 1)})
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    return {
        "steps": np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ),
        "piece_after_step": np.array(
            [ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32
        ),
    }


def _build_merge_histories(ids: dict[bytes, int], scores: list[float]) -> dict:
    """Record each piece's BPE merges: the outermost symbols before each merge, and its score.

    The last row is a sentinel for no piece. A piece is ``reachable`` if its merges reproduce it.
    """
    vocab = {piece.decode(): piece_id for piece, piece_id in ids.items()}
    shape = len(scores) + 1, max(map(len, vocab))
    leftmost, rightmost = np.full((2, *shape), len(scores), np.int32)
    merge_score = np.full(shape, -np.inf, np.float32)
    reachable = np.ones(shape[0], bool)
    pair_scores = {}
    for piece, piece_id in vocab.items():
        for split in range(1, len(piece)):
            if piece[:split] in vocab and piece[split:] in vocab:
                pair_scores[vocab[piece[:split]] * shape[0] + vocab[piece[split:]]] = (
                    scores[piece_id]
                )
        symbols = list(piece)
        for step in range(len(piece)):
            leftmost[piece_id, step], rightmost[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            pairs = enumerate(map(vocab.get, map(str.__add__, symbols, symbols[1:])))
            if not (
                merges := [
                    (-scores[pair], pos) for pos, pair in pairs if pair is not None
                ]
            ):
                break
            rank, pos = min(merges)
            merge_score[piece_id, step] = -rank
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        reachable[piece_id] = len(symbols) == 1
    return {
        "leftmost": leftmost,
        "rightmost": rightmost,
        "merge_score": merge_score,
        "reachable": reachable,
        "joins": np.array(list(pair_scores)),
        "join_score": np.array([*pair_scores.values(), -np.inf], np.float32),
    }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag % 8 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag % 8 == 2
                else (4 if tag % 8 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag // 8, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 128:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return message[pos] - 128 + 128 * high_bits, end
