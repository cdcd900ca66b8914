"""Max-plus (Viterbi) search over the lattice of all SentencePiece segmentations of a text.

For a unigram model, an edge's weight is its piece's score. For BPE it is 0 if the piece may follow
the previous one, and minus infinity otherwise: BPE's output is the only segmentation in which every
adjacent pair is unchanged when encoded in isolation (Berglund and van der Merwe, 2023).
"""

from functools import reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from stayfold.llm.kernels.ragged import (
    Ragged,
    SegmentEncoder,
    flatten_bytes,
    flatten,
    lengths_to_offsets,
    offsets_to_row_ids,
    iter_batch_slices,
    unflatten,
)
from stayfold.llm.kernels.semiring import viterbi_decode, product

NO_PIECE = -1

_BYTES_PER_BATCH = 2**18


class BoundaryState(NamedTuple):
    """The piece that spans or ends at a chunk boundary, and its byte counts on either side."""

    piece: int = NO_PIECE
    before: int = 0
    after: int = 0


class Chunk(NamedTuple):
    """A span of text with its possible entry and exit states."""

    text: bytes
    entries: tuple[BoundaryState, ...] = (BoundaryState(),)
    exits: tuple[BoundaryState, ...] = (BoundaryState(),)


class Lattice:
    """Vectorised lattice search over many texts, using tables from ``build_lattice_tables``.

    The search advances one byte position per step, which is slow for a long run with no forced
    boundary (a piece boundary shared by every path). Such runs are split into short chunks, which
    are searched together and then combined.
    """

    def __init__(self, tables: dict):
        self._tables = tables
        self._sizes = np.array([len(piece) for piece in tables["spelled"]])
        self._steps = pd.Index(tables["steps"])
        self._joins = pd.Index(tables["joins"]) if "joins" in tables else None
        self._alone = SegmentEncoder(
            lambda texts: self._paths(texts, [NO_PIECE] * len(texts))
        )
        self._longest = int(self._sizes.max())
        # A chunk of half this size still fits an entry piece and an exit piece.
        self.shortest_chunk = 5 * self._longest + 8
        # A boundary between two characters is forced if no piece contains the byte pair around it.
        data, offsets = flatten_bytes(list(tables["ids"]))
        same_piece = np.diff(offsets_to_row_ids(offsets)) == 0
        self._parted = np.ones((256, 256), bool)
        self._parted[data[:-1][same_piece], data[1:][same_piece]] = self._parted[
            :, 0x80:0xC0
        ] = False

    def split(self, chunk: Chunk, size: int) -> list[Chunk]:
        """Split ``chunk`` evenly on character boundaries, up to about ``size`` bytes per chunk."""
        text = chunk.text
        n_chunks = max(-(-len(chunk.text) // size), 1)
        offsets = [
            _find_char_start(text, len(text) * i // n_chunks)
            for i in range(n_chunks + 1)
        ]
        states = [
            chunk.entries,
            *(self._states(text, pos) for pos in offsets[1:-1]),
            chunk.exits,
        ]
        return [
            Chunk(text[a:b], *state_pair)
            for (a, b), state_pair in zip(pairwise(offsets), pairwise(states))
        ]

    def transfer(self, chunks: list[Chunk]) -> list[np.ndarray]:
        """Return each chunk's transfer matrix: the best score from each entry to each exit state.

        Text between the first and last forced boundary adds a constant to all scores, so it is
        skipped.
        """
        subchunks = {
            chunk: self.split(
                chunk._replace(text=self._ends(chunk.text)), 2 * self.shortest_chunk
            )
            for chunk in set(chunks)
        }
        matrices = iter(self._matrices(list(chain(*subchunks.values()))))
        combined = {
            chunk: reduce(product, islice(matrices, len(parts)))
            for chunk, parts in subchunks.items()
        }
        return [combined[chunk] for chunk in chunks]

    def trace(self, chunks: list[tuple[bytes, BoundaryState, BoundaryState]]) -> Ragged:
        """Return each text's best path, excluding its entry piece and including its exit piece."""
        spans = [
            text[entry.after : len(text) - exit_state.before]
            for text, entry, exit_state in chunks
        ]
        # Only the prefix before the first forced boundary depends on the entry piece.
        rows_with_entry = [
            row for row, (_, entry, _) in enumerate(chunks) if entry.piece != NO_PIECE
        ]
        prefixes = [spans[row][: self._cuts(spans[row])[0]] for row in rows_with_entry]
        for row, prefix in zip(rows_with_entry, prefixes):
            spans[row] = spans[row][len(prefix) :]
        data, offsets = flatten_bytes(spans)
        paths = unflatten(*self._alone(data, offsets, self._certain_cuts(data)))
        prev_pieces = [chunks[row][1].piece for row in rows_with_entry]
        for row, prefix in zip(
            rows_with_entry, unflatten(*self._paths(prefixes, prev_pieces))
        ):
            paths[row] = np.concatenate([prefix, paths[row]])
        for row, (_, _, exit_state) in enumerate(chunks):
            if exit_state.piece != NO_PIECE:
                paths[row] = np.append(paths[row], np.int32(exit_state.piece))
        return flatten(paths)

    def _states(self, text: bytes, pos: int) -> tuple[BoundaryState, ...]:
        """Return the possible boundary states at ``pos``, the start of a character in ``text``."""
        if self._parted[text[pos - 1], text[pos]]:
            return (BoundaryState(),)
        ids = self._tables["ids"]
        states = tuple(
            BoundaryState(ids[text[start:end]], pos - start, end - pos)
            for start in range(max(pos - self._longest, 0), pos)
            for end in range(pos, min(start + self._longest, len(text)) + 1)
            if text[start:end] in ids
        )
        return states or (BoundaryState(),)

    def _matrices(self, chunks: list[Chunk]) -> list[np.ndarray]:
        """Compute the transfer matrices of short chunks, with one search per entry state."""
        unique_chunks = list(dict.fromkeys(chunks))
        rows = [
            (text[entry.after :], entry.piece, exits)
            for text, entries, exits in unique_chunks
            for entry in entries
        ]
        scores = []
        for batch in iter_batch_slices(
            [len(text) for text, _, _ in rows], _BYTES_PER_BATCH
        ):
            texts, prev_pieces, exits = zip(*rows[batch])
            best_score, last_piece, node_offsets = self._search(texts, prev_pieces)
            piece, bytes_before, _ = (
                np.fromiter(chain(*chain(*exits)), int).reshape(-1, 3).T
            )
            offsets = lengths_to_offsets([len(states) for states in exits])
            node = (node_offsets[1:] - 1)[offsets_to_row_ids(offsets)] - bytes_before
            exit_scores = best_score[node] + np.where(
                bytes_before, self._weights(last_piece[node], piece), 0
            )
            scores += np.split(exit_scores, offsets[1:-1])
        score_rows = iter(scores)
        matrices = {
            chunk: np.array([*islice(score_rows, len(chunk.entries))])
            for chunk in unique_chunks
        }
        return [matrices[chunk] for chunk in chunks]

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._parted.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _cuts(self, text: bytes) -> np.ndarray:
        """Return the forced boundary offsets in ``text``, or just its end offset if it has none."""
        boundaries = np.flatnonzero(self._certain_cuts(np.frombuffer(text, np.uint8)))
        return boundaries if len(boundaries) else np.array([len(text)])

    def _ends(self, text: bytes) -> bytes:
        """Replace the text between the outer forced boundaries with an out-of-vocabulary byte."""
        first, last = self._cuts(text)[[0, -1]]
        return text if first == last else text[:first] + b"\xff" + text[last:]

    def _paths(self, texts: list[bytes], prev_pieces: list[int]) -> Ragged:
        """Return the best path through each text, given the preceding piece."""
        chunk_size = 2 * self.shortest_chunk
        chunks_by_row = {
            row: self.split(Chunk(text, (BoundaryState(prev_pieces[row]),)), chunk_size)
            for row, text in enumerate(texts)
            if len(text) > 2 * chunk_size
        }
        if not chunks_by_row:
            return self._short_paths(texts, prev_pieces)
        short_texts = [
            b"" if row in chunks_by_row else text for row, text in enumerate(texts)
        ]
        paths = unflatten(*self._short_paths(short_texts, prev_pieces))
        matrices = iter(self._matrices(list(chain(*chunks_by_row.values()))))
        resolved_chunks = {}
        for row, chunks in chunks_by_row.items():
            chunk_states = zip(
                chunks, pairwise(viterbi_decode([*islice(matrices, len(chunks))], 0, 0))
            )
            resolved_chunks[row] = [
                (text, entries[a], exits[b])
                for (text, entries, exits), (a, b) in chunk_states
            ]
        unique_chunks = list(set(chain(*resolved_chunks.values())))
        path_by_chunk = dict(zip(unique_chunks, unflatten(*self.trace(unique_chunks))))
        for row, chunks in resolved_chunks.items():
            paths[row] = np.concatenate([path_by_chunk[chunk] for chunk in chunks])
        return flatten(paths)

    def _short_paths(self, texts: list[bytes], prev_pieces: list[int]) -> Ragged:
        ids, lengths = [np.empty(0, np.int32)], []
        for batch in iter_batch_slices([len(text) for text in texts], _BYTES_PER_BATCH):
            _, last_piece, node_offsets = self._search(texts[batch], prev_pieces[batch])
            on_path = np.zeros(len(last_piece), bool)
            node = node_offsets[1:] - 1
            start_node = node_offsets[:-1]
            while (active := node > start_node).any():
                node = node[active]
                start_node = start_node[active]
                on_path[node] = True
                node = node - self._sizes[last_piece[node]]
            ids.append(last_piece[on_path])
            lengths += np.diff(lengths_to_offsets(on_path)[node_offsets]).tolist()
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _search(
        self, texts: list[bytes], prev_pieces: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return the best score and last piece at every node, and the node offsets of the texts."""
        data, offsets = flatten_bytes(texts)
        row_ids = offsets_to_row_ids(offsets)
        node_offsets = offsets + np.arange(len(offsets))
        start, piece = self._edges(data, offsets[1:][row_ids])
        position = start - offsets[row_ids[start]]
        order = position.astype(np.min_scalar_type(position.max(initial=0))).argsort(
            stable=True
        )
        source = (start + row_ids[start])[order]
        piece = piece[order]
        best_score = np.full(node_offsets[-1], -np.inf)
        last_piece = np.full(node_offsets[-1], NO_PIECE, np.int32)
        best_score[node_offsets[:-1]], last_piece[node_offsets[:-1]] = 0, prev_pieces
        for first, end in pairwise(lengths_to_offsets(np.bincount(position)).tolist()):
            nodes = source[first:end]
            pieces = piece[first:end]
            score = best_score[nodes] + self._weights(last_piece[nodes], pieces)
            target = nodes + self._sizes[pieces]
            improved = score > best_score[target]
            best_score[target[improved]], last_piece[target[improved]] = (
                score[improved],
                pieces[improved],
            )
        return best_score, last_piece, node_offsets

    def _edges(
        self, data: np.ndarray, text_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match. Unknown characters use byte fallback."""
        starts = []
        pieces = []
        covered = np.zeros(len(data), bool)
        start = np.arange(len(data))
        transition = np.full(len(data), -1)
        for size in range(1, self._longest + 1):
            transition = self._steps.get_indexer(
                256 * (transition + 1) + data[start + size - 1]
            )
            piece = self._tables["piece_after_step"][transition]
            matched = (transition >= 0) & (piece >= 0)
            starts.append(start[matched])
            pieces.append(piece[matched])
            covered[starts[-1][:, None] + np.arange(size if size <= 4 else 0)] = True
            active = (transition >= 0) & (start + size < text_end[start])
            start = start[active]
            transition = transition[active]
        uncovered = np.flatnonzero(~covered)
        fallback = self._tables["byte_ids"][data[uncovered]]
        return np.concatenate([*starts, uncovered]), np.concatenate(
            [*pieces, fallback], dtype=np.int32
        )

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._joins is None:
            return self._tables["scores"][pieces]
        n_ids = len(self._tables["reachable"])
        codes, pairs = pd.factorize(
            prev_pieces.astype(np.int64) % n_ids * n_ids + pieces % n_ids
        )
        return np.where(self._stay_apart(*np.divmod(pairs, n_ids)), 0, -np.inf)[codes]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's BPE merges in priority order and check that none crosses the pair."""
        tables = self._tables
        n_ids, n_steps = tables["merge_score"].shape
        is_valid = tables["reachable"][right]
        pending = np.arange(len(left))
        left, right = left * n_steps, right * n_steps
        while len(pending):
            left_score, right_score = (
                tables["merge_score"].take(side) for side in (left, right)
            )
            pair_keys = tables["rightmost"].take(left) * np.int64(n_ids)
            pair_keys += tables["leftmost"].take(right)
            cross_score = tables["join_score"][self._joins.get_indexer(pair_keys)]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score[active] >= right_score[active]
            left, right = left[active] + left_first, right[active] + ~left_first
            pending = pending[active]
        return is_valid


def _find_char_start(text: bytes, pos: int) -> int:
    while pos < len(text) and 0x80 <= text[pos] < 0xC0:
        pos += 1
    return pos
