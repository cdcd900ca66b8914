"""Build search queries from benchmark items and verify retrieved passages with exact checks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stayfold.llm.kernels.passages import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    hash_to_column,
    hash_words,
)
from stayfold.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)

QUERY_WORDS = 2 * PASSAGE_WORDS
SECTION_WORDS = 2 * QUERY_WORDS
CLOSING_WORDS = 4
ANSWER_WINDOW_WORDS = 3 * SECTION_WORDS
MIN_ITEM_WORDS = 4
MIN_SHARED_RARE_WORDS = 4

_RARE_WEIGHT = 64
_INDEX_COLUMNS = 2**18
_MASK_BITS = 10
_SCORES_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 4096


class MatchCriteria(NamedTuple):
    """Thresholds for treating a span of text as a copy or paraphrase of an item.

    Its longest common subsequence (LCS) with the item must have at least ``min_words`` words, or
    all the words of a shorter item. The LCS must cover ``min_overlap`` of the item's words and of
    their IDF weight, or only ``min_overlap_with_answer`` if the item's answer appears nearby. An
    excerpt of ``excerpt_words`` consecutive words matches regardless of overlap.

    If ``min_cosine`` is set, only passages with at least that cosine similarity are verified. By
    default, a passage is verified if its similarity is above chance or it shares enough words with
    a query, which gives the same results as an exhaustive search.
    """

    min_cosine: float | None = None
    min_words: int = 9
    min_overlap: float = 0.5
    min_overlap_with_answer: float = 0.35
    excerpt_words: int = 13


class BenchmarkItems:
    """Items split into overlapping ``queries``, each with a surrounding section to verify on."""

    def __init__(self, table: pa.Table):
        self.ids = table["item_id"].to_pylist()
        self.words, self._offsets = hash_words(table["text"].combine_chunks())
        self._answers = hash_words(table["answer"].combine_chunks())
        lengths = np.diff(self._offsets)
        counts = np.where(
            lengths < MIN_ITEM_WORDS, 0, 2 * -(-lengths // QUERY_WORDS) - 1
        )
        self.item_of_query = item = offsets_to_row_ids(lengths_to_offsets(counts))
        item_start = self._offsets[item]
        length = lengths[item]
        query_idx = concat_ranges(0 * counts, counts)
        start, end = (
            item_start + length * i // (counts[item] + 1)
            for i in (query_idx, query_idx + 2)
        )
        size = np.minimum(length, SECTION_WORDS)
        self.queries = np.array([start, end - start])
        section_start = np.clip(
            (start + end - size) // 2, item_start, item_start + length - size
        )
        self.sections = np.array([section_start, size])

    def answer(self, item: int) -> np.ndarray:
        """Return the item's answer, or its last words if it has none (a text completion task)."""
        words, offsets = self._answers
        answer_words = words[offsets[item] : offsets[item + 1]]
        item_words = self.words[self._offsets[item] : self._offsets[item + 1]]
        return answer_words if len(answer_words) else item_words[-CLOSING_WORDS:]


class WordIndex:
    """Inverted index of query words, for excerpts and loose paraphrases with low cosine similarity.

    A query's most common words are not indexed but assumed to match, so the shared weight is never
    underestimated.
    """

    def __init__(self, items: BenchmarkItems, idf: np.ndarray):
        words = _pad_sequences(items.words, *items.queries)
        words = np.take_along_axis(
            words, np.argsort(_weights(words, idf), axis=1), axis=1
        )
        weights = _weights(words, idf)
        min_weight = _min_shared_weight(weights)
        is_indexed = weights.cumsum(axis=1) > min_weight[:, None] / 3
        self._needed = np.ceil(min_weight - (weights * ~is_indexed).sum(axis=1)).astype(
            np.uint16
        )
        columns = hash_to_column(words[is_indexed], _INDEX_COLUMNS)
        order = np.argsort(columns)
        self._queries = np.nonzero(is_indexed)[0][order]
        self._weights = weights[is_indexed][order].astype(np.uint16)
        self._counts = np.bincount(columns, minlength=_INDEX_COLUMNS + 1)
        self._offsets = lengths_to_offsets(self._counts)

    def pairs(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield bounded batches of (passage, query) pairs with enough shared weight to verify."""
        columns = hash_to_column(passages.words, _INDEX_COLUMNS)
        n_queries = len(self._needed)

        def meets_min_weight(start: int, end: int) -> np.ndarray:
            batch_cols = columns[STRIDE * start : STRIDE * (end + 1)]
            counts = self._counts[batch_cols]
            postings = concat_ranges(self._offsets[batch_cols], counts)
            row_offsets = np.repeat(
                np.arange(len(batch_cols)) // STRIDE * n_queries, counts
            )
            flat_indices = row_offsets + self._queries.take(postings)
            block_weights = np.zeros((end + 1 - start, n_queries), np.uint16)
            np.add.at(block_weights.ravel(), flat_indices, self._weights.take(postings))
            return block_weights[:-1] + block_weights[1:] >= self._needed

        return _iter_selected_pairs(
            meets_min_weight, len(columns) // STRIDE - 1, n_queries
        )


def find_similar_pairs(
    passages: np.ndarray, queries: np.ndarray, min_cosine: float | None
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (passage, query) pairs with similarity of at least ``min_cosine``.

    ``queries`` must be unit vectors.
    """
    if min_cosine is None:
        min_cosine = min(
            (2 + 0.6 * np.log(len(queries))) / np.sqrt(queries.shape[1]), 0.7
        )
    norms = np.sqrt(np.einsum("ij,ij->i", passages, passages))
    normalized = passages / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]
    return _iter_selected_pairs(
        lambda start, end: normalized[start:end] @ queries.T >= min_cosine,
        len(normalized),
        len(queries),
    )


def verify_candidates(
    passages: Passages,
    items: BenchmarkItems,
    pairs: np.ndarray,
    idf: np.ndarray,
    criteria: MatchCriteria,
) -> Iterator[dict]:
    """Yield a match record for each candidate (passage, query) pair that meets ``criteria``."""
    pos, query = STRIDE * pairs[0], pairs[1]
    row = np.searchsorted(passages.starts, pos + STRIDE, side="right") - 1
    doc_start = passages.starts[row]
    doc_end = passages.starts[row] + passages.lengths[row]
    size = items.sections[1, query]
    start = np.maximum(pos - size, doc_start)
    end = np.minimum(pos + PASSAGE_WORDS + size, doc_end)
    # Most candidates are false positives that share a few common words, or words out of order.
    masks = _iter_match_masks(passages, items, query, start, end)
    selected = np.flatnonzero(_may_align(masks, size, criteria))
    if len(selected):
        selected = selected[
            _share_rare_words(passages, items, pos[selected], query[selected], idf)
        ]
    if not len(selected):
        return
    candidates = np.array([pos, query, row, doc_start, doc_end, size, start, end])
    pos, query, row, doc_start, doc_end, size, start, end = candidates[:, selected]
    section = _pad_sequences(items.words, *items.sections[:, query])
    weights = _weights(section, idf)
    context = _pad_sequences(passages.words, start, end - start)
    lcs_length, lcs_weight = common_subsequence(section, weights, context)
    overlap = np.minimum(lcs_length / size, lcs_weight / weights.sum(axis=1))
    meets_thresholds = overlap >= min(
        criteria.min_overlap, criteria.min_overlap_with_answer
    )
    meets_thresholds &= lcs_length >= np.minimum(criteria.min_words, size)
    is_excerpt = longest_common_run(section, context) >= criteria.excerpt_words
    for hit in np.flatnonzero(meets_thresholds | is_excerpt):
        item = items.item_of_query[query[hit]]
        window = np.clip(
            [pos[hit] - ANSWER_WINDOW_WORDS, pos[hit] + ANSWER_WINDOW_WORDS],
            doc_start[hit],
            doc_end[hit],
        )
        answer_found = (
            items.answer(item).tobytes() in passages.words[slice(*window)].tobytes()
        )
        if answer_found or is_excerpt[hit] or overlap[hit] >= criteria.min_overlap:
            record = {
                "row": row[hit],
                "item_id": items.ids[item],
                "overlap": overlap[hit],
            }
            yield record | {
                "answer_found": answer_found,
                "word": max(pos[hit] - doc_start[hit], 0),
            }


def common_subsequence(
    wanted: np.ndarray, weights: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCS length for each pair of rows, and the maximum weight of any such LCS.

    Rows are zero-padded. Both values are packed into one score, with the length most significant.
    """
    base = int(weights.sum(axis=1).max()) + 1
    gains = np.where(wanted != 0, weights + base, 0).astype(np.int32)
    best = np.zeros((candidates.shape[1] + 1, len(candidates)), np.int32)
    by_position = np.ascontiguousarray(candidates.T)
    for word, gain in zip(wanted.T, gains.T):
        extended = best[:-1] + gain * (by_position == word)
        np.maximum.accumulate(np.maximum(best[1:], extended), out=best[1:])
    return np.divmod(best[-1], base)


def longest_common_run(wanted: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the longest common substring length, in words, for each pair of zero-padded rows."""
    run = np.zeros((len(candidates), candidates.shape[1] + 1), np.int16)
    longest = np.zeros_like(run)
    for word in wanted.T[:, :, None]:
        run[:, 1:] = (run[:, :-1] + 1) * ((candidates == word) & (word != 0))
        np.maximum(longest, run, out=longest)
    return longest.max(axis=1)


def _iter_match_masks(
    passages: Passages,
    items: BenchmarkItems,
    query: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each word from ``start`` onwards, yield a bitmask of the section words it may match.

    Words are compared by truncated hash, and some past ``end`` are included. Both can cause false
    positives, but never false negatives.
    """
    unique_queries, inverse = np.unique(query, return_inverse=True)
    starts, sizes = items.sections[:, unique_queries]
    tables = np.zeros(len(unique_queries) << _MASK_BITS, np.uint64)
    flat_indices = offsets_to_row_ids(
        lengths_to_offsets(sizes)
    ) << _MASK_BITS | _truncate_hashes(items.words[concat_ranges(starts, sizes)])
    np.add.at(
        tables, flat_indices, 1 << concat_ranges(0 * sizes, sizes).view(np.uint64)
    )
    min_start = start.min()
    width = max((end - start).max(), 1)
    words = np.append(
        _truncate_hashes(passages.words[min_start : start.max() + width]),
        np.zeros(width, np.int16),
    )
    windows = np.ascontiguousarray(
        sliding_window_view(words, width)[start - min_start].T
    )
    table_offsets = inverse << _MASK_BITS
    return (tables.take(table_offsets + word, mode="wrap") for word in windows)


def _may_align(
    masks: Iterator[np.ndarray], size: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Check whether the match masks allow a long enough LCS (Hyyrö, 2004) or excerpt.

    When every ``gap``-th word is sampled, an excerpt produces three consecutive matches.
    """
    gap = criteria.excerpt_words // 3
    unmatched = np.full(len(size), ~np.uint64(0))
    run1, run2, run3 = np.zeros((3, len(size)), np.uint64)
    for position, mask in enumerate(masks):
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
        if gap > 0 and position % gap == 0:
            run1, run2, run3 = mask, run1 << gap & mask, run3 | run2 << gap & mask
    lcs_length = np.bitwise_count(~unmatched)
    meets_thresholds = lcs_length / size >= min(
        criteria.min_overlap, criteria.min_overlap_with_answer
    )
    meets_thresholds &= lcs_length >= np.minimum(criteria.min_words, size)
    return meets_thresholds | (run3 != 0) | (gap <= 0)


def _share_rare_words(
    passages: Passages,
    items: BenchmarkItems,
    starts: np.ndarray,
    query: np.ndarray,
    idf: np.ndarray,
) -> np.ndarray:
    passage_words = passages.words[starts[:, None] + np.arange(PASSAGE_WORDS)]
    query_words = _pad_sequences(items.words, *items.queries[:, query])
    weights = _weights(query_words, idf)
    shared_weight = (
        weights * (query_words[:, :, None] == passage_words[:, None, :]).any(axis=2)
    ).sum(axis=1)
    return shared_weight >= _min_shared_weight(weights)


def _truncate_hashes(words: np.ndarray) -> np.ndarray:
    return (words >> 64 - _MASK_BITS).astype(np.int16)


def _iter_selected_pairs(
    predicate: Callable[[int, int], np.ndarray], n_passages: int, n_queries: int
) -> Iterator[np.ndarray]:
    """Yield batches of the pairs selected by ``predicate``, called once per range of passages."""
    step = max(_SCORES_PER_BATCH // n_queries, 16)
    pending = np.empty(0, np.int64)
    for start in range(0, n_passages, step):
        selected = np.flatnonzero(predicate(start, min(start + step, n_passages)))
        pending = np.append(pending, start * n_queries + selected)
        while len(pending) >= (_PAIRS_PER_BATCH if start + step < n_passages else 1):
            yield np.array(np.divmod(pending[:_PAIRS_PER_BATCH], n_queries))
            pending = pending[_PAIRS_PER_BATCH:]


def _min_shared_weight(weights: np.ndarray) -> np.ndarray:
    return np.minimum(MIN_SHARED_RARE_WORDS * _RARE_WEIGHT, weights.sum(axis=1) / 4)


def _weights(words: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return IDF weights, capped so a leak does not downweight its own words by repeating them."""
    rarity = np.minimum(2 * idf[hash_to_column(words, len(idf) - 1)] / idf.max(), 1)
    return np.ceil(_RARE_WEIGHT * rarity).astype(np.int32)


def _pad_sequences(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(lengths.max())
    return np.where(
        positions < lengths[:, None],
        words.take(starts[:, None] + positions, mode="clip"),
        0,
    )
