"""Latent semantic analysis of all passages in a corpus, using a randomised SVD.

The TF-IDF matrix A is never materialised. Each task multiplies its partition's contribution to AᵀA
by a thin random matrix, and Spark sums the partial results. A Nyström approximation (Tropp et al.,
2017) then gives A's leading singular values and right singular vectors. Shuffled, collected and
broadcast data is therefore bounded by columns × rank per task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayfold.llm.corpus import map_batches
from stayfold.llm.kernels.passages import Passages
from stayfold.llm.kernels.ragged import Ragged

_OVERSAMPLING = 8
_MIN_IDF = 0.1
_RANK_BOUNDS = 64, 256
_TOPICS_PER_DIMENSION = 6
_MIN_PASSAGES_PER_TOPIC = 64
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LatentSettings:
    """LSA settings. Words are hashed into ``n_columns``; each power iteration adds a corpus pass.

    If unset, ``rank`` scales with the number of topics, from 64 to 256.
    """

    n_columns: int = 2**14
    rank: int | None = None
    power_iterations: int = 0
    seed: int = 0


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each column's ``idf`` and its row of the right singular ``vectors``.

    The last column is reserved for padding.
    """

    idf: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray
    topic_value: float

    def word_vectors(self) -> np.ndarray:
        """Return each column's word vector, used to project passages into the latent space.

        Components stronger than a topic's, such as language or boilerplate, are scaled down to
        ``topic_value``.
        """
        scale = self.topic_value / np.maximum(self.singular_values, self.topic_value)
        return (self.idf[:, None] * self.vectors * scale).astype(np.float32)


def fit_latent_space(
    df: DataFrame, topics: Ragged, settings: LatentSettings
) -> LatentSpace:
    """Fit LSA on all passages of ``text`` and on ``topics``, passages given as column indices.

    Topic weights scale with the corpus size, so that even for a large corpus the components that
    distinguish the topics, and their rare words, survive truncation.
    """
    n_columns = settings.n_columns

    def add_frequencies(passages: Passages, total: np.ndarray) -> None:
        total[:, 0] += passages.frequencies()

    frequencies = _sum_over_passages(
        df, add_frequencies, n_columns, 1, np.int64
    ).ravel()
    idf = np.append(
        np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + _MIN_IDF, 0
    )
    words, offsets = topics
    topic_rows = [
        np.unique(words[slice(*span)], return_counts=True) for span in pairwise(offsets)
    ]
    rank = settings.rank or int(
        np.clip(len(topic_rows) // _TOPICS_PER_DIMENSION, *_RANK_BOUNDS)
    )
    n_passages = max(frequencies[-1], 1)
    passages_per_topic = n_passages / max(len(topic_rows), _TOPICS_PER_DIMENSION * rank)
    topic_energy = (
        max(passages_per_topic, _MIN_PASSAGES_PER_TOPIC)
        * max(frequencies @ idf**2, 1)
        / n_passages
    )

    def compute_gram_product(matrix: np.ndarray) -> np.ndarray:
        broadcast_matrix = df.sparkSession.sparkContext.broadcast(
            np.multiply(idf[:, None], matrix, out=np.empty(matrix.shape, np.float32))
        )

        def add_gram_product(passages: Passages, total: np.ndarray) -> None:
            passages.add_gram_times(broadcast_matrix.value, total)

        total = _sum_over_passages(
            df, add_gram_product, n_columns, matrix.shape[1], np.float32
        )
        broadcast_matrix.destroy()
        total *= idf[:, None]
        for columns, counts in topic_rows:
            row = counts * idf[columns]
            total[columns] += np.outer(row, row @ matrix[columns]) * (
                topic_energy / (row @ row)
            )
        return total

    sketch_shape = n_columns + 1, rank + _OVERSAMPLING
    sketch = np.random.default_rng(settings.seed).standard_normal(sketch_shape)
    for _ in range(1 + settings.power_iterations):
        basis, _ = _compute_left_singular_vectors(sketch)
        sketch = compute_gram_product(basis)
        if not sketch.any():
            break
    pa.default_memory_pool().release_unused()
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    significant = eigvals > 1e-5 * eigvals.max()
    vectors, values = _compute_left_singular_vectors(
        _matmul_in_place(
            sketch, eigvecs[:, significant] / np.sqrt(eigvals[significant])
        )
    )
    return LatentSpace(idf, vectors[:, :rank], values[:rank], np.sqrt(topic_energy))


def _compute_left_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and nonzero singular values, overwriting ``matrix``.

    Uses the small Gram matrix of the tall input, because NumPy's SVD would make several copies.
    """
    eigvals, eigvecs = np.linalg.eigh(matrix.T @ matrix)
    significant = np.flatnonzero(eigvals > 1e-13 * eigvals.max(initial=0))[::-1]
    values = np.sqrt(eigvals[significant])
    return _matmul_in_place(matrix, eigvecs[:, significant] / values), values


def _matmul_in_place(matrix: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ turn`` in batches of rows, overwriting ``matrix``."""
    for start in range(0, len(matrix), _ROWS_PER_BATCH):
        batch = matrix[start : start + _ROWS_PER_BATCH]
        batch[:, : turn.shape[1]] = batch @ turn
    return matrix[:, : turn.shape[1]]


def _sum_over_passages(
    df: DataFrame,
    accumulate: Callable[[Passages, np.ndarray], None],
    n_columns: int,
    width: int,
    dtype: type,
) -> np.ndarray:
    """Sum the ``(n_columns + 1, width)`` matrices that ``accumulate`` builds in each partition."""
    value_cols = [f"value_{i}" for i in range(width)]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((n_columns + 1, width), dtype)
        for batch in batches:
            accumulate(Passages(batch["text"], n_columns), total)
        row_ids = np.flatnonzero(total.any(axis=1))
        yield {"row": row_ids, **dict(zip(value_cols, total[row_ids].T))}

    sql_type = "bigint" if dtype is np.int64 else "float"
    schema = ", ".join(["row bigint", *(f"{name} {sql_type}" for name in value_cols)])
    row_ids, *sums = (
        map_batches(df.select("text"), aggregate_partition, schema)
        .groupBy("row")
        .sum(*value_cols)
        .toArrow()
    )
    matrix = np.zeros((n_columns + 1, width))
    for i, column in enumerate(sums):
        matrix[row_ids.to_numpy(), i] = column.to_numpy()
    return matrix
