import tracemalloc
from collections.abc import Callable

import numpy as np

from stayfold.llm import piece_encoding
from stayfold.llm.corpus import resolve_tokenizer_path
from stayfold.llm.kernels.lexicon_fit import fit_weights
from stayfold.llm.latent_space import LatentSettings, fit_latent_space
from tests.llm.support import make_documents_df, generate_text


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_lexicon_fit_does_not_copy_all_hits():
    example_indices = np.arange(400_000) // 100
    is_toxic = np.arange(4000) % 2 == 0
    density = np.full(len(example_indices), 0.01)
    entry_indices = is_toxic[example_indices].astype(np.int32)
    weights, peak_bytes = measure_peak_memory(
        lambda: fit_weights(
            np.zeros(2), is_toxic, example_indices, entry_indices, density, 9.0
        )
    )
    assert weights.tolist() == [0.0, 4.0] and peak_bytes < density.nbytes / 2


def test_latent_space_fit_has_bounded_peak_memory(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(20)])
    empty_topics = (np.empty(0, int), np.zeros(1, int))
    settings = LatentSettings(rank=64)
    space, peak_bytes = measure_peak_memory(
        lambda: fit_latent_space(docs, empty_topics, settings)
    )
    assert np.allclose(space.vectors.T @ space.vectors, np.eye(64))
    assert peak_bytes < 3.5 * space.vectors.nbytes


def test_tokenizer_model_is_broadcast_once(spark):
    path = resolve_tokenizer_path(piece_encoding.MODEL)
    assert piece_encoding._broadcast_model(
        spark, path
    ) is piece_encoding._broadcast_model(spark, path)
