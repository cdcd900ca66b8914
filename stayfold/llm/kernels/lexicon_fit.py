"""Select lexicon entries and fit weights by greedy coordinate ascent on the label likelihood."""

import numpy as np

WEIGHTS = (0.0, 0.25, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0, 4.0)
LABEL_NOISE = 0.02

_MIN_REWEIGHTING_GAIN = 0.5
_GAIN_STEP = 2.0**-16
_HITS_PER_BATCH = 2**13


def fit_weights(
    weights: np.ndarray,
    labels: np.ndarray,
    example: np.ndarray,
    entry: np.ndarray,
    density: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Optimize ``weights`` one at a time. A new entry must add ``min_gain`` to the log-likelihood.

    ``entry[i]`` occurs in ``example[i]`` with ``density[i]``. An entry's gain comes only from
    labels that other entries do not explain, so benign words in a toxic text are not selected, no
    matter how often the text is duplicated. Ties go to the first entry and then the lower weight.
    """
    weights = weights.copy()
    weight_grid = np.array(WEIGHTS)
    chunks = [
        slice(i, i + _HITS_PER_BATCH) for i in range(0, len(entry), _HITS_PER_BATCH)
    ]
    batches = [(example[chunk], entry[chunk], density[chunk]) for chunk in chunks]
    while batches:
        scores = np.zeros(len(labels))
        gains = np.zeros((len(weights), len(weight_grid)))
        for rows, entries, densities in batches:
            np.add.at(scores, rows, weights[entries] * densities)
        for rows, entries, densities in batches:
            row_scores, is_toxic = scores[rows], labels[rows]
            current_ll = _log_likelihood(row_scores, is_toxic)
            other_scores = row_scores - weights[entries] * densities
            for weight, entry_gains in zip(weight_grid, gains.T):
                candidate_ll = _log_likelihood(
                    other_scores + weight * densities, is_toxic
                )
                np.add.at(entry_gains, entries, candidate_ll - current_ll)
        gains -= np.where(weights > 0, _MIN_REWEIGHTING_GAIN, min_gain)[:, None]
        best_entry, weight_idx = np.unravel_index(gains.round(6).argmax(), gains.shape)
        if gains[best_entry, weight_idx] <= 0:
            break
        weights[best_entry] = weight_grid[weight_idx]
    return weights


def compute_candidate_gains(
    scores: np.ndarray,
    labels: np.ndarray,
    example: np.ndarray,
    entry: np.ndarray,
    density: np.ndarray,
) -> list[np.ndarray]:
    """Return each new entry's log-likelihood gain over the current ``scores``, per positive weight.

    Gains are rounded to multiples of a power of two, so their sum is independent of order.
    """
    row_scores = scores[example]
    is_toxic = labels[example]
    current_ll = _log_likelihood(scores, labels)[example]
    gains = (
        _log_likelihood(row_scores + weight * density, is_toxic) - current_ll
        for weight in WEIGHTS[1:]
    )
    return [
        np.bincount(entry, np.rint(gain / _GAIN_STEP)) * _GAIN_STEP for gain in gains
    ]


def _log_likelihood(scores: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    clean_prob = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * np.exp(-scores)
    return np.log(np.where(is_toxic, 1 - clean_prob, clean_prob))
