"""Synthetic control fitting: approximate a target series with a weighted mean of donor series."""

import numpy as np
import pandas as pd

_TOLERANCE = 1e-14


def fit_simplex_weights(donors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise ``|weights @ donors - target|``.

    The solution is the minimum-norm point in the convex hull of the donor-target differences. It
    is found by non-negative least squares with an extra equation for the sum constraint, using the
    active-set method of Lawson and Hanson (1974), and then normalised to sum to exactly 1.
    """
    design_matrix = np.vstack([(donors - target).T, np.ones(len(donors))])
    rhs = np.append(np.zeros(len(target)), 1.0)
    weights = np.zeros(len(donors))
    for _ in range(30 * len(rhs)):
        neg_gradient = np.where(
            weights > 0, -np.inf, design_matrix.T @ (rhs - design_matrix @ weights)
        )
        if neg_gradient.max() <= _TOLERANCE:
            break
        support_mask = weights > 0
        support_mask[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(weights)
            candidate[support_mask] = np.linalg.lstsq(
                design_matrix[:, support_mask], rhs, rcond=None
            )[0]
            negative_idx = np.flatnonzero(candidate < 0)
            if not negative_idx.size:
                weights = candidate
                break
            # Move towards the optimum until the first weight reaches zero, and drop that donor.
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - candidate[negative_idx]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            support_mask[negative_idx[step_sizes.argmin()]] = False
    return weights / weights.sum()


def fit_donor_blend(cities: pd.DataFrame) -> pd.DataFrame:
    """Fit the synthetic control for one policy and return one row per donor.

    The result is empty if the treated city's series is missing or there are no donors.
    """
    treated_pdf = cities[cities.is_treated]
    donors_pdf = cities[~cities.is_treated].sort_values("city")
    if treated_pdf.empty or donors_pdf.empty:
        return pd.DataFrame()
    treated_pre_rates = treated_pdf.before.iloc[0]
    donor_pre_rates = np.vstack(donors_pdf.before)
    weights = fit_simplex_weights(donor_pre_rates, treated_pre_rates)
    treated_post_rate = treated_pdf.after.iloc[0].mean()
    return pd.DataFrame(
        {
            "policy_id": donors_pdf.policy_id,
            "donor_city": donors_pdf.city,
            "weight": weights,
            "pre_rmse": np.sqrt(
                np.mean((weights @ donor_pre_rates - treated_pre_rates) ** 2)
            ),
            "treated_post_rate": treated_post_rate,
            "effect": treated_post_rate
            - np.mean(weights @ np.vstack(donors_pdf.after)),
        }
    )
