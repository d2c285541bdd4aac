"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

The seating arrangements of c customers at t tables have total weight S(c, t) * rate ** t, where S is the
generalised Stirling number for the discount and ``rate`` summarises the rest of the model (Teh, "A
Bayesian interpretation of interpolated Kneser-Ney", 2006). Predictions depend on an arrangement only
through t, so one Gibbs step reseats all customers of a dish by sampling t.
"""

from __future__ import annotations

import numpy as np

from shoptide.llm.arrays import run_start_mask

# Above this customer count, use a normal approximation instead of the exact distribution.
_MAX_EXACT_CUSTOMERS = 1024
_WEIGHTS_PER_BATCH = 1 << 19


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, between one and its customer count."""
    table_counts = np.ones(len(customer_counts), np.int64)
    rates = np.maximum(rates, 1e-300, dtype=np.float64)
    is_large = customer_counts > _MAX_EXACT_CUSTOMERS
    table_counts[is_large] = _sample_saddle_point(
        customer_counts[is_large], rates[is_large], discount, rng
    )

    order = np.flatnonzero((customer_counts > 1) & ~is_large)
    order = order[customer_counts[order].astype(np.uint16).argsort(kind="stable")]
    log_stirling = np.zeros(1)
    for dish_indices in np.split(
        order, np.flatnonzero(run_start_mask(customer_counts[order]))
    )[1:]:
        count = int(customer_counts[dish_indices[0]])
        while len(log_stirling) < count:
            log_stirling = _next_log_stirling_row(log_stirling, discount)
        for batch in np.array_split(
            dish_indices, 1 + len(dish_indices) * count // _WEIGHTS_PER_BATCH
        ):
            log_weights = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
                rates[batch]
            )
            cum_weights = np.exp(
                np.maximum(log_weights - log_weights.max(axis=0), -700)
            ).cumsum(axis=0)
            table_counts[batch] += (
                cum_weights < rng.random(len(batch)) * cum_weights[-1]
            ).sum(axis=0)
    return table_counts


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c): the next customer joins an existing or a new table."""
    count = len(log_stirling)
    join_terms = log_stirling + np.log(count - discount * np.arange(1, count + 1))
    return np.concatenate(
        [
            join_terms[:1],
            np.logaddexp(join_terms[1:], log_stirling[:-1]),
            log_stirling[-1:],
        ]
    )


def _sample_saddle_point(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Tables form a Poisson process, exponentially tilted so the expected customer count matches the observed one.
    """
    low = np.full(len(rates), -700.0)
    high = np.zeros(len(rates))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_count = np.log(rates * -np.expm1(mid)) + (discount - 1) * mid > np.log(
            customer_counts
        )
        low = np.where(exceeds_count, mid, low)
        high = np.where(exceeds_count, high, mid)
    one_minus_tilt = np.exp(low)
    mean = rates / discount * -np.expm1(discount * low)
    variance = mean - customer_counts * one_minus_tilt / (
        one_minus_tilt + (1 - discount) * (1 - one_minus_tilt)
    )
    return np.rint(1 + rng.normal(mean, np.sqrt(variance.clip(0)))).clip(
        1, customer_counts
    )
