"""Random draws for Gibbs sampling of Chinese restaurant processes, vectorised over dishes.

Each draw is a deterministic function of a 64-bit key, so all tasks compute the same seating for a given dish and task
retries reproduce their results.
"""

import numpy as np

from auditloom.llm.arrays import mix64

# Table counts are sampled exactly up to this many customers, and from a saddle-point approximation above it.
MAX_EXACT_CUSTOMERS = 64
_NEWTON_STEPS = 8


def sample_uniform(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((mix64(keys, salt) >> 12) + 0.5) / 2**52


def sample_normal(keys: np.ndarray) -> np.ndarray:
    """Sample from the standard normal distribution."""
    return np.sqrt(-2 * np.log(sample_uniform(keys, 1))) * np.cos(
        2 * np.pi * sample_uniform(keys, 2)
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample from unit-scale gamma distributions by Marsaglia-Tsang rejection sampling. Shapes must be positive."""
    samples = sample_uniform(keys, 3) ** (1 / shapes)
    pending = np.arange(len(shapes))
    while len(pending):
        centres = shapes[pending] + 2 / 3
        noise = sample_normal(keys)
        roots = np.maximum(1 + noise / np.sqrt(9 * centres), 1e-100)
        cubes = roots * roots * roots
        accepted = np.log(sample_uniform(keys, 4)) < noise * noise / 2 + centres * (
            1 - cubes + np.log(cubes)
        )
        samples[pending[accepted]] *= (centres * cubes)[accepted]
        pending = pending[~accepted]
        keys = mix64(keys[~accepted], 5)
    return samples


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count and its rate (the weight per table).

    The probability of ``t`` tables is proportional to ``rate ** t`` times the generalised Stirling number of the
    customer count and ``t``, which sums the Chinese restaurant process weights over all seatings with ``t`` tables.
    """
    tables = np.minimum(customers, 1)
    log_stirling = _log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount).astype(
        np.float32
    )
    size_bucket = np.frexp(
        np.clip(customers - 1, 0, MAX_EXACT_CUSTOMERS).astype(np.float32)
    )[1].astype(np.int8)
    for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dishes = np.flatnonzero(size_bucket == power)
        max_tables = 2**power
        weights = log_stirling.T[1 : max_tables + 1].take(customers[dishes], axis=1)
        weights += np.arange(max_tables, dtype=np.float32)[:, None] * np.log(
            rates[dishes]
        ).astype(np.float32)
        weights -= weights.max(axis=0)
        # Clamp the log weights to avoid the slow underflow path in exp. The floor is far below any uniform draw.
        cumulative = np.exp(np.maximum(weights, -60, out=weights), out=weights)
        for row in range(1, max_tables):
            cumulative[row] += cumulative[row - 1]
        tables[dishes] += (
            cumulative
            < (sample_uniform(keys[dishes]) * cumulative[-1]).astype(np.float32)
        ).sum(axis=0)
    large_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[large_idx] = _sample_table_counts_approx(
        customers[large_idx], rates[large_idx], discount, keys[large_idx]
    )
    return tables


def _log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers, indexed by customer count and table count.

    Each customer either opens a new table or joins an existing one, weighted by its size minus the discount.
    """
    stirling = np.zeros((max_customers + 1, max_customers + 1))
    stirling[0, 0] = 1
    for n in range(max_customers):
        join_weights = n - discount * np.arange(1, max_customers + 1)
        stirling[n + 1, 1:] = stirling[n, :-1] + join_weights * stirling[n, 1:]
    return np.log(stirling, out=np.full_like(stirling, -np.inf), where=stirling > 0)


def _sample_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The tables other than the first customer's form a Poisson process conditioned on the total customer count. The
    process is tilted to match that count in expectation, which makes the conditional table count approximately normal.
    """
    other_customers, rates_f32, tilt = np.array(
        [customers - 1, rates, np.zeros(len(rates))], np.float32
    )
    for _ in range(_NEWTON_STEPS):
        damped_rates = rates_f32 * (1 + tilt) ** -discount
        slope = 1 - discount + damped_rates * (1 + (1 - discount) * tilt) / (1 + tilt)
        tilt += (other_customers - (1 - discount + damped_rates) * tilt) / slope
    tilt = tilt.astype(np.float64)
    damped_rates = rates * (1 + tilt) ** -discount
    mean = (rates - damped_rates) / discount
    covariance = damped_rates * tilt
    customer_variance = (1 - discount) * tilt * (1 + tilt) + covariance * (
        1 + (1 - discount) * tilt
    )
    stddev = np.sqrt(np.maximum(mean - covariance**2 / customer_variance, 0))
    return np.clip(
        1 + np.floor(mean + stddev * sample_normal(keys) + sample_uniform(keys)),
        1,
        customers,
    )
