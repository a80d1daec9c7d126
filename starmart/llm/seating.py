"""Blocked Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

See Teh, "A Bayesian interpretation of interpolated Kneser-Ney" (2006). Predictions depend on a
seating arrangement only through each dish's table count. Seating ``c`` customers of a dish at ``t``
tables has a weight of ``S(c, t) * dish_rate ** t``, where ``S`` is a generalized Stirling number
and ``dish_rate`` is the restaurant's new-table rate times the parent's probability of the dish.
Once both are sampled, dishes are conditionally independent and can all be resampled at once.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from starmart.llm.arrays import iter_group_indices

# Table counts are sampled exactly up to this many customers, and by normal approximation above it.
EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "The discount must lie in (0, 1) and the concentration be positive"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_weight = (
            self.concentration + self.discount * total_tables
        ) * parent_prob
        existing_table_weight = customers - self.discount * tables
        return (existing_table_weight + new_table_weight) / (
            self.concentration + total_customers
        )

    def draw_rates(self, total_tables, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's new-table rate, given its table count."""
        return self.discount * rng.gamma(
            self.concentration / self.discount + total_tables
        )

    def draw_masses(self, customers, tables, rng: np.random.Generator) -> np.ndarray:
        """Sample dish weights at existing tables. Normalizing them gives a Dirichlet sample."""
        return rng.gamma(customers - self.discount * tables)

    def draw_tables(
        self, customers: np.ndarray, dish_rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample and return the table count of every dish."""
        tables = np.minimum(customers, 1)
        to_resample = np.flatnonzero(customers > 1)
        stirling = log_stirling(self.discount, EXACT_CUSTOMERS)
        for count, indices in iter_group_indices(
            np.minimum(customers[to_resample], EXACT_CUSTOMERS + 1)
        ):
            dishes = to_resample[indices]
            log_rate = np.log(np.maximum(dish_rate[dishes], np.finfo(float).tiny))
            if count > EXACT_CUSTOMERS:
                tables[dishes] = self._draw_many(customers[dishes], log_rate, rng)
            else:
                logits = stirling[count, 1 : count + 1] + np.outer(
                    log_rate, np.arange(count)
                )
                tables[dishes] = 1 + (logits + rng.gumbel(size=logits.shape)).argmax(
                    axis=1
                )
        return tables

    def _draw_many(
        self, customers: np.ndarray, log_rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample from the normal approximation at the generating function's saddle point ``z``."""
        n_others = customers - 1
        logit = np.zeros(len(customers))
        for step in 256 / 2 ** np.arange(28):
            log_z = -np.logaddexp(0, -logit)
            log_one_minus_z = -np.logaddexp(0, logit)
            below_target = log_rate + log_z + (
                self.discount - 1
            ) * log_one_minus_z < np.log(n_others)
            logit += np.where(below_target, step, -step)
        mean = (
            -np.exp(log_rate)
            * np.expm1(self.discount * log_one_minus_z)
            / self.discount
        )
        variance = np.maximum(
            mean - n_others / (1 + (1 - self.discount) * np.exp(logit)), 0
        )
        return 1 + np.clip(np.rint(rng.normal(mean, np.sqrt(variance))), 0, n_others)


@lru_cache(maxsize=8)
def log_stirling(discount: float, customers: int) -> np.ndarray:
    """Return log generalized Stirling numbers, indexed ``[c, t]`` for c customers at t tables."""
    log_weights = np.full((customers + 1, customers + 1), -np.inf)
    log_weights[0, 0] = 0
    for n_seated in range(customers):
        occupied = slice(1, n_seated + 1)
        log_existing = log_weights[n_seated, occupied] + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights[n_seated + 1, 1:] = log_weights[n_seated, :-1]
        log_weights[n_seated + 1, occupied] = np.logaddexp(
            log_weights[n_seated + 1, occupied], log_existing
        )
    return log_weights
