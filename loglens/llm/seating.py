"""Gibbs sampling of table counts in a Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish.
Conditional on the restaurant's other variables, the ``c`` customers of a dish occupy ``t`` tables
with probability proportional to ``S(c, t) * odds ** t``, where ``S`` is the generalized Stirling
number that sums over all such arrangements (Teh, 2006).
"""

from __future__ import annotations

import numpy as np

from loglens.llm.arrays import find_run_starts

# Table counts are sampled exactly up to this many customers, and by a normal approximation above.
MAX_EXACT_CUSTOMERS = 256

_BISECTIONS = 50


def sample_table_counts(
    customers: np.ndarray, odds: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count."""
    tables = np.minimum(customers, 1).astype(np.int64)
    stirling = log_stirling(
        min(customers.max(initial=1), MAX_EXACT_CUSTOMERS), discount
    )
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[np.argsort(customers[exact_idx], kind="stable")]
    for dishes in np.split(exact_idx, find_run_starts(customers[exact_idx]))[1:]:
        support = np.arange(1, customers[dishes[0]] + 1)
        logits = stirling[len(support), support, None] + support[:, None] * np.log(
            odds[dishes]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cumulative < rng.random(len(dishes)) * cumulative[-1]).sum(
            axis=0
        )
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    draws = rng.normal(
        *_normal_approximation(customers[approx_idx], odds[approx_idx], discount)
    )
    tables[approx_idx] = np.clip(np.rint(draws), 1, customers[approx_idx])
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix of ``log S(c, t)`` for ``c`` and ``t`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def _normal_approximation(
    customers: np.ndarray, odds: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation for large customer counts.

    Excluding the first customer's table, the numbers of tables of each size are nearly independent
    Poisson variables. The saddle point ``1 - gap`` exponentially tilts them so that the expected
    customer count equals ``customers``.
    """
    low = np.full(len(customers), -60.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        gap, saddle = np.exp(mid), -np.expm1(mid)
        at_first_table = (1 - discount) * saddle / gap
        at_other_tables = odds * saddle * gap ** (discount - 1)
        too_many = 1 + at_first_table + at_other_tables > customers
        low = np.where(too_many, mid, low)
        high = np.where(too_many, high, mid)
    extra_tables = odds * (1 - gap**discount) / discount
    customer_var = (at_first_table + at_other_tables * (1 - discount * saddle)) / gap
    return 1 + extra_tables, np.sqrt(
        np.maximum(extra_tables - at_other_tables**2 / customer_var, 0)
    )
