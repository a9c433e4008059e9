"""Tail probabilities and moments as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    reflect,
    sequence,
    sqrt,
    try_divide,
    when,
)

# Smaller probabilities are reported as 0.
MIN_PROBABILITY = 1e-300

# The largest n whose factorial fits in 64 bits. Above it, Stirling's series is accurate to
# floating-point precision.
MAX_EXACT_FACTORIAL = 20


def log_factorial(n: Column) -> Column:
    """Return the natural logarithm of ``n!`` for an integer-valued double."""
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(n > MAX_EXACT_FACTORIAL, stirling).otherwise(
        log(factorial(n.cast("int")))
    )


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def student_t_p_value(t_value: Column, dof: Column) -> Column:
    """Return the two-sided Student's t p-value, using the Apache Commons Math bundled with Spark."""
    x = dof / (dof + t_value * t_value)
    method = (lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta"))
    return when(x.isNotNull(), reflect(*method, x, dof / 2, lit(0.5)).cast("double"))


def hypergeometric_tail(
    observed: str, draws: str, successes: str, population: str
) -> Column:
    """Return the hypergeometric upper-tail probability P(X >= ``observed``).

    X is the number of successes in ``draws`` items sampled from a ``population`` that contains
    ``successes`` of them. Terms are summed from the far end of the tail using their ratios, so tiny
    probabilities keep their precision. Terms more than ten standard deviations further out
    contribute less than 1e-19 of the sum and are skipped.
    """
    k, n, m, total = (
        col(name).cast("double") for name in (observed, draws, successes, population)
    )
    mean = n * m / total
    margin = 10 * sqrt(mean * (1 - m / total) * (1 - n / total)) + 30
    lower_bound = greatest(lit(0.0), n + m - total, floor(mean - margin))
    upper_bound = least(n, m, ceil(greatest(k, mean) + margin))

    def add_term(acc: Column, i: Column) -> Column:
        return 1 + acc * (m - i) * (n - i) / ((i + 1) * (total - m - n + i + 1))

    indices = sequence(upper_bound.cast("long"), k.cast("long"), lit(-1))
    log_pmf = _log_choose(m, k) + _log_choose(total - m, n - k) - _log_choose(total, n)
    tail = exp(log_pmf + log(aggregate(indices, lit(0.0), add_term)))
    return (
        when(k <= lower_bound, 1.0)
        .when(k > least(n, m), 0.0)
        .otherwise(least(tail, lit(1.0)))
    )


def flush_to_zero(probability: str) -> Column:
    """Replace probabilities too small to represent accurately as a double with zero."""
    return when(col(probability) < MIN_PROBABILITY, 0.0).otherwise(col(probability))


def variance_with_zeros(
    n_values: Column, mean: Column, variance: Column, n: Column
) -> Column:
    """Return the sample variance of ``n_values`` values zero-padded to ``n``; null if ``n`` is 1.

    ``mean`` and ``variance`` (the population variance) describe the values before padding. Using
    them avoids both a row for every zero and catastrophic cancellation in a sum of squares.
    """
    return try_divide(n_values * (variance + mean * mean * (n - n_values) / n), n - 1)
