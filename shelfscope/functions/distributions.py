"""Normal and Dickey-Fuller distributions, and a likelihood-ratio test for proportions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, exp, lit, log, sequence, when

# Half-width of a two-sided 95% normal interval, in standard deviations.
Z_95 = 1.959964

# MacKinnon (2010), one series with a constant: critical values by significance level in
# percent, as polynomials in 1/nobs, lowest power first.
CRITICAL_VALUE_SURFACES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.040),
    10: (-2.56677, -1.5384, -2.809),
}
# MacKinnon (1994), same case: the normal quantile of the p-value as a polynomial in the
# statistic, below and above a switch point, and the range in which the polynomials are valid.
_LOWER_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_UPPER_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_LEAST_STATISTIC = -18.83
_SWITCH_STATISTIC = -1.61
_GREATEST_STATISTIC = 2.74

# Both expansions of the normal CDF are accurate to 12 digits with this many terms at this |z|.
_EXPANSION_TERMS = 50
_TAIL_THRESHOLD = 3.0


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF at `z`, preserving relative precision far into the tail.

    Spark has no error function, so this sums the Taylor series near the centre and evaluates
    Laplace's continued fraction in the tails.
    """
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    term_indices = sequence(lit(_EXPANSION_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    tail = density / aggregate(
        term_indices, F.abs(z), lambda acc, k: F.abs(z) + k / acc
    )
    return (
        when(z <= -_TAIL_THRESHOLD, tail)
        .when(z >= _TAIL_THRESHOLD, 1 - tail)
        .otherwise(0.5 + density * z * series)
    )


def unit_root_quantile(statistic: Column) -> Column:
    """Return the normal quantile whose `normal_cdf` is the p-value of a Dickey-Fuller statistic."""
    return (
        when(statistic < _LEAST_STATISTIC, -math.inf)
        .when(statistic > _GREATEST_STATISTIC, math.inf)
        .when(
            statistic <= _SWITCH_STATISTIC,
            _evaluate_polynomial(_LOWER_TAIL_COEFFICIENTS, statistic),
        )
        .otherwise(_evaluate_polynomial(_UPPER_TAIL_COEFFICIENTS, statistic))
    )


def unit_root_critical_value(level_pct: int, nobs: Column) -> Column:
    """Return the critical value below which a unit root is rejected at 1, 5 or 10 percent."""
    return _evaluate_polynomial(CRITICAL_VALUE_SURFACES[level_pct], 1 / nobs)


def log_likelihood_ratio(
    successes: Column, failures: Column, base_rate: float
) -> Column:
    """Compute the binomial log-likelihood ratio of the observed rate against `base_rate`."""
    outcomes = ((successes, base_rate), (failures, 1 - base_rate))
    trials = successes + failures
    return sum(coalesce(n * log(n / (trials * rate)), lit(0)) for n, rate in outcomes)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    *lower, leading = coefficients
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(lower), lit(leading)
    )
