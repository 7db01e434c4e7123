"""Statistical helpers implemented as column expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, log, sqrt, when


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine any number of conditions into a balanced OR tree that allows predicate pushdown."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio rounded half away from zero to two decimals, or 0 for a zero denominator.

    Floating-point sums vary slightly with the order of addition. Rounding off that error first
    ensures that exact halves round deterministically.
    """
    return expr(
        f"coalesce(round(round(try_divide({numerator}, {denominator}), 11), 2), 0)"
    )


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 with no successes."""
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return when(
        successes > 0, (successes + z * z / 2 - margin) / (trials + z * z)
    ).otherwise(0.0)


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive arguments, accurate to about 1e-9.

    Evaluates Stirling's series at ``x + 7``, where it converges quickly, then shifts back to ``x``
    with the gamma recurrence relation.
    """
    shift = 7
    y = x + shift
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    stirling = (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series
    return stirling - log(math.prod((x + i for i in range(1, shift)), start=x))
