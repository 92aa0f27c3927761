"""How likely a count is under a Poisson distribution, in Spark's own expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_factorial(n: Column) -> Column:
    """Logarithm of ``n!``: exact up to 20, by Stirling's series (error below 1e-9) beyond."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def chance_of_at_most(n: Column, mean: Column) -> Column:
    """Probability that a Poisson variable with the given ``mean`` is ``n`` or less, for ``n`` below the mean.

    The terms are added from the largest, that of ``n``, downwards.  Those more than nine standard
    deviations below it add less than 1e-17 of the sum, so the work grows with the root of the mean.
    """
    terms = F.sequence(F.lit(0).cast("long"), F.least(n, F.ceil(9 * F.sqrt(mean)) + 20))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(
        terms,
        start,
        lambda sum_, i: F.struct((sum_["term"] * (n - i) / mean).alias("term"), (sum_["total"] + sum_["term"]).alias("total")),
        lambda sum_: sum_["total"],
    )
    return F.exp(n * F.log(mean) - mean - log_factorial(n)) * total
