"""Cutting a table into ranges of a long column that hold about as many rows each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(rows: DataFrame, column: str, count: int) -> list[int]:
    """Smallest value of each of about ``count`` ranges, in order; all occur in ``rows``."""
    shares = [i / count for i in range(count)]
    found = rows.agg(F.min(column), F.percentile_approx(column, shares, max(10_000, 20 * count))).first()
    return sorted({found[0], *(found[1] or [])} - {None})


def range_of(value: Column, starts: list[int]) -> Column:
    """Number, from 1, of the range that ``value`` falls in, by binary search."""
    if not starts:
        return F.lit(1)
    table = F.lit(starts).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.try_element_at(table, at + step) <= value, at + step).otherwise(at),
    )
