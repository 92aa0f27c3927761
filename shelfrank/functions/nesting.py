"""Fold ordered rows into arrays of structs, the nested shape lookups return.

``collect_list`` promises no order, so each element carries its sort key, the array is
sorted, and the key is dropped.  Groups are bounded by the lookup limits (20 ranks, 140
history rows), so a group's array stays small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_array(sort_keys: list[Column], fields: dict[str, Column], where: Column | None = None) -> Column:
    """Aggregate: array of ``struct(fields)`` ordered by ``sort_keys`` ascending.

    ``where`` keeps only rows for which it is true; the result is an empty array, not
    null, when no row qualifies.
    """
    keyed = F.struct(
        F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)]).alias("key"),
        F.struct(*[c.alias(n) for n, c in fields.items()]).alias("value"),
    )
    if where is not None:
        keyed = F.when(where, keyed)
    collected = F.sort_array(F.collect_list(keyed))
    return F.transform(collected, lambda e: e["value"])
