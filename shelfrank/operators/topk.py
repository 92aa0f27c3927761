"""Per-group top-k by a score, ties to the smaller product id.

``row_number`` over (score descending, product id ascending) numbers every product
1..n without gaps, and ``rank <= k`` lets Catalyst plan a partial ``WindowGroupLimit``
before the shuffle: each task sends at most k rows per group, so a group with many
products (or a hot advertiser) never lands whole in one task.  String ids compare in
binary order ('P' < 'p', 'p10' < 'p9').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_cols: list[str],
    score_col: str,
    k: int = 20,
    tie_col: str = "product_id",
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of ``df`` numbered 1..k within each group, highest score first."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(score_col).desc(), F.col(tie_col).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_n(df: DataFrame, group_cols: list[str], order_cols: list, n: int, pos_col: str = "position") -> DataFrame:
    """First ``n`` rows of each group in the given order, numbered from 1 in ``pos_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)
