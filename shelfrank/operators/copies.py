"""Counting equal rows of a log.

Few log rows have copies, so counts made before the shuffle would hold nearly every row that
a task reads in memory and hardly save any transfer.  Rows are therefore dealt out first and
counted once, where all copies of a row meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(rows: DataFrame, count_col: str) -> DataFrame:
    """The distinct rows of ``rows``, nulls being equal, with the number of times each occurs.

    The number of partitions is fixed to ``spark.sql.shuffle.partitions``, as adaptive execution would merge
    them by their compressed size, which is far less than the counts take in memory.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(partitions, *rows.columns)
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(count_col))
