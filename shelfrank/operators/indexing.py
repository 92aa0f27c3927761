"""Dense 0-based row numbers in a global order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Instead the rows are range-partitioned by the sort, tagged with their partition and
in-partition position (``monotonically_increasing_id`` packs both), and checkpointed
to the reliable checkpoint folder so those tags are fixed.  Only one count per
partition reaches the driver; the per-partition offsets go back as a broadcast table
bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: list, index_col: str = "index") -> DataFrame:
    """``df`` with ``index_col`` = 0, 1, 2, ... following ``order`` (a total order on
    distinct rows; rows equal in every order column get consecutive numbers)."""
    spark = df.sparkSession
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"),
                                                                              _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    return (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(index_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
