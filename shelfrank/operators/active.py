"""Active-advertiser filtering.

An advertiser is active when its id equals, exactly, a non-null value of the active
list; repeated list entries add nothing and case or white-space variants match
nothing.  The list is a current snapshot applied to all dates alike.

The filter is a left-semi join, so list repeats never multiply log rows and the list
needs no de-duplication first.  No broadcast hint is given: Catalyst broadcasts the
list when its size estimate (from the stored file sizes) is within
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffled semi-join, and
adaptive execution re-checks the decision with the measured size at run time.  Counting
jobs filter their counts rather than the log: Catalyst moves the filter below the count
when it can broadcast the list, and otherwise only counts are shuffled by advertiser, so a
hot advertiser's events never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_ids(advertiser_ids: DataFrame) -> DataFrame:
    """Distinct non-null ids of the active list, one column ``advertiser_id``."""
    return advertiser_ids.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()


def keep_active(log: DataFrame, active: DataFrame) -> DataFrame:
    """Rows of ``log`` whose ``advertiser_id`` is in ``active`` (exact match, nulls never match)."""
    return log.join(active, on="advertiser_id", how="left_semi")


def drop_active(log: DataFrame, active: DataFrame) -> DataFrame:
    """Rows of ``log`` with a non-null ``advertiser_id`` that is not in ``active``."""
    return log.where(F.col("advertiser_id").isNotNull()).join(active, on="advertiser_id", how="left_anti")


def active_side(advertiser_ids: DataFrame) -> DataFrame:
    """The non-null active ids as the build side of a semi or anti join (repeats allowed)."""
    return advertiser_ids.where(F.col("advertiser_id").isNotNull()).select("advertiser_id")
