"""The ranking history store and its current state.

The store is append-only: every daily load adds its rows with a ``load_id`` and a
``loaded_at`` time, and a rerun appends a second full copy.  The *current* history
keeps, for each (model, advertiser_id, date), only the rows of the latest load
(greatest ``loaded_at``, then greatest ``load_id``); exact repeated rows count once and
rank becomes an integer.  The choice is made per (model, advertiser, date), so an
advertiser missing from the latest load of a date keeps its rows from an older load.

Plan: one shuffle on (model, advertiser_id, date) for the latest-load window; the
following de-duplication reuses that partitioning.  Filters on model, advertiser or
date applied to the result are pushed below the window and into the scan.  A window
group holds the rows of one advertiser's list on one date over its few loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_KEY = ["model", "advertiser_id", "date"]


def current_history(history: DataFrame) -> DataFrame:
    """Rows of the latest load per (model, advertiser_id, date), each once, rank as INT."""
    load = F.struct(F.col("loaded_at"), F.col("load_id"))
    latest = F.max(load).over(Window.partitionBy(*LIST_KEY))
    return (
        history.withColumn("_latest", latest)
        .where(load == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
        .withColumn("rank", F.col("rank").cast("int"))
    )


def ranking_columns(df: DataFrame) -> DataFrame:
    """The serving columns of a ranking: model, advertiser_id, date, product_reco, rank."""
    return df.select("model", "advertiser_id", "date", "product_reco", "rank")
