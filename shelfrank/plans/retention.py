"""Removing replaced lists from the history store while it is in use.

Each load of a list (model, advertiser, date) is a version of it.  A version may go once a later one
has been there since the chosen instant: then the store can still show every list as it stood at
any moment from that instant on.  The newest version of a list always stays.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.operators.history import LIST_KEY
from shelfrank.plans import params
from shelfrank.sinks import store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

CLEAN_UP_HISTORY_SQL = """
WITH versions AS (
  SELECT model, advertiser_id, date, load_id, max(loaded_at) AS at FROM reco_history GROUP BY ALL
)
SELECT h.* FROM reco_history h JOIN versions own USING (model, advertiser_id, date, load_id)
WHERE NOT EXISTS (
  SELECT 1 FROM versions later
  WHERE later.model = own.model AND later.advertiser_id = own.advertiser_id AND later.date = own.date
    AND (later.at > own.at OR (later.at = own.at AND later.load_id > own.load_id))
    AND later.at <= TIMESTAMPTZ '{since}'
)
"""


def expired_versions(history: DataFrame, since: _dt.datetime) -> DataFrame:
    """Lists and loads (``LIST_KEY``, ``load_id``) of ``history`` that a later load had replaced by ``since``."""
    versions = history.groupBy(*LIST_KEY, "load_id").agg(F.max("loaded_at").alias("_at"))
    following = F.lead("_at").over(Window.partitionBy(*LIST_KEY).orderBy("_at", "load_id"))
    return versions.withColumn("_next", following).where(F.col("_next") <= F.lit(since)).drop("_at", "_next")


def clean_up_history(spark: SparkSession, root: str, since: _dt.datetime) -> None:
    """Remove from the store at ``root`` the versions of lists that had been replaced by ``since``.

    Only models and dates with such versions are written anew, and all change at once.  Reads that
    have begun go on with their old rows.
    """
    history = store.read_history(spark, root)
    expired = expired_versions(history, since).persist()
    days = [(r.model, r.date) for r in expired.select("model", "date").distinct().collect()]  # a few for each day
    if days:
        of_days = F.struct("model", "date").isin([F.struct(F.lit(m), F.lit(d)) for m, d in days])
        store.publish(history.where(of_days).join(expired, [*LIST_KEY, "load_id"], "left_anti"), root, days)
    expired.unpersist()


def clean_up_history_job(spark: SparkSession, data_dir: str, since: _dt.datetime = params.KEPT_SINCE) -> DataFrame:
    """Clean up a copy of the history and return what it then holds."""
    root = run_folder(spark, "clean-up")
    store.import_history(Inputs(spark, data_dir).reco_history(), root)
    clean_up_history(spark, root, since)
    return store.read_history(spark, root)
