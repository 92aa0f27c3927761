"""Publishing a day's rankings: append a load, upsert a date, export to a database.

The history store grows by loads that count once they are committed (see
:mod:`shelfrank.sinks.store`):

* append adds a new load, both models in one commit;
* upsert commits the new rows in place of everything stored for the date (an empty result
  clears the date), so reruns converge to one copy;
* export copies the day's rows to relational serving tables through JDBC, skipping a
  model whose date the target already holds.  JDBC writes commit per partition, so an
  interrupted export can leave part of a day in the target; rerunning skips that model
  for the date, and the partial rows have to be removed by hand.  The Parquet store is
  the record, the database a serving copy;
* ranking files hold one model's lists of one date as CSV, for loaders that work from files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import day_range, parse_day
from shelfrank.functions.events import MODELS
from shelfrank.plans import params
from shelfrank.plans.backfill import ALL_ROWS, RANKINGS_FOR_RANGE_SQL, range_rankings
from shelfrank.plans.ranking import DAILY_RANKINGS_SQL, both_models
from shelfrank.sinks import ranking_files, store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

APPEND_RANKINGS_TO_HISTORY_SQL = f"""
SELECT model, advertiser_id, date, product_reco, rank, load_id, loaded_at FROM reco_history
UNION ALL
SELECT model, advertiser_id, date, product_reco, rank::DOUBLE, {{load_id}}::BIGINT,
       TIMESTAMPTZ '{{loaded_at}}' FROM ({DAILY_RANKINGS_SQL}) r
"""

UPSERT_RANKINGS_INTO_HISTORY_SQL = f"""
SELECT model, advertiser_id, date, product_reco, rank, load_id, loaded_at FROM reco_history
WHERE date <> DATE '{{reco_date}}'
UNION ALL
SELECT model, advertiser_id, date, product_reco, rank::DOUBLE, {{load_id}}::BIGINT,
       TIMESTAMPTZ '{{loaded_at}}' FROM ({DAILY_RANKINGS_SQL}) r
"""

EXPORT_HISTORY_TO_DATABASE_SQL = f"""
SELECT * FROM ({DAILY_RANKINGS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM reco_history t WHERE t.model = r.model AND t.date = r.date)
"""

EXPORT_RANKING_FILES_SQL = f"""
SELECT model || '_' || date || '.csv' AS file,
       row_number() OVER (PARTITION BY model, date ORDER BY advertiser_id, product_reco)::INTEGER AS position,
       advertiser_id, date::VARCHAR AS date, product_reco AS product_id, rank || '.0' AS rank
FROM ({RANKINGS_FOR_RANGE_SQL.replace("{arrival}", ALL_ROWS)}) r
"""

# ------------------------------------------------------------------ frames


def rows_to_export(rankings: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of ``rankings`` whose (model, date) the target holds no row for."""
    held = target.select("model", "date").distinct()
    return rankings.join(held, on=["model", "date"], how="left_anti").select(
        "model", "advertiser_id", "date", "product_reco", "rank"
    )


def export_to_database(
    rows: DataFrame,
    url: str,
    properties: dict[str, str],
    tables: dict[str, str] | None = None,
) -> dict[str, int]:
    """Append ``rows`` into one table per model (advertiser_id, date, product_reco, rank).

    Ids are written as text of any length.  Connection settings
    come only from the caller.  Returns the number of rows inserted per model.
    """
    tables = tables or {m: m for m in MODELS}
    inserted = {}
    for model, table in tables.items():
        part = rows.where(F.col("model") == model).select("advertiser_id", "date", "product_reco", "rank")
        n = part.count()
        if n:
            part.write.jdbc(url, table, mode="append", properties=properties)
        inserted[model] = n
    return inserted


def target_content(spark: SparkSession, url: str, properties: dict[str, str], day, tables=None) -> DataFrame:
    """(model, date) rows a JDBC target holds for ``day``; the date filter is pushed to
    the database."""
    tables = tables or {m: m for m in MODELS}
    d = parse_day(day)
    parts = [
        spark.read.jdbc(url, table, properties=properties)
        .where(F.col("date") == F.lit(d))
        .select(F.lit(model).alias("model"), "date")
        .limit(1)
        for model, table in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ entry points (spark, data_dir)


def _seeded_store(spark: SparkSession, inputs: Inputs, job: str) -> str:
    root = f"{run_folder(spark, job)}/history"
    store.import_history(inputs.reco_history(), root)
    return root


def append_rankings_to_history_job(
    spark: SparkSession,
    data_dir: str,
    reco_date=params.RECO_DATE,
    load_id: int = params.APPEND_LOAD_ID,
    loaded_at: _dt.datetime = params.APPEND_LOADED_AT,
) -> DataFrame:
    """Copy the history into a fresh store, append the day's load, return the store."""
    i = Inputs(spark, data_dir)
    root = _seeded_store(spark, i, "append")
    rankings = both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), reco_date)
    store.append_history(rankings, root, load_id, loaded_at)
    return store.read_history(spark, root)


def upsert_rankings_into_history_job(
    spark: SparkSession,
    data_dir: str,
    reco_date=params.RECO_DATE,
    load_id: int = params.UPSERT_LOAD_ID,
    loaded_at: _dt.datetime = params.UPSERT_LOADED_AT,
) -> DataFrame:
    """Copy the history into a fresh store, replace the day, return the store."""
    i = Inputs(spark, data_dir)
    root = _seeded_store(spark, i, "upsert")
    rankings = both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), reco_date)
    store.upsert_history(rankings, root, [parse_day(reco_date)], load_id, loaded_at)
    return store.read_history(spark, root)


def export_history_to_database_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE) -> DataFrame:
    """Rows an export of ``reco_date`` inserts when the target holds what the history
    table holds (the write itself is :func:`export_to_database`)."""
    i = Inputs(spark, data_dir)
    rankings = both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), reco_date)
    return rows_to_export(rankings, i.reco_history().where(F.col("date") == F.lit(parse_day(reco_date))))


def export_ranking_files_job(
    spark: SparkSession, data_dir: str, start=params.RANGE_START, end=params.RANGE_END,
    days=params.WINDOW_DAYS, k=params.TOP_K,
) -> DataFrame:
    """Write a CSV file per model and date of the range, and return what the files hold."""
    i = Inputs(spark, data_dir)
    root = run_folder(spark, "files")
    rankings = range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end, days, k)
    ranking_files.write_ranking_files(rankings, root, day_range(start, end), MODELS)
    return ranking_files.read_ranking_files(spark, root)
