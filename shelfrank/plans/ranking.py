"""The two ranking models and the daily run.

* top_product: per active advertiser, products by views over the window R-7..R-1,
  ties to the smaller product id, top 20.
* top_ctr: per active advertiser, products with at least one impression by
  clicks / impressions over the same window, ties to the smaller product id, top 20.

Each model is one lazy plan: Parquet scan with the date range pushed down ->
broadcast semi-join with the (size-checked) active list -> partial + final hash
aggregate on (advertiser, product) -> partial + final per-advertiser top-k.  The CTR
model counts impressions and clicks in one conditional aggregation instead of two
aggregations and a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.dates import parse_day
from shelfrank.functions.events import MODELS, TOP_CTR, TOP_PRODUCT
from shelfrank.operators.active import active_side, keep_active
from shelfrank.operators.scoring import ad_counts, ctr_scores, in_window, view_counts
from shelfrank.operators.topk import top_k
from shelfrank.plans import params
from shelfrank.sinks import store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the input tables (registered as views under their names)
# that state what the queries of this module return.  Placeholders in braces are the
# run parameters.

ACTIVE_IDS_SQL = "(SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)"

WINDOW_VIEW_COUNTS_SQL = f"""
SELECT advertiser_id, product_id, count(*)::BIGINT AS views
FROM product_views
WHERE advertiser_id IN {ACTIVE_IDS_SQL}
  AND product_id IS NOT NULL
  AND date BETWEEN DATE '{{reco_date}}' - {{days}} AND DATE '{{reco_date}}' - 1
GROUP BY advertiser_id, product_id
"""

# Written as two separate counts and a left join, an independent form of the single
# conditional aggregation the Spark plan uses.
WINDOW_CTR_SCORES_SQL = f"""
WITH w AS (
  SELECT * FROM ads_views
  WHERE advertiser_id IN {ACTIVE_IDS_SQL}
    AND product_id IS NOT NULL
    AND date BETWEEN DATE '{{reco_date}}' - {{days}} AND DATE '{{reco_date}}' - 1
),
imp AS (SELECT advertiser_id, product_id, count(*) AS impressions FROM w WHERE type = 'impression' GROUP BY 1, 2),
clk AS (SELECT advertiser_id, product_id, count(*) AS clicks FROM w WHERE type = 'click' GROUP BY 1, 2)
SELECT imp.advertiser_id, imp.product_id, imp.impressions::BIGINT AS impressions,
       coalesce(clk.clicks, 0)::BIGINT AS clicks,
       coalesce(clk.clicks, 0)::DOUBLE / imp.impressions AS ctr
FROM imp LEFT JOIN clk ON imp.advertiser_id = clk.advertiser_id AND imp.product_id = clk.product_id
"""

DAILY_TOP_PRODUCT_SQL = f"""
SELECT advertiser_id, DATE '{{reco_date}}' AS date, product_id, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) AS rank
  FROM ({WINDOW_VIEW_COUNTS_SQL}) s
) WHERE rank <= {{k}}
"""

DAILY_TOP_CTR_SQL = f"""
SELECT advertiser_id, DATE '{{reco_date}}' AS date, product_id, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) AS rank
  FROM ({WINDOW_CTR_SCORES_SQL}) s
) WHERE rank <= {{k}}
"""

DAILY_RANKINGS_SQL = f"""
SELECT 'top_product' AS model, advertiser_id, date, product_id AS product_reco, rank FROM ({DAILY_TOP_PRODUCT_SQL}) p
UNION ALL
SELECT 'top_ctr' AS model, advertiser_id, date, product_id AS product_reco, rank FROM ({DAILY_TOP_CTR_SQL}) c
"""

FILTER_ACTIVE_LOGS_SQL = f"""
SELECT 'product_views' AS log, advertiser_id, product_id, NULL::VARCHAR AS type, date, received_at
FROM product_views WHERE advertiser_id IN {ACTIVE_IDS_SQL}
UNION ALL
SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, received_at
FROM ads_views WHERE advertiser_id IN {ACTIVE_IDS_SQL}
"""


# ------------------------------------------------------------------ frames


def window_view_counts(
    advertiser_ids: DataFrame, product_views: DataFrame, reco_date, days: int = 7, active: DataFrame | None = None
) -> DataFrame:
    """Views per active (advertiser_id, product_id) over R-days .. R-1, uncut."""
    active = active if active is not None else active_side(advertiser_ids)
    rows = product_views.where(in_window(reco_date, days)).select("advertiser_id", "product_id", "date")
    return keep_active(view_counts(rows), active)


def window_ctr_scores(
    advertiser_ids: DataFrame, ads_views: DataFrame, reco_date, days: int = 7, active: DataFrame | None = None
) -> DataFrame:
    """Impressions, clicks and ctr per active pair with at least one impression."""
    active = active if active is not None else active_side(advertiser_ids)
    rows = ads_views.where(in_window(reco_date, days)).select("advertiser_id", "product_id", "type", "date")
    return keep_active(ctr_scores(ad_counts(rows)), active)


def _stamp(ranked: DataFrame, reco_date) -> DataFrame:
    return ranked.select(
        "advertiser_id",
        F.lit(parse_day(reco_date)).alias("date"),
        "product_id",
        F.col("rank").cast("int").alias("rank"),
    )


def rank_views(counts: DataFrame, reco_date, k: int = 20) -> DataFrame:
    return _stamp(top_k(counts, ["advertiser_id"], "views", k), reco_date)


def rank_ctr(scores: DataFrame, reco_date, k: int = 20) -> DataFrame:
    return _stamp(top_k(scores, ["advertiser_id"], "ctr", k), reco_date)


def top_product(advertiser_ids, product_views, reco_date, days: int = 7, k: int = 20, active=None) -> DataFrame:
    """Most-viewed ranking for ``reco_date``: advertiser_id, date, product_id, rank."""
    return rank_views(window_view_counts(advertiser_ids, product_views, reco_date, days, active), reco_date, k)


def top_ctr(advertiser_ids, ads_views, reco_date, days: int = 7, k: int = 20, active=None) -> DataFrame:
    """Highest-CTR ranking for ``reco_date``: advertiser_id, date, product_id, rank."""
    return rank_ctr(window_ctr_scores(advertiser_ids, ads_views, reco_date, days, active), reco_date, k)


def as_rankings(ranking: DataFrame, model: str) -> DataFrame:
    """One model's daily ranking in serving columns with its model name."""
    return ranking.select(
        F.lit(model).alias("model"), "advertiser_id", "date", F.col("product_id").alias("product_reco"), "rank"
    )


def both_models(advertiser_ids, product_views, ads_views, reco_date, days: int = 7, k: int = 20) -> DataFrame:
    """Both rankings for ``reco_date`` stacked: model, advertiser_id, date, product_reco, rank."""
    active = active_side(advertiser_ids)
    return as_rankings(top_product(None, product_views, reco_date, days, k, active), TOP_PRODUCT).unionByName(
        as_rankings(top_ctr(None, ads_views, reco_date, days, k, active), TOP_CTR)
    )


def filtered_logs(advertiser_ids: DataFrame, product_views: DataFrame, ads_views: DataFrame) -> DataFrame:
    """Both logs restricted to active advertisers, all dates, in the unified log shape."""
    active = active_side(advertiser_ids)
    pv = keep_active(product_views, active).select(
        F.lit("product_views").alias("log"),
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "date",
        "received_at",
    )
    av = keep_active(ads_views, active).select(F.lit("ads_views").alias("log"), *schemas.ADS_VIEWS.fieldNames())
    return pv.unionByName(av)


# ------------------------------------------------------------------ the daily run


def filter_active_logs_job(spark: SparkSession, inputs: Inputs, out_root: str) -> DataFrame:
    """Write both filtered logs to ``out_root`` in one job, in place of earlier ones, and return them."""
    logs = filtered_logs(inputs.advertiser_ids(), inputs.product_views(), inputs.ads_views())
    store.write_filtered_logs(logs, out_root)
    return store.read_filtered_logs(spark, out_root)


def daily_run(
    spark: SparkSession,
    inputs: Inputs,
    ds: str,
    out_root: str,
    history_root: str,
    load_id: int,
    loaded_at: _dt.datetime,
    days: int = 7,
    k: int = 20,
) -> DataFrame:
    """The whole daily run for scheduler date ``ds`` (text ``YYYY-MM-DD``).

    1. validate ``ds`` (a bad date fails before anything is written);
    2. write the filtered logs;
    3. rank both models for R = ds + 1 from the filtered logs (the window's date range
       is pushed to the Parquet scan) and write their rankings, replacing earlier output
       for R;
    4. publish both written rankings to the history store in one commit, replacing the
       date, so a rerun for the same ``ds`` leaves one copy of R.

    Returns the published rows of R.
    """
    reco_date = parse_day(ds) + _dt.timedelta(days=1)
    logs = filter_active_logs_job(spark, inputs, out_root)
    pv = logs.where(F.col("log") == "product_views")
    av = logs.where(F.col("log") == "ads_views")
    ranked = as_rankings(rank_views(view_counts(pv.where(in_window(reco_date, days))), reco_date, k), TOP_PRODUCT)
    ranked = ranked.unionByName(
        as_rankings(rank_ctr(ctr_scores(ad_counts(av.where(in_window(reco_date, days)))), reco_date, k), TOP_CTR)
    )
    store.write_rankings(ranked, f"{out_root}/rankings", [reco_date], MODELS)
    of_day = F.col("date") == F.lit(reco_date)
    written = store.read_rankings(spark, f"{out_root}/rankings").where(of_day)
    store.upsert_history(written, history_root, [reco_date], load_id, loaded_at)
    return (
        store.read_history(spark, history_root)
        .where(of_day)
        .select("model", "advertiser_id", "date", "product_reco", F.col("rank").cast("int").alias("rank"))
    )


# ------------------------------------------------------------------ entry points (spark, data_dir)


def window_view_counts_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE, days=params.WINDOW_DAYS):
    i = Inputs(spark, data_dir)
    return window_view_counts(i.advertiser_ids(), i.product_views(), reco_date, days)


def window_ctr_scores_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE, days=params.WINDOW_DAYS):
    i = Inputs(spark, data_dir)
    return window_ctr_scores(i.advertiser_ids(), i.ads_views(), reco_date, days)


def _publish_one_model(spark, ranking: DataFrame, model: str, reco_date, job: str) -> DataFrame:
    root = run_folder(spark, job)
    store.write_rankings(as_rankings(ranking, model), root, [parse_day(reco_date)], [model])
    return (
        store.read_rankings(spark, root)
        .where((F.col("model") == model) & (F.col("date") == F.lit(parse_day(reco_date))))
        .select("advertiser_id", "date", F.col("product_reco").alias("product_id"), "rank")
    )


def daily_top_product_job(
    spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE, days=params.WINDOW_DAYS, k=params.TOP_K
) -> DataFrame:
    """Rank by views for ``reco_date``, write the day's ranking file and return it."""
    i = Inputs(spark, data_dir)
    ranking = top_product(i.advertiser_ids(), i.product_views(), reco_date, days, k)
    return _publish_one_model(spark, ranking, TOP_PRODUCT, reco_date, "top_product")


def daily_top_ctr_job(
    spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE, days=params.WINDOW_DAYS, k=params.TOP_K
) -> DataFrame:
    """Rank by CTR for ``reco_date``, write the day's ranking file and return it."""
    i = Inputs(spark, data_dir)
    ranking = top_ctr(i.advertiser_ids(), i.ads_views(), reco_date, days, k)
    return _publish_one_model(spark, ranking, TOP_CTR, reco_date, "top_ctr")


def daily_rankings_job(spark: SparkSession, data_dir: str, ds=params.DS) -> DataFrame:
    """The daily run for ``ds``, published into a copy of the history; returns the day's rows there."""
    parse_day(ds)
    inputs, root = Inputs(spark, data_dir, exact=True), run_folder(spark, "daily")
    store.import_history(inputs.reco_history(), f"{root}/history")
    return daily_run(
        spark,
        inputs,
        ds,
        out_root=root,
        history_root=f"{root}/history",
        load_id=params.UPSERT_LOAD_ID,
        loaded_at=params.UPSERT_LOADED_AT,
    )


def filter_active_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered logs into a fresh run folder and return them."""
    return filter_active_logs_job(spark, Inputs(spark, data_dir, exact=True), run_folder(spark, "filtered"))
