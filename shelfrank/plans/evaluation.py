"""How well lists do: clicks by list position, and the look-back that suits each rule.

Both answers start from one count per (advertiser, product, day), so the event log is
aggregated once and a hot advertiser's events collapse within each task before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.functions.events import MODELS, TOP_CTR, TOP_PRODUCT, ctr
from shelfrank.operators.active import active_side, keep_active
from shelfrank.operators.history import LIST_KEY, current_history
from shelfrank.operators.scoring import ad_counts, dealt_by_day, dealt_by_product, spread_to_reco_dates, view_counts
from shelfrank.operators.topk import top_k
from shelfrank.plans import params
from shelfrank.plans.backfill import ALL_ROWS, RANKINGS_FOR_RANGE_SQL
from shelfrank.plans.ranking import ACTIVE_IDS_SQL
from shelfrank.plans.serving import CURRENT_HISTORY_SQL
from shelfrank.sources.tables import Inputs

PRODUCT_DAY = ["advertiser_id", "product_id", "date"]

# ------------------------------------------------------------------ expected-result SQL

CLICK_LIFT_BY_RANK_SQL = f"""
WITH cur AS (SELECT model, advertiser_id, date, product_reco AS product_id, rank FROM ({CURRENT_HISTORY_SQL}) h),
day AS (
  SELECT advertiser_id, product_id, date,
         count(*) FILTER (WHERE type = 'impression') AS i, count(*) FILTER (WHERE type = 'click') AS c
  FROM ads_views WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
base AS (
  SELECT l.model, l.advertiser_id, l.date, sum(d.i)::DOUBLE AS i, sum(d.c)::DOUBLE AS c
  FROM (SELECT DISTINCT model, advertiser_id, date FROM cur) l JOIN day d USING (advertiser_id, date)
  WHERE NOT EXISTS (SELECT 1 FROM cur x WHERE x.model = l.model AND x.advertiser_id = l.advertiser_id
                    AND x.date = l.date AND x.product_id = d.product_id)
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN expected_clicks > 0 THEN clicks / expected_clicks END AS lift FROM (
  SELECT model, rank, count(*)::BIGINT AS list_rows, sum(d.i)::BIGINT AS impressions, sum(d.c)::BIGINT AS clicks,
         sum(d.i * b.c / b.i) AS expected_clicks
  FROM cur JOIN day d USING (advertiser_id, product_id, date) JOIN base b USING (model, advertiser_id, date)
  WHERE d.i > 0 AND b.i > 0
  GROUP BY model, rank
)
"""

RANKING_WINDOW_BACKTEST_SQL = f"""
WITH lists AS ({{lists}}),
clicks AS (
  SELECT advertiser_id, product_id AS product_reco, date, count(*) AS clicks FROM ads_views
  WHERE advertiser_id IN {ACTIVE_IDS_SQL} AND product_id IS NOT NULL AND type = 'click'
    AND date BETWEEN DATE '{{start}}' AND DATE '{{end}}'
  GROUP BY 1, 2, 3
),
scored AS (
  SELECT l.model, l.window_days, count(*) AS listed, count(c.clicks) AS hits, coalesce(sum(c.clicks), 0) AS caught
  FROM lists l LEFT JOIN clicks c USING (advertiser_id, product_reco, date)
  WHERE l.date IN (SELECT date FROM clicks)
  GROUP BY 1, 2
)
SELECT model, window_days::INTEGER AS window_days, coalesce(listed, 0)::BIGINT AS listed, coalesce(hits, 0)::BIGINT AS hits,
       hits::DOUBLE / listed AS hit_rate, total::BIGINT AS clicks, coalesce(caught, 0)::BIGINT AS caught,
       CASE WHEN total > 0 THEN coalesce(caught, 0)::DOUBLE / total END AS recall
FROM (SELECT unnest(['top_product', 'top_ctr']) AS model) m
CROSS JOIN (SELECT unnest({{windows}}) AS window_days) w
CROSS JOIN (SELECT coalesce(sum(clicks), 0) AS total FROM clicks) t
LEFT JOIN scored USING (model, window_days)
"""


def window_lists_sql(start: str, end: str, windows: tuple[int, ...], k: int) -> str:
    """The lists of both models for each window length, stacked."""
    return " UNION ALL ".join(
        f"SELECT {w} AS window_days, * FROM ({RANKINGS_FOR_RANGE_SQL.format(arrival=ALL_ROWS, start=start, end=end, days=w, k=k)}) r"
        for w in windows
    )


# ------------------------------------------------------------------ frames


def click_lift_by_rank(history: DataFrame, ads_views: DataFrame) -> DataFrame:
    """Per model and rank, clicks on listed products next to those expected at the list's base rate.

    The base rate of a list is clicks / impressions over the advertiser's products of that
    day that are not on it.  It is taken as the advertiser's total minus the list's own
    counts, so no product outside the list is ever joined to it.
    """
    start, end = history.agg(F.min("date"), F.max("date")).first()
    counts = ad_counts(ads_views.where(F.col("date").between(F.lit(start), F.lit(end))), PRODUCT_DAY)
    totals = counts.groupBy("advertiser_id", "date").agg(
        F.sum("impressions").alias("all_impressions"), F.sum("clicks").alias("all_clicks")
    )
    listed = (
        current_history(history)
        .groupBy(*LIST_KEY, F.col("product_reco").alias("product_id"))
        .agg(F.collect_list("rank").alias("ranks"))  # a product is seldom on a list twice
        .join(counts, PRODUCT_DAY)
    )
    of_list = Window.partitionBy(*LIST_KEY)
    rows = (
        listed.withColumn("_impressions", F.sum("impressions").over(of_list))
        .withColumn("_clicks", F.sum("clicks").over(of_list))
        .join(totals, ["advertiser_id", "date"])
        .withColumn("others", F.col("all_impressions") - F.col("_impressions"))
        .where("impressions > 0 and others > 0")
        .withColumn("expected", F.col("impressions") * (F.col("all_clicks") - F.col("_clicks")) / F.col("others"))
    )
    return (
        rows.withColumn("rank", F.explode("ranks"))
        .groupBy("model", "rank")
        .agg(
            F.count(F.lit(1)).alias("list_rows"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("expected").alias("expected_clicks"),
        )
        .withColumn("lift", F.try_divide(F.col("clicks").cast("double"), "expected_clicks"))
    )


def window_backtest(
    advertiser_ids: DataFrame, product_views: DataFrame, ads_views: DataFrame, start, end,
    windows: tuple[int, ...] = params.BACKTEST_WINDOWS, k: int = params.TOP_K,
) -> DataFrame:
    """Both models' lists for several window lengths, scored by the clicks of the day they serve.

    One row per model and length, over the recommendation dates from ``start`` to ``end``
    that have a click.  Each log is counted per day once, and both logs' counts are dealt out
    together: all lengths are summed in one pass, and a product's clicks of the day it is listed for are
    at hand where lists are cut, so no list has to be joined to them.
    """
    first, last = parse_day(start), parse_day(end)
    active = active_side(advertiser_ids)
    span = F.col("date").between(F.lit(first - _dt.timedelta(days=max(windows))), F.lit(last))
    views = keep_active(view_counts(dealt_by_day(product_views.where(span)), PRODUCT_DAY), active)
    ads = keep_active(ad_counts(dealt_by_day(ads_views.where(span)), PRODUCT_DAY), active).where("impressions + clicks > 0").checkpoint()
    clicks = ads.where((F.col("clicks") > 0) & (F.col("date") >= F.lit(first))).select("date", "clicks")
    # a row here becomes one per date and then one per list
    daily = dealt_by_product(views.unionByName(ads, allowMissingColumns=True), times=4)
    spread = spread_to_reco_dates(daily, first, last, max(windows), own_day=F.coalesce("clicks", F.lit(0)) > 0)
    age = F.date_diff("reco_date", "date")
    sums = spread.groupBy("advertiser_id", "product_id", "reco_date").agg(
        F.coalesce(F.sum(F.when(age == 0, F.col("clicks"))), F.lit(0)).alias("caught"),
        *[
            F.coalesce(F.sum(F.when(age.between(1, w), F.col(c))), F.lit(0)).alias(f"{c}_{w}")
            for w in windows for c in ("views", "impressions", "clicks")
        ],
    )

    def entry(model: str, days: int, score: Column) -> Column:
        return F.struct(F.lit(model).alias("model"), F.lit(days).alias("window_days"), score.alias("score"))

    entries = [
        entry(*of) for w in windows for of in (
            (TOP_PRODUCT, w, F.when(F.col(f"views_{w}") > 0, F.col(f"views_{w}").cast("double"))),
            (TOP_CTR, w, ctr(f"clicks_{w}", f"impressions_{w}")),
        )
    ]
    scores = sums.select("advertiser_id", "product_id", "reco_date", "caught", F.inline(F.array(*entries))).where("score is not null")
    lists = top_k(scores, ["advertiser_id", "reco_date", "model", "window_days"], "score", k)
    none = F.lit(0).cast("long")
    scored = (
        lists.withColumnRenamed("reco_date", "date")
        .join(clicks.select("date").distinct(), "date", "left_semi")
        .select("model", "window_days", F.lit(1).cast("long").alias("listed"), (F.col("caught") > 0).cast("long").alias("hits"),
                "caught", none.alias("clicks"))
    )
    total = clicks.agg(F.coalesce(F.sum("clicks"), none).alias("clicks"))
    every = total.select(F.explode(F.array(*map(F.lit, MODELS))).alias("model"), "clicks").select(
        "model", F.explode(F.array(*map(F.lit, windows))).alias("window_days"), none.alias("listed"), none.alias("hits"),
        none.alias("caught"), "clicks"
    )
    sums = scored.unionByName(every).groupBy("model", "window_days").agg(
        *[F.sum(c).alias(c) for c in ("listed", "hits", "caught", "clicks")]
    )
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return sums.select("model", "window_days", "listed", "hits", share("hits", "listed").alias("hit_rate"),
                       "clicks", "caught", share("caught", "clicks").alias("recall"))


# ------------------------------------------------------------------ entry points (spark, data_dir)


def click_lift_by_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return click_lift_by_rank(i.reco_history(), i.ads_views())


def ranking_window_backtest_query(
    spark: SparkSession, data_dir: str, start=params.BACKTEST_START, end=params.LOG_SPAN_END
) -> DataFrame:
    i = Inputs(spark, data_dir)
    return window_backtest(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end)
