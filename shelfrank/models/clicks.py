"""A learned alternative to the fixed ranking rules: next-day click prediction.

For every active advertiser's product and day D with any activity in D-7..D-1, the
features are that window's views, impressions and clicks (log-scaled), and the label
is whether the product got any exact-type click on D.  Features come from the same
count-then-spread plan as the range rankings (no per-day jobs); each day's clicks are
also spread to their own day, so one aggregation gives features and label.  A logistic regression
from Spark ML is trained on one span of days and evaluated on a later one, and the
learned ranking orders each advertiser's products by predicted click probability.

The comparison job scores the learned lists against the two fixed rules on the same
held-out days by same-day hit rate: the three models' lists are stacked and joined once
with the day's distinct clicks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.operators.active import active_side, keep_active
from shelfrank.operators.scoring import ad_counts, dealt_by_day, dealt_by_product, spread_to_reco_dates, view_counts
from shelfrank.operators.topk import top_k
from shelfrank.plans import params
from shelfrank.plans.audit import hit_rate_by_day, list_hit_rate
from shelfrank.plans.backfill import range_rankings
from shelfrank.sources.tables import Inputs

PRODUCT_DAY = ["advertiser_id", "product_id", "date"]
FEATURES = ["log_views", "log_impressions", "log_clicks", "any_click"]
LEARNED_MODEL = "learned_clicks"

# Training and evaluation spans of the sample run (days D whose clicks are predicted).
TRAIN_START = "2026-03-08"
TRAIN_END = "2026-04-18"
TEST_START = "2026-04-19"
TEST_END = "2026-05-01"


def examples(advertiser_ids: DataFrame, product_views: DataFrame, ads_views: DataFrame, start, end,
             days: int = 7, with_labels: bool = True) -> DataFrame:
    """One row per (advertiser_id, product_id, date) with window activity, its
    features and (optionally) the label ``clicked``."""
    active = active_side(advertiser_ids)
    first, last = parse_day(start), parse_day(end)
    span = F.col("date").between(F.lit(first - _dt.timedelta(days=days)), F.lit(last))
    views = keep_active(view_counts(dealt_by_day(product_views.where(span)), PRODUCT_DAY), active)
    ads = keep_active(ad_counts(dealt_by_day(ads_views.where(span)), PRODUCT_DAY), active).where("impressions + clicks > 0")
    daily = dealt_by_product(views.unionByName(ads, allowMissingColumns=True))
    clicked = F.coalesce("clicks", F.lit(0)) > 0
    spread = spread_to_reco_dates(daily, first, last, days, own_day=clicked if with_labels else None)
    before = F.col("date") < F.col("reco_date")
    combined = spread.groupBy("advertiser_id", "product_id", "reco_date").agg(
        *[F.coalesce(F.sum(F.when(before, F.col(c))), F.lit(0)).alias(c) for c in ("views", "impressions", "clicks")],
        F.max((~before).cast("int")).alias("clicked"),
    )
    if with_labels:  # a day without any log row tells nothing about clicks; at most one row per day is broadcast
        logged = ads_views.where(F.col("date").between(F.lit(first), F.lit(last))).select(F.col("date").alias("reco_date"))
        combined = combined.join(F.broadcast(logged.distinct()), "reco_date", "left_semi")
    return combined.where(F.col("views") + F.col("impressions") + F.col("clicks") > 0).select(
        "advertiser_id", "product_id", F.col("reco_date").alias("date"), "views", "impressions", "clicks",
        "clicked",
        F.log1p("views").alias("log_views"), F.log1p("impressions").alias("log_impressions"),
        F.log1p("clicks").alias("log_clicks"), (F.col("clicks") > 0).cast("double").alias("any_click"),
    )


def train(training: DataFrame) -> PipelineModel:
    """Fit the logistic regression (a distributed tree aggregation per iteration)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="clicked", maxIter=50, regParam=0.001),
        ]
    )
    return pipeline.fit(training.withColumn("clicked", F.col("clicked").cast("double")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "prediction"
    )


def next_day_click_predictions(i: Inputs, train_start=TRAIN_START, train_end=TRAIN_END,
                               test_start=TEST_START, test_end=TEST_END) -> DataFrame:
    rows = examples(i.advertiser_ids(), i.product_views(), i.ads_views(), train_start, test_end).checkpoint()
    s, e = parse_day(train_start), parse_day(train_end)
    model = train(rows.where(F.col("date").between(F.lit(s), F.lit(e))))
    held_out = rows.where(F.col("date").between(F.lit(parse_day(test_start)), F.lit(parse_day(test_end))))
    return predict(model, held_out).select(
        "advertiser_id", "product_id", "date", "views", "impressions", "clicks", "clicked", "probability"
    )


def learned_ranking(i: Inputs, reco_date, train_days: int = 42, k: int = 20) -> DataFrame:
    """Train on the ``train_days`` days before ``reco_date`` and rank its candidates."""
    r = parse_day(reco_date)
    start = r - _dt.timedelta(days=train_days)
    rows = examples(i.advertiser_ids(), i.product_views(), i.ads_views(), start, r - _dt.timedelta(days=1))
    model = train(rows)
    candidates = examples(i.advertiser_ids(), i.product_views(), i.ads_views(), r, r, with_labels=False)
    scored = predict(model, candidates.withColumn("clicked", F.lit(0)))
    return top_k(scored, ["advertiser_id"], "probability", k).select(
        F.lit(LEARNED_MODEL).alias("model"), "advertiser_id", F.lit(r).alias("date"),
        F.col("product_id").alias("product_reco"), F.col("rank").cast("int").alias("rank"),
        F.col("probability").alias("score"),
    )


def held_out_lists(i: Inputs, train_start=TRAIN_START, train_end=TRAIN_END, test_start=TEST_START,
                   test_end=TEST_END, days: int = 7, k: int = 20) -> DataFrame:
    """Top-k lists of the three models for every held-out date in [test_start, test_end].

    One click model is trained on [train_start, train_end] and ranks each held-out
    day's candidates (products with activity in that day's window, features from the
    window only); the fixed rules come from the range rankings over the same days.
    """
    # Training and scoring read the examples from one reliable checkpoint instead of
    # recomputing the rolling counts for each.
    rows = examples(i.advertiser_ids(), i.product_views(), i.ads_views(), train_start, test_end, days).checkpoint()
    s, e = parse_day(train_start), parse_day(train_end)
    model = train(rows.where(F.col("date").between(F.lit(s), F.lit(e))))
    ts, te = parse_day(test_start), parse_day(test_end)
    held_out = predict(model, rows.where(F.col("date").between(F.lit(ts), F.lit(te))))
    learned = top_k(held_out, ["advertiser_id", "date"], "probability", k).select(
        F.lit(LEARNED_MODEL).alias("model"), "advertiser_id", "date",
        F.col("product_id").alias("product_reco"), F.col("rank").cast("int").alias("rank"),
    )
    fixed = range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), ts, te, days, k)
    return fixed.unionByName(learned)


def model_comparison(i: Inputs, train_start=TRAIN_START, train_end=TRAIN_END, test_start=TEST_START,
                     test_end=TEST_END, days: int = 7, k: int = 20) -> DataFrame:
    """Same-day hit rate per (model, date) of the learned and the two fixed rankings."""
    lists = held_out_lists(i, train_start, train_end, test_start, test_end, days, k)
    return hit_rate_by_day(list_hit_rate(lists, i.ads_views(), test_start, test_end))


def next_day_click_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the next-day click model."""
    return next_day_click_predictions(Inputs(spark, data_dir))


def learned_ranking_model_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE) -> DataFrame:
    return learned_ranking(Inputs(spark, data_dir), reco_date, k=params.TOP_K)


def ranking_model_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out comparison of the learned click ranking with top_product and top_ctr."""
    return model_comparison(Inputs(spark, data_dir), k=params.TOP_K)
