"""Beta priors for product click-through rates, and the ranking they smooth.

Per active advertiser, the (clicks, impressions) pairs of the scoring window are
modelled as beta-binomial draws; alpha and beta maximise

    sum over pairs of  log B(clicks + alpha, impressions - clicks + beta) - log B(alpha, beta)

The likelihood depends on a pair only through (clicks, impressions), so pairs are first
reduced to a weighted histogram per advertiser by a Spark aggregation; each
advertiser's histogram (at most one entry per distinct (clicks, impressions)) is then
fitted in one pandas call: a Newton ascent on (log alpha, log beta) with digamma and
trigamma derivatives and a line search on the exact log-likelihood.  When the maximum
is not finite (no clicks at all, every pair all-or-nothing, or no spread beyond a
binomial, detected by the likelihood's slope at the binomial limit) alpha and beta
are null.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.operators.topk import top_k
from shelfrank.plans import params
from shelfrank.plans.ranking import window_ctr_scores
from shelfrank.sources.tables import Inputs

FIT_SCHEMA = "advertiser_id string, pairs long, alpha double, beta double"

# The per-advertiser fit runs in Python workers; shipping this module's functions by
# value means executors need numpy and pandas but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Step at which the ascent has converged.
TOLERANCE = 1e-10
# Steps beyond the range of floating-point numbers are shortened.
LARGEST_LOG = 300.0


def _shifted(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shift arguments up to at least 6, returning the shifted values and the
    recurrence corrections of digamma and trigamma."""
    x = np.array(x, dtype=float)
    d = np.zeros_like(x)
    t = np.zeros_like(x)
    small = x < 6
    while small.any():
        d[small] -= 1.0 / x[small]
        t[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
        small = x < 6
    return x, d, t


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments: recurrence up to 6, then the asymptotic series."""
    x, d, _ = _shifted(x)
    f = 1.0 / (x * x)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return d + np.log(x) - 0.5 / x - series


def trigamma(x: np.ndarray) -> np.ndarray:
    """Trigamma for positive arguments: recurrence up to 6, then the asymptotic series."""
    x, _, t = _shifted(x)
    f = 1.0 / (x * x)
    series = 1 / x + f / 2 + f / x * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))
    return t + series


def _log_rise(a: float, k: np.ndarray) -> np.ndarray:
    """log Gamma(a + k) - log Gamma(a), without the loss of digits that a large ``a`` causes."""
    if a < 1e3:
        return np.array([math.lgamma(a + v) for v in k], dtype=float) - math.lgamma(a)
    return (a - 0.5) * np.log1p(k / a) + k * (np.log(a + k) - 1) + (1 / (a + k) - 1 / a) / 12


def _loglik(a: float, b: float, c: np.ndarray, n: np.ndarray, w: np.ndarray) -> float:
    return float((w * (_log_rise(a, c) + _log_rise(b, n - c) - _log_rise(a + b, n))).sum())


def _binomial_limit_score(c: np.ndarray, n: np.ndarray, w: np.ndarray) -> float:
    """Slope of the log-likelihood in 1 / (alpha + beta) at the binomial limit, with the
    mean fixed at its estimate; not positive means no spread beyond a binomial."""
    mu = (w * c).sum() / (w * n).sum()
    return float(
        (w * (c * (c - 1) / (2 * mu) + (n - c) * (n - c - 1) / (2 * (1 - mu)) - n * (n - 1) / 2)).sum()
    )


def fit_beta_binomial(clicks: np.ndarray, impressions: np.ndarray, weights: np.ndarray):
    """(alpha, beta) maximising the weighted beta-binomial likelihood, or (None, None)."""
    c = np.asarray(clicks, float)
    n = np.asarray(impressions, float)
    w = np.asarray(weights, float)
    if w.sum() < 2 or (c * w).sum() == 0 or ((n - c) * w).sum() == 0:
        return None, None
    if np.all((c == 0) | (c == n)):
        # Every pair all-or-nothing: the likelihood keeps growing as alpha, beta -> 0.
        return None, None
    if _binomial_limit_score(c, n, w) <= 0:
        return None, None
    mu = (w * c).sum() / (w * n).sum()
    u, v = math.log(mu * 10.0), math.log((1 - mu) * 10.0)
    current = _loglik(math.exp(u), math.exp(v), c, n, w)
    while True:  # each turn raises the likelihood, or ends
        a, b = math.exp(u), math.exp(v)
        common = digamma(a + b) - digamma(n + a + b)
        ga = (w * (digamma(c + a) - digamma(a) + common)).sum()
        gb = (w * (digamma(n - c + b) - digamma(b) + common)).sum()
        tcommon = trigamma(a + b) - trigamma(n + a + b)
        haa = (w * (trigamma(c + a) - trigamma(a) + tcommon)).sum()
        hbb = (w * (trigamma(n - c + b) - trigamma(b) + tcommon)).sum()
        hab = (w * tcommon).sum()
        gu, gv = a * ga, b * gb
        huu, hvv, huv = a * a * haa + a * ga, b * b * hbb + b * gb, a * b * hab
        det = huu * hvv - huv * huv
        if huu < 0 and det > 0:
            du, dv = -(hvv * gu - huv * gv) / det, -(huu * gv - huv * gu) / det
        else:
            du, dv = gu * 0.1 / max(1.0, abs(gu), abs(gv)), gv * 0.1 / max(1.0, abs(gu), abs(gv))
        step = 1.0
        while step > 1e-8:
            nu, nv = u + step * du, v + step * dv
            inside = max(abs(nu), abs(nv)) < LARGEST_LOG
            trial = _loglik(math.exp(nu), math.exp(nv), c, n, w) if inside else -math.inf
            if trial > current:
                break
            step /= 2
        else:
            break
        moved = max(abs(nu - u), abs(nv - v))
        u, v, current = nu, nv, trial
        if moved < TOLERANCE:
            break
    return math.exp(u), math.exp(v)


def log_likelihood(alpha: float, beta: float, clicks, impressions, weights) -> float:
    """The weighted beta-binomial log-likelihood (without the binomial coefficients)."""
    from math import lgamma

    total = 0.0
    for c, n, w in zip(clicks, impressions, weights):
        total += w * (
            lgamma(c + alpha) + lgamma(n - c + beta) - lgamma(n + alpha + beta)
            - lgamma(alpha) - lgamma(beta) + lgamma(alpha + beta)
        )
    return total


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    a, b = fit_beta_binomial(pdf["clicks"].to_numpy(), pdf["impressions"].to_numpy(), pdf["weight"].to_numpy())
    return pd.DataFrame(
        {"advertiser_id": [pdf["advertiser_id"].iloc[0]], "pairs": [int(pdf["weight"].sum())],
         "alpha": [a], "beta": [b]}
    )


def fit_priors(scores: DataFrame) -> DataFrame:
    """Per advertiser with at least two scored pairs: pairs, alpha, beta."""
    histogram = (
        scores.select("advertiser_id", F.least("clicks", "impressions").alias("clicks"), "impressions")
        .groupBy("advertiser_id", "clicks", "impressions")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    sizes = histogram.groupBy("advertiser_id").agg(F.sum("weight").alias("pairs")).where(F.col("pairs") >= 2)
    return histogram.join(sizes.select("advertiser_id"), "advertiser_id", "left_semi").groupBy(
        "advertiser_id"
    ).applyInPandas(_fit_group, FIT_SCHEMA)


def smoothed_ranking(scores: DataFrame, priors: DataFrame, reco_date, k: int = 20) -> DataFrame:
    """Rank by (min(clicks, impressions) + alpha) / (impressions + alpha + beta); raw ctr
    where the advertiser has no fitted prior."""
    shrunk = (F.least("clicks", "impressions") + F.col("alpha")) / (
        F.col("impressions") + F.col("alpha") + F.col("beta")
    )
    scored = scores.join(priors.select("advertiser_id", "alpha", "beta"), "advertiser_id", "left").withColumn(
        "score", F.when(F.col("alpha").isNull(), F.col("ctr")).otherwise(shrunk)
    )
    return top_k(scored, ["advertiser_id"], "score", k).select(
        "advertiser_id", F.lit(parse_day(reco_date)).alias("date"), "product_id",
        F.col("rank").cast("int").alias("rank"), "score",
    )


def ctr_prior_fit_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return fit_priors(window_ctr_scores(i.advertiser_ids(), i.ads_views(), reco_date, params.WINDOW_DAYS))


def smoothed_ctr_ranking_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    scores = window_ctr_scores(i.advertiser_ids(), i.ads_views(), reco_date, params.WINDOW_DAYS)
    return smoothed_ranking(scores, fit_priors(scores), reco_date, params.TOP_K)
