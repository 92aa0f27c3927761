"""Learned models: checked by brute force, local optimality and held-out accuracy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from shelfrank import schemas
from shelfrank.models import clicks, forecast, priors
from shelfrank.plans import params
from shelfrank.plans.ranking import window_ctr_scores
from shelfrank.sources.tables import Inputs


def _is_local_max(a, b, c, n, w):
    best = priors.log_likelihood(a, b, c, n, w)
    for da, db in ((1.02, 1), (0.98, 1), (1, 1.02), (1, 0.98), (1.02, 1.02), (0.98, 0.98)):
        if priors.log_likelihood(a * da, b * db, c, n, w) > best + 1e-9:
            return False
    return True


def test_fit_recovers_known_prior():
    # Made-up draws from a known beta-binomial, for this test only.
    rng = np.random.default_rng(7)
    n = rng.integers(20, 400, size=3000)
    p = rng.beta(2.0, 60.0, size=n.size)
    c = rng.binomial(n, p)
    a, b = priors.fit_beta_binomial(c, n, np.ones_like(n))
    assert abs(a - 2.0) / 2.0 < 0.25 and abs(b - 60.0) / 60.0 < 0.25
    assert _is_local_max(a, b, c, n, np.ones_like(n))


def test_fit_has_no_finite_maximum_without_clicks():
    assert priors.fit_beta_binomial([0, 0, 0], [5, 9, 2], [1, 1, 1]) == (None, None)
    assert priors.fit_beta_binomial([1, 0, 3], [1, 4, 3], [1, 1, 1]) == (None, None)
    assert priors.fit_beta_binomial([1], [10], [1]) == (None, None)


def test_fit_follows_a_very_strong_prior():
    # Made-up counts, spread six times as much as binomial draws.
    n, c = np.full(2, 10**8), np.array([10**6 - 2437, 10**6 + 2437])
    a, b = priors.fit_beta_binomial(c, n, np.ones(2))
    assert 1e7 < a + b < 5e7 and abs(a / (a + b) - 0.01) < 1e-5
    best = priors._loglik(a, b, c, n, np.ones(2))
    assert all(priors._loglik(a * x, b * x, c, n, np.ones(2)) < best for x in (0.9, 1.1))


def test_prior_fit_is_a_local_maximum(spark):
    d = data_dir()
    i = Inputs(spark, d)
    scores = window_ctr_scores(i.advertiser_ids(), i.ads_views(), params.RECO_DATE)
    pairs = {}
    for r in scores.collect():
        pairs.setdefault(r.advertiser_id, []).append((min(r.clicks, r.impressions), r.impressions))
    fits = priors.ctr_prior_fit_query(spark, d).collect()
    assert {f.advertiser_id for f in fits} == {a for a, v in pairs.items() if len(v) >= 2}
    for f in fits:
        c, n = map(np.array, zip(*pairs[f.advertiser_id]))
        assert f.pairs == len(c)
        if f.alpha is not None:
            assert f.alpha > 0 and f.beta > 0
            assert _is_local_max(f.alpha, f.beta, c, n, np.ones_like(c))


def test_smoothed_ranking_matches_brute_force(spark):
    d = data_dir()
    i = Inputs(spark, d)
    scores = window_ctr_scores(i.advertiser_ids(), i.ads_views(), params.RECO_DATE)
    fit = {f.advertiser_id: (f.alpha, f.beta) for f in priors.fit_priors(scores).collect()}
    expect = {}
    for r in scores.collect():
        a, b = fit.get(r.advertiser_id, (None, None))
        s = r.ctr if a is None else (min(r.clicks, r.impressions) + a) / (r.impressions + a + b)
        expect.setdefault(r.advertiser_id, []).append((-s, r.product_id))
    got = {}
    for r in priors.smoothed_ctr_ranking_query(spark, d).collect():
        got.setdefault(r.advertiser_id, []).append((r.rank, r.product_id))
    for adv, items in expect.items():
        want = [p for _, p in sorted(items)[:20]]
        assert [p for _, p in sorted(got[adv])] == want


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_click_model_beats_chance_on_held_out_days(spark):
    rows = clicks.next_day_click_model_query(spark, data_dir("sf0.1")).select("clicked", "probability").collect()
    labels = np.array([r.clicked for r in rows])
    probs = np.array([r.probability for r in rows])
    assert labels.sum() > 0
    assert _auc(labels, probs) > 0.6


def test_learned_ranking_shape(spark):
    rows = clicks.learned_ranking_model_query(spark, data_dir()).collect()
    per_adv = {}
    for r in rows:
        assert r.date == dt.date(2026, 5, 2) and 0 <= r.score <= 1
        per_adv.setdefault(r.advertiser_id, []).append(r.rank)
    assert per_adv
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 20 for v in per_adv.values())


def test_forecast_backtest_against_naive(spark):
    d = data_dir("sf0.1")
    i = Inputs(spark, d)
    start = dt.date(2026, 4, 22)
    fc = {(r[0], r[1]): r[2] for r in forecast.forecast(i.advertiser_ids(), i.product_views(), start).collect()}
    actual = {(r[0], r[1]): r[2] for r in forecast.daily_views(
        i.advertiser_ids(), i.product_views(), start - dt.timedelta(days=7), start + dt.timedelta(days=6)).collect()}
    advs = {a for a, _ in fc}
    days = [start + dt.timedelta(days=k) for k in range(7)]
    naive = {a: np.mean([actual.get((a, start - dt.timedelta(days=k)), 0) for k in range(1, 8)]) for a in advs}
    err = np.mean([abs(fc[(a, t)] - actual.get((a, t), 0)) for a in advs for t in days])
    base = np.mean([abs(naive[a] - actual.get((a, t), 0)) for a in advs for t in days])
    assert len(fc) == 7 * len(advs)
    assert err <= 1.25 * base


def test_forecast_covers_every_active_advertiser(spark):
    # Made-up log: one advertiser viewed every day, one only long ago, one never, one inactive.
    start = dt.date(2026, 4, 22)
    days = [start - dt.timedelta(days=k) for k in range(1, 50)]
    rows = [("daily", "p", d, None) for d in days for _ in range(4)] + [("old", "p", days[-1], None)] * 9 + [("off", "p", days[0], None)]
    log = spark.createDataFrame(rows, schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([("daily",), ("old",), ("never",), ("never",), (None,)], "advertiser_id string")
    got = {}
    for r in forecast.forecast(active, log, start).collect():
        got.setdefault(r.advertiser_id, []).append(r.forecast_views)
    assert {a: len(v) for a, v in got.items()} == {"daily": 7, "old": 7, "never": 7}
    assert np.allclose(got["daily"], 4) and set(got["never"]) == {0.0} and max(got["old"]) < 0.5


def test_days_without_a_log_are_no_examples(spark):
    i = Inputs(spark, data_dir())
    rows = clicks.examples(i.advertiser_ids(), i.product_views(), i.ads_views(), "2026-04-04", "2026-04-06")
    assert {r.date.day for r in rows.select("date").distinct().collect()} == {4, 6}


def test_digamma_and_trigamma_match_lgamma_derivatives():
    import math

    for x in (0.01, 0.3, 1.0, 2.5, 7.0, 40.0, 1e4):
        h = 1e-5 * max(x, 1e-3)
        d = (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)
        t = (math.lgamma(x + h) - 2 * math.lgamma(x) + math.lgamma(x - h)) / (h * h)
        assert abs(priors.digamma(np.array([x]))[0] - d) <= 1e-5 * max(1, abs(d))
        assert abs(priors.trigamma(np.array([x]))[0] - t) <= 1e-3 * max(1, abs(t))


def test_model_comparison_matches_brute_force_hits(spark):
    i = Inputs(spark, data_dir())
    lists = clicks.held_out_lists(i).collect()
    got = {(r.model, r.date): r for r in clicks.model_comparison(i).collect()}
    clicked = {
        (r.advertiser_id, r.product_id, r.date)
        for r in i.ads_views().where(F.col("type") == "click").select("advertiser_id", "product_id", "date").collect()
    }
    per_list = {}
    for r in lists:
        per_list.setdefault((r.model, r.advertiser_id, r.date), set()).add(r.product_reco)
    assert {m for m, _, _ in per_list} == {"top_product", "top_ctr", clicks.LEARNED_MODEL}
    want = {}
    for (model, adv, day), products in per_list.items():
        assert len(products) <= 20
        hits = sum((adv, p, day) in clicked for p in products)
        w = want.setdefault((model, day), [0, 0, 0])
        w[0] += 1
        w[1] += len(products)
        w[2] += hits
    assert set(got) == set(want)
    for key, (advertisers, listed, hits) in want.items():
        r = got[key]
        assert (r.advertisers, r.listed, r.hits) == (advertisers, listed, hits)
        assert abs(r.hit_rate - hits / listed) < 1e-12
    days = {d for _, d in got}
    assert min(days) == dt.date(2026, 4, 19) and max(days) == dt.date(2026, 5, 1)
