"""Ranking models against their expected-result SQL on the sample tables."""

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir, same_rows, spark_rows
from shelfrank.functions.dates import parse_day
from shelfrank.plans import params, ranking, serving
from shelfrank.sinks import store
from shelfrank.sources.tables import Inputs

P = dict(reco_date=params.RECO_DATE, days=params.WINDOW_DAYS, k=params.TOP_K)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_window_view_counts(spark, sf):
    d = data_dir(sf)
    assert_same(ranking.window_view_counts_query(spark, d), ranking.WINDOW_VIEW_COUNTS_SQL.format(**P), d)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_window_ctr_scores(spark, sf):
    d = data_dir(sf)
    assert_same(ranking.window_ctr_scores_query(spark, d), ranking.WINDOW_CTR_SCORES_SQL.format(**P), d)


def test_daily_top_product(spark):
    d = data_dir()
    assert_same(ranking.daily_top_product_job(spark, d), ranking.DAILY_TOP_PRODUCT_SQL.format(**P), d)


def test_daily_top_ctr(spark):
    d = data_dir()
    assert_same(ranking.daily_top_ctr_job(spark, d), ranking.DAILY_TOP_CTR_SQL.format(**P), d)


def test_daily_rankings(spark):
    d = data_dir("sf0.001")
    assert_same(ranking.daily_rankings_job(spark, d), ranking.DAILY_RANKINGS_SQL.format(**P), d)


def test_daily_run_into_existing_history(spark, tmp_path):
    """A rerun leaves one copy of the day, lookups find it, and other days stay as they were."""
    inputs, day = Inputs(spark, data_dir("sf0.001")), parse_day(params.RECO_DATE)
    root = str(tmp_path / "history")
    store.import_history(inputs.reco_history(), root)
    for load_id in (1, 2):
        published = ranking.daily_run(spark, inputs, params.DS, str(tmp_path), root, load_id, params.UPSERT_LOADED_AT)
    want = ranking.both_models(inputs.advertiser_ids(), inputs.product_views(), inputs.ads_views(), day)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, want.collect()))
    history = store.read_history(spark, root)
    assert {r.load_id for r in history.where(F.col("date") == day).collect()} == {2}
    other = F.col("date") != day
    assert same_rows(spark_rows(history.where(other)), spark_rows(inputs.reco_history().where(other)))
    advertiser = want.where("model = 'top_ctr'").first().advertiser_id
    found = serving.recommendations(history, "top_ctr", as_of=day, adv=advertiser).collect()
    assert len(found) == want.where((F.col("model") == "top_ctr") & (F.col("advertiser_id") == advertiser)).count()


def test_daily_run_rejects_bad_ds(spark):
    with pytest.raises(ValueError):
        ranking.daily_rankings_job(spark, data_dir("sf0.001"), ds="2026-13-01")
    with pytest.raises(ValueError):
        ranking.daily_rankings_job(spark, data_dir("sf0.001"), ds="May 1")


def test_filter_active_logs(spark):
    d = data_dir("sf0.001")
    assert_same(ranking.filter_active_logs_query(spark, d), ranking.FILTER_ACTIVE_LOGS_SQL, d)


def test_daily_run_on_odd_tables(spark):
    d = data_dir("odd")
    assert_same(ranking.daily_rankings_job(spark, d), ranking.DAILY_RANKINGS_SQL.format(**P), d)
