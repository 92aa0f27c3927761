"""Evaluation, repair and day-to-answers jobs against their expected-result SQL."""

import datetime as dt

import pytest

from comparing import assert_same, data_dir, same_rows, spark_rows
from shelfrank import schemas
from shelfrank.plans import evaluation, params, repair, service

BACKTEST = dict(start=params.BACKTEST_START, end=params.LOG_SPAN_END)
BACKTEST_SQL = evaluation.RANKING_WINDOW_BACKTEST_SQL.format(
    lists=evaluation.window_lists_sql(**BACKTEST, windows=params.BACKTEST_WINDOWS, k=params.TOP_K),
    windows=list(params.BACKTEST_WINDOWS), **BACKTEST,
)
DAY_SQL = service.RUN_DAY_AND_SERVE_SQL.format(
    reco_date=params.RECO_DATE, as_of=params.RECO_DATE, days=params.WINDOW_DAYS, k=params.TOP_K,
    load_id=params.UPSERT_LOAD_ID, loaded_at="2026-05-02 02:00:00+00",
)
CASES = {
    "click_lift_by_rank": (evaluation.click_lift_by_rank_query, evaluation.CLICK_LIFT_BY_RANK_SQL),
    "ranking_window_backtest": (evaluation.ranking_window_backtest_query, BACKTEST_SQL),
    "repair_log_values": (repair.repair_log_values_job, repair.REPAIR_LOG_VALUES_SQL),
    "run_day_and_serve": (service.run_day_and_serve_job, DAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_against_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_repair_keeps_ambiguous_values_and_repeats_without_change(spark):
    # Made-up ids for this test only.
    catalogs = spark.createDataFrame([("AB", ["p1", "P1", "q", None]), ("CD", None), ("cd", ["x"])], schemas.CATALOGS)
    day = dt.date(2026, 4, 1)
    rows = [("ads_views", a, p, t, day, None) for a, p, t in [
        ("ab ", " Q", "Click"), ("AB", "\tp1", "click"), ("AB", "P1", None), ("Cd", "X", "view"), ("cd", "X", "click"),
        (None, "Q", "IMPRESSION\n"), ("aB", None, "click"), ("Äb", "q", "click"),
    ]]
    logs = spark.createDataFrame(rows, schemas.LOG_ROWS)
    once = repair.repaired_logs(logs, catalogs)
    expected = [
        ("AB", "q", "click", True), ("AB", "\tp1", "click", False), ("AB", "P1", None, False), ("Cd", "X", "view", False),
        ("cd", "x", "click", True), (None, "Q", "impression", True), ("AB", None, "click", True), ("Äb", "q", "click", False),
    ]
    assert same_rows(spark_rows(once.select("advertiser_id", "product_id", "type", "repaired")), expected)
    again = repair.repaired_logs(once.drop("repaired"), catalogs)
    assert again.where("repaired").count() == 0
