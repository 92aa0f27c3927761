"""Lists from the better model against their expected-result SQL and made-up ties."""

import datetime as dt

import pytest

from comparing import assert_same, data_dir, duck_rows, same_rows, spark_rows
from shelfrank.plans import params, selection
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs


def sql(reco_date=params.RECO_DATE, start=params.TRIAL_START):
    return selection.BEST_MODEL_LISTS_SQL.format(reco_date=reco_date, start=start, days=params.WINDOW_DAYS, k=params.TOP_K)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_best_model_lists(spark, sf):
    d = data_dir(sf)
    assert_same(selection.best_model_lists_job(spark, d), sql(), d)


def test_a_rerun_replaces_its_date_only(spark):
    d, root = data_dir("sf0.001"), run_folder(spark, "test")
    for day in ("2026-04-30", "2026-05-02", "2026-05-02"):
        selection.publish_best_lists(Inputs(spark, d), root, day, "2026-04-25")
    expected = [r for day in ("2026-04-30", "2026-05-02") for r in duck_rows(sql(day, "2026-04-25"), d)]
    assert same_rows(spark_rows(selection.read_best_lists(spark, root)), expected)


@pytest.mark.parametrize("caught, models", [
    ([("A", 1, 2), ("B", 5, 4)], {"A": "top_ctr", "B": "top_product", "C": "top_product", "D": "top_ctr"}),
    ([("A", 1, 1), ("B", 4, 5)], {"A": "top_ctr", "B": "top_ctr", "C": "top_ctr", "D": "top_ctr"}),
    ([], {"A": "top_product", "B": "top_product", "C": "top_product", "D": "top_ctr"}),
])
def test_ties_and_missing_lists(spark, caught, models):
    day = dt.date(2026, 5, 2)
    rows = [(m, a, day, f"{m}{i}", i) for a in "ABC" for m in ("top_product", "top_ctr") for i in (1, 2)]
    rows.append(("top_ctr", "D", day, "only", 1))  # no views, so one list
    lists = spark.createDataFrame(rows, "model string, advertiser_id string, date date, product_reco string, rank int")
    counts = spark.createDataFrame(caught, "advertiser_id string, caught_top_product long, caught_top_ctr long")
    found = selection.best_lists(lists, counts).collect()
    assert {r.advertiser_id: r.model for r in found} == models
    assert sorted((r.advertiser_id, r["rank"]) for r in found) == [(a, i) for a in "ABC" for i in (1, 2)] + [("D", 1)]
