"""Log rows are counted exactly, and only after they have been dealt out."""

import datetime as dt

import pytest

from comparing import data_dir
from shelfrank.models import clicks
from shelfrank.operators.copies import count_copies
from shelfrank.plans import backfill, explore, quality
from shelfrank.sources.tables import Inputs


def test_copies_are_counted_with_nulls_equal(spark):
    day = dt.date(2026, 4, 1)
    rows = [("A", "p", day)] * 3 + [("A", None, day)] * 2 + [("A", "p", None), (None, None, None), ("a", "p", day)]
    log = spark.createDataFrame(rows, "advertiser_id string, product_id string, date date").repartition(4)
    assert {tuple(r) for r in count_copies(log, "n").collect()} == {(*r, rows.count(r)) for r in rows}


@pytest.mark.parametrize("query", [explore.sample_ads_views_query, quality.duplicate_delivery_report_query])
def test_scans_hold_no_counts_of_whole_rows(spark, query):
    steps = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString().split("\n")
    first_count = max(n for n, step in enumerate(steps) if "HashAggregate" in step and "received_at" in step)
    assert any("REPARTITION_BY_NUM" in step for step in steps[first_count:])


def counts_where_it_reads(frame):
    """Whether a task that reads a log also holds counts per product."""
    held = False
    for step in frame._jdf.queryExecution().executedPlan().toString().split("\n"):
        if "Exchange" in step:
            held = False
        elif "HashAggregate" in step and "product_id" in step:
            held = True
        elif "FileScan" in step and held:
            return True
    return False


def test_scans_hold_no_counts_of_the_click_models_days(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    assert not counts_where_it_reads(clicks.examples(i.advertiser_ids(), i.product_views(), i.ads_views(), "2026-04-01", "2026-04-09"))


@pytest.mark.parametrize("query", [backfill.rankings_as_known_at_run_time_query, backfill.rolling_view_counts_query])
def test_scans_hold_no_counts_of_range_rankings(spark, query):
    assert not counts_where_it_reads(query(spark, data_dir("sf0.001")))
