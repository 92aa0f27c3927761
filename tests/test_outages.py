"""Outages of the logs against their expected-result SQL and a hand-worked case."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir
from shelfrank.functions.poisson import chance_of_at_most
from shelfrank.plans import outages, params

SQL = outages.TRAFFIC_OUTAGES_SQL.format(
    start=params.BACKTEST_START, end=params.LOG_SPAN_END, limit=params.OUTAGE_CHANCE
)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_traffic_outages(spark, sf):
    d = data_dir(sf)
    found = outages.traffic_outages_query(spark, d)
    assert_same(found, SQL, d)
    assert sf == "odd" or found.where("date'2026-04-05' between first_date and last_date").count()  # no log has that day


def test_chance_equals_the_sum_of_all_terms(spark):
    cases = [(0, 0.5), (0, 40.0), (3, 11.5), (19, 50.0), (20, 50.0), (21, 50.0), (70, 100.0), (9_500, 10_000.0), (99_999, 100_000.0)]
    rows = spark.createDataFrame(cases, "n long, mean double")
    found = rows.select("n", "mean", chance_of_at_most(F.col("n"), F.col("mean")).alias("chance")).collect()
    for n, mean, chance in found:
        exact = math.fsum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(n + 1))
        assert chance == pytest.approx(exact, rel=1e-7), (n, mean)


def test_days_next_to_each_other_are_one_outage(spark):
    # Made-up traffic: 20 rows a day, none on two days, 3 on the next, and an advertiser that isn't active.
    day = lambda i: dt.date(2026, 3, 1) + dt.timedelta(days=i)
    rows = [(a, day(i)) for a in ("A", "a") for i in range(40) for _ in range({30: 0, 31: 0, 32: 3, 35: 14}.get(i, 20))]
    log = spark.createDataFrame([*rows, (None, day(30)), ("A", None)], "advertiser_id string, date date")
    active = spark.createDataFrame([("A",), ("A",), (None,), ("B",)], "advertiser_id string")
    found = outages.traffic_outages({"log": log}, active, day(28), day(39), 1e-4).collect()
    assert [tuple(r) for r in found] == [("log", "A", day(30), day(32), 3, 60.0)]
    assert outages.traffic_outages({"log": log.where("false")}, active, day(28), day(39), 1e-4).count() == 0
