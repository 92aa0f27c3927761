"""Generators, exploration helpers and approximate summaries.

Queries without a fixed answer are checked against brute-force results computed here,
within the error bounds they promise.
"""

import math
from collections import Counter

import pytest

from comparing import assert_same, data_dir
from shelfrank.plans import explore
from shelfrank.sources import synthetic
from shelfrank.sources.tables import Inputs


def test_all_advertisers(spark):
    d = data_dir("odd")
    assert_same(explore.all_advertisers_query(spark, d), explore.ALL_ADVERTISERS_SQL, d)


def test_sort_log_by_date(spark):
    d = data_dir("sf0.001")
    written = explore.sort_log_by_date_job(spark, d)
    assert_same(written, explore.SORT_LOG_BY_DATE_SQL, d)
    in_file_order = [r.position for path in sorted(written.inputFiles()) for r in spark.read.parquet(path).collect()]
    assert in_file_order == sorted(in_file_order)


def test_head_log(spark):
    d = data_dir("odd")
    assert_same(explore.head_log_query(spark, d), explore.HEAD_LOG_SQL, d)


def test_sample_is_reproducible_sub_multiset(spark):
    d = data_dir()
    full = Inputs(spark, d).ads_views()
    n = full.count()
    a = explore.sample_ads_views_query(spark, d)
    rows_a = Counter(map(tuple, a.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows_b = Counter(map(tuple, explore.sample_ads_views_query(spark, d).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_a == rows_b
    k = sum(rows_a.values())
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    all_rows = Counter(map(tuple, full.collect()))
    assert all(all_rows[r] >= c for r, c in rows_a.items())


def test_gen_catalog(spark):
    d = data_dir("sf0.001")
    cat = explore.gen_catalog_query(spark, d)
    rows = cat.collect()
    advs = {r[0] for r in Inputs(spark, d).advertiser_ids().where("advertiser_id is not null").collect()}
    assert {r.advertiser_id for r in rows} == advs
    assert len(rows) == 100 * len(advs)
    assert all(len(r.product_id) == 6 and r.product_id.isalnum() and r.product_id == r.product_id.lower()
               for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, explore.gen_catalog_query(spark, d).collect()))


@pytest.mark.parametrize("kind", ["views", "ads"])
def test_generated_logs(spark, kind):
    d = data_dir("sf0.001")
    rows_n = 20_000
    cats = Inputs(spark, d).catalogs()
    lists = {r.advertiser_id: set(r.products) for r in cats.collect() if r.products}
    if kind == "views":
        df = synthetic.gen_views(cats, rows_n, seed=4)
    else:
        df = synthetic.gen_views(cats, rows_n, seed=4, click_rate=0.01)
    rows = df.collect()
    assert len(rows) == rows_n
    cal = set(synthetic.calendar())
    assert all(r.date in cal and r.product_id in lists[r.advertiser_id] for r in rows)
    for counts, k in ((Counter(r.advertiser_id for r in rows), len(lists)), (Counter(r.date for r in rows), len(cal))):
        p = 1 / k
        se = math.sqrt(rows_n * p * (1 - p))
        assert all(abs(c - rows_n * p) <= 5 * se for c in counts.values())
    if kind == "ads":
        clicks = sum(r.type == "click" for r in rows)
        assert abs(clicks - 0.01 * rows_n) <= 5 * math.sqrt(rows_n * 0.01 * 0.99)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synthetic.gen_views(cats, rows_n, seed=4, click_rate=0.01 if kind == "ads" else None)
        assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
