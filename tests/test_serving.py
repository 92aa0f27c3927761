"""Lookups over stored rankings against their expected-result SQL, plus hand-made cases."""

import datetime as dt

import pytest

from comparing import assert_same, data_dir
from shelfrank import schemas
from shelfrank.functions.dates import as_of_day
from shelfrank.plans import params, serving

P = dict(as_of=params.AS_OF, n=params.TOP_N, model="top_product", day="2026-04-28")

CASES = [
    ("ranking_for_day_query", dict(P, model="top_ctr"), serving.RANKING_FOR_DAY_SQL),
    ("recommendations_for_advertiser_query", P, serving.RECOMMENDATIONS_FOR_ADVERTISER_SQL),
    ("recommendations_all_advertisers_query", P, serving.RECOMMENDATIONS_ALL_ADVERTISERS_SQL),
    ("recommendations_response_query", P, serving.RECOMMENDATIONS_RESPONSE_SQL),
    ("active_advertiser_count_query", P, serving.ACTIVE_ADVERTISER_COUNT_SQL),
    ("most_varied_advertisers_query", P, serving.MOST_VARIED_ADVERTISERS_SQL),
    ("top_products_by_frequency_query", P, serving.TOP_PRODUCTS_BY_FREQUENCY_SQL),
    ("stats_summary_query", P, serving.STATS_SUMMARY_SQL),
    ("stats_summary_current_history_query", P, serving.STATS_SUMMARY_CURRENT_HISTORY_SQL),
    ("history_for_advertiser_query", P, serving.HISTORY_FOR_ADVERTISER_SQL),
    ("history_all_advertisers_query", P, serving.HISTORY_ALL_ADVERTISERS_SQL),
    ("history_response_query", P, serving.HISTORY_RESPONSE_SQL),
]


@pytest.mark.parametrize("fn,p,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, fn, p, sql):
    d = data_dir()
    assert_same(getattr(serving, fn)(spark, d), sql.format(**p), d)


def test_odd_tables(spark):
    d = data_dir("odd")
    for fn, p, sql in CASES:
        assert_same(getattr(serving, fn)(spark, d), sql.format(**p), d)


def _history(spark, rows):
    ts = dt.datetime(2025, 6, 1, 2, 0, tzinfo=dt.timezone.utc)
    full = [
        (m, a, dt.date.fromisoformat(d), p, float(r), 1, ts) for (m, a, d, p, r) in rows
    ]
    from shelfrank import schemas

    return spark.createDataFrame(full, schemas.RECO_HISTORY)


def test_hand_worked_lookups(spark):
    h = _history(
        spark,
        [
            ("top_product", "A", "2025-06-01", "p1", 1),
            ("top_product", "A", "2025-06-02", "p1", 1),
            ("top_product", "A", "2025-06-08", "p3", 1),
            ("top_product", "A", "2025-06-08", "p1", 2),
            ("top_product", "B", "2025-06-08", "p1", 1),
            ("top_product", "C", "2025-05-01", "p7", 1),
            ("top_product", "E", "2025-06-09", "p8", 1),
            ("top_ctr", "A", "2025-06-08", "p2", 1),
            ("top_ctr", "F", "2025-06-08", "p2", 1),
        ],
    )
    as_of = "2025-06-08"
    assert [tuple(r) for r in serving.recommendations(h, "top_product", as_of, "A").collect()] == [("p3", 1), ("p1", 2)]
    assert serving.recommendations(h, "top_product", as_of, "C").count() == 0
    with pytest.raises(ValueError):
        serving.recommendations(h, "top_clicks", as_of, "A")
    assert serving.advertiser_count(h, as_of).first()[0] == 3
    assert [tuple(r) for r in serving.most_varied(h, as_of).collect()] == [(1, "A", 2), (2, "B", 1), (3, "C", 1)]
    freq = [tuple(r) for r in serving.product_frequency(h, as_of).orderBy("model", "position").collect()]
    assert freq == [("top_ctr", 1, "p2", 2), ("top_product", 1, "p1", 4), ("top_product", 2, "p3", 1), ("top_product", 3, "p7", 1)]
    hist = serving.history_for(h, "A", as_of).where("model = 'top_product'").collect()
    assert [(str(r.date), r.product_reco, r.rank) for r in hist] == [
        ("2025-06-08", "p3", 1), ("2025-06-08", "p1", 2), ("2025-06-02", "p1", 1)
    ] or sorted((str(r.date), r.product_reco, r.rank) for r in hist) == sorted(
        [("2025-06-08", "p3", 1), ("2025-06-08", "p1", 2), ("2025-06-02", "p1", 1)]
    )
    nested = {r.advertiser_id: r for r in serving.history_nested(h, as_of).collect()}
    assert [e.product_reco for e in nested["A"].top_product_history] == ["p3", "p1", "p1"]
    assert nested["B"].top_ctr_history == []
    assert "C" not in nested
    stats = serving.stats_summary(h, as_of).first()
    assert stats.total_advertisers == 3
    assert [e.product_reco for e in stats.top_5_top_ctr] == ["p2"]


def test_empty_store_statistics(spark):
    h = _history(spark, [("top_ctr", "A", "2025-06-08", "p2", 1)])
    stats = serving.stats_summary(h, "2025-06-08").first()
    assert stats.total_advertisers == 0
    assert stats.most_varied == [] and stats.top_5_top_product == []


def test_lookups_default_to_today(spark):
    today = dt.datetime.now(dt.timezone.utc).date()
    loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up store rows dated relative to today's UTC date.
    rows = [
        ("top_ctr", "A1", today, "p1", 1.0, 1, loaded),
        ("top_ctr", "A1", today - dt.timedelta(days=1), "p2", 1.0, 1, loaded),
        ("top_product", "A2", today + dt.timedelta(days=1), "p3", 1.0, 1, loaded),
    ]
    h = spark.createDataFrame(rows, schemas.RECO_HISTORY)
    got = serving.recommendations(h, "top_ctr", adv="A1").collect()
    assert [(r.product_reco, r.rank) for r in got] == [("p1", 1)]
    assert {r.product_reco for r in serving.history_all(h).collect()} == {"p1", "p2"}
    assert serving.advertiser_count(h).first()[0] == 0
    assert serving.advertiser_count(h, today + dt.timedelta(days=1)).first()[0] == 1


def test_today_is_the_utc_date_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        days = set()
        for other in ("Pacific/Kiritimati", "Pacific/Niue"):  # a day apart at any hour
            spark.conf.set("spark.sql.session.timeZone", other)
            days.add(spark.range(1).select(as_of_day()).first()[0])
        assert len(days) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_current_history_stats_ignore_superseded_loads(spark):
    first = dt.datetime(2026, 5, 2, 1, 50, tzinfo=dt.timezone.utc)
    again = dt.datetime(2026, 5, 2, 3, 0, tzinfo=dt.timezone.utc)
    day = dt.date(2026, 5, 2)
    # Made-up store: one day loaded twice, the second load replacing p2 with p3.
    rows = [
        ("top_product", "A1", day, "p1", 1.0, 1, first),
        ("top_product", "A1", day, "p2", 2.0, 1, first),
        ("top_product", "A1", day, "p1", 1.0, 2, again),
        ("top_product", "A1", day, "p3", 2.0, 2, again),
    ]
    h = spark.createDataFrame(rows, schemas.RECO_HISTORY)
    every_row = serving.stats_summary(h, day).first()
    current = serving.stats_summary_current_history(h, day).first()
    assert [tuple(x) for x in every_row.most_varied] == [("A1", 3)]
    assert [tuple(x) for x in current.most_varied] == [("A1", 2)]
    assert current.total_advertisers == 1
    assert [tuple(x) for x in current.top_5_top_product] == [("p1", 1), ("p3", 1)]
    assert current.top_5_top_ctr == []
