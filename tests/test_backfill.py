"""Range rankings, point-in-time runs, audits and publishing against expected-result SQL."""

import pytest

from comparing import assert_same, data_dir
from shelfrank.plans import backfill as b
from shelfrank.plans import params, publish, ranking, serving

R = dict(start=params.RANGE_START, end=params.RANGE_END, days=params.WINDOW_DAYS, k=params.TOP_K)
H = dict(R, start=params.HISTORY_START, end=params.HISTORY_END)


def range_sql(p, arrival=b.ALL_ROWS):
    return b.RANKINGS_FOR_RANGE_SQL.format(arrival=arrival, **p)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_rankings_for_range(spark, sf):
    d = data_dir(sf)
    assert_same(b.rankings_for_range_job(spark, d), range_sql(R), d)


def test_range_equals_daily_runs(spark):
    d = data_dir("sf0.001")
    from shelfrank.sources.tables import Inputs

    i = Inputs(spark, d)
    rng = b.range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), "2026-04-28", "2026-05-02")
    for day in ["2026-04-28", "2026-05-02"]:
        daily = ranking.both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), day)
        assert sorted(map(tuple, rng.where(f"date = DATE'{day}'").collect())) == sorted(map(tuple, daily.collect()))


def test_rolling_view_counts(spark):
    d = data_dir()
    assert_same(b.rolling_view_counts_query(spark, d), b.ROLLING_VIEW_COUNTS_SQL.format(arrival=b.ALL_ROWS, **R), d)


def test_rolling_advertiser_ctr(spark):
    d = data_dir()
    assert_same(b.rolling_advertiser_ctr_query(spark, d), b.ROLLING_ADVERTISER_CTR_SQL.format(**R), d)


def test_rankings_as_known_at_run_time(spark):
    d = data_dir()
    assert_same(b.rankings_as_known_at_run_time_query(spark, d), range_sql(R, b.ARRIVED_BEFORE_RUN), d)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_rankings_changed_by_late_rows(spark, sf):
    d = data_dir(sf)
    sql = b.RANKINGS_CHANGED_BY_LATE_ROWS_SQL.format(early=range_sql(R, b.ARRIVED_BEFORE_RUN), final=range_sql(R))
    changed = b.rankings_changed_by_late_rows_query(spark, d)
    assert_same(changed, sql, d)
    files = [line for line in changed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation" in line]
    assert len([f for f in files if "received_at" in f]) == 2  # one scan of each log


def test_history_vs_recompute(spark):
    d = data_dir()
    sql = b.HISTORY_VS_RECOMPUTE_SQL.format(current=serving.CURRENT_HISTORY_SQL, rankings=range_sql(H), **H)
    assert_same(b.history_vs_recompute_query(spark, d), sql, d)


def test_backfill_missing_history_days(spark):
    d = data_dir()
    missing = b.MISSING_PAIRS_SQL.format(reco_dates=b.reco_dates_sql(H["start"], H["end"]))
    sql = b.BACKFILL_MISSING_HISTORY_DAYS_SQL.format(rankings=range_sql(H), missing=missing)
    assert_same(b.backfill_missing_history_days_job(spark, d), sql, d)


def test_backfill_rerun_finds_nothing(spark, tmp_path):
    from shelfrank.sinks import store
    from shelfrank.sources.tables import Inputs

    i = Inputs(spark, data_dir("sf0.001"))
    root = str(tmp_path / "history")
    store.import_history(i.reco_history().where("date <> DATE'2026-04-25'"), root)
    first = b.backfill_history(spark, i, root, params.HISTORY_START, params.HISTORY_END,
                               params.APPEND_LOADED_AT, params.APPEND_LOAD_ID)
    second = b.backfill_history(spark, i, root, params.HISTORY_START, params.HISTORY_END,
                                params.APPEND_LOADED_AT, params.APPEND_LOAD_ID)
    assert first.count() > 0
    assert {r.date.isoformat() for r in first.select("date").distinct().collect()} >= {"2026-04-25"}
    assert second.count() == 0


P = dict(reco_date=params.RECO_DATE, days=params.WINDOW_DAYS, k=params.TOP_K)


def test_append(spark):
    d = data_dir()
    sql = publish.APPEND_RANKINGS_TO_HISTORY_SQL.format(
        load_id=params.APPEND_LOAD_ID, loaded_at="2026-05-02 01:50:00+00", **P)
    assert_same(publish.append_rankings_to_history_job(spark, d), sql, d)


def test_upsert(spark):
    d = data_dir()
    sql = publish.UPSERT_RANKINGS_INTO_HISTORY_SQL.format(
        load_id=params.UPSERT_LOAD_ID, loaded_at="2026-05-02 02:00:00+00", **P)
    assert_same(publish.upsert_rankings_into_history_job(spark, d), sql, d)


def test_upsert_twice_and_empty_day(spark, tmp_path):
    from shelfrank.functions.dates import parse_day
    from shelfrank.sinks import store
    from shelfrank.sources.tables import Inputs

    i = Inputs(spark, data_dir("sf0.001"))
    root = str(tmp_path / "history")
    store.import_history(i.reco_history(), root)
    before = store.read_history(spark, root).count()
    day = parse_day("2026-05-02")
    rk = ranking.both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), day)
    store.upsert_history(rk, root, [day], 7, params.UPSERT_LOADED_AT)
    once = sorted(map(tuple, store.read_history(spark, root).collect()))
    store.upsert_history(rk, root, [day], 7, params.UPSERT_LOADED_AT)
    assert sorted(map(tuple, store.read_history(spark, root).collect())) == once
    store.upsert_history(rk.limit(0), root, [day], 8, params.UPSERT_LOADED_AT)
    after = store.read_history(spark, root)
    assert after.where(f"date = DATE'{day}'").count() == 0
    assert after.count() == before - i.reco_history().where(f"date = DATE'{day}'").count()


def test_export_rows(spark):
    d = data_dir()
    assert_same(publish.export_history_to_database_query(spark, d),
                publish.EXPORT_HISTORY_TO_DATABASE_SQL.format(**P), d)


def test_point_in_time_and_store_audit_on_odd_tables(spark):
    d = data_dir("odd")
    assert_same(b.rankings_as_known_at_run_time_query(spark, d), range_sql(R, b.ARRIVED_BEFORE_RUN), d)
    sql = b.HISTORY_VS_RECOMPUTE_SQL.format(current=serving.CURRENT_HISTORY_SQL, rankings=range_sql(H), **H)
    assert_same(b.history_vs_recompute_query(spark, d), sql, d)
