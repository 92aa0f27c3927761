"""Traffic reports and data-quality checks against expected-result SQL."""

import pytest

from comparing import assert_same, data_dir
from shelfrank.plans import params, quality

SPAN = dict(span_start=params.LOG_SPAN_START, span_end=params.LOG_SPAN_END)
CASES = [
    ("advertiser_daily_activity_query", quality.ADVERTISER_DAILY_ACTIVITY_SQL),
    ("product_daily_funnel_query", quality.PRODUCT_DAILY_FUNNEL_SQL),
    ("inactive_advertiser_traffic_query", quality.INACTIVE_ADVERTISER_TRAFFIC_SQL),
    ("advertisers_without_rankings_query",
     quality.ADVERTISERS_WITHOUT_RANKINGS_SQL.format(reco_date=params.RECO_DATE)),
    ("product_first_seen_query", quality.PRODUCT_FIRST_SEEN_SQL),
    ("catalog_coverage_query", quality.CATALOG_COVERAGE_SQL.format(reco_date=params.RECO_DATE)),
    ("validate_log_rows_job", quality.VALIDATE_LOG_ROWS_SQL.format(**SPAN)),
    ("log_quality_report_query", quality.LOG_QUALITY_REPORT_SQL.format(**SPAN)),
    ("duplicate_delivery_report_query", quality.DUPLICATE_DELIVERY_REPORT_SQL),
    ("late_arrivals_report_query", quality.LATE_ARRIVALS_REPORT_SQL),
    ("off_catalog_events_query", quality.OFF_CATALOG_EVENTS_SQL),
    ("active_list_check_query", quality.ACTIVE_LIST_CHECK_SQL),
    ("catalog_check_query", quality.CATALOG_CHECK_SQL),
    ("event_type_counts_query", quality.EVENT_TYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(getattr(quality, fn)(spark, d), sql, d)


def test_validation_fails_on_schema_mismatch(spark, tmp_path):
    from shelfrank.sources.tables import SchemaMismatch

    src = data_dir("sf0.001")
    for t in ("advertiser_ids", "catalogs", "ads_views"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    pv = spark.read.parquet(f"{src}/product_views.parquet")
    pv.withColumn("date", pv["date"].cast("string")).write.parquet(str(tmp_path / "product_views.parquet"))
    with pytest.raises(SchemaMismatch):
        quality.validate_log_rows_job(spark, str(tmp_path))
