"""History audits against expected-result SQL, on the sample and the odd tables."""

import pytest

from comparing import assert_same, data_dir
from shelfrank.plans import audit, params

H = dict(start=params.HISTORY_START, end=params.HISTORY_END)
CASES = [
    ("history_latest_loads_job", audit.HISTORY_LATEST_LOADS_SQL),
    ("history_reload_audit_query", audit.HISTORY_RELOAD_AUDIT_SQL),
    ("history_gaps_query", audit.HISTORY_GAPS_SQL.format(**H)),
    ("model_overlap_query", audit.MODEL_OVERLAP_SQL),
    ("rank_churn_query", audit.RANK_CHURN_SQL),
    ("rank_streaks_query", audit.RANK_STREAKS_SQL),
    ("recommendations_outside_catalog_query", audit.RECOMMENDATIONS_OUTSIDE_CATALOG_SQL),
    ("product_recommendation_days_query", audit.PRODUCT_RECOMMENDATION_DAYS_SQL),
    ("list_length_report_query", audit.LIST_LENGTH_REPORT_SQL),
    ("recommendation_hit_rate_query", audit.RECOMMENDATION_HIT_RATE_SQL),
    ("model_hit_rate_by_day_query", audit.MODEL_HIT_RATE_BY_DAY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, fn, sql, sf):
    d = data_dir(sf)
    assert_same(getattr(audit, fn)(spark, d), sql, d)


def test_latest_loads_have_whole_ranks(spark):
    assert dict(audit.history_latest_loads_job(spark, data_dir("sf0.001")).dtypes)["rank"] == "int"


def test_compaction_is_idempotent(spark):
    from shelfrank.sources.tables import Inputs

    h = Inputs(spark, data_dir("sf0.001")).reco_history()
    once = audit.compact(h)
    again = audit.compact(once.withColumn("rank", once["rank"].cast("double")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
