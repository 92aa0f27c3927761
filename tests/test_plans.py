"""Physical plans of the core jobs have the shape that scales."""

import contextlib
import io

from comparing import data_dir
from shelfrank.models import clicks
from shelfrank.operators.history import current_history
from shelfrank.plans import audit, backfill, evaluation, params, ranking, selection
from shelfrank.sources.tables import Inputs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_rankings_plan(spark):
    i = Inputs(spark, data_dir())
    plan = plan_of(ranking.both_models(i.advertiser_ids(), i.product_views(), i.ads_views(), params.RECO_DATE))
    assert "GreaterThanOrEqual(date,2026-04-25)" in plan and "LessThanOrEqual(date,2026-05-01)" in plan
    assert "IsNotNull(product_id)" in plan
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,date:date>" in plan
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("BroadcastHashJoin LeftSemi") == 2
    assert "hashpartitioning(advertiser_id#" not in plan.split("WindowGroupLimit")[0]
    assert plan.count("WindowGroupLimit") >= 4
    assert "partial_count" in plan
    assert plan.count("- Scan parquet") == 4
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_no_log_is_shuffled_by_advertiser(spark):
    i = Inputs(spark, data_dir())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        args = i.advertiser_ids(), i.product_views(), i.ads_views()
        for df in (ranking.both_models(*args, params.RECO_DATE),
                   backfill.range_rankings(*args, params.RANGE_START, params.RANGE_END)):
            steps = df._jdf.queryExecution().executedPlan().toString().split("\n")
            for at, step in enumerate(steps):
                if "Exchange hashpartitioning(advertiser_id" in step and "product_id" not in step.split("),")[0]:
                    source = next(s for s in steps[at:] if "HashAggregate" in s or "FileScan" in s)
                    assert "HashAggregate" in source or "product_id" not in source
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_range_plan_spreads_aggregated_rows(spark):
    i = Inputs(spark, data_dir())
    plan = plan_of(backfill.range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(),
                                           params.RANGE_START, params.RANGE_END))
    before_spread = plan.split("Generate")[1]
    assert "HashAggregate" in before_spread
    assert plan.count("WindowGroupLimit") >= 4
    assert "Python" not in plan


def test_history_filters_reach_the_scan(spark):
    h = Inputs(spark, data_dir()).reco_history()
    plan = plan_of(current_history(h).where("model = 'top_ctr' AND date = DATE'2026-04-28'"))
    assert "EqualTo(model,top_ctr)" in plan and "EqualTo(date,2026-04-28)" in plan
    assert plan.count("- Exchange") == 1


def test_spread_rows_keep_their_number_of_tasks(spark):
    i = Inputs(spark, data_dir())
    args = i.advertiser_ids(), i.product_views(), i.ads_views()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df, dealt, times in (
        (backfill.range_rankings(*args, params.RANGE_START, params.RANGE_END), 2, 1),
        (backfill.changed_by_late_rows(*args, params.RANGE_START, params.RANGE_END), 2, 1),
        (evaluation.window_backtest(*args, params.BACKTEST_START, params.LOG_SPAN_END), 1, 4),
        (clicks.examples(*args, clicks.TRAIN_START, clicks.TEST_END), 1, 1),
    ):
        exchanges = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange range" in line]
        assert len(exchanges) == dealt
        # adaptive execution merges partitions unless their number was asked for
        assert all(f", {partitions * times}), REPARTITION_BY_NUM" in line for line in exchanges)


def test_lists_are_ranked_where_their_counts_are_summed(spark):
    i = Inputs(spark, data_dir())
    args = i.advertiser_ids(), i.product_views(), i.ads_views(), params.RANGE_START, params.RANGE_END
    for df in (backfill.range_rankings(*args), backfill.range_rankings(*args, as_known=True), backfill.changed_by_late_rows(*args)):
        plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
        moved = [line for line in plan if "Exchange hashpartitioning" in line]
        assert moved and all("product_id#" in line for line in moved)  # daily counts, no lists


def test_churn_keeps_its_number_of_tasks(spark):
    plan = audit.churn(Inputs(spark, data_dir()).reco_history())._jdf.queryExecution().executedPlan().toString()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    moved = [line for line in plan.split("\n") if "REPARTITION_BY_NUM" in line]
    assert moved and all(f", {partitions})" in line for line in moved)


def test_lists_meet_clicks_in_a_fixed_number_of_tasks(spark):
    i = Inputs(spark, data_dir())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    lists = i.reco_history().select("model", "advertiser_id", "date", "product_reco")
    for df in (selection.caught_clicks(lists, i.ads_views()),
               audit.list_hit_rate(lists, i.ads_views(), params.HISTORY_START, params.HISTORY_END)):
        plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
        assert any("product_reco#" in line and f", {partitions}), REPARTITION_BY_NUM" in line for line in plan)
