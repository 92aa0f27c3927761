"""Statistics kept load by load equal those computed from all history."""

import random

from comparing import assert_same, data_dir, same_rows, spark_rows
from shelfrank.plans import params, serving, statistics
from shelfrank.sources.tables import Inputs


def test_every_date_has_its_answer(spark):
    for sf in ("sf0.001", "sf0.01"):
        sql = statistics.statistics_by_date_sql(params.HISTORY_START, params.HISTORY_END, params.TOP_N)
        assert_same(statistics.statistics_by_date_job(spark, data_dir(sf)), sql, data_dir(sf))


def test_loads_in_any_order_and_twice(spark, tmp_path, monkeypatch):
    history = Inputs(spark, data_dir("sf0.001")).reco_history().where("date >= '2026-04-27'").persist()
    loads = [r.load_id for r in history.select("load_id").distinct().collect()]
    random.Random(3).shuffle(loads)
    root = str(tmp_path)
    assert statistics.statistics(spark, root, "2026-05-01", "2026-05-02").count() == 2
    for load in [*loads[:5], *loads[3:]]:
        statistics.add_load(spark, root, history.where(history.load_id == load))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:  # a load that stops before it is committed changes nothing
        patched.setattr(statistics.store, "publish", stop)
        try:
            statistics.add_load(spark, root, history.withColumn("product_reco", history.rank.cast("string")))
        except OSError:
            pass
    answers = statistics.statistics(spark, root, "2026-04-28", "2026-05-03").drop("as_of")
    days = ["2026-04-28", "2026-04-29", "2026-04-30", "2026-05-01", "2026-05-02", "2026-05-03"]
    expected = [row for day in days for row in spark_rows(serving.stats_summary(history, day))]
    assert same_rows(spark_rows(answers), expected)
