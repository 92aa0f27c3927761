"""Committed loads of the history store."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir
from shelfrank.plans import ranking, retention, serving
from shelfrank.sinks import store, versions
from shelfrank.sources.tables import Inputs, read_csv

DAY, NEXT = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
AT = dt.datetime(2026, 5, 2, 1, 50)


def ranking_of(spark, *rows):
    return spark.createDataFrame(
        rows, "model string, advertiser_id string, date date, product_reco string, rank int"
    )


def stored(spark, root):
    rows = store.read_history(spark, root).select("model", "date", "product_reco", "load_id").collect()
    return sorted(map(tuple, rows))


def test_a_store_without_loads_is_empty(spark, tmp_path):
    root = str(tmp_path / "new")
    assert stored(spark, root) == []
    store.append_history(ranking_of(spark), root, 1, AT)
    assert stored(spark, root) == []


def test_a_load_stopped_before_its_commit_does_not_count(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "history")
    both = ranking_of(spark, ("top_product", "A", DAY, "p", 1), ("top_ctr", "A", DAY, "c", 1))
    store.append_history(both, root, 1, AT)
    before = stored(spark, root)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", stop)
        for load in (store.append_history, lambda *a: store.upsert_history(a[0], a[1], [DAY], *a[2:])):
            with pytest.raises(OSError):
                load(both, root, 2, AT)
            assert stored(spark, root) == before
    store.upsert_history(both, root, [DAY], 3, AT)
    assert stored(spark, root) == [("top_ctr", DAY, "c", 3), ("top_product", DAY, "p", 3)]


def test_later_loads_replace_only_the_days_they_name(spark, tmp_path):
    root = str(tmp_path / "history")
    first = ranking_of(spark, ("top_ctr", "A", DAY, "a", 1), ("top_ctr", "A", NEXT, "b", 1), (None, "A", None, "n", 1))
    store.append_history(first, root, 1, AT)
    store.append_history(first.where("date is not null"), root, 2, AT)
    store.upsert_history(first.limit(0), root, [DAY], 3, AT)
    store.append_history(ranking_of(spark, ("top_ctr", "A", DAY, "late", 1)), root, 4, AT)
    got = [(r.date, r.product_reco, r.load_id) for r in store.read_history(spark, root).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, "n", 1), (NEXT, "b", 1), (NEXT, "b", 2), (DAY, "late", 4)], key=str
    )


def test_reads_touch_live_folders_only(spark, tmp_path):
    root = str(tmp_path / "history")
    day = ranking_of(spark, ("top_ctr", "A", DAY, "a", 1), ("top_product", "A", DAY, "b", 1))
    store.append_history(day.withColumn("date", day.date + 1), root, 1, AT)
    begun = []
    for rerun in range(2, 12):
        store.upsert_history(day, root, [DAY], rerun, AT)
        begun.append((rerun, store.read_history(spark, root)))
    assert len(begun[-1][1].inputFiles()) == 4
    assert len(versions.retired(spark, root)) == 18
    for rerun, rows in begun:  # reads that began before later loads still finish
        assert {r.load_id for r in rows.collect()} == {1, rerun}


def test_filtered_logs_and_csv_are_replaced(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    inputs = Inputs(spark, data_dir("sf0.001"))
    first = ranking.filter_active_logs_job(spark, inputs, root)
    ranking.filter_active_logs_job(spark, inputs, root)
    now = store.read_filtered_logs(spark, root)
    assert now.count() == first.count() and not set(now.inputFiles()) & set(first.inputFiles())

    ids = inputs.advertiser_ids()
    with pytest.raises(FileNotFoundError):
        store.current_csv(spark, f"{root}/csv")
    for some in (ids, ids.limit(3)):
        store.replace_csv(some, f"{root}/csv")
    monkeypatch.setattr(store, "_commit", lambda *_: None)  # a run that stops before its version is recorded
    store.replace_csv(ids, f"{root}/csv")
    assert read_csv(spark, store.current_csv(spark, f"{root}/csv"), ids.schema).count() == 3


def test_clean_up_removes_replaced_lists_only(spark, tmp_path):
    d, root = data_dir("sf0.01"), str(tmp_path / "history")
    assert_same(retention.clean_up_history_job(spark, d), retention.CLEAN_UP_HISTORY_SQL.format(since="2026-04-26 00:00:00+00"), d)
    store.import_history(Inputs(spark, d).reco_history(), root)
    begun, held = store.read_history(spark, root), store.read_history(spark, root).count()
    retention.clean_up_history(spark, root, dt.datetime(2026, 4, 26, tzinfo=dt.timezone.utc))
    cleaned, turn = store.read_history(spark, root), versions.current(spark, root)[0]
    assert begun.count() == held > cleaned.count()
    retention.clean_up_history(spark, root, dt.datetime(2026, 4, 26, tzinfo=dt.timezone.utc))
    assert versions.current(spark, root)[0] == turn  # nothing was left to do


def test_a_lookup_reads_few_row_groups(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "history")
    rows = spark.range(40_000).select(
        F.lit("top_ctr").alias("model"),
        F.sha1((F.col("id") % 2_000).cast("string")).alias("advertiser_id"),
        F.lit(DAY).alias("date"),
        F.sha1(F.col("id").cast("string")).alias("product_reco"),
        (F.floor(F.col("id") / 2_000) + 1).cast("int").alias("rank"),
    )
    monkeypatch.setitem(store.LOOKUP_FILES, "parquet.block.size", 50_000)  # many row groups from few rows
    store.append_history(rows.repartition(4), root, 1, AT)
    history, wanted = store.read_history(spark, root), rows.first().advertiser_id
    groups = []
    for file in history.inputFiles():
        meta = pq.ParquetFile(file.removeprefix("file://")).metadata
        groups += [meta.row_group(i).column(0) for i in range(meta.num_row_groups)]
    assert {g.path_in_schema for g in groups} == {"advertiser_id"} and len(groups) >= 20
    assert sum(g.statistics.min <= wanted <= g.statistics.max for g in groups) <= 2
    found = serving.recommendations(history, "top_ctr", DAY, wanted)
    assert f"EqualTo(advertiser_id,{wanted})" in found._jdf.queryExecution().toString()
    assert [r.rank for r in found.collect()] == list(range(1, 21))
