"""Ranking files against their expected-result SQL, and ids that are hard to write as CSV."""

import csv
import datetime as dt

import pytest

from comparing import assert_same, data_dir
from shelfrank.plans import params, publish
from shelfrank.sinks import ranking_files, versions
from shelfrank.sinks.workspace import run_folder

SQL = publish.EXPORT_RANKING_FILES_SQL.format(
    start=params.RANGE_START, end=params.RANGE_END, days=params.WINDOW_DAYS, k=params.TOP_K
)
RANKINGS = "model string, advertiser_id string, date date, product_reco string, rank int"
DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_export_ranking_files(spark, sf):
    d = data_dir(sf)
    assert_same(publish.export_ranking_files_job(spark, d), SQL, d)


def test_odd_ids_come_back_and_a_rerun_replaces_its_files(spark):
    # Made-up ids that CSV writers and readers tend to change.
    ids = ["", " ", "007", "1e5", "NA", "null", "\\N", "\\", 'a"b', '"', "a,b", "a\nb", "a\r\nb", "\r", " x ", "é ", "P", "p", "#c"]
    root = run_folder(spark, "test")
    rows = [("top_ctr", a, DAYS[0], p, 1) for a in ids for p in ids]
    old = [("top_ctr", "old", d, "old", 1) for d in DAYS]
    ranking_files.write_ranking_files(spark.createDataFrame(old, RANKINGS), root, DAYS, ["top_ctr", "top_product"])
    ranking_files.write_ranking_files(spark.createDataFrame(rows, RANKINGS).repartition(5), root, DAYS[:1], ["top_ctr"])
    found = ranking_files.read_ranking_files(spark, root).collect()
    expected = [(a, "2026-05-01", p, "1.0") for a, p in sorted(((a, p) for a in ids for p in ids), key=lambda r: [x.encode() for x in r])]
    assert [tuple(r)[2:] for r in sorted(found, key=lambda r: r.position) if r.file == "top_ctr_2026-05-01.csv"] == expected
    assert [tuple(r) for r in found if r.file != "top_ctr_2026-05-01.csv"] == [
        ("top_ctr_2026-05-02.csv", 1, "old", "2026-05-02", "old", "1.0")
    ]
    paths = ranking_files.ranking_file_paths(spark, root)
    assert [p.rsplit("/", 1)[1] for p in paths] == [f"{m}_{d}.csv" for m in ("top_ctr", "top_product") for d in DAYS]
    with open(paths[2], newline="") as file:
        assert list(csv.reader(file)) == [ranking_files.HEADER]
    assert [f.split("/", 1)[1] for f in versions.retired(spark, root)] == ["model=top_ctr/date=2026-05-01"]


def test_more_tasks_than_files(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        root = run_folder(spark, "test")
        rows = [("top_ctr", "a", d, "p", 1) for d in DAYS]
        ranking_files.write_ranking_files(spark.createDataFrame(rows, RANKINGS), root, DAYS, ["top_ctr"])
        assert sorted(r.file for r in ranking_files.read_ranking_files(spark, root).collect()) == [f"top_ctr_{d}.csv" for d in DAYS]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
