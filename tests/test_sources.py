"""CSV edges: exports written by the sink read back as the same rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import data_dir, same_rows, spark_rows
from shelfrank import schemas
from shelfrank.sinks import store
from shelfrank.sources.tables import SchemaMismatch, read_csv, read_csv_delivery, read_table


def test_csv_round_trip_of_odd_tables(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    for name, declared in schemas.INPUT_SCHEMAS.items():
        original = read_table(spark, folder, name)
        store.write_csv(original, f"{out}/{name}")
        back = read_csv(spark, f"{out}/{name}", declared)
        assert back.schema.simpleString() == original.schema.simpleString()
        assert same_rows(spark_rows(back), spark_rows(original)), name


def test_csv_round_trip_keeps_empty_strings_nulls_quotes_and_newlines(spark):
    # Made-up rows for this test only.
    rows = [
        ("a", "", "click", dt.date(2026, 4, 1), dt.datetime(2026, 4, 1, 1, 2, 3, 4567, tzinfo=dt.timezone.utc)),
        (None, "p,1", None, None, None),
        ('x"y', "p\n2", "impression", dt.date(2026, 4, 2), dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)),
    ]
    df = spark.createDataFrame(rows, schemas.ADS_VIEWS)
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    store.write_csv(df, f"{out}/ads")
    back = read_csv(spark, f"{out}/ads", schemas.ADS_VIEWS, multi_line=True)
    assert same_rows(spark_rows(back), spark_rows(df))
    lists = spark.createDataFrame([("a", ["p1", "p,2", ""]), ("b", None), ("c", [])], schemas.CATALOGS)
    store.write_csv(lists, f"{out}/catalogs")
    assert same_rows(spark_rows(read_csv(spark, f"{out}/catalogs", schemas.CATALOGS)), spark_rows(lists))


def test_csv_from_other_writers_binds_columns_by_name(spark):
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up export with a reordered header, an empty field and ranks written as floats.
    with open(f"{out}/history.csv", "w") as f:
        f.write("rank,model,date,advertiser_id,product_reco,load_id,loaded_at\n")
        f.write("1.0,top_ctr,2026-05-02,A1,p1,7,2026-05-02 01:50:00\n")
        f.write("2.0,top_ctr,2026-05-02,A1,,7,2026-05-02 01:50:00\n")
    got = read_csv(spark, f"{out}/history.csv", schemas.RECO_HISTORY).collect()
    assert sorted((r.rank, r.product_reco) for r in got) == [(1.0, "p1"), (2.0, None)]
    assert {(r.model, r.date, r.advertiser_id, r.load_id) for r in got} == {("top_ctr", dt.date(2026, 5, 2), "A1", 7)}
    assert {r.loaded_at for r in got} == {dt.datetime(2026, 5, 2, 1, 50)}


def test_csv_keeps_large_integers_and_texts_like_the_null_marker(spark):
    # Made-up rows for this test only.
    rows = [("top_ctr", text, None, "p", 1.0, 9_000_000_000_000_000_001 + i, None)
            for i, text in enumerate(["\\N", "\\\\N", "\\N\\N", "N", "\\", None, ""])]
    history = spark.createDataFrame(rows, schemas.RECO_HISTORY)
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    store.write_csv(history, f"{out}/history")
    assert same_rows(spark_rows(read_csv(spark, f"{out}/history", schemas.RECO_HISTORY)), spark_rows(history))


def test_tables_with_other_columns_are_refused(spark, tmp_path):
    write = lambda name, columns: spark.range(1).selectExpr(*columns).write.parquet(f"{tmp_path}/{name}/advertiser_ids.parquet")
    write("renamed", ["'A' AS advertiser"])
    write("more", ["'A' AS advertiser_id", "1 AS x"])
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{tmp_path}/renamed", "advertiser_ids")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{tmp_path}/more", "advertiser_ids", exact=True)
    assert read_table(spark, f"{tmp_path}/more", "advertiser_ids").columns == ["advertiser_id"]


def test_delivery_binds_columns_by_each_files_header(spark, tmp_path):
    # Made-up rows for this test only.
    at = dt.datetime(2026, 4, 1, 1, 2, 3, 4567, tzinfo=dt.timezone.utc)
    texts = ["", None, "NA", "null", "\\N", "\\", "a\\", '\\"', '"', 'x","y', " p ", "\t", "007", "a\nb", "a\r\nb\r", "é,ß", "#1", "'"]
    rows = [(t, texts[-1 - n], "click", dt.date(2026, 4, 1), at) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.ADS_VIEWS)
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    store.write_csv(df.coalesce(1), f"{out}/ads/a")
    store.write_csv(df.select(*reversed(df.columns)), f"{out}/ads/b")
    back = read_csv_delivery(spark, f"{out}/ads", schemas.ADS_VIEWS)
    assert same_rows(spark_rows(back), rows + rows)
    assert "Python" not in back._jdf.queryExecution().toString()
    store.write_csv(df.select("advertiser_id").coalesce(1), f"{out}/ids")
    assert same_rows(spark_rows(read_csv_delivery(spark, f"{out}/ids", schemas.ADVERTISER_IDS)), [(t,) for t in texts])
    store.write_csv(df.withColumn("more", F.lit("x")).select("more", *df.columns), f"{out}/ads/more columns, %41")
    (tmp_path / "none").mkdir()
    assert same_rows(spark_rows(read_csv_delivery(spark, f"{out}/ads", schemas.ADS_VIEWS)), rows * 3)
    assert read_csv_delivery(spark, str(tmp_path / "none"), schemas.ADS_VIEWS).count() == 0
    store.write_csv(df.drop("type"), f"{out}/ads/c")
    with pytest.raises(Exception, match="lacks columns"):
        read_csv_delivery(spark, f"{out}/ads", schemas.ADS_VIEWS).collect()
    store.write_csv(df.withColumn("date", F.lit("2026-04-31")), f"{out}/days")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_delivery(spark, f"{out}/days", schemas.ADS_VIEWS).collect()
