"""Importing a delivery of raw inputs in CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.sources.tables import read_csv_delivery, read_table, table_path

DELIVERED = ("advertiser_ids", "product_views", "ads_views")


def import_delivery(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Write the files under ``<folder>/<table>`` as typed tables in ``data_dir``, which has none of them yet.

    Returns what the tables hold, stacked: ``source`` (the table's name) and the columns of
    the logs, null where a table lacks one.
    """
    parts = []
    for name in DELIVERED:
        rows = read_csv_delivery(spark, f"{folder}/{name}", schemas.INPUT_SCHEMAS[name])
        rows.write.parquet(table_path(data_dir, name))
        parts.append(read_table(spark, data_dir, name).withColumn("source", F.lit(name)))
    ids, views, ads = parts
    stacked = ads.unionByName(views, allowMissingColumns=True).unionByName(ids, allowMissingColumns=True)
    return stacked.select("source", *schemas.ADS_VIEWS.fieldNames())
