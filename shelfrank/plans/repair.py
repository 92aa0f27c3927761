"""Putting log values right that differ from a known one only in case or outer white space.

Few values need repair, so the logs are first reduced to their distinct pairs of advertiser
and product, and only pairs that change are joined back to the rows.  A hot advertiser's
events therefore never meet under its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.events import CLICK, IMPRESSION
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

_ALIKE_SQL = (
    "translate(trim({0}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPAIR_LOG_VALUES_SQL = f"""
WITH logs AS (
  SELECT 'product_views' AS log, advertiser_id, product_id, NULL::VARCHAR AS type, date, received_at FROM product_views
  UNION ALL SELECT 'ads_views', advertiser_id, product_id, type, date, received_at FROM ads_views
),
ids AS (SELECT DISTINCT advertiser_id AS id FROM catalogs WHERE advertiser_id IS NOT NULL),
one_id AS (SELECT {_ALIKE_SQL.format("id")} AS alike, min(id) AS id FROM ids GROUP BY 1 HAVING count(*) = 1),
owned AS (
  SELECT l.*, CASE WHEN k.id IS NULL THEN coalesce(o.id, l.advertiser_id) ELSE l.advertiser_id END AS owner
  FROM logs l LEFT JOIN ids k ON k.id = l.advertiser_id LEFT JOIN one_id o ON o.alike = {_ALIKE_SQL.format("l.advertiser_id")}
),
items AS (SELECT DISTINCT * FROM (SELECT advertiser_id AS owner, unnest(products) AS item FROM catalogs) WHERE item IS NOT NULL),
one_item AS (SELECT owner, {_ALIKE_SQL.format("item")} AS alike, min(item) AS item FROM items GROUP BY 1, 2 HAVING count(*) = 1),
fixed AS (
  SELECT l.*, CASE WHEN k.item IS NULL THEN coalesce(o.item, l.product_id) ELSE l.product_id END AS item,
         CASE WHEN {_ALIKE_SQL.format("type")} IN ('impression', 'click') THEN {_ALIKE_SQL.format("type")} ELSE type END AS kind
  FROM owned l LEFT JOIN items k ON k.owner = l.owner AND k.item = l.product_id
  LEFT JOIN one_item o ON o.owner = l.owner AND o.alike = {_ALIKE_SQL.format("l.product_id")}
)
SELECT log, owner AS advertiser_id, item AS product_id, kind AS type, date, received_at,
       owner IS DISTINCT FROM advertiser_id OR item IS DISTINCT FROM product_id OR kind IS DISTINCT FROM type AS repaired
FROM fixed
"""

# ------------------------------------------------------------------ frames


def alike(text: Column) -> Column:
    """``text`` without ASCII white space at its ends and with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(text, F.lit("\t\n\x0b\x0c\r ")), letters, letters.lower())


def respelled(values: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """Rows of ``values`` that ``known`` lacks but that are alike to exactly one of its rows, as ``fixed``.

    Both have ``column``; their other columns must be equal.
    """
    rest = [c for c in known.columns if c != column]
    single = (
        known.distinct()
        .groupBy(*rest, alike(F.col(column)).alias("_alike"))
        .agg(F.count(F.lit(1)).alias("_known"), F.min(column).alias("fixed"))
        .where("_known = 1")
        .drop("_known")
    )
    unknown = values.join(known, [*rest, column], "left_anti").withColumn("_alike", alike(F.col(column)))
    return unknown.join(single, [*rest, "_alike"]).drop("_alike")


def repaired_logs(logs: DataFrame, catalogs: DataFrame) -> DataFrame:
    """``logs`` (LOG_ROWS columns) with repaired ids and types, and ``repaired`` where a value changed.

    An advertiser id is compared with those of the catalogs, a product id with the catalog
    of the repaired advertiser.  A value that is alike to none or to several stays.
    """
    pairs = logs.select("advertiser_id", "product_id").where("advertiser_id is not null").distinct()
    owners = respelled(
        pairs.select("advertiser_id").distinct(), catalogs.select("advertiser_id").where("advertiser_id is not null"),
        "advertiser_id",
    )
    owned = pairs.join(owners.withColumnRenamed("fixed", "owner"), "advertiser_id", "left").withColumn(
        "owner", F.coalesce("owner", "advertiser_id")
    )
    listed = catalogs.select(F.col("advertiser_id").alias("owner"), F.explode("products").alias("product_id"))
    products = respelled(owned.where("product_id is not null"), listed.where("product_id is not null"), "product_id")
    changes = (
        owned.where("owner <> advertiser_id")
        .withColumn("fixed", F.lit(None).cast("string"))
        .unionByName(products)
        .groupBy(F.col("advertiser_id").alias("_advertiser"), F.col("product_id").alias("_product"))
        .agg(F.max("owner").alias("_owner"), F.max("fixed").alias("_fixed"))
    )
    same = F.col("advertiser_id").eqNullSafe(F.col("_advertiser")) & F.col("product_id").eqNullSafe(F.col("_product"))
    kind = alike(F.col("type"))
    new_type = F.when(kind.isin(IMPRESSION, CLICK), kind).otherwise(F.col("type"))
    return logs.join(changes, same, "left").select(
        "log",
        F.coalesce("_owner", "advertiser_id").alias("advertiser_id"),
        F.coalesce("_fixed", "product_id").alias("product_id"),
        new_type.alias("type"),
        "date",
        "received_at",
        (F.col("_advertiser").isNotNull() | ~new_type.eqNullSafe(F.col("type"))).alias("repaired"),
    )


# ------------------------------------------------------------------ entry point (spark, data_dir)


def repair_log_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs, repaired, to a fresh folder with one part per log, and return them."""
    i = Inputs(spark, data_dir)
    views = i.product_views().withColumns({"log": F.lit("product_views"), "type": F.lit(None).cast("string")})
    logs = views.unionByName(i.ads_views().withColumn("log", F.lit("ads_views")))
    path = f"{run_folder(spark, 'repaired')}/logs"
    repaired_logs(logs, i.catalogs()).write.partitionBy("log").parquet(path)
    columns = [*schemas.LOG_ROWS.fieldNames(), "repaired"]
    return spark.read.schema(schemas.REPAIRED_LOG_ROWS).parquet(path).select(*columns)
