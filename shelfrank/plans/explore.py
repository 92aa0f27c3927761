"""Exploration helpers and synthetic data jobs.

* the active list labelled and completed with the inactive advertisers of the catalogs;
* the ad log sorted by date with explicit positions, and its first rows;
* a reproducible per-row sample of the ad log;
* generated catalogs and logs shaped like the real ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.operators.copies import count_copies
from shelfrank.operators.indexing import dense_index
from shelfrank.sources import synthetic
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

ALL_ADVERTISERS_SQL = """
SELECT advertiser_id, true AS active FROM advertiser_ids
UNION ALL
SELECT advertiser_id, false AS active FROM catalogs c
WHERE NOT EXISTS (SELECT 1 FROM advertiser_ids a WHERE a.advertiser_id = c.advertiser_id)
"""

LOG_ORDER_SQL = (
    "date ASC NULLS FIRST, advertiser_id ASC NULLS FIRST, product_id ASC NULLS FIRST, "
    "type ASC NULLS FIRST, received_at ASC NULLS FIRST"
)

SORT_LOG_BY_DATE_SQL = f"""
SELECT row_number() OVER (ORDER BY {LOG_ORDER_SQL}) AS position, advertiser_id, product_id, type, date, received_at
FROM ads_views
"""

HEAD_LOG_SQL = f"""
SELECT * FROM ({SORT_LOG_BY_DATE_SQL}) s WHERE position <= 20
"""

# ------------------------------------------------------------------ frames

LOG_ORDER_COLUMNS = ("date", "advertiser_id", "product_id", "type", "received_at")


def log_order() -> list:
    """Date first, then the other columns, ascending with nulls first."""
    return [F.col(c).asc_nulls_first() for c in LOG_ORDER_COLUMNS]


def all_advertisers(advertiser_ids: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Every active-list row (repeats, variants and nulls kept) with active = true, then
    the catalog advertisers not on the list with active = false."""
    listed = advertiser_ids.select("advertiser_id", F.lit(True).alias("active"))
    inactive = (
        catalogs.select("advertiser_id")
        .join(advertiser_ids.where(F.col("advertiser_id").isNotNull()), "advertiser_id", "left_anti")
        .select("advertiser_id", F.lit(False).alias("active"))
    )
    return listed.unionByName(inactive)


def positioned(log: DataFrame) -> DataFrame:
    """The log in date order with position 1..n."""
    cols = schemas.ADS_VIEWS.fieldNames()
    return dense_index(log.select(*cols), log_order(), "index").select(
        (F.col("index") + 1).alias("position"), *cols
    )


def head(log: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in date order with their position (a per-task top-n merged)."""
    cols = schemas.ADS_VIEWS.fieldNames()
    first = log.select(*cols).orderBy(*log_order()).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*log_order()))
        .cast("long").alias("position"),
        *cols,
    )


def sample_rows(log: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the seed with the row's values and its number among equal rows, so
    copies are drawn separately and the sample is the same however the log is stored.
    Equal rows are counted, not sorted, to number them.
    """
    columns = log.columns
    copies = count_copies(log, "_copies")
    draw = lambda n: synthetic.uniform(seed, "sample", *columns, n) < F.lit(fraction)
    kept = F.filter(F.sequence(F.lit(1).cast("long"), "_copies"), draw)
    return copies.withColumn("_copy", F.explode(kept)).select(*columns)


# ------------------------------------------------------------------ entry points (spark, data_dir)


def all_advertisers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return all_advertisers(i.advertiser_ids(), i.catalogs())


def sort_log_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ad log in date order with positions and return it.

    Files hold the rows in order, each file going on where the one before ends.
    """
    root = f"{run_folder(spark, 'sorted')}/ads_views"
    positioned(Inputs(spark, data_dir).ads_views()).write.parquet(root)
    return spark.read.parquet(root)


def head_log_query(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return head(Inputs(spark, data_dir).ads_views(), n)


def sample_ads_views_query(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 11) -> DataFrame:
    return sample_rows(Inputs(spark, data_dir).ads_views(), fraction, seed)


def gen_catalog_query(spark: SparkSession, data_dir: str, products: int = 100, seed: int = 4) -> DataFrame:
    return synthetic.gen_catalog(Inputs(spark, data_dir).advertiser_ids(), products, seed)


def gen_product_views_query(spark: SparkSession, data_dir: str, rows: int = 200_000, seed: int = 4) -> DataFrame:
    return synthetic.gen_views(Inputs(spark, data_dir).catalogs(), rows, synthetic.calendar(), seed)


def gen_ads_views_query(spark: SparkSession, data_dir: str, rows: int = 200_000, click_rate: float = 0.01,
                        seed: int = 4) -> DataFrame:
    return synthetic.gen_views(Inputs(spark, data_dir).catalogs(), rows, synthetic.calendar(), seed, click_rate)
