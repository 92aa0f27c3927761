"""Declared schemas of the input tables and of the published ranking tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ADVERTISER_IDS = StructType([StructField("advertiser_id", StringType())])

CATALOGS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("products", ArrayType(StringType())),
    ]
)

PRODUCT_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)

ADS_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)

RECO_HISTORY = StructType(
    [
        StructField("model", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("date", DateType()),
        StructField("product_reco", StringType()),
        StructField("rank", DoubleType()),
        StructField("load_id", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# One day's ranking of one model, as the ranking jobs produce it.
DAILY_RANKING = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("date", DateType()),
        StructField("product_id", StringType()),
        StructField("rank", IntegerType()),
    ]
)

# Both models stacked, in serving column names.
RANKINGS = StructType(
    [
        StructField("model", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("date", DateType()),
        StructField("product_reco", StringType()),
        StructField("rank", IntegerType()),
    ]
)

# Unified shape of both logs, with `log` naming the source and `type` null for views.
LOG_ROWS = StructType(
    [
        StructField("log", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)

# Both logs after repair of their values.
REPAIRED_LOG_ROWS = StructType([*LOG_ROWS.fields, StructField("repaired", BooleanType())])

INPUT_SCHEMAS = {
    "advertiser_ids": ADVERTISER_IDS,
    "catalogs": CATALOGS,
    "product_views": PRODUCT_VIEWS,
    "ads_views": ADS_VIEWS,
    "reco_history": RECO_HISTORY,
}
