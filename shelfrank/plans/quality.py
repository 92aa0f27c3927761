"""Traffic reports and data-quality checks on the raw logs, the active list and the catalogs.

Both logs are read through one unified shape (log, advertiser_id, product_id, type,
date, received_at) so a report over both is one scan per log and one aggregation.
Reports aggregate before they join: per-key counts are reduced map-side, and only the
aggregated keys meet the catalog or the active list.  Row-level validation, which must
keep every row, joins each row with the distinct catalog pairs; adaptive execution
splits a skewed (hot advertiser/product) join partition on the log side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank import schemas
from shelfrank.functions.dates import parse_day, run_start, utc_day
from shelfrank.functions.events import (
    ADVERTISER_ID_PATTERN,
    PRODUCT_ID_PATTERN,
    TOP_CTR,
    TOP_PRODUCT,
    is_click,
    is_impression,
)
from shelfrank.operators.active import active_ids, active_side, drop_active, keep_active
from shelfrank.operators.copies import count_copies
from shelfrank.operators.scoring import in_window
from shelfrank.plans import params
from shelfrank.plans.audit import catalog_pairs
from shelfrank.plans.ranking import ACTIVE_IDS_SQL
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

PRODUCT_VIEWS = "product_views"
ADS_VIEWS = "ads_views"

# ------------------------------------------------------------------ expected-result SQL

BOTH_LOGS_SQL = """(
  SELECT 'product_views' AS log, advertiser_id, product_id, NULL::VARCHAR AS type, date, received_at FROM product_views
  UNION ALL
  SELECT 'ads_views' AS log, advertiser_id, product_id, type, date, received_at FROM ads_views
)"""

ADVERTISER_DAILY_ACTIVITY_SQL = f"""
SELECT advertiser_id, date,
  count(*) FILTER (WHERE log = 'product_views')::BIGINT AS views,
  count(*) FILTER (WHERE log = 'ads_views' AND type = 'impression')::BIGINT AS impressions,
  count(*) FILTER (WHERE log = 'ads_views' AND type = 'click')::BIGINT AS clicks,
  count(*) FILTER (WHERE log = 'ads_views' AND (type IS NULL OR type NOT IN ('impression', 'click')))::BIGINT
    AS other_events,
  advertiser_id IN (SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) AS active
FROM {BOTH_LOGS_SQL} l
WHERE advertiser_id IS NOT NULL AND date IS NOT NULL
GROUP BY advertiser_id, date
"""

PRODUCT_DAILY_FUNNEL_SQL = f"""
SELECT * FROM (
  SELECT advertiser_id, product_id, date,
    count(*) FILTER (WHERE log = 'product_views')::BIGINT AS views,
    count(*) FILTER (WHERE log = 'ads_views' AND type = 'impression')::BIGINT AS impressions,
    count(*) FILTER (WHERE log = 'ads_views' AND type = 'click')::BIGINT AS clicks
  FROM {BOTH_LOGS_SQL} l
  WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3
) WHERE views + impressions + clicks > 0
"""

INACTIVE_ADVERTISER_TRAFFIC_SQL = f"""
SELECT log, advertiser_id, count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date
FROM {BOTH_LOGS_SQL} l
WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN {ACTIVE_IDS_SQL}
GROUP BY 1, 2
"""

ADVERTISERS_WITHOUT_RANKINGS_SQL = f"""
WITH a AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL),
v AS (SELECT advertiser_id, count(*) AS n FROM product_views
      WHERE product_id IS NOT NULL AND date BETWEEN DATE '{{reco_date}}' - 7 AND DATE '{{reco_date}}' - 1 GROUP BY 1),
c AS (SELECT advertiser_id, count(*) FILTER (WHERE type = 'impression') AS imp,
             count(*) FILTER (WHERE type = 'click') AS clk FROM ads_views
      WHERE product_id IS NOT NULL AND date BETWEEN DATE '{{reco_date}}' - 7 AND DATE '{{reco_date}}' - 1 GROUP BY 1)
SELECT a.advertiser_id, 'top_product' AS model, 'no_views_in_window' AS reason
FROM a LEFT JOIN v USING (advertiser_id) WHERE coalesce(v.n, 0) = 0
UNION ALL
SELECT a.advertiser_id, 'top_ctr' AS model,
       CASE WHEN coalesce(c.clk, 0) > 0 THEN 'no_impressions_in_window' ELSE 'no_ad_events_in_window' END AS reason
FROM a LEFT JOIN c USING (advertiser_id) WHERE coalesce(c.imp, 0) = 0
"""

PRODUCT_FIRST_SEEN_SQL = f"""
SELECT advertiser_id, product_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date)::BIGINT AS days_seen
FROM {BOTH_LOGS_SQL} l
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

CATALOG_COVERAGE_SQL = """
WITH ids AS (
  SELECT DISTINCT advertiser_id, unnest(products) AS product_id FROM catalogs WHERE products IS NOT NULL
), seen AS (
  SELECT DISTINCT advertiser_id, product_id FROM product_views
  WHERE date BETWEEN DATE '{reco_date}' - 7 AND DATE '{reco_date}' - 1
), sizes AS (
  SELECT c.advertiser_id,
    (SELECT count(*) FROM ids WHERE ids.advertiser_id = c.advertiser_id AND ids.product_id IS NOT NULL)::BIGINT
      AS catalog_size,
    (SELECT count(*) FROM ids JOIN seen USING (advertiser_id, product_id)
      WHERE ids.advertiser_id = c.advertiser_id)::BIGINT AS viewed
  FROM catalogs c WHERE c.products IS NOT NULL
)
SELECT advertiser_id, catalog_size, viewed,
       CASE WHEN catalog_size > 0 THEN viewed::DOUBLE / catalog_size END AS coverage
FROM sizes
"""

VALIDATE_LOG_ROWS_SQL = f"""
SELECT l.*,
  CASE
    WHEN l.advertiser_id IS NULL OR l.product_id IS NULL OR l.date IS NULL
         OR (l.log = 'ads_views' AND l.type IS NULL) THEN 'null_field'
    WHEN l.log = 'ads_views' AND l.type NOT IN ('impression', 'click') THEN 'bad_type'
    WHEN l.date < DATE '{{span_start}}' OR l.date > DATE '{{span_end}}' THEN 'date_out_of_span'
    WHEN k.products IS NULL OR NOT list_contains(k.products, l.product_id) THEN 'unknown_product'
    ELSE 'ok'
  END AS reason
FROM {BOTH_LOGS_SQL} l LEFT JOIN catalogs k ON k.advertiser_id = l.advertiser_id
"""

LOG_QUALITY_REPORT_SQL = f"""
SELECT log, CAST(received_at AS DATE) AS day, reason, count(*)::BIGINT AS rows
FROM ({VALIDATE_LOG_ROWS_SQL}) v GROUP BY 1, 2, 3
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT log, date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS extra_copies
FROM (SELECT log, advertiser_id, product_id, type, date, received_at, count(*) AS n
      FROM {BOTH_LOGS_SQL} l GROUP BY ALL)
GROUP BY log, date HAVING sum(n) - count(*) > 0
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH s AS (
  SELECT log, date, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE received_at > (date + 1) + INTERVAL 105 MINUTE)::BIGINT AS late_rows,
    epoch_us(max(received_at)) - epoch_us(((date + 1) + INTERVAL 105 MINUTE)::TIMESTAMPTZ) AS x
  FROM {BOTH_LOGS_SQL} l WHERE date IS NOT NULL GROUP BY log, date
)
SELECT log, date, rows, late_rows,
  CASE WHEN late_rows > 0 THEN x / 3600000000.0 END AS max_delay_hours,
  (CASE WHEN x > 0 THEN least(7, ceil(x / 86400000000.0)) ELSE 0 END)::INTEGER AS missed_runs_max
FROM s
"""

OFF_CATALOG_EVENTS_SQL = f"""
SELECT l.log, l.advertiser_id, l.product_id, count(*)::BIGINT AS rows, min(l.date) AS first_date,
       max(l.date) AS last_date, length(l.product_id)::INTEGER AS id_length
FROM {BOTH_LOGS_SQL} l LEFT JOIN catalogs k ON k.advertiser_id = l.advertiser_id
WHERE l.advertiser_id IS NOT NULL AND l.product_id IS NOT NULL
  AND (k.products IS NULL OR NOT list_contains(k.products, l.product_id))
GROUP BY 1, 2, 3
"""

ACTIVE_LIST_CHECK_SQL = f"""
SELECT advertiser_id, count(*)::BIGINT AS listed,
  CASE
    WHEN advertiser_id IS NULL THEN 'null'
    WHEN NOT regexp_full_match(advertiser_id, '[A-Z0-9]{{20}}') THEN 'malformed'
    WHEN count(*) > 1 THEN 'repeated'
    WHEN advertiser_id NOT IN (SELECT advertiser_id FROM {BOTH_LOGS_SQL} l WHERE advertiser_id IS NOT NULL)
      THEN 'no_traffic'
    ELSE 'ok'
  END AS issue
FROM advertiser_ids GROUP BY advertiser_id
"""

CATALOG_CHECK_SQL = f"""
WITH ids AS (
  SELECT advertiser_id FROM catalogs
  UNION SELECT advertiser_id FROM {BOTH_LOGS_SQL} l WHERE advertiser_id IS NOT NULL
)
SELECT i.advertiser_id, k.advertiser_id IS NOT NULL AS has_row,
  (k.advertiser_id IS NOT NULL AND k.products IS NULL) AS list_null,
  len(k.products)::INTEGER AS entries,
  len(list_distinct(k.products))::INTEGER AS distinct_entries,
  len(list_filter(k.products, lambda x: x IS NULL OR NOT regexp_full_match(x, '[a-z0-9]{{6}}')))::INTEGER AS malformed
FROM ids i LEFT JOIN catalogs k ON k.advertiser_id = i.advertiser_id
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT date, type, count(*)::BIGINT AS rows, coalesce(type IN ('impression', 'click'), false) AS counted
FROM ads_views GROUP BY date, type
"""

# ------------------------------------------------------------------ frames


def both_logs(product_views: DataFrame, ads_views: DataFrame) -> DataFrame:
    """Both logs in one shape; ``type`` is null for product views."""
    pv = product_views.select(
        F.lit(PRODUCT_VIEWS).alias("log"), "advertiser_id", "product_id",
        F.lit(None).cast("string").alias("type"), "date", "received_at",
    )
    av = ads_views.select(F.lit(ADS_VIEWS).alias("log"), *schemas.ADS_VIEWS.fieldNames())
    return pv.unionByName(av)


def _is_views() -> Column:
    return F.col("log") == PRODUCT_VIEWS


def _is_ads() -> Column:
    return F.col("log") == ADS_VIEWS


def daily_activity(advertiser_ids: DataFrame, logs: DataFrame) -> DataFrame:
    counts = (
        logs.where(F.col("advertiser_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("advertiser_id", "date")
        .agg(
            F.count_if(_is_views()).alias("views"),
            F.count_if(_is_ads() & is_impression()).alias("impressions"),
            F.count_if(_is_ads() & is_click()).alias("clicks"),
            F.count_if(_is_ads() & ~is_impression() & ~is_click()).alias("other_events"),
        )
    )
    flags = active_ids(advertiser_ids).withColumn("active", F.lit(True))
    return counts.join(flags, "advertiser_id", "left").withColumn("active", F.coalesce("active", F.lit(False)))


def funnel(logs: DataFrame) -> DataFrame:
    return (
        logs.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("advertiser_id", "product_id", "date")
        .agg(
            F.count_if(_is_views()).alias("views"),
            F.count_if(_is_ads() & is_impression()).alias("impressions"),
            F.count_if(_is_ads() & is_click()).alias("clicks"),
        )
        .where(F.col("views") + F.col("impressions") + F.col("clicks") > 0)
    )


def inactive_traffic(advertiser_ids: DataFrame, logs: DataFrame) -> DataFrame:
    return (
        drop_active(logs, active_side(advertiser_ids))
        .groupBy("log", "advertiser_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def without_rankings(advertiser_ids: DataFrame, product_views: DataFrame, ads_views: DataFrame, reco_date, days=7):
    """Active advertisers a daily run leaves without a list, per model, with the reason."""
    active = active_ids(advertiser_ids)
    window = in_window(reco_date, days) & F.col("product_id").isNotNull()
    views = keep_active(product_views.where(window), active).groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    ads = keep_active(ads_views.where(window), active).groupBy("advertiser_id").agg(
        F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks")
    )
    no_views = active.join(views.where(F.col("views") > 0), "advertiser_id", "left_anti").select(
        "advertiser_id", F.lit(TOP_PRODUCT).alias("model"), F.lit("no_views_in_window").alias("reason")
    )
    no_imps = (
        active.join(ads, "advertiser_id", "left")
        .where(F.coalesce("impressions", F.lit(0)) == 0)
        .select(
            "advertiser_id",
            F.lit(TOP_CTR).alias("model"),
            F.when(F.coalesce("clicks", F.lit(0)) > 0, "no_impressions_in_window")
            .otherwise("no_ad_events_in_window")
            .alias("reason"),
        )
    )
    return no_views.unionByName(no_imps)


def first_seen(logs: DataFrame) -> DataFrame:
    return (
        logs.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("advertiser_id", "product_id")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
             F.count_distinct("date").alias("days_seen"))
    )


def _clean_list(products: Column) -> Column:
    return F.array_distinct(F.filter(products, lambda x: x.isNotNull()))


def coverage(catalogs: DataFrame, product_views: DataFrame, reco_date, days=7) -> DataFrame:
    lists = catalogs.where(F.col("products").isNotNull())
    ids = lists.select("advertiser_id", F.explode(_clean_list(F.col("products"))).alias("product_id"))
    seen = product_views.where(in_window(reco_date, days)).select("advertiser_id", "product_id").distinct()
    viewed = ids.join(seen, ["advertiser_id", "product_id"], "left_semi").groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("viewed")
    )
    return (
        lists.select("advertiser_id", F.size(_clean_list(F.col("products"))).cast("long").alias("catalog_size"))
        .join(viewed, "advertiser_id", "left")
        .select(
            "advertiser_id", "catalog_size", F.coalesce("viewed", F.lit(0)).alias("viewed"),
            F.try_divide(F.coalesce("viewed", F.lit(0)).cast("double"), F.col("catalog_size").cast("double"))
            .alias("coverage"),
        )
    )


def _checks_before_catalog(span_start, span_end) -> Column:
    s, e = parse_day(span_start), parse_day(span_end)
    return (
        F.when(
            F.col("advertiser_id").isNull() | F.col("product_id").isNull() | F.col("date").isNull()
            | (_is_ads() & F.col("type").isNull()),
            "null_field",
        )
        .when(_is_ads() & ~is_impression() & ~is_click(), "bad_type")
        .when((F.col("date") < F.lit(s)) | (F.col("date") > F.lit(e)), "date_out_of_span")
    )


def _with_catalog_flag(df: DataFrame, catalogs: DataFrame) -> DataFrame:
    pairs = catalog_pairs(catalogs).withColumn("in_catalog", F.lit(True))
    return df.join(pairs, ["advertiser_id", "product_id"], "left")


def validate(logs: DataFrame, catalogs: DataFrame, span_start, span_end) -> DataFrame:
    """Every log row with the first check it fails, or 'ok'."""
    flagged = _with_catalog_flag(logs, catalogs)
    reason = F.coalesce(
        _checks_before_catalog(span_start, span_end),
        F.when(F.col("in_catalog").isNull(), "unknown_product").otherwise("ok"),
    )
    return flagged.select(*schemas.LOG_ROWS.fieldNames(), reason.alias("reason"))


def quality_report(logs: DataFrame, catalogs: DataFrame, span_start, span_end) -> DataFrame:
    """Rows per (log, arrival day, validation outcome).

    Rows decided without the catalog are counted directly; the rest are first reduced
    to counts per (log, day, advertiser, product), so only aggregated keys meet the
    catalog.
    """
    pre = logs.select("log", utc_day(F.col("received_at")).alias("day"), "advertiser_id", "product_id",
                      _checks_before_catalog(span_start, span_end).alias("pre"))
    decided = pre.where(F.col("pre").isNotNull()).groupBy("log", "day", F.col("pre").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    undecided = (
        pre.where(F.col("pre").isNull())
        .groupBy("log", "day", "advertiser_id", "product_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    checked = _with_catalog_flag(undecided, catalogs).select(
        "log", "day", F.when(F.col("in_catalog").isNull(), "unknown_product").otherwise("ok").alias("reason"), "rows"
    )
    return decided.unionByName(checked).groupBy("log", "day", "reason").agg(F.sum("rows").cast("long").alias("rows"))


def duplicates(logs: DataFrame) -> DataFrame:
    copies = count_copies(logs.select(*schemas.LOG_ROWS.fieldNames()), "n")
    return (
        copies.groupBy("log", "date")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_copies") > 0)
    )


def late_arrivals(logs: DataFrame) -> DataFrame:
    """Per (log, date): rows, rows that missed their run, delay of the latest arrival.

    The first run needing a row dated d starts at (d+1) 01:45 UTC; the run for d+j
    started before the latest arrival t when (j-1) days < t - start, so the runs
    missed are ceil((t - start) / 1 day), at most 7.
    """
    start = run_start(F.date_add(F.col("date"), 1))
    agg = (
        logs.where(F.col("date").isNotNull())
        .groupBy("log", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("received_at") > start).alias("late_rows"),
            (F.unix_micros(F.max("received_at")) - F.unix_micros(F.first(start))).alias("x"),
        )
    )
    return agg.select(
        "log", "date", "rows", "late_rows",
        F.when(F.col("late_rows") > 0, F.col("x") / F.lit(3.6e9)).alias("max_delay_hours"),
        F.when(F.col("x") > 0, F.least(F.lit(7), F.ceil(F.col("x") / F.lit(86400e6))))
        .otherwise(0)
        .cast("int")
        .alias("missed_runs_max"),
    )


def off_catalog(logs: DataFrame, catalogs: DataFrame) -> DataFrame:
    per_product = (
        logs.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("log", "advertiser_id", "product_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    return per_product.join(catalog_pairs(catalogs), ["advertiser_id", "product_id"], "left_anti").select(
        "log", "advertiser_id", "product_id", "rows", "first_date", "last_date",
        F.char_length("product_id").cast("int").alias("id_length"),
    )


def list_check(advertiser_ids: DataFrame, logs: DataFrame) -> DataFrame:
    listed = advertiser_ids.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("listed"))
    with_traffic = (
        logs.select("advertiser_id")
        .join(active_side(advertiser_ids), "advertiser_id", "left_semi")
        .distinct()
        .withColumn("traffic", F.lit(True))
    )
    issue = (
        F.when(F.col("advertiser_id").isNull(), "null")
        .when(~F.col("advertiser_id").rlike(ADVERTISER_ID_PATTERN), "malformed")
        .when(F.col("listed") > 1, "repeated")
        .when(F.col("traffic").isNull(), "no_traffic")
        .otherwise("ok")
    )
    return listed.join(with_traffic, "advertiser_id", "left").select("advertiser_id", "listed", issue.alias("issue"))


def catalog_check(catalogs: DataFrame, logs: DataFrame) -> DataFrame:
    ids = (
        catalogs.select("advertiser_id")
        .unionByName(logs.where(F.col("advertiser_id").isNotNull()).select("advertiser_id"))
        .distinct()
    )
    rows = catalogs.withColumn("has_row", F.lit(True))
    p = F.col("products")
    malformed = F.filter(p, lambda x: x.isNull() | ~x.rlike(PRODUCT_ID_PATTERN))
    return ids.join(rows, "advertiser_id", "left").select(
        "advertiser_id",
        F.coalesce("has_row", F.lit(False)).alias("has_row"),
        (F.col("has_row").isNotNull() & p.isNull()).alias("list_null"),
        F.when(p.isNotNull(), F.size(p)).cast("int").alias("entries"),
        F.when(p.isNotNull(), F.size(F.array_distinct(F.filter(p, lambda x: x.isNotNull())))).cast("int")
        .alias("distinct_entries"),
        F.when(p.isNotNull(), F.size(malformed)).cast("int").alias("malformed"),
    )


def type_counts(ads_views: DataFrame) -> DataFrame:
    return ads_views.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("counted", is_impression() | is_click())


# ------------------------------------------------------------------ entry points (spark, data_dir)


def _logs(i: Inputs) -> DataFrame:
    return both_logs(i.product_views(), i.ads_views())


def advertiser_daily_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return daily_activity(i.advertiser_ids(), _logs(i))


def product_daily_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(_logs(Inputs(spark, data_dir)))


def inactive_advertiser_traffic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return inactive_traffic(i.advertiser_ids(), _logs(i))


def advertisers_without_rankings_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE):
    i = Inputs(spark, data_dir)
    return without_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), reco_date, params.WINDOW_DAYS)


def product_first_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen(_logs(Inputs(spark, data_dir)))


def catalog_coverage_query(spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return coverage(i.catalogs(), i.product_views(), reco_date, params.WINDOW_DAYS)


def validate_log_rows_job(spark: SparkSession, data_dir: str, span_start=params.LOG_SPAN_START,
                          span_end=params.LOG_SPAN_END) -> DataFrame:
    """Validate both logs (failing on a schema mismatch), write the clean rows and the
    quarantined rows with their reason, and return all rows with their reason."""
    i = Inputs(spark, data_dir, exact=True)
    root = run_folder(spark, "validated")
    outcome = F.when(F.col("reason") == "ok", "clean").otherwise("quarantine")
    rows = validate(_logs(i), i.catalogs(), span_start, span_end).withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(root)
    stored = StructType(schemas.LOG_ROWS.fields + [StructField("reason", StringType())])
    return spark.read.schema(stored).parquet(root).select(*stored.fieldNames())


def log_quality_report_query(spark: SparkSession, data_dir: str, span_start=params.LOG_SPAN_START,
                             span_end=params.LOG_SPAN_END) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality_report(_logs(i), i.catalogs(), span_start, span_end)


def duplicate_delivery_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates(_logs(Inputs(spark, data_dir)))


def late_arrivals_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_logs(Inputs(spark, data_dir)))


def off_catalog_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return off_catalog(_logs(i), i.catalogs())


def active_list_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return list_check(i.advertiser_ids(), _logs(i))


def catalog_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return catalog_check(i.catalogs(), _logs(i))


def event_type_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_counts(Inputs(spark, data_dir).ads_views())
