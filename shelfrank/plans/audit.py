"""Audits of the ranking history store.

Most audits read the current history (latest load per model, advertiser and date).
Comparisons between lists (two models, two days) stack the lists with a side tag and
aggregate, instead of joining them, so each comparison is one shuffle on the list key
and a product present on both sides meets itself map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.dates import day_range, parse_day
from shelfrank.functions.events import MODELS, TOP_CTR, TOP_PRODUCT, is_click
from shelfrank.operators.history import LIST_KEY, current_history
from shelfrank.plans import params
from shelfrank.plans.serving import CURRENT_HISTORY_SQL
from shelfrank.sinks import store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

HISTORY_LATEST_LOADS_SQL = CURRENT_HISTORY_SQL

HISTORY_RELOAD_AUDIT_SQL = """
WITH per_load AS (
  SELECT model, date, load_id, count(*) AS n FROM (
    SELECT DISTINCT model, date, load_id, advertiser_id, product_reco, rank FROM reco_history) GROUP BY 1, 2, 3
), union_size AS (
  SELECT model, date, count(*) AS u FROM (
    SELECT DISTINCT model, date, advertiser_id, product_reco, rank FROM reco_history) GROUP BY 1, 2
), stats AS (
  SELECT model, date, count(DISTINCT load_id)::BIGINT AS loads, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at, count(*)::BIGINT AS rows_total
  FROM reco_history GROUP BY 1, 2 HAVING count(DISTINCT load_id) >= 2
)
SELECT s.model, s.date, s.loads, s.first_loaded_at, s.last_loaded_at, s.rows_total,
       (SELECT min(p.n) FROM per_load p WHERE p.model = s.model AND p.date = s.date) < u.u AS differs
FROM stats s JOIN union_size u ON s.model = u.model AND s.date = u.date
"""

HISTORY_GAPS_SQL = """
SELECT m.model, d.reco_date AS date
FROM (VALUES ('top_product'), ('top_ctr')) m(model),
     (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS reco_date) d
WHERE NOT EXISTS (SELECT 1 FROM reco_history h WHERE h.model = m.model AND h.date = d.reco_date)
"""

MODEL_OVERLAP_SQL = f"""
WITH c AS ({CURRENT_HISTORY_SQL}),
p AS (SELECT DISTINCT advertiser_id, date, product_reco FROM c WHERE model = 'top_product'),
t AS (SELECT DISTINCT advertiser_id, date, product_reco FROM c WHERE model = 'top_ctr'),
keys AS (SELECT DISTINCT advertiser_id, date FROM p INTERSECT SELECT DISTINCT advertiser_id, date FROM t)
SELECT k.advertiser_id, k.date,
  (SELECT count(*) FROM p WHERE p.advertiser_id = k.advertiser_id AND p.date = k.date)::BIGINT AS n_product,
  (SELECT count(*) FROM t WHERE t.advertiser_id = k.advertiser_id AND t.date = k.date)::BIGINT AS n_ctr,
  (SELECT count(*) FROM p JOIN t USING (advertiser_id, date, product_reco)
   WHERE p.advertiser_id = k.advertiser_id AND p.date = k.date)::BIGINT AS common,
  (SELECT count(*) FROM p JOIN t USING (advertiser_id, date, product_reco)
   WHERE p.advertiser_id = k.advertiser_id AND p.date = k.date)::DOUBLE /
  (SELECT count(*) FROM (SELECT product_reco FROM p WHERE p.advertiser_id = k.advertiser_id AND p.date = k.date
                         UNION SELECT product_reco FROM t WHERE t.advertiser_id = k.advertiser_id AND t.date = k.date))
    AS jaccard
FROM keys k
"""

RANK_CHURN_SQL = f"""
WITH s AS (SELECT DISTINCT model, advertiser_id, date, product_reco FROM ({CURRENT_HISTORY_SQL}) c),
lists AS (SELECT DISTINCT model, advertiser_id, date FROM s)
SELECT l.model, l.advertiser_id, l.date,
  (SELECT count(*) FROM s a WHERE a.model = l.model AND a.advertiser_id = l.advertiser_id AND a.date = l.date
     AND NOT EXISTS (SELECT 1 FROM s b WHERE b.model = a.model AND b.advertiser_id = a.advertiser_id
                     AND b.date = l.date - 1 AND b.product_reco = a.product_reco))::BIGINT AS entered,
  (SELECT count(*) FROM s b WHERE b.model = l.model AND b.advertiser_id = l.advertiser_id AND b.date = l.date - 1
     AND NOT EXISTS (SELECT 1 FROM s a WHERE a.model = b.model AND a.advertiser_id = b.advertiser_id
                     AND a.date = l.date AND a.product_reco = b.product_reco))::BIGINT AS "left",
  (SELECT count(*) FROM s a JOIN s b ON a.model = b.model AND a.advertiser_id = b.advertiser_id
     AND a.product_reco = b.product_reco AND b.date = a.date - 1
   WHERE a.model = l.model AND a.advertiser_id = l.advertiser_id AND a.date = l.date)::BIGINT AS kept,
  EXISTS (SELECT 1 FROM lists p WHERE p.model = l.model AND p.advertiser_id = l.advertiser_id
          AND p.date = l.date - 1) AS had_previous
FROM lists l
"""

RANK_STREAKS_SQL = f"""
WITH d AS (
  SELECT model, advertiser_id, product_reco, date, min(rank) AS best
  FROM ({CURRENT_HISTORY_SQL}) c GROUP BY 1, 2, 3, 4
), g AS (
  SELECT *, date - (row_number() OVER (PARTITION BY model, advertiser_id, product_reco ORDER BY date))::INTEGER AS grp
  FROM d
)
SELECT model, advertiser_id, product_reco, min(date) AS start_date, max(date) AS end_date,
       count(*)::INTEGER AS days, min(best)::INTEGER AS best_rank
FROM g GROUP BY model, advertiser_id, product_reco, grp
"""

RECOMMENDATIONS_OUTSIDE_CATALOG_SQL = f"""
WITH c AS ({CURRENT_HISTORY_SQL})
SELECT c.model, c.advertiser_id, c.date, c.product_reco, c.rank,
       CASE WHEN k.advertiser_id IS NULL OR k.products IS NULL THEN 'no_catalog' ELSE 'not_in_catalog' END AS reason
FROM c LEFT JOIN catalogs k ON k.advertiser_id = c.advertiser_id
WHERE k.products IS NULL OR NOT list_contains(k.products, c.product_reco)
"""

PRODUCT_RECOMMENDATION_DAYS_SQL = f"""
SELECT model, advertiser_id, product_reco, count(DISTINCT date)::BIGINT AS days, min(rank)::INTEGER AS best_rank,
       avg(rank)::DOUBLE AS mean_rank, min(date) AS first_date, max(date) AS last_date
FROM ({CURRENT_HISTORY_SQL}) c GROUP BY 1, 2, 3
"""

LIST_LENGTH_REPORT_SQL = f"""
SELECT model, date, count(*)::BIGINT AS advertisers, count(*) FILTER (WHERE n < 20)::BIGINT AS short_lists,
       sum(n)::BIGINT AS rows, max(m)::INTEGER AS max_rank
FROM (SELECT model, date, advertiser_id, count(*) AS n, max(rank) AS m FROM ({CURRENT_HISTORY_SQL}) c
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH l AS (SELECT DISTINCT model, advertiser_id, date, product_reco FROM ({CURRENT_HISTORY_SQL}) c),
clicks AS (SELECT DISTINCT advertiser_id, product_id, date FROM ads_views WHERE type = 'click')
SELECT l.model, l.advertiser_id, l.date, count(*)::BIGINT AS listed,
       count(k.product_id)::BIGINT AS hits, count(k.product_id)::DOUBLE / count(*) AS precision
FROM l LEFT JOIN clicks k
  ON k.advertiser_id = l.advertiser_id AND k.product_id = l.product_reco AND k.date = l.date
GROUP BY 1, 2, 3
"""

MODEL_HIT_RATE_BY_DAY_SQL = f"""
SELECT model, date, count(*)::BIGINT AS advertisers, sum(listed)::BIGINT AS listed, sum(hits)::BIGINT AS hits,
       CASE WHEN sum(listed) > 0 THEN sum(hits)::DOUBLE / sum(listed) END AS hit_rate,
       avg(precision) AS mean_precision
FROM ({RECOMMENDATION_HIT_RATE_SQL}) r GROUP BY 1, 2
"""

# ------------------------------------------------------------------ frames


def compact(history: DataFrame) -> DataFrame:
    """The store reduced to its current state, all columns, rank as INT."""
    return current_history(history).select(
        "model", "advertiser_id", "date", "product_reco", "rank", "load_id", "loaded_at"
    )


def reload_audit(history: DataFrame) -> DataFrame:
    """Dates loaded by two or more loads, and whether those loads' lists differ.

    Loads agree exactly when each load's set of (advertiser, product, rank) is as big
    as the union over all loads of the date, so ``differs`` is min(per-load size) <
    union size: three aggregations joined on the small (model, date) key.
    """
    entries = history.select("model", "date", "load_id", "advertiser_id", "product_reco", "rank").distinct()
    per_load = entries.groupBy("model", "date", "load_id").agg(F.count(F.lit(1)).alias("n"))
    smallest = per_load.groupBy("model", "date").agg(F.min("n").alias("smallest"))
    union = (
        entries.select("model", "date", "advertiser_id", "product_reco", "rank")
        .distinct()
        .groupBy("model", "date")
        .agg(F.count(F.lit(1)).alias("union_size"))
    )
    stats = (
        history.groupBy("model", "date")
        .agg(
            F.count_distinct("load_id").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count(F.lit(1)).alias("rows_total"),
        )
        .where(F.col("loads") >= 2)
    )
    return (
        stats.join(smallest, ["model", "date"])
        .join(union, ["model", "date"])
        .select(
            "model",
            "date",
            "loads",
            "first_loaded_at",
            "last_loaded_at",
            "rows_total",
            (F.col("smallest") < F.col("union_size")).alias("differs"),
        )
    )


def gaps(history: DataFrame, start, end, models=MODELS) -> DataFrame:
    """(model, date) pairs of the range for which the store holds no row."""
    spark = history.sparkSession
    days = day_range(start, end)
    grid = spark.createDataFrame([(m, d) for m in models for d in days], "model string, date date")
    present = history.where(F.col("date").between(F.lit(days[0]), F.lit(days[-1]))).select("model", "date")
    return grid.join(present, ["model", "date"], "left_anti")


def model_overlap(history: DataFrame) -> DataFrame:
    """Per (advertiser, date) listed by both models: list sizes, common products, Jaccard."""
    cur = current_history(history)
    per_product = cur.groupBy("advertiser_id", "date", "product_reco").agg(
        F.max((F.col("model") == TOP_PRODUCT).cast("int")).alias("p"),
        F.max((F.col("model") == TOP_CTR).cast("int")).alias("c"),
    )
    return (
        per_product.groupBy("advertiser_id", "date")
        .agg(
            F.sum("p").cast("long").alias("n_product"),
            F.sum("c").cast("long").alias("n_ctr"),
            F.sum(F.col("p") * F.col("c")).cast("long").alias("common"),
            F.count(F.lit(1)).alias("either"),
        )
        .where((F.col("n_product") > 0) & (F.col("n_ctr") > 0))
        .select(
            "advertiser_id", "date", "n_product", "n_ctr", "common",
            (F.col("common") / F.col("either")).alias("jaccard"),
        )
    )


def churn(history: DataFrame) -> DataFrame:
    """Products entering and leaving each list compared with the previous calendar day.

    Each listed product is emitted twice: as on-list for its date and as
    on-previous-list for the next date; one aggregation per product and one per list
    then give the counts.  The number of tasks is fixed, as adaptive execution would merge
    them by the size of the stored rows, which compress well, and not by the memory they take.
    """
    partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cur = current_history(history.repartition(partitions, *LIST_KEY)).select(*LIST_KEY, "product_reco").distinct()
    today = cur.select("*", F.lit(1).alias("now"), F.lit(0).alias("before"))
    shifted = cur.select(
        "model", "advertiser_id", F.date_add("date", 1).alias("date"), "product_reco",
        F.lit(0).alias("now"), F.lit(1).alias("before"),
    )
    per_product = (
        today.unionByName(shifted)
        .groupBy("model", "advertiser_id", "date", "product_reco")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    return (
        per_product.groupBy("model", "advertiser_id", "date")
        .agg(
            F.max("now").alias("listed"),
            F.sum(F.col("now") * (1 - F.col("before"))).cast("long").alias("entered"),
            F.sum(F.col("before") * (1 - F.col("now"))).cast("long").alias("left"),
            F.sum(F.col("now") * F.col("before")).cast("long").alias("kept"),
            (F.max("before") == 1).alias("had_previous"),
        )
        .where(F.col("listed") == 1)
        .drop("listed")
    )


def streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days a product stayed on a list.

    Gaps and islands: a day minus its ordinal within the product's days is constant
    along a run.  The window holds one product's listed days (bounded by the calendar).
    """
    per_day = current_history(history).groupBy("model", "advertiser_id", "product_reco", "date").agg(
        F.min("rank").alias("best")
    )
    w = Window.partitionBy("model", "advertiser_id", "product_reco").orderBy("date")
    islands = per_day.withColumn("grp", F.date_sub("date", F.row_number().over(w)))
    return islands.groupBy("model", "advertiser_id", "product_reco", "grp").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min("best").cast("int").alias("best_rank"),
    ).drop("grp")


def catalog_pairs(catalogs: DataFrame) -> DataFrame:
    """Distinct (advertiser_id, product_id) of every catalog list."""
    return (
        catalogs.where(F.col("products").isNotNull())
        .select("advertiser_id", F.explode("products").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def outside_catalog(history: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Current recommendations not in the advertiser's catalog, with the reason."""
    cur = current_history(history)
    listed = catalogs.where(F.col("products").isNotNull()).select("advertiser_id", F.lit(True).alias("has_list"))
    pairs = catalog_pairs(catalogs).select(
        "advertiser_id", F.col("product_id").alias("product_reco"), F.lit(True).alias("in_catalog")
    )
    return (
        cur.join(pairs, ["advertiser_id", "product_reco"], "left")
        .where(F.col("in_catalog").isNull())
        .join(listed, "advertiser_id", "left")
        .select(
            "model", "advertiser_id", "date", "product_reco", "rank",
            F.when(F.col("has_list").isNull(), "no_catalog").otherwise("not_in_catalog").alias("reason"),
        )
    )


def recommendation_days(history: DataFrame) -> DataFrame:
    return current_history(history).groupBy("model", "advertiser_id", "product_reco").agg(
        F.count_distinct("date").alias("days"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("mean_rank"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def list_lengths(history: DataFrame, full: int = 20) -> DataFrame:
    per_list = current_history(history).groupBy("model", "date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")
    )
    return per_list.groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("advertisers"),
        F.count_if(F.col("n") < full).alias("short_lists"),
        F.sum("n").cast("long").alias("rows"),
        F.max("m").cast("int").alias("max_rank"),
    )


def hit_rate(history: DataFrame, ads_views: DataFrame) -> DataFrame:
    """Per current list of the store: distinct products listed, how many were clicked
    that same day."""
    lists = current_history(history).select("model", "advertiser_id", "date", "product_reco")
    return list_hit_rate(lists, ads_views)


def list_hit_rate(lists: DataFrame, ads_views: DataFrame, start=None, end=None) -> DataFrame:
    """Per list (model, advertiser_id, date): distinct products listed and how many of
    them got an exact-type click on that same date.

    Clicks are reduced to distinct (advertiser, product, day) keys and restricted to the
    dates the lists cover before the join, so the range reaches the Parquet scan; when
    ``start``/``end`` are not given they are read from the lists first (two scalars).
    Both join sides are unique on the key.  The lists are dealt out by it once, to a fixed number of tasks, as
    adaptive execution would have few tasks sort them for the join.
    """
    key = ["advertiser_id", "product_reco", "date"]
    partitions = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = lists.select("model", *key).repartition(partitions, *key).distinct()
    if start is None or end is None:
        start, end = lists.agg(F.min("date"), F.max("date")).first()
    else:
        start, end = parse_day(start), parse_day(end)
    clicks = (
        ads_views.where(is_click() & F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("date").between(F.lit(start), F.lit(end)))
        .select("advertiser_id", F.col("product_id").alias("product_reco"), "date", F.lit(1).alias("hit"))
        .distinct()
    )
    return (
        lists.join(clicks, key, "left")
        .groupBy("model", "advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("listed"), F.count("hit").alias("hits"))
        .withColumn("precision", F.col("hits") / F.col("listed"))
    )


def hit_rate_by_day(per_list: DataFrame) -> DataFrame:
    return per_list.groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("advertisers"),
        F.sum("listed").cast("long").alias("listed"),
        F.sum("hits").cast("long").alias("hits"),
        F.try_divide(F.sum("hits").cast("double"), F.sum("listed").cast("double")).alias("hit_rate"),
        F.avg("precision").alias("mean_precision"),
    )


# ------------------------------------------------------------------ entry points (spark, data_dir)


def history_latest_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current history to a fresh store, without replaced loads and repeated rows,
    and return its rows (compacting them again changes nothing)."""
    root = f"{run_folder(spark, 'compact')}/history"
    current = compact(Inputs(spark, data_dir).reco_history())
    store.import_history(current.withColumn("rank", F.col("rank").cast("double")), root)
    return store.read_history(spark, root).withColumn("rank", F.col("rank").cast("int"))


def history_reload_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_audit(Inputs(spark, data_dir).reco_history())


def history_gaps_query(spark: SparkSession, data_dir: str, start=params.HISTORY_START, end=params.HISTORY_END):
    return gaps(Inputs(spark, data_dir).reco_history(), start, end)


def model_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_overlap(Inputs(spark, data_dir).reco_history())


def rank_churn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn(Inputs(spark, data_dir).reco_history())


def rank_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks(Inputs(spark, data_dir).reco_history())


def recommendations_outside_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return outside_catalog(i.reco_history(), i.catalogs())


def product_recommendation_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_days(Inputs(spark, data_dir).reco_history())


def list_length_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_lengths(Inputs(spark, data_dir).reco_history(), params.TOP_K)


def recommendation_hit_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return hit_rate(i.reco_history(), i.ads_views())


def model_hit_rate_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return hit_rate_by_day(hit_rate(i.reco_history(), i.ads_views()))
