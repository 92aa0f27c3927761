"""Lookups over stored rankings: recommendations, statistics and seven-day history.

All lookups except the two advertiser statistics read the *current* history (latest
load per model, advertiser and date; see :mod:`shelfrank.operators.history`).  Flat
lookups answer every advertiser at once with per-group limits (``row_number`` plus a
filter, planned as a partial ``WindowGroupLimit``), and the nested answers fold those
rows into ordered arrays.  Global top-n lists are taken with ``orderBy().limit(n)``,
which Spark runs as a per-task top-n followed by a merge of n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.dates import as_of_day, parse_day
from shelfrank.functions.events import TOP_CTR, TOP_PRODUCT, check_model
from shelfrank.functions.nesting import ordered_array
from shelfrank.operators.history import current_history
from shelfrank.operators.topk import first_n
from shelfrank.plans import params
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

CURRENT_HISTORY_SQL = """
SELECT DISTINCT model, advertiser_id, date, product_reco, rank::INTEGER AS rank, load_id, loaded_at FROM (
  SELECT *, dense_rank() OVER (
    PARTITION BY model, advertiser_id, date ORDER BY loaded_at DESC, load_id DESC) AS load_order
  FROM reco_history
) WHERE load_order = 1
"""

RANKING_FOR_DAY_SQL = f"""
SELECT advertiser_id, date, product_reco, rank FROM ({CURRENT_HISTORY_SQL}) c
WHERE model = '{{model}}' AND date = DATE '{{day}}'
"""

SAMPLE_ADVERTISER_SQL = "(SELECT min(advertiser_id) FROM reco_history)"

RECOMMENDATIONS_FOR_ADVERTISER_SQL = f"""
SELECT product_reco, rank FROM ({CURRENT_HISTORY_SQL}) c
WHERE model = '{{model}}' AND advertiser_id = {SAMPLE_ADVERTISER_SQL} AND date = DATE '{{as_of}}'
ORDER BY rank LIMIT 20
"""

RECOMMENDATIONS_ALL_ADVERTISERS_SQL = f"""
SELECT model, advertiser_id, date, product_reco, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY model, advertiser_id ORDER BY rank) AS n
  FROM ({CURRENT_HISTORY_SQL}) c WHERE date = DATE '{{as_of}}'
) WHERE n <= 20
"""

RECOMMENDATIONS_RESPONSE_SQL = f"""
SELECT advertiser_id, model, DATE '{{as_of}}' AS date,
       list({{{{'product_reco': product_reco, 'rank': rank}}}} ORDER BY rank) AS recommendations
FROM ({RECOMMENDATIONS_ALL_ADVERTISERS_SQL}) r
GROUP BY advertiser_id, model
"""

ACTIVE_ADVERTISER_COUNT_SQL = """
SELECT count(DISTINCT advertiser_id)::BIGINT AS total_advertisers
FROM reco_history WHERE model = 'top_product' AND date <= DATE '{as_of}'
"""

MOST_VARIED_ADVERTISERS_SQL = """
SELECT row_number() OVER (ORDER BY unique_recos DESC, advertiser_id)::INTEGER AS position, advertiser_id, unique_recos
FROM (
  SELECT advertiser_id, count(DISTINCT product_reco)::BIGINT AS unique_recos
  FROM reco_history WHERE model = 'top_product' AND date <= DATE '{as_of}'
  GROUP BY advertiser_id
) ORDER BY unique_recos DESC, advertiser_id LIMIT {n}
"""

TOP_PRODUCTS_BY_FREQUENCY_SQL = f"""
SELECT model, position::INTEGER AS position, product_reco, count FROM (
  SELECT model, product_reco, count,
         row_number() OVER (PARTITION BY model ORDER BY count DESC, product_reco) AS position
  FROM (
    SELECT model, product_reco, count(*)::BIGINT AS count
    FROM ({CURRENT_HISTORY_SQL}) c WHERE date <= DATE '{{as_of}}'
    GROUP BY model, product_reco
  )
) WHERE position <= {{n}}
"""

STATS_SUMMARY_SQL = f"""
WITH total AS ({ACTIVE_ADVERTISER_COUNT_SQL}),
varied AS ({MOST_VARIED_ADVERTISERS_SQL}),
freq AS ({TOP_PRODUCTS_BY_FREQUENCY_SQL})
SELECT (SELECT total_advertisers FROM total) AS total_advertisers,
  coalesce((SELECT list({{{{'advertiser_id': advertiser_id, 'unique_recos': unique_recos}}}} ORDER BY position)
            FROM varied), []) AS most_varied,
  coalesce((SELECT list({{{{'product_reco': product_reco, 'count': count}}}} ORDER BY position)
            FROM freq WHERE model = 'top_product'), []) AS top_5_top_product,
  coalesce((SELECT list({{{{'product_reco': product_reco, 'count': count}}}} ORDER BY position)
            FROM freq WHERE model = 'top_ctr'), []) AS top_5_top_ctr
"""

# The statistics answer over the current history only: advertiser totals and variation
# ignore rows of superseded loads, as product frequency already does.
STATS_SUMMARY_CURRENT_HISTORY_SQL = STATS_SUMMARY_SQL.replace(
    "FROM reco_history WHERE model = 'top_product'", f"FROM ({CURRENT_HISTORY_SQL}) c WHERE model = 'top_product'"
)

HISTORY_ALL_ADVERTISERS_SQL = f"""
SELECT model, advertiser_id, date, product_reco, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY model, advertiser_id ORDER BY date DESC, rank) AS n
  FROM ({CURRENT_HISTORY_SQL}) c
  WHERE date BETWEEN DATE '{{as_of}}' - 6 AND DATE '{{as_of}}'
) WHERE n <= 140
"""

HISTORY_FOR_ADVERTISER_SQL = f"""
SELECT model, date, product_reco, rank FROM ({HISTORY_ALL_ADVERTISERS_SQL}) h
WHERE advertiser_id = {SAMPLE_ADVERTISER_SQL}
"""

HISTORY_RESPONSE_SQL = f"""
SELECT advertiser_id,
  coalesce(list({{{{'date': date, 'product_reco': product_reco, 'rank': rank}}}} ORDER BY date DESC, rank)
           FILTER (WHERE model = 'top_product'), []) AS top_product_history,
  coalesce(list({{{{'date': date, 'product_reco': product_reco, 'rank': rank}}}} ORDER BY date DESC, rank)
           FILTER (WHERE model = 'top_ctr'), []) AS top_ctr_history
FROM ({HISTORY_ALL_ADVERTISERS_SQL}) h
GROUP BY advertiser_id
"""

# ------------------------------------------------------------------ frames


def ranking_for_day(history: DataFrame, model: str, day) -> DataFrame:
    """One stored day's ranking of ``model`` from the current history."""
    check_model(model)
    return (
        current_history(history)
        .where((F.col("model") == model) & (F.col("date") == F.lit(parse_day(day))))
        .select("advertiser_id", "date", "product_reco", "rank")
    )


def recommendations(history: DataFrame, model: str, as_of=None, adv: str | None = None, limit: int = 20) -> DataFrame:
    """Recommendations dated ``as_of``: for one advertiser (``product_reco, rank``, the
    ``limit`` smallest ranks) or, with ``adv=None``, for every advertiser."""
    check_model(model)
    rows = current_history(history).where((F.col("model") == model) & (F.col("date") == as_of_day(as_of)))
    if adv is not None:
        return rows.where(F.col("advertiser_id") == F.lit(adv)).orderBy("rank").limit(limit).select(
            "product_reco", "rank"
        )
    return first_n(rows, ["advertiser_id"], ["rank"], limit, "_n").drop("_n")


def recommendations_all(history: DataFrame, as_of=None, limit: int = 20) -> DataFrame:
    """Both models' recommendations dated ``as_of`` for every advertiser."""
    rows = current_history(history).where(F.col("date") == as_of_day(as_of))
    return first_n(rows, ["model", "advertiser_id"], ["rank"], limit, "_n").select(
        "model", "advertiser_id", "date", "product_reco", "rank"
    )


def recommendations_nested(history: DataFrame, as_of=None, limit: int = 20) -> DataFrame:
    """One row per (advertiser_id, model) with the ordered list of (product_reco, rank)."""
    return (
        recommendations_all(history, as_of, limit)
        .groupBy("advertiser_id", "model")
        .agg(
            F.first("date").alias("date"),
            ordered_array(
                [F.col("rank")], {"product_reco": F.col("product_reco"), "rank": F.col("rank")}
            ).alias("recommendations"),
        )
    )


def advertiser_count(history: DataFrame, as_of=None) -> DataFrame:
    """Distinct advertisers that ever had a top_product list up to ``as_of`` (one row)."""
    return history.where((F.col("model") == TOP_PRODUCT) & (F.col("date") <= as_of_day(as_of))).agg(
        F.count_distinct("advertiser_id").alias("total_advertisers")
    )


def _numbered_top(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def most_varied(history: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The ``n`` advertisers with the most distinct top_product recommendations."""
    counts = (
        history.where((F.col("model") == TOP_PRODUCT) & (F.col("date") <= as_of_day(as_of)))
        .groupBy("advertiser_id")
        .agg(F.count_distinct("product_reco").alias("unique_recos"))
    )
    return _numbered_top(counts, [F.desc("unique_recos"), F.asc("advertiser_id")], n).select(
        "position", "advertiser_id", "unique_recos"
    )


def product_frequency(history: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """Per model, the ``n`` most frequent products in current history up to ``as_of``."""
    counts = (
        current_history(history)
        .where(F.col("date") <= as_of_day(as_of))
        .groupBy("model", "product_reco")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return first_n(counts, ["model"], [F.desc("count"), F.asc("product_reco")], n).select(
        "model", "position", "product_reco", "count"
    )


def stats_summary(history: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The statistics answer as one nested row.

    The four small answers are stacked with a tag and folded by one global
    aggregation, so no join between them is needed.
    """
    total = advertiser_count(history, as_of).select(
        F.lit("total").alias("part"), F.col("total_advertisers"), *[F.lit(None).cast(t).alias(c) for c, t in _PARTS]
    )
    varied = most_varied(history, as_of, n).select(
        F.lit("varied").alias("part"),
        F.lit(None).cast("bigint").alias("total_advertisers"),
        F.col("position"),
        F.col("advertiser_id"),
        F.col("unique_recos").alias("value"),
        F.lit(None).cast("string").alias("product_reco"),
    )
    freq = product_frequency(history, as_of, n).select(
        F.col("model").alias("part"),
        F.lit(None).cast("bigint").alias("total_advertisers"),
        F.col("position"),
        F.lit(None).cast("string").alias("advertiser_id"),
        F.col("count").alias("value"),
        F.col("product_reco"),
    )
    parts = total.unionByName(varied).unionByName(freq)
    return parts.agg(
        F.coalesce(F.max("total_advertisers"), F.lit(0).cast("bigint")).alias("total_advertisers"),
        ordered_array(
            [F.col("position")],
            {"advertiser_id": F.col("advertiser_id"), "unique_recos": F.col("value")},
            F.col("part") == "varied",
        ).alias("most_varied"),
        ordered_array(
            [F.col("position")],
            {"product_reco": F.col("product_reco"), "count": F.col("value")},
            F.col("part") == TOP_PRODUCT,
        ).alias("top_5_top_product"),
        ordered_array(
            [F.col("position")],
            {"product_reco": F.col("product_reco"), "count": F.col("value")},
            F.col("part") == TOP_CTR,
        ).alias("top_5_top_ctr"),
    )


def stats_summary_current_history(history: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The statistics answer over the current history (latest load per model, advertiser
    and date): a reloaded day's superseded rows add no variation."""
    return stats_summary(current_history(history), as_of, n)


_PARTS = [("position", "int"), ("advertiser_id", "string"), ("value", "bigint"), ("product_reco", "string")]


def history_all(history: DataFrame, as_of=None, days: int = 7, rows: int = 140) -> DataFrame:
    """Per advertiser and model, the ``rows`` newest current rows dated as_of-(days-1)..as_of."""
    end = as_of_day(as_of)
    start = F.date_sub(end, days - 1)
    recent = current_history(history).where(F.col("date").between(start, end))
    return first_n(recent, ["model", "advertiser_id"], [F.desc("date"), F.asc("rank")], rows, "_n").select(
        "model", "advertiser_id", "date", "product_reco", "rank"
    )


def history_for(history: DataFrame, adv: str, as_of=None, days: int = 7, rows: int = 140) -> DataFrame:
    """One advertiser's seven-day history of both models: model, date, product_reco, rank."""
    return (
        history_all(history.where(F.col("advertiser_id") == F.lit(adv)), as_of, days, rows)
        .select("model", "date", "product_reco", "rank")
    )


def history_nested(history: DataFrame, as_of=None, days: int = 7, rows: int = 140) -> DataFrame:
    """One row per advertiser with both models' ordered seven-day lists (empty, not null)."""
    entry = {"date": F.col("date"), "product_reco": F.col("product_reco"), "rank": F.col("rank")}
    order = [F.negative(F.unix_date("date")), F.col("rank")]
    return (
        history_all(history, as_of, days, rows)
        .groupBy("advertiser_id")
        .agg(
            ordered_array(order, entry, F.col("model") == TOP_PRODUCT).alias("top_product_history"),
            ordered_array(order, entry, F.col("model") == TOP_CTR).alias("top_ctr_history"),
        )
    )


def sample_advertiser(history: DataFrame) -> str | None:
    """The smallest advertiser id in the store, used by the sample lookups."""
    row = history.agg(F.min("advertiser_id").alias("a")).first()
    return row["a"] if row else None


# ------------------------------------------------------------------ entry points (spark, data_dir)


def ranking_for_day_query(spark: SparkSession, data_dir: str, model=TOP_CTR, day="2026-04-28") -> DataFrame:
    return ranking_for_day(Inputs(spark, data_dir).reco_history(), model, day)


def recommendations_for_advertiser_query(
    spark: SparkSession, data_dir: str, adv: str | None = None, model=TOP_PRODUCT, as_of=params.AS_OF
) -> DataFrame:
    """The recommendations lookup for ``adv`` (default: the smallest id in the store)."""
    history = Inputs(spark, data_dir).reco_history()
    return recommendations(history, model, as_of, adv if adv is not None else sample_advertiser(history))


def recommendations_all_advertisers_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF) -> DataFrame:
    return recommendations_all(Inputs(spark, data_dir).reco_history(), as_of)


def recommendations_response_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF) -> DataFrame:
    return recommendations_nested(Inputs(spark, data_dir).reco_history(), as_of)


def active_advertiser_count_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF) -> DataFrame:
    return advertiser_count(Inputs(spark, data_dir).reco_history(), as_of)


def most_varied_advertisers_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF, n=params.TOP_N):
    return most_varied(Inputs(spark, data_dir).reco_history(), as_of, n)


def top_products_by_frequency_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF, n=params.TOP_N):
    return product_frequency(Inputs(spark, data_dir).reco_history(), as_of, n)


def stats_summary_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF, n=params.TOP_N) -> DataFrame:
    return stats_summary(Inputs(spark, data_dir).reco_history(), as_of, n)


def stats_summary_current_history_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF,
                                        n=params.TOP_N) -> DataFrame:
    return stats_summary_current_history(Inputs(spark, data_dir).reco_history(), as_of, n)


def history_for_advertiser_query(
    spark: SparkSession, data_dir: str, adv: str | None = None, as_of=params.AS_OF
) -> DataFrame:
    """The history lookup for ``adv`` (default: the smallest id in the store)."""
    history = Inputs(spark, data_dir).reco_history()
    return history_for(history, adv if adv is not None else sample_advertiser(history), as_of)


def history_all_advertisers_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF) -> DataFrame:
    return history_all(Inputs(spark, data_dir).reco_history(), as_of)


def history_response_query(spark: SparkSession, data_dir: str, as_of=params.AS_OF) -> DataFrame:
    return history_nested(Inputs(spark, data_dir).reco_history(), as_of)
