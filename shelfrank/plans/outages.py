"""Days on which an advertiser's rows went missing from a log.

A ranking rests on the seven days before it, so a day whose rows were lost bends a week of lists.  A
day counts as lost if its rows are far too few to be chance, next to the same weekday of the four weeks
before.  Their median is the usual number, so one earlier outage or one busy day doesn't move it.

Each log is counted once, per advertiser and day.  From then on an advertiser is one row with a map
of its days, so days without rows cost nothing to find and nothing more is shuffled but outages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.functions.poisson import chance_of_at_most
from shelfrank.operators.active import active_side, keep_active
from shelfrank.plans import params
from shelfrank.plans.ranking import ACTIVE_IDS_SQL
from shelfrank.sources.tables import Inputs

# Weeks before a day that tell what is usual.
WEEKS = 4

# ------------------------------------------------------------------ expected-result SQL

TRAFFIC_OUTAGES_SQL = f"""
WITH n AS (
  SELECT log, advertiser_id, date, count(*) AS n
  FROM (SELECT 'product_views' AS log, advertiser_id, date FROM product_views
        UNION ALL SELECT 'ads_views', advertiser_id, date FROM ads_views) l
  WHERE advertiser_id IN {ACTIVE_IDS_SQL} AND date IS NOT NULL GROUP BY 1, 2, 3
),
days AS (
  SELECT log, advertiser_id, d::DATE AS date
  FROM (SELECT DISTINCT log, advertiser_id FROM n) a,
       generate_series(DATE '{{start}}', DATE '{{end}}', INTERVAL 1 DAY) s(d)
),
usual AS (
  SELECT d.log, d.advertiser_id, d.date, coalesce(any_value(t.n), 0) AS n, median(coalesce(b.n, 0))::DOUBLE AS usual
  FROM days d CROSS JOIN (VALUES (7), (14), (21), (28)) w(back)
  LEFT JOIN n t ON t.log = d.log AND t.advertiser_id = d.advertiser_id AND t.date = d.date
  LEFT JOIN n b ON b.log = d.log AND b.advertiser_id = d.advertiser_id AND b.date = d.date - w.back
  GROUP BY 1, 2, 3
),
lost AS (
  SELECT *, date - row_number() OVER (PARTITION BY log, advertiser_id ORDER BY date)::INTEGER AS run
  FROM usual
  WHERE n < usual AND list_sum([exp(k * ln(usual) - usual - lgamma(k + 1)) FOR k IN range(0, n + 1)]) < {{limit}}
)
SELECT log, advertiser_id, min(date) AS first_date, max(date) AS last_date,
       sum(n)::BIGINT AS rows, sum(usual)::DOUBLE AS usual_rows
FROM lost GROUP BY log, advertiser_id, run
"""

# ------------------------------------------------------------------ frames


def traffic_outages(logs: dict[str, DataFrame], advertiser_ids: DataFrame, start, end, limit: float) -> DataFrame:
    """Runs of days from ``start`` to ``end`` on which an active advertiser has too few rows in a log.

    ``logs`` are tables with ``advertiser_id`` and ``date`` by name.  A day is lost if so few rows or fewer
    have a chance below ``limit``, given the usual number; it never is where that number is 0.  All rows of
    a day count, whatever their other columns hold.
    """
    first, last = parse_day(start), parse_day(end)
    active = active_side(advertiser_ids)
    span = F.col("date").between(F.lit(first - _dt.timedelta(weeks=WEEKS)), F.lit(last))
    counted = None
    for name, log in logs.items():
        counts = log.where(span & F.col("advertiser_id").isNotNull()).groupBy("advertiser_id", "date").agg(
            F.count(F.lit(1)).alias("n")
        )
        counts = keep_active(counts, active).withColumn("log", F.lit(name))
        counted = counts if counted is None else counted.unionByName(counts)
    advertisers = counted.groupBy("log", "advertiser_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "n"))).alias("by_day")  # one entry for each day at most
    )

    def rows_of(day: Column) -> Column:
        return F.coalesce(F.try_element_at("by_day", day), F.lit(0).cast("long"))

    date = F.col("date")
    before = F.array_sort(F.array(*[rows_of(F.date_sub(date, 7 * week)) for week in range(1, WEEKS + 1)]))
    days = (
        advertisers.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .select("log", "advertiser_id", "date", rows_of(date).alias("n"), before.alias("_before"))
        .withColumn("usual", (F.col("_before")[(WEEKS - 1) // 2] + F.col("_before")[WEEKS // 2]) / 2)
    )
    chance = F.when(F.col("n") < F.col("usual"), chance_of_at_most(F.col("n"), F.col("usual")))
    by_date = Window.partitionBy("log", "advertiser_id").orderBy("date")
    return (
        days.where(chance < limit)
        .withColumn("_run", F.date_sub("date", F.row_number().over(by_date)))
        .groupBy("log", "advertiser_id", "_run")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("rows"),
             F.sum("usual").alias("usual_rows"))
        .drop("_run")
    )


# ------------------------------------------------------------------ entry points (spark, data_dir)


def traffic_outages_query(
    spark: SparkSession, data_dir: str, start=params.BACKTEST_START, end=params.LOG_SPAN_END, limit=params.OUTAGE_CHANCE
) -> DataFrame:
    """Outages of both logs over all days that have four weeks of log before them."""
    i = Inputs(spark, data_dir)
    return traffic_outages({"product_views": i.product_views(), "ads_views": i.ads_views()}, i.advertiser_ids(), start, end, limit)
