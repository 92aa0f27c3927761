"""Seven-day forecast of each active advertiser's daily product views.

Per advertiser, over the whole log before the forecast start: a linear trend times a
day-of-week factor shrunk toward 1.  Older days weigh less, by half every ``half_life``
days.  Days on which the whole log has no row (an outage, not zero traffic) are left out of
the fit.  The fit needs only weighted sums of an advertiser's views, so one aggregation
over the log does it; advertisers without views are forecast to have none.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.operators.active import active_ids, active_side, keep_active
from shelfrank.operators.scoring import countable
from shelfrank.plans import params
from shelfrank.sources.tables import Inputs

# Pseudo-observations pulling each weekday factor toward 1.
WEEKDAY_PRIOR = 2.0


def daily_views(advertiser_ids: DataFrame, product_views: DataFrame, start, end) -> DataFrame:
    rows = countable(product_views).where(F.col("date").between(F.lit(parse_day(start)), F.lit(parse_day(end))))
    counts = rows.groupBy("advertiser_id", "date").agg(F.count(F.lit(1)).alias("views"))
    return keep_active(counts, active_side(advertiser_ids))


def forecast(advertiser_ids: DataFrame, product_views: DataFrame, start, horizon: int = 7,
             log_start=params.LOG_SPAN_START, half_life: float = 10.0) -> DataFrame:
    """Forecast views for ``start`` .. ``start + horizon - 1`` from the log's days before it.

    The log begins on ``log_start``; rows dated earlier are errors.
    """
    s = parse_day(start)
    rows = countable(product_views).where(
        F.col("date").between(F.lit(parse_day(log_start)), F.lit(s - _dt.timedelta(days=1)))
    )
    observed = [r["date"] for r in rows.select("date").distinct().collect()]
    weight = {d: 0.5 ** ((s - d).days / half_life) for d in observed}
    total = sum(weight.values()) or 1.0
    centre = sum(w * (s - d).days for d, w in weight.items()) / total
    spread = sum(w * ((s - d).days - centre) ** 2 for d, w in weight.items()) or 1.0
    weekdays = [sum(w for d, w in weight.items() if d.isoweekday() % 7 == i) for i in range(7)]  # Sunday first

    age = F.datediff(F.lit(s), "date")
    w = F.pow(F.lit(0.5), age / half_life)
    sums = rows.groupBy("advertiser_id").agg(
        (F.sum(w) / total).alias("level"),
        (F.sum(w * (centre - age)) / spread).alias("slope"),
        F.array(*[F.coalesce(F.sum(F.when(F.dayofweek("date") == i + 1, w)), F.lit(0.0)) for i in range(7)]).alias("by_day"),
    )
    days = active_ids(advertiser_ids).join(sums, "advertiser_id", "left").withColumn(
        "date", F.explode(F.sequence(F.lit(s), F.lit(s + _dt.timedelta(days=horizon - 1))))
    )
    prior = WEEKDAY_PRIOR * total / max(len(observed), 1)
    day = F.dayofweek("date")
    factor = (F.element_at("by_day", day) + prior * F.col("level")) / (
        F.col("level") * (F.element_at(F.array(*map(F.lit, weekdays)), day) + prior)
    )
    base = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (F.datediff("date", F.lit(s)) + centre))
    return days.select("advertiser_id", "date", F.coalesce(base * factor, F.lit(0.0)).alias("forecast_views"))


def views_forecast_query(spark: SparkSession, data_dir: str, start=params.RECO_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return forecast(i.advertiser_ids(), i.product_views(), start)
