"""Window scoring: view counts and click-through rates per advertiser and product.

The scoring window of recommendation date R is the seven calendar days R-7..R-1; R
itself is excluded and missing days are not made up.  Rows need a non-null product id
(and a date inside the window); every repeated row counts.

For a range of recommendation dates the logs are first reduced to one count per
(advertiser, product, day) and only then spread to the dates whose window covers that
day (:func:`spread_to_reco_dates`), so the expansion multiplies aggregated rows, not
raw events.  Counts per day are made where all rows of a product's day meet
(:func:`dealt_by_day`), so a hot advertiser is divided by product and day.  The other
aggregations are hash aggregates with map-side partial aggregation, so a hot advertiser or
product collapses to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.functions.events import ctr, is_click, is_impression

KEY = ["advertiser_id", "product_id"]


def window_bounds(reco_date: str | _dt.date, days: int = 7) -> tuple[_dt.date, _dt.date]:
    """First and last day of the scoring window of ``reco_date``."""
    r = parse_day(reco_date)
    return r - _dt.timedelta(days=days), r - _dt.timedelta(days=1)


def in_window(reco_date: str | _dt.date, days: int = 7, date_col: str = "date") -> Column:
    lo, hi = window_bounds(reco_date, days)
    return F.col(date_col).between(F.lit(lo), F.lit(hi))


def countable(log: DataFrame) -> DataFrame:
    """Rows that can be scored: non-null advertiser, product and date."""
    return log.where(
        F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull()
    )


def view_counts(views: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``views`` = number of rows per key (default advertiser and product)."""
    return countable(views).groupBy(*(by or KEY)).agg(F.count(F.lit(1)).alias("views"))


def ad_counts(ads: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact-type impression and click counts per key, one aggregation over the log."""
    return (
        countable(ads)
        .groupBy(*(by or KEY))
        .agg(
            F.count_if(is_impression()).alias("impressions"),
            F.count_if(is_click()).alias("clicks"),
        )
    )


def ctr_scores(counts: DataFrame) -> DataFrame:
    """Keep pairs with at least one impression and add the unrounded ``ctr``."""
    return counts.where(F.col("impressions") > 0).withColumn("ctr", ctr())


def dealt_by_day(log: DataFrame) -> DataFrame:
    """``log`` with all rows of a product's day in one task, to be counted per day there.

    Few products have many rows a day, so counts made before the shuffle would hold nearly every row that a task
    reads in memory and hardly save any transfer.  The number of partitions is fixed to
    ``spark.sql.shuffle.partitions``, as adaptive execution would merge them by their compressed size, which is
    far less than the counts take in memory.
    """
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return countable(log).repartition(partitions, *KEY, "date")


def dealt_by_product(daily: DataFrame, times: int = 1) -> DataFrame:
    """``daily`` in ranges of advertiser and product, to be spread and summed without another shuffle.

    Tasks are sized by the rows they read, not by the many more that these become.  The number
    of partitions is therefore fixed to ``times`` ``spark.sql.shuffle.partitions``, as adaptive execution would
    merge them.  Ranges keep most advertisers whole, so each task can cut their lists to the best products, and
    still divide one with very many products.
    """
    partitions = times * int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartitionByRange(partitions, *KEY)


def dealt_by_list(daily: DataFrame, start: str | _dt.date, end: str | _dt.date, days: int = 7) -> DataFrame:
    """``daily`` in ranges of advertiser and ``period``, to be spread, summed and ranked without another shuffle.

    A period is ``days`` recommendation dates in a row, named by its first.  Each row goes to the periods with a
    date whose window covers its day, two at most.  So every list is made whole in one task, while an advertiser with very
    many products is still divided.  The number of partitions is fixed as in :func:`dealt_by_product`.
    """
    s, e = parse_day(start), parse_day(end)
    spark = daily.sparkSession
    periods = spark.range(0, (e - s).days // days + 1, 1, 1).select(
        F.date_add(F.lit(s), (F.col("id") * days).cast("int")).alias("period")
    )
    covered = F.col("period").between(F.date_add("date", 2 - days), F.date_add("date", days))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return daily.join(F.broadcast(periods), covered).repartitionByRange(partitions, "advertiser_id", "period")


def spread_to_reco_dates(
    daily: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    days: int = 7,
    first_col: Column | None = None,
    own_day: Column | None = None,
    last_col: Column | None = None,
) -> DataFrame:
    """Add ``reco_date``: every date in [start, end] whose window covers the row's ``date``.

    A row dated d counts for d+1 .. d+days.  ``first_col``, when given, is an
    additional lower bound per row (used for point-in-time runs: a row only counts
    for runs that started after it arrived), and ``last_col`` an upper one.  Rows for which ``own_day`` is true are also
    spread to d itself, to compare a list with what happened on its day.
    """
    s, e = parse_day(start), parse_day(end)
    after = F.lit(1) if own_day is None else F.when(own_day, 0).otherwise(1)
    lo = F.greatest(F.date_add(F.col("date"), after), F.lit(s))
    if first_col is not None:
        lo = F.greatest(lo, first_col)
    hi = F.least(F.date_add(F.col("date"), days), F.lit(e))
    if last_col is not None:
        hi = F.least(hi, last_col)
    return (
        daily.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("reco_date", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        .drop("_lo", "_hi")
    )


def daily_window_filter(
    start: str | _dt.date, end: str | _dt.date, days: int = 7, date_col: str = "date"
) -> Column:
    """Days that feed some recommendation date in [start, end]: start-days .. end-1."""
    s, e = parse_day(start), parse_day(end)
    return F.col(date_col).between(F.lit(s - _dt.timedelta(days=days)), F.lit(e - _dt.timedelta(days=1)))
