"""The statistics answer for every date, kept up to date load by load.

The answer for a date counts all lists up to it, so it changes with every load.  Three small
tables hold what it needs, and adding a load touches only the parts that the load concerns:

* the current lists of each model and date, which decide whether a load's lists replace others;
* how often each product is on these lists, per model and date;
* the first date on which each advertiser was recommended each product.  An advertiser's number of
  distinct products up to any date is the number of its products with a first date until then.

The answers come from the last two, whose size depends on products and dates, not on loads.
Loads may come in any order and more than once.  One load is added at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank import schemas
from shelfrank.functions.dates import parse_day
from shelfrank.functions.events import TOP_CTR, TOP_PRODUCT
from shelfrank.functions.nesting import ordered_array
from shelfrank.operators.history import LIST_KEY, current_history
from shelfrank.operators.topk import first_n
from shelfrank.plans import params
from shelfrank.plans.serving import STATS_SUMMARY_SQL
from shelfrank.sinks import store, versions
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs
from shelfrank.streaming.tables import read_latest, write_batch

# Kinds of rows in the store of lists and their counts.
LISTS, COUNTS = "lists", "counts"
PARTS = ("kind", "model", "date")
STORED = StructType([f for f in schemas.RECO_HISTORY.fields if f.name not in PARTS]).add("count", "long").add(
    "kind", "string").add("model", "string").add("date", "date")

PAIR = ["advertiser_id", "product_reco"]
FIRST_DATES = StructType().add("advertiser_id", "string").add("product_reco", "string").add("first_date", "date")


def statistics_by_date_sql(start: str, end: str, n: int) -> str:
    """The answer of each date, computed from all history (DuckDB)."""
    days = [parse_day(start) + _dt.timedelta(i) for i in range((parse_day(end) - parse_day(start)).days + 1)]
    return " UNION ALL ".join(
        f"SELECT DATE '{day}' AS as_of, * FROM ({STATS_SUMMARY_SQL.format(as_of=day, n=n)}) s" for day in days
    )


def add_load(spark: SparkSession, root: str, load: DataFrame) -> None:
    """Add rows of the history, such as one load, to the statistics at ``root``.

    A run that stops changes nothing and is simply run again.
    """
    load = load.select(*schemas.RECO_HISTORY.fieldNames())
    turn = versions.current(spark, f"{root}/lists")[0]
    days = [tuple(r) for r in load.select("model", "date").distinct().collect()]  # a load has one date, or a few

    shown = load.where(F.col("model") == TOP_PRODUCT).groupBy(*PAIR).agg(F.min("date").alias("first_date"))
    if turn:
        known = read_latest(spark, f"{root}/first_dates", FIRST_DATES, PAIR, turn - 1, only=shown.select(*PAIR))
        shown = shown.unionByName(known).groupBy(*PAIR).agg(F.min("first_date").alias("first_date"))
    # a batch without a version of the lists doesn't count yet, and the next load writes it anew
    write_batch(shown, f"{root}/first_dates", turn, FIRST_DATES, PAIR)

    of_days = (F.col("kind") == LISTS) & F.struct("model", "date").isin([F.struct(F.lit(m), F.lit(d)) for m, d in days])
    before = versions.read(spark, f"{root}/lists", STORED).where(of_days if days else F.lit(False))
    lists = current_history(before.select(*load.columns).unionByName(load)).withColumn("rank", F.col("rank").cast("double"))
    lists = lists.persist()
    counts = lists.groupBy("model", "date", "product_reco").agg(F.count(F.lit(1)).alias("count"))
    rows = lists.withColumn("kind", F.lit(LISTS)).unionByName(counts.withColumn("kind", F.lit(COUNTS)), True)
    store.publish(rows, f"{root}/lists", [(kind, m, d) for kind in (LISTS, COUNTS) for m, d in days], PARTS)
    lists.unpersist()


def statistics(spark: SparkSession, root: str, start: str | _dt.date, end: str | _dt.date, n: int = params.TOP_N) -> DataFrame:
    """The statistics answer for each date from ``start`` to ``end``: ``as_of`` and the columns of the answer.

    Rows dated before ``start`` count too.  Dates without rows have an answer as well.
    """
    first_day, last_day = F.lit(parse_day(start)), F.lit(parse_day(end))
    turn = versions.current(spark, f"{root}/lists")[0]
    firsts = read_latest(spark, f"{root}/first_dates", FIRST_DATES, PAIR, turn - 1 if turn else None)

    def up_to_each_day(rows: DataFrame, day: str, key: list[str], value: Column) -> DataFrame:
        """Sums of ``value`` over all days up to each ``as_of``; days are added up before they are spread."""
        since = F.greatest(F.col(day), first_day)
        daily = rows.where(F.col(day) <= last_day).groupBy(*key, since.alias("_since")).agg(F.sum(value).alias("_value"))
        spread = daily.select(*key, "_value", F.explode(F.sequence("_since", last_day)).alias("as_of"))
        return spread.groupBy("as_of", *key).agg(F.sum("_value").alias("value"))

    varied = up_to_each_day(firsts, "first_date", ["advertiser_id"], F.lit(1))
    totals = varied.groupBy("as_of").agg(F.count(F.lit(1)).alias("total_advertisers"))
    counts = versions.read(spark, f"{root}/lists", STORED).where(F.col("kind") == COUNTS)
    often = up_to_each_day(counts, "date", ["model", "product_reco"], F.col("count"))
    best = first_n(varied, ["as_of"], [F.desc("value"), "advertiser_id"], n).withColumn("part", F.lit("varied"))
    best = best.unionByName(
        first_n(often, ["as_of", "model"], [F.desc("value"), "product_reco"], n).withColumnRenamed("model", "part"), True
    )

    def top(part: str, name: str, count: str) -> Column:
        return ordered_array([F.col("position")], {name: F.col(name), count: F.col("value")}, F.col("part") == part)

    days = spark.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("as_of"))
    return days.join(totals, "as_of", "left").join(best, "as_of", "left").groupBy("as_of").agg(
        F.coalesce(F.first("total_advertisers"), F.lit(0)).cast("long").alias("total_advertisers"),
        top("varied", "advertiser_id", "unique_recos").alias("most_varied"),
        top(TOP_PRODUCT, "product_reco", "count").alias("top_5_top_product"),
        top(TOP_CTR, "product_reco", "count").alias("top_5_top_ctr"),
    )


def statistics_by_date_job(spark: SparkSession, data_dir: str, start=params.HISTORY_START, end=params.HISTORY_END,
                           n: int = params.TOP_N) -> DataFrame:
    """Take over the stored history, add its latest load as a daily run would, and answer every date."""
    history, root = Inputs(spark, data_dir).reco_history(), run_folder(spark, "statistics")
    latest = history.agg(F.max_by("load_id", F.struct("loaded_at", "load_id"))).first()[0]
    add_load(spark, root, history.where(~F.col("load_id").eqNullSafe(latest)))
    add_load(spark, root, history.where(F.col("load_id") == latest))
    return statistics(spark, root, start, end, n)
