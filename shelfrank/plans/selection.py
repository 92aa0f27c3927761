"""One list per advertiser, from the model that has served it better.

Both models' lists of a trial period are compared by the clicks they caught: clicks of the list's own
day on its products.  Each advertiser then gets its list for the recommendation date from the model
with more of them, so callers needn't name a model.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.dates import parse_day
from shelfrank.functions.events import TOP_CTR, TOP_PRODUCT, is_click
from shelfrank.operators.scoring import countable
from shelfrank.plans import params
from shelfrank.plans.backfill import ALL_ROWS, RANKINGS_FOR_RANGE_SQL, range_rankings
from shelfrank.sinks import store, versions
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

SERVED = (
    StructType().add("advertiser_id", "string").add("date", "date").add("model", "string").add("product_reco", "string")
    .add("rank", "integer").add("caught_top_product", "long").add("caught_top_ctr", "long")
)

# ------------------------------------------------------------------ expected-result SQL

BEST_MODEL_LISTS_SQL = f"""
WITH lists AS ({RANKINGS_FOR_RANGE_SQL.replace("{arrival}", ALL_ROWS).replace("{end}", "{reco_date}")}),
caught AS (
  SELECT l.advertiser_id, count(*) FILTER (WHERE model = 'top_product') AS p, count(*) FILTER (WHERE model = 'top_ctr') AS c
  FROM lists l JOIN ads_views a
    ON a.advertiser_id = l.advertiser_id AND a.date = l.date AND a.product_id = l.product_reco AND a.type = 'click'
  WHERE l.date < DATE '{{reco_date}}'
  GROUP BY 1
),
today AS (
  SELECT l.*, coalesce(p, 0) AS p, coalesce(c, 0) AS c,
         CASE WHEN coalesce(c, 0) <> coalesce(p, 0) THEN coalesce(c, 0) > coalesce(p, 0)
              ELSE (SELECT coalesce(sum(c), 0) > coalesce(sum(p), 0) FROM caught) END AS by_ctr
  FROM lists l LEFT JOIN caught USING (advertiser_id) WHERE l.date = DATE '{{reco_date}}'
)
SELECT advertiser_id, date, model, product_reco, rank, p::BIGINT AS caught_top_product, c::BIGINT AS caught_top_ctr
FROM today t
WHERE (model = 'top_ctr') = by_ctr
   OR NOT EXISTS (SELECT 1 FROM today o WHERE o.advertiser_id = t.advertiser_id AND (o.model = 'top_ctr') = t.by_ctr)
"""

# ------------------------------------------------------------------ frames


def caught_clicks(lists: DataFrame, ads_views: DataFrame) -> DataFrame:
    """``caught_top_product`` and ``caught_top_ctr`` per advertiser: clicks on listed products on the lists' dates.

    Clicks are counted per product and day before they meet the lists, so no click is moved alone.  The lists
    are dealt out to a fixed number of tasks, as adaptive execution would have few tasks sort them for the join.
    """
    clicks = (
        countable(ads_views.where(is_click()))
        .groupBy("advertiser_id", F.col("product_id").alias("product_reco"), "date")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    key = ["advertiser_id", "product_reco", "date"]
    caught = lists.repartition(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key).join(clicks, key)
    of = lambda model: F.sum(F.when(F.col("model") == model, F.col("clicks")).otherwise(0)).alias(f"caught_{model}")
    return caught.groupBy("advertiser_id").agg(of(TOP_PRODUCT), of(TOP_CTR))


def best_lists(lists: DataFrame, caught: DataFrame) -> DataFrame:
    """Each advertiser's rows of ``lists`` from the model that caught more of its clicks.

    At a tie, the model that caught more over all advertisers counts, and ``top_product`` if that is a tie
    too.  An advertiser without a list under its model gets the other one's.
    """
    total = caught.agg(F.sum("caught_top_product"), F.sum("caught_top_ctr")).first()  # two numbers
    usual = TOP_CTR if (total[1] or 0) > (total[0] or 0) else TOP_PRODUCT
    by_product, by_ctr = (F.coalesce(f"caught_{m}", F.lit(0).cast("long")) for m in (TOP_PRODUCT, TOP_CTR))
    better = F.when(by_ctr > by_product, TOP_CTR).when(by_product > by_ctr, TOP_PRODUCT).otherwise(usual)
    own = F.col("model") == better
    of_advertiser = Window.partitionBy("advertiser_id")  # two lists at most
    return (
        lists.join(caught, "advertiser_id", "left")
        .select("advertiser_id", "date", "model", "product_reco", "rank", by_product.alias("caught_top_product"),
                by_ctr.alias("caught_top_ctr"), own.alias("_own"))
        .withColumn("_any", F.max("_own").over(of_advertiser))
        .where("_own or not _any")
        .drop("_own", "_any")
    )


def publish_best_lists(
    inputs: Inputs, root: str, reco_date, trial_start, days: int = params.WINDOW_DAYS, k: int = params.TOP_K
) -> DataFrame:
    """Write the lists to serve on ``reco_date`` to ``root``, in place of earlier ones for that date, and return them.

    The trial runs from ``trial_start`` to the day before ``reco_date``.  Its lists and the ones to serve come
    from one pass over the logs, which is written once, as three steps read it.
    """
    day, first = parse_day(reco_date), parse_day(trial_start)
    ads_views = inputs.ads_views()
    lists = range_rankings(inputs.advertiser_ids(), inputs.product_views(), ads_views, first, day, days, k).checkpoint()
    trial = F.col("date").between(F.lit(first), F.lit(day - _dt.timedelta(days=1)))
    caught = caught_clicks(lists.where(trial), ads_views.where(trial)).checkpoint()
    served = best_lists(lists.where(F.col("date") == F.lit(day)), caught)
    store.publish(served, root, [(day,)], by=("date",))
    return read_best_lists(lists.sparkSession, root).where(F.col("date") == F.lit(day))


def read_best_lists(spark: SparkSession, root: str) -> DataFrame:
    """The lists to serve that were published last for each date."""
    return versions.read(spark, root, SERVED)


# ------------------------------------------------------------------ entry points (spark, data_dir)


def best_model_lists_job(
    spark: SparkSession, data_dir: str, reco_date=params.RECO_DATE, trial_start=params.TRIAL_START
) -> DataFrame:
    """Choose each advertiser's model by four weeks of clicks, then write and return the lists to serve."""
    return publish_best_lists(Inputs(spark, data_dir), run_folder(spark, "served"), reco_date, trial_start)
