"""One scheduled day from raw logs to answers.

The daily run ranks the day and commits both models to the history store; every
advertiser's lookups are then answered from the store as it now stands.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import parse_day
from shelfrank.plans import params
from shelfrank.plans.publish import UPSERT_RANKINGS_INTO_HISTORY_SQL
from shelfrank.plans.ranking import daily_run
from shelfrank.plans.serving import HISTORY_RESPONSE_SQL, RECOMMENDATIONS_RESPONSE_SQL, history_nested, stats_summary
from shelfrank.sinks import store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL

RUN_DAY_AND_SERVE_SQL = f"""
WITH loaded AS ({UPSERT_RANKINGS_INTO_HISTORY_SQL}),
today AS ({RECOMMENDATIONS_RESPONSE_SQL.replace("reco_history", "loaded")})
SELECT advertiser_id,
       coalesce((SELECT recommendations FROM today t WHERE t.advertiser_id = h.advertiser_id AND model = 'top_product'), [])
         AS top_product,
       coalesce((SELECT recommendations FROM today t WHERE t.advertiser_id = h.advertiser_id AND model = 'top_ctr'), [])
         AS top_ctr,
       top_product_history, top_ctr_history
FROM ({HISTORY_RESPONSE_SQL.replace("reco_history", "loaded")}) h
"""

# ------------------------------------------------------------------ frames


def lookup_answers(history: DataFrame, as_of, limit: int = params.TOP_K) -> DataFrame:
    """Per advertiser, the recommendations dated ``as_of`` and the seven-day history of both models.

    The day's recommendations lead the history, newest date first, so they are cut from it.
    """
    day = F.lit(parse_day(as_of))

    def of_day(name: str):
        rows = F.filter(f"{name}_history", lambda row: row["date"] == day)
        first = F.slice(rows, 1, limit)
        return F.transform(first, lambda row: F.struct(row["product_reco"].alias("product_reco"), row["rank"].alias("rank")))

    return history_nested(history, as_of).select(
        "advertiser_id", of_day("top_product").alias("top_product"), of_day("top_ctr").alias("top_ctr"),
        "top_product_history", "top_ctr_history",
    )


def run_day_and_serve(
    spark: SparkSession, inputs: Inputs, ds: str, out_root: str, history_root: str, load_id: int, loaded_at: _dt.datetime
) -> DataFrame:
    """The daily run for ``ds``, then every advertiser's answers from the loaded store.

    The overall statistics are added to ``<out_root>/stats``, a row for each run.
    """
    as_of = parse_day(ds) + _dt.timedelta(days=1)
    daily_run(spark, inputs, ds, out_root, history_root, load_id, loaded_at)
    history = store.read_history(spark, history_root)
    stats = stats_summary(history, as_of).withColumns({"as_of": F.lit(as_of), "answered_at": F.current_timestamp()})
    stats.write.mode("append").parquet(f"{out_root}/stats")
    return lookup_answers(history, as_of)


# ------------------------------------------------------------------ entry point (spark, data_dir)


def run_day_and_serve_job(spark: SparkSession, data_dir: str, ds=params.DS) -> DataFrame:
    """The day's run into a copy of the stored history, and the answers it then gives."""
    parse_day(ds)
    inputs, root = Inputs(spark, data_dir, exact=True), run_folder(spark, "day")
    store.import_history(inputs.reco_history(), f"{root}/history")
    return run_day_and_serve(
        spark, inputs, ds, root, f"{root}/history", params.UPSERT_LOAD_ID, params.UPSERT_LOADED_AT
    )
