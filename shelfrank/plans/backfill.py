"""Rankings over ranges of recommendation dates, point-in-time runs and store audits.

One run per day over a range is computed as a single plan: the logs are reduced to
counts per (advertiser, product, day), each day's counts are spread to the (at most
seven) recommendation dates whose window covers it, summed per recommendation date,
and ranked per (advertiser, date) with the same top-k as the daily run.  The spread
multiplies aggregated rows, not events, and the whole range costs two shuffles per
model instead of one daily job per date.  For rankings the second shuffle brings together
all that a list is made from, so summing and ranking happen in the same task.

Point-in-time ("as known at run time") rankings add one more grouping key, the first
run that started after the row arrived, and spread each row only to runs from that
date on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import day_range, first_run_after, parse_day
from shelfrank.functions.events import MODELS, TOP_CTR, TOP_PRODUCT, ctr, is_click, is_impression
from shelfrank.operators.active import active_side, keep_active
from shelfrank.operators.history import current_history
from shelfrank.operators.scoring import (
    ctr_scores, daily_window_filter, dealt_by_day, dealt_by_list, dealt_by_product, spread_to_reco_dates,
)
from shelfrank.operators.topk import top_k
from shelfrank.plans import params
from shelfrank.plans.ranking import ACTIVE_IDS_SQL
from shelfrank.sinks import store
from shelfrank.sinks.workspace import run_folder
from shelfrank.sources.tables import Inputs

# ------------------------------------------------------------------ expected-result SQL
# {arrival} is TRUE for rankings over all rows, or a condition keeping rows that
# arrived before the run of d.reco_date started.

ALL_ROWS = "TRUE"
ARRIVED_BEFORE_RUN = "l.received_at < d.reco_date + INTERVAL 105 MINUTE"

RECO_DATES_SQL = (
    "(SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS reco_date)"
)

ROLLING_VIEW_COUNTS_SQL = f"""
SELECT l.advertiser_id, l.product_id, d.reco_date AS date, count(*)::BIGINT AS views
FROM product_views l JOIN {RECO_DATES_SQL} d
  ON l.date BETWEEN d.reco_date - {{days}} AND d.reco_date - 1
WHERE l.advertiser_id IN {ACTIVE_IDS_SQL} AND l.product_id IS NOT NULL AND {{arrival}}
GROUP BY 1, 2, 3
"""

ROLLING_CTR_SCORES_SQL = f"""
SELECT advertiser_id, product_id, date, impressions, clicks, clicks::DOUBLE / impressions AS ctr FROM (
  SELECT l.advertiser_id, l.product_id, d.reco_date AS date,
         count(*) FILTER (WHERE l.type = 'impression') AS impressions,
         count(*) FILTER (WHERE l.type = 'click') AS clicks
  FROM ads_views l JOIN {RECO_DATES_SQL} d
    ON l.date BETWEEN d.reco_date - {{days}} AND d.reco_date - 1
  WHERE l.advertiser_id IN {ACTIVE_IDS_SQL} AND l.product_id IS NOT NULL AND {{arrival}}
  GROUP BY 1, 2, 3
) WHERE impressions > 0
"""

RANKINGS_FOR_RANGE_SQL = f"""
SELECT 'top_product' AS model, advertiser_id, date, product_id AS product_reco, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id) AS rank
  FROM ({ROLLING_VIEW_COUNTS_SQL}) v
) WHERE rank <= {{k}}
UNION ALL
SELECT 'top_ctr' AS model, advertiser_id, date, product_id AS product_reco, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id) AS rank
  FROM ({ROLLING_CTR_SCORES_SQL}) c
) WHERE rank <= {{k}}
"""

ROLLING_ADVERTISER_CTR_SQL = f"""
SELECT advertiser_id, date, impressions, clicks,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS ctr FROM (
  SELECT l.advertiser_id, d.reco_date AS date,
         count(*) FILTER (WHERE l.type = 'impression')::BIGINT AS impressions,
         count(*) FILTER (WHERE l.type = 'click')::BIGINT AS clicks
  FROM ads_views l JOIN {RECO_DATES_SQL} d
    ON l.date BETWEEN d.reco_date - {{days}} AND d.reco_date - 1
  WHERE l.advertiser_id IN {ACTIVE_IDS_SQL} AND l.product_id IS NOT NULL
  GROUP BY 1, 2
) WHERE impressions + clicks > 0
"""

RANKINGS_CHANGED_BY_LATE_ROWS_SQL = """
WITH early AS ({early}), final AS ({final}),
j AS (
  SELECT coalesce(e.model, f.model) AS model, coalesce(e.advertiser_id, f.advertiser_id) AS advertiser_id,
         coalesce(e.date, f.date) AS date, coalesce(e.rank, f.rank) AS rank,
         e.product_reco AS ep, f.product_reco AS fp
  FROM early e FULL OUTER JOIN final f
    ON e.model = f.model AND e.advertiser_id = f.advertiser_id AND e.date = f.date AND e.rank = f.rank
)
SELECT model, advertiser_id, date,
       count(ep)::INTEGER AS early_len, count(fp)::INTEGER AS final_len,
       min(rank) FILTER (WHERE ep IS DISTINCT FROM fp)::INTEGER AS first_diff_rank
FROM j GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE ep IS DISTINCT FROM fp) > 0
"""

MISSING_PAIRS_SQL = """
SELECT m.model, d.reco_date AS date
FROM (VALUES ('top_product'), ('top_ctr')) m(model), {reco_dates} d
WHERE NOT EXISTS (SELECT 1 FROM reco_history h WHERE h.model = m.model AND h.date = d.reco_date)
"""

BACKFILL_MISSING_HISTORY_DAYS_SQL = """
SELECT r.* FROM ({rankings}) r
WHERE EXISTS (SELECT 1 FROM ({missing}) x WHERE x.model = r.model AND x.date = r.date)
"""

HISTORY_VS_RECOMPUTE_SQL = """
WITH stored AS (
  SELECT model, advertiser_id, date, rank, product_reco FROM ({current}) c
  WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
), recomputed AS ({rankings})
SELECT coalesce(s.model, r.model) AS model, coalesce(s.advertiser_id, r.advertiser_id) AS advertiser_id,
       coalesce(s.date, r.date) AS date, coalesce(s.rank, r.rank) AS rank,
       s.product_reco AS stored_product, r.product_reco AS recomputed_product
FROM stored s FULL OUTER JOIN recomputed r
  ON s.model = r.model AND s.advertiser_id = r.advertiser_id AND s.date = r.date AND s.rank = r.rank
WHERE s.product_reco IS DISTINCT FROM r.product_reco
"""


def reco_dates_sql(start, end) -> str:
    return RECO_DATES_SQL.format(start=start, end=end)


# ------------------------------------------------------------------ frames

# What a list is ranked by; a date lies in one period, so the period divides no list.
LIST = ["advertiser_id", "period", "reco_date"]


def _daily(log: DataFrame, counts: list[Column], active: DataFrame, start, end, days: int, as_known: bool) -> DataFrame:
    """``counts`` per active advertiser, product and day (and first run that knows of the row)."""
    rows = dealt_by_day(log.where(daily_window_filter(start, end, days)))
    keys = ["advertiser_id", "product_id", "date"]
    if as_known:
        rows = rows.withColumn("first_run", first_run_after(F.col("received_at")))
        keys.append("first_run")
    return keep_active(rows.groupBy(*keys).agg(*counts), active)


def _spread_by_list(daily: DataFrame, start, end, days: int, first: Column | None = None) -> DataFrame:
    """``daily`` spread to recommendation dates, all rows of a list in one task (see :func:`dealt_by_list`)."""
    period = F.col("period")
    return spread_to_reco_dates(
        dealt_by_list(daily, start, end, days), start, end, days,
        first_col=period if first is None else F.greatest(period, first), last_col=F.date_add(period, days - 1),
    )


def _limit_dates(spread: DataFrame, dates: list[_dt.date] | None) -> DataFrame:
    return spread if dates is None else spread.where(F.col("reco_date").isin(dates))


def rolling_views(
    product_views: DataFrame, active: DataFrame, start, end, days: int = 7, as_known: bool = False, dates=None,
    to_rank: bool = False,
) -> DataFrame:
    """Views per (advertiser_id, product_id, reco_date) for every reco_date in [start, end].

    With ``to_rank`` all counts of a list are in one task, and ``period`` has to be among the columns it is ranked by.
    """
    daily = _daily(product_views, [F.count(F.lit(1)).alias("views")], active, start, end, days, as_known)
    first: Column | None = F.col("first_run") if as_known else None
    if to_rank:
        spread = _spread_by_list(daily, start, end, days, first)
    else:
        spread = spread_to_reco_dates(dealt_by_product(daily), start, end, days, first)
    group = ["product_id", *(LIST if to_rank else ["advertiser_id", "reco_date"])]
    return _limit_dates(spread, dates).groupBy(*group).agg(F.sum("views").alias("views"))


def rolling_ad_counts(
    ads_views: DataFrame, active: DataFrame, start, end, days: int = 7, as_known: bool = False, dates=None, by=None,
    to_rank: bool = False,
) -> DataFrame:
    """Exact-type impressions and clicks per key and reco_date over each date's window.

    ``to_rank`` is as for :func:`rolling_views`.
    """
    counts = [F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks")]
    daily = _daily(ads_views.where(is_impression() | is_click()), counts, active, start, end, days, as_known)
    first: Column | None = F.col("first_run") if as_known else None
    if to_rank:
        spread = _spread_by_list(daily, start, end, days, first)
    else:
        spread = spread_to_reco_dates(dealt_by_product(daily) if by is None else daily, start, end, days, first)
    group = ["product_id", *LIST] if to_rank else (by or ["advertiser_id", "product_id"]) + ["reco_date"]
    return _limit_dates(spread, dates).groupBy(*group).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def range_rankings(
    advertiser_ids: DataFrame,
    product_views: DataFrame,
    ads_views: DataFrame,
    start,
    end,
    days: int = 7,
    k: int = 20,
    as_known: bool = False,
    dates_by_model: dict[str, list[_dt.date]] | None = None,
) -> DataFrame:
    """Both models' rankings for every recommendation date in [start, end].

    ``as_known`` counts only rows that arrived before each date's run started.
    ``dates_by_model`` restricts each model to the listed dates (the spread is cut
    right after the expansion, before any shuffle).
    """
    active = active_side(advertiser_ids)
    pdates = None if dates_by_model is None else dates_by_model.get(TOP_PRODUCT, [])
    cdates = None if dates_by_model is None else dates_by_model.get(TOP_CTR, [])
    views = rolling_views(product_views, active, start, end, days, as_known, pdates, to_rank=True)
    scores = ctr_scores(rolling_ad_counts(ads_views, active, start, end, days, as_known, cdates, to_rank=True))
    out = []
    for model, ranked in (
        (TOP_PRODUCT, top_k(views, LIST, "views", k)),
        (TOP_CTR, top_k(scores, LIST, "ctr", k)),
    ):
        out.append(
            ranked.select(
                F.lit(model).alias("model"),
                "advertiser_id",
                F.col("reco_date").alias("date"),
                F.col("product_id").alias("product_reco"),
                F.col("rank").cast("int").alias("rank"),
            )
        )
    return out[0].unionByName(out[1])


def rolling_advertiser_ctr(advertiser_ids: DataFrame, ads_views: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Seven-day impressions, clicks and ctr per active advertiser and reco_date."""
    counts = rolling_ad_counts(ads_views, active_side(advertiser_ids), start, end, days, by=["advertiser_id"])
    return counts.where(F.col("impressions") + F.col("clicks") > 0).select(
        "advertiser_id", F.col("reco_date").alias("date"), "impressions", "clicks", ctr().alias("ctr")
    )


def _side_by_side(left: DataFrame, right: DataFrame, key: list[str], value: str, names: tuple[str, str]) -> DataFrame:
    """Stack two tables unique on ``key`` and put their ``value`` next to each other.

    A union and one aggregation replace a full outer join, so rows of a hot key are
    combined map-side instead of being shuffled to one join task.
    """
    a, b = names
    stacked = left.select(*key, F.col(value).alias(a), F.lit(None).cast("string").alias(b)).unionByName(
        right.select(*key, F.lit(None).cast("string").alias(a), F.col(value).alias(b))
    )
    return stacked.groupBy(*key).agg(
        F.max(a).alias(a), F.max(b).alias(b), F.count(a).alias(f"_{a}"), F.count(b).alias(f"_{b}")
    )


def _as_known_and_final(daily: DataFrame, counts: list[str], start, end, days: int) -> DataFrame:
    """Sums of ``counts`` per product, list and ``version`` from counts by first run.

    Version ``early`` has the rows that had arrived when the date's run started, ``final`` all of them.
    """
    spread = _spread_by_list(daily, start, end, days)
    known = F.col("reco_date") >= F.col("first_run")
    early = [F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"_{c}") for c in counts]
    sums = spread.groupBy("product_id", *LIST).agg(*[F.sum(c).alias(c) for c in counts], *early)

    def version(name: str, prefix: str) -> Column:
        return F.struct(F.lit(name).alias("version"), *[F.col(prefix + c).alias(c) for c in counts])

    both = F.explode(F.array(version("early", "_"), version("final", ""))).alias("_version")
    return sums.select("product_id", *LIST, both).select("*", "_version.*").drop("_version")


def changed_by_late_rows(
    advertiser_ids: DataFrame, product_views: DataFrame, ads_views: DataFrame, start, end, days: int = 7, k: int = 20
) -> DataFrame:
    """Lists of [start, end] that differ between the run's own time and now: lengths and the first rank that differs.

    Each log is scanned and counted once; both versions of a list are ranked from the same counts, and compared
    in the task that ranked them.
    """
    active = active_side(advertiser_ids)
    views = _daily(product_views, [F.count(F.lit(1)).alias("views")], active, start, end, days, as_known=True)
    ads = _daily(
        ads_views.where(is_impression() | is_click()),
        [F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks")],
        active, start, end, days, as_known=True,
    )
    viewed = _as_known_and_final(views, ["views"], start, end, days).where("views > 0")
    scored = ctr_scores(_as_known_and_final(ads, ["impressions", "clicks"], start, end, days))

    def products(version: str) -> Column:  # k at most, and ranks have no gaps, so a place in the array is a rank
        listed = F.when(F.col("version") == version, F.struct("rank", "product_id"))
        return F.array_sort(F.collect_list(listed)).alias(version)

    differs = lambda rank: ~F.try_element_at("early", rank).eqNullSafe(F.try_element_at("final", rank))
    ranks = F.sequence(F.lit(1), F.greatest(F.size("early"), F.size("final")))

    def changed(model: str, scores: DataFrame, score: str) -> DataFrame:
        return (
            top_k(scores, [*LIST, "version"], score, k)
            .groupBy(*LIST)
            .agg(products("early"), products("final"))
            .select(F.lit(model).alias("model"), "advertiser_id", F.col("reco_date").alias("date"),
                    F.size("early").alias("early_len"), F.size("final").alias("final_len"),
                    F.array_min(F.filter(ranks, differs)).alias("first_diff_rank"))
            .where("first_diff_rank is not null")
        )

    return changed(TOP_PRODUCT, viewed, "views").unionByName(changed(TOP_CTR, scored, "ctr"))


def compare_with_store(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every (model, advertiser_id, date, rank) where stored and recomputed products differ."""
    key = ["model", "advertiser_id", "date", "rank"]
    pairs = _side_by_side(stored, recomputed, key, "product_reco", ("stored_product", "recomputed_product"))
    return pairs.where(~F.col("stored_product").eqNullSafe(F.col("recomputed_product"))).select(
        *key, "stored_product", "recomputed_product"
    )


def missing_pairs(history: DataFrame, start, end, models=MODELS) -> dict[str, list[_dt.date]]:
    """Recommendation dates in [start, end] with no stored row, per model.

    Only the distinct (model, date) pairs of the range reach the driver: at most two
    per date.
    """
    dates = day_range(start, end)
    present = {
        (r["model"], r["date"])
        for r in history.where(F.col("date").between(F.lit(dates[0]), F.lit(dates[-1])))
        .select("model", "date")
        .distinct()
        .collect()
    }
    return {m: [d for d in dates if (m, d) not in present] for m in models}


def backfill_history(
    spark: SparkSession,
    inputs: Inputs,
    history_root: str,
    start,
    end,
    loaded_at: _dt.datetime,
    load_id_base: int,
    days: int = 7,
    k: int = 20,
) -> DataFrame:
    """Append rankings for every (model, date) of [start, end] the store lacks.

    The rankings of all missing pairs are computed in one plan and checkpointed to
    the reliable checkpoint folder, from the log days that these pairs need; each date is
    then appended by its own commit, so a stop loses at most the date being written and a
    rerun finds only the dates still missing.  Returns the rows appended.
    """
    missing = missing_pairs(store.read_history(spark, history_root), start, end)
    todo = sorted({d for ds in missing.values() for d in ds})

    def needed(log: DataFrame, model: str) -> DataFrame:
        before = {d - _dt.timedelta(days=n) for d in missing[model] for n in range(1, days + 1)}
        return log.where(F.col("date").isin(sorted(before)))

    rows = range_rankings(
        inputs.advertiser_ids(), needed(inputs.product_views(), TOP_PRODUCT), needed(inputs.ads_views(), TOP_CTR),
        start, end, days, k, dates_by_model=missing,
    ).checkpoint(eager=True)
    for d in todo:
        load_id = load_id_base + (d - _dt.date(1970, 1, 1)).days
        store.append_history(rows.where(F.col("date") == F.lit(d)), history_root, load_id, loaded_at)
    return rows


# ------------------------------------------------------------------ entry points (spark, data_dir)


def rankings_for_range_job(
    spark: SparkSession, data_dir: str, start=params.RANGE_START, end=params.RANGE_END,
    days=params.WINDOW_DAYS, k=params.TOP_K,
) -> DataFrame:
    """Compute the range and write one partition per model and date (a rerun replaces
    them); returns the published rows."""
    i = Inputs(spark, data_dir)
    rankings = range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end, days, k)
    root = run_folder(spark, "range")
    store.write_rankings(rankings, root, day_range(start, end), MODELS)
    return store.read_rankings(spark, root)


def rolling_view_counts_query(spark: SparkSession, data_dir: str, start=params.RANGE_START, end=params.RANGE_END,
                              days=params.WINDOW_DAYS) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rolling_views(i.product_views(), active_side(i.advertiser_ids()), start, end, days).select(
        "advertiser_id", "product_id", F.col("reco_date").alias("date"), "views"
    )


def rolling_advertiser_ctr_query(spark: SparkSession, data_dir: str, start=params.RANGE_START,
                                 end=params.RANGE_END, days=params.WINDOW_DAYS) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rolling_advertiser_ctr(i.advertiser_ids(), i.ads_views(), start, end, days)


def rankings_as_known_at_run_time_query(spark: SparkSession, data_dir: str, start=params.RANGE_START,
                                        end=params.RANGE_END, days=params.WINDOW_DAYS, k=params.TOP_K):
    i = Inputs(spark, data_dir)
    return range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end, days, k, as_known=True)


def rankings_changed_by_late_rows_query(spark: SparkSession, data_dir: str, start=params.RANGE_START,
                                        end=params.RANGE_END, days=params.WINDOW_DAYS, k=params.TOP_K):
    i = Inputs(spark, data_dir)
    return changed_by_late_rows(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end, days, k)


def history_vs_recompute_query(spark: SparkSession, data_dir: str, start=params.HISTORY_START,
                               end=params.HISTORY_END, days=params.WINDOW_DAYS, k=params.TOP_K):
    i = Inputs(spark, data_dir)
    stored = current_history(i.reco_history()).where(
        F.col("date").between(F.lit(parse_day(start)), F.lit(parse_day(end)))
    )
    recomputed = range_rankings(i.advertiser_ids(), i.product_views(), i.ads_views(), start, end, days, k)
    return compare_with_store(stored, recomputed)


def backfill_missing_history_days_job(spark: SparkSession, data_dir: str, start=params.HISTORY_START,
                                      end=params.HISTORY_END) -> DataFrame:
    """Copy the history into a fresh store, append the missing days, return the appended rows."""
    i = Inputs(spark, data_dir)
    root = f"{run_folder(spark, 'backfill')}/history"
    store.import_history(i.reco_history(), root)
    return backfill_history(spark, i, root, start, end, params.APPEND_LOADED_AT, params.APPEND_LOAD_ID)
