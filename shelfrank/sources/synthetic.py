"""Synthetic catalogs and event logs at any size.

Every random draw is a 64-bit hash of (seed, purpose, row id), so the output depends
only on the parameters and the input tables, never on how Spark partitions the work.
Rows come from ``spark.range``; the only shuffle is the join of generated rows with
the indexed advertiser catalogs (uniform over advertisers, so without skew).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import day_range, parse_day
from shelfrank.functions.events import CLICK, IMPRESSION
from shelfrank.operators.indexing import dense_index

# Product ids draw from lower-case letters and digits.
PRODUCT_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
PRODUCT_ID_LENGTH = 6

# Default calendar: 2025-04-28 to 2025-06-29 without 2025-05-31 (62 dates).
CALENDAR_START = "2025-04-28"
CALENDAR_END = "2025-06-29"
CALENDAR_SKIP = ("2025-05-31",)

_UNIT = 1 << 52


def calendar(start=CALENDAR_START, end=CALENDAR_END, skip=CALENDAR_SKIP) -> list[_dt.date]:
    """The generator's dates: every day from ``start`` to ``end`` except ``skip``."""
    skipped = {parse_day(d) for d in skip}
    return [d for d in day_range(start, end) if d not in skipped]


def _draw(seed: int, purpose: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(purpose), *cols)


def uniform(seed: int, purpose: str, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the hash of the seed, purpose and columns."""
    return F.pmod(_draw(seed, purpose, *cols), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def pick(n: Column | int, seed: int, purpose: str, *cols: Column) -> Column:
    """A deterministic draw in 0 .. n-1."""
    return F.pmod(_draw(seed, purpose, *cols), n if isinstance(n, Column) else F.lit(n))


def random_id(seed: int, purpose: str, length: int, alphabet: str, *cols: Column) -> Column:
    letters = F.lit(alphabet)
    return F.concat(
        *[F.substring(letters, (pick(len(alphabet), seed, purpose, *cols, F.lit(i)) + 1).cast("int"), 1)
          for i in range(length)]
    )


def gen_catalog(advertiser_ids: DataFrame, products: int = 100, seed: int = 4) -> DataFrame:
    """``products`` random 6-character ids (a-z0-9) per distinct non-null advertiser.

    Ids are not forced to be unique, within or across advertisers.
    """
    advs = advertiser_ids.where(F.col("advertiser_id").isNotNull()).select("advertiser_id").distinct()
    rows = advs.select("advertiser_id", F.explode(F.sequence(F.lit(0), F.lit(products - 1))).alias("position"))
    return rows.select(
        "advertiser_id",
        F.col("position").cast("int"),
        random_id(seed, "product", PRODUCT_ID_LENGTH, PRODUCT_ALPHABET, F.col("advertiser_id"), F.col("position"))
        .alias("product_id"),
    )


def _indexed_catalogs(catalogs: DataFrame) -> tuple[DataFrame, int]:
    lists = catalogs.where(F.col("products").isNotNull() & (F.size("products") > 0)).select(
        "advertiser_id", "products"
    )
    indexed = dense_index(lists, [F.col("advertiser_id")], "adv_index")
    n = indexed.count()
    return indexed, n


def gen_views(
    catalogs: DataFrame,
    rows: int,
    dates: list[_dt.date] | None = None,
    seed: int = 4,
    click_rate: float | None = None,
) -> DataFrame:
    """``rows`` events: advertiser uniform over catalogs with a non-empty list, product
    uniform over its list positions, date uniform over ``dates``; with ``click_rate``
    each row also gets a type, 'click' with that probability, else 'impression'."""
    spark = catalogs.sparkSession
    dates = dates or calendar()
    indexed, n = _indexed_catalogs(catalogs)
    if n == 0:
        raise ValueError("no catalog with a non-empty product list to draw from")
    draws = spark.range(rows).select(
        F.col("id"),
        pick(n, seed, "advertiser", F.col("id")).alias("adv_index"),
        pick(len(dates), seed, "date", F.col("id")).alias("date_index"),
    )
    joined = draws.join(indexed, "adv_index")
    out = joined.select(
        "id",
        "advertiser_id",
        F.element_at("products", (pick(F.size("products"), seed, "product", F.col("id")) + 1).cast("int"))
        .alias("product_id"),
        F.element_at(F.array(*[F.lit(d) for d in dates]), (F.col("date_index") + 1).cast("int")).alias("date"),
    )
    if click_rate is not None:
        out = out.withColumn(
            "type", F.when(uniform(seed, "type", F.col("id")) < F.lit(click_rate), CLICK).otherwise(IMPRESSION)
        )
        return out.select("advertiser_id", "product_id", "type", "date")
    return out.select("advertiser_id", "product_id", "date")
