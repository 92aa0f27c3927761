"""Publishing: filtered logs, daily rankings, the history store and CSV exports.

All but single CSV folders are datasets with versions (see :mod:`shelfrank.sinks.versions`):

* filtered logs: a version is one run's folder, ``<run>/log=<log>/``, sorted by date within each file
* rankings and history: a version is a set of folders ``load=<load>/model=<m>/date=<d>/``
* replaced CSV exports: a version is one export

Rankings and history grow by loads.  A load writes its rows to folders of its own and then
records a version without the folders of the models and dates that it replaces.  So it appears
whole, both models at once, or not at all, and a load that stopped is simply run again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from itertools import product
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelfrank import schemas
from shelfrank.sinks import versions
from shelfrank.sinks.versions import record as _commit
from shelfrank.sources.tables import CSV_NULL, LIKE_NULL

HISTORY_FILE = StructType([f for f in schemas.RECO_HISTORY.fields if f.name not in ("model", "date")])
RANKING_FILE = StructType([f for f in schemas.DAILY_RANKING.fields if f.name != "date"])

# ---------------------------------------------------------------- loads

# How Parquet files are laid out for lookups by advertiser.
LOOKUP_FILES = {
    "parquet.block.size": 16 << 20,
    "parquet.bloom.filter.enabled#advertiser_id": True,
    "parquet.bloom.filter.expected.ndv#advertiser_id": 100_000,
}


def publish(rows: DataFrame, root: str, replaces: Iterable[tuple] = (), by: tuple[str, ...] = ("model", "date")) -> None:
    """Add ``rows`` to the store at ``root`` as one load, in one folder for each value of the columns ``by``.

    Earlier rows of each model and date (or other columns ``by``) in ``replaces`` stop counting, also where
    ``rows`` has none for it.  Rows of a folder are written together, large ones by several tasks.

    Files are sorted by advertiser, in small row groups with a bloom filter of their advertisers, so
    a lookup of one advertiser reads few of a day's row groups.
    """
    spark, root, load = rows.sparkSession, root.rstrip("/"), f"load={uuid.uuid4()}"
    together = rows.hint("rebalance", *map(F.col, by)).sortWithinPartitions(*by, "advertiser_id")
    together.write.options(**LOOKUP_FILES).partitionBy(*by).parquet(f"{root}/rows/{load}")
    turn, folders = versions.current(spark, root)
    gone = {tuple(map(str, values)) for values in replaces}
    kept = [f for f in folders if tuple(unquote(v.split("=", 1)[1]) for v in f.split("/")[1:]) not in gone]
    _commit(spark, root, turn + 1, kept + versions.folders_in(spark, root, load))


def read_published(spark: SparkSession, root: str, file_schema: StructType) -> DataFrame:
    """Rows of the store at ``root`` that count now; filters on model and date leave out folders.

    What is published later doesn't change a DataFrame that this function has returned.
    """
    schema = StructType([*file_schema.fields]).add("model", "string").add("date", "date")
    return versions.read(spark, root.rstrip("/"), schema)


# ---------------------------------------------------------------- CSV exports

# Timestamps in CSV exports: ISO-8601 with microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV folder at ``path``: a header row in every part file,
    no index column, one part file per task (no shuffle to a single writer).

    Values keep their leading and trailing spaces (Spark trims them by default when
    writing).  Dates are ISO text and timestamps ISO-8601 with their offset; array, map and struct
    columns are written as JSON text.  A null is written as ``\\N`` (an empty field would
    make a blank line, which CSV readers skip, in a one-column file) and an empty string
    as a quoted ``""``, so :func:`shelfrank.sources.tables.read_csv` reads back the same
    rows.
    """
    def as_text(f: StructField) -> Column:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            return F.to_json(f.name).alias(f.name)
        if isinstance(f.dataType, StringType):
            like_null = F.concat(F.lit("\\"), f.name)
            return F.when(F.col(f.name).rlike(LIKE_NULL), like_null).otherwise(F.col(f.name)).alias(f.name)
        return F.col(f.name)

    (
        df.select(*map(as_text, df.schema.fields))
        .write.option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def replace_csv(df: DataFrame, root: str) -> None:
    """Write ``df`` as :func:`write_csv` does, in place of what an earlier call wrote to ``root``."""
    spark, root, folder = df.sparkSession, root.rstrip("/"), str(uuid.uuid4())
    write_csv(df, f"{root}/rows/{folder}")
    _commit(spark, root, versions.current(spark, root)[0] + 1, [folder])


def current_csv(spark: SparkSession, root: str) -> str:
    """The CSV folder that :func:`replace_csv` wrote last."""
    root = root.rstrip("/")
    turn, folders = versions.current(spark, root)
    if not turn:
        raise FileNotFoundError(f"no CSV export at {root}")
    return f"{root}/rows/{folders[0]}"


# ---------------------------------------------------------------- filtered logs


def write_filtered_logs(logs: DataFrame, root: str) -> None:
    """Write ``logs`` (LOG_ROWS shape) to ``<root>/filtered``, in place of those of earlier runs.

    Both logs are written by one job, one folder per log (``log=<name>``).  Each task
    sorts its rows by date before writing (no shuffle), so every Parquet row group
    covers a narrow date range and a window read skips the others through the
    pushed-down date filter.  Partitioning by date would instead make every task write
    one small file per date it sees, late rows included.
    """
    spark, root, run = logs.sparkSession, f"{root.rstrip('/')}/filtered", f"run={uuid.uuid4()}"
    logs.sortWithinPartitions("date").write.partitionBy("log").parquet(f"{root}/rows/{run}")
    _commit(spark, root, versions.current(spark, root)[0] + 1, versions.folders_in(spark, root, run))


def read_filtered_logs(spark: SparkSession, root: str) -> DataFrame:
    """The filtered logs that were last written to ``root``, as one LOG_ROWS table; filters on ``log`` prune folders."""
    return versions.read(spark, f"{root.rstrip('/')}/filtered", schemas.LOG_ROWS)


# ---------------------------------------------------------------- daily rankings


def write_rankings(rankings: DataFrame, root: str, dates: Iterable[_dt.date], models: Iterable[str]) -> None:
    """Publish rankings (model, advertiser_id, date, product_reco, rank) in place of all
    that the store holds for ``models`` and ``dates``."""
    rows = rankings.select("advertiser_id", F.col("product_reco").alias("product_id"), "rank", "model", "date")
    publish(rows, root, product(models, dates))


def read_rankings(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, RANKING_FILE).select(
        "model", "advertiser_id", "date", F.col("product_id").alias("product_reco"), "rank"
    )


# ---------------------------------------------------------------- history store


def _as_loaded(rankings: DataFrame, load_id: int, loaded_at: _dt.datetime) -> DataFrame:
    return rankings.select(
        "advertiser_id",
        "product_reco",
        F.col("rank").cast("double").alias("rank"),
        F.lit(load_id).cast("long").alias("load_id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        "model",
        "date",
    )


def import_history(history: DataFrame, root: str) -> None:
    """Add an existing history table (RECO_HISTORY columns) to the store, as one load."""
    publish(history.select(*schemas.RECO_HISTORY.fieldNames()), root)


def append_history(rankings: DataFrame, root: str, load_id: int, loaded_at: _dt.datetime) -> None:
    """Add both models' rows to the store; earlier rows of their dates stay."""
    publish(_as_loaded(rankings, load_id, loaded_at), root)


def upsert_history(
    rankings: DataFrame,
    root: str,
    dates: Iterable[_dt.date],
    load_id: int,
    loaded_at: _dt.datetime,
    models: Iterable[str] = ("top_product", "top_ctr"),
) -> None:
    """Replace everything the store holds for ``dates`` (all ``models``) with ``rankings``."""
    publish(_as_loaded(rankings, load_id, loaded_at), root, product(models, dates))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The store as a RECO_HISTORY table."""
    return read_published(spark, root, HISTORY_FILE).select(*schemas.RECO_HISTORY.fieldNames())
