"""Rankings as one CSV file per model and date, for database loaders that expect such files.

A file is named like ``top_ctr_2026-05-02.csv`` and has the columns ``advertiser_id``, ``date``,
``product_id`` and ``rank``, ordered by advertiser and product.  Each file lies in a folder of its own,
which a version names (see :mod:`shelfrank.sinks.versions`), so an export counts as a whole, and a task
that runs twice never writes to the same place.  Spark sorts the rows and a task streams them to the
file, so a file may be larger than memory.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice, product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sinks import versions

HEADER = ["advertiser_id", "date", "product_id", "rank"]

# Rows that a reading task hands on at once.
READ_ROWS = 10_000

# Texts that need quotes: many loaders take an empty field without them for a null.
_QUOTED = re.compile(r'[",\r\n]|^$')


def _line(fields: Iterable[str]) -> str:
    return ",".join('"' + f.replace('"', '""') + '"' if _QUOTED.search(f) else f for f in fields) + "\n"


def _place(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def write_ranking_files(rankings: DataFrame, root: str, dates: Iterable[_dt.date], models: Iterable[str]) -> None:
    """Write a file for each of ``models`` and ``dates``, in place of earlier ones; one without rows is a header.

    ``rankings`` has ``model``, ``advertiser_id``, ``date``, ``product_reco`` and ``rank``, and no rows of
    other models or dates.
    """
    spark, root = rankings.sparkSession, root.rstrip("/")
    rows = rankings.select(
        "model", F.col("date").cast("string").alias("date"), "advertiser_id", F.col("product_reco").alias("product_id"),
        F.concat(F.col("rank").cast("int").cast("string"), F.lit(".0")).alias("rank"),
    )
    # a row without an advertiser comes first in each file and opens it
    opening = [(m, str(d), None, None, None) for m, d in product(models, dates)]
    rows = rows.unionByName(spark.createDataFrame(opening, ", ".join(f"{c} string" for c in rows.columns)))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _place(root)
        out, written = None, []
        try:
            for batch in batches:
                for (model, date), part in batch.groupby(["model", "date"], sort=False):
                    if part["advertiser_id"].iloc[0] is None:
                        if out is not None:
                            out.close()
                        written.append(f"load={uuid.uuid4()}/model={model}/date={date}")
                        store.create_dir(f"{place}/rows/{written[-1]}", recursive=True)
                        out = store.open_output_stream(f"{place}/rows/{written[-1]}/{model}_{date}.csv")
                        out.write(_line(HEADER).encode())
                        part = part.iloc[1:]
                    out.write("".join(map(_line, zip(*(part[c] for c in HEADER)))).encode())
        finally:
            if out is not None:
                out.close()
        if written:  # there may be more tasks than files
            yield pd.DataFrame({"folder": written})

    # a fixed number, as adaptive execution would have few tasks sort many files each
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["model", "date", "advertiser_id", "product_id"]
    files = rows.repartition(partitions, "model", "date").sortWithinPartitions(*order).mapInPandas(write, "folder string")
    new = [r.folder for r in files.collect()]  # one name per model and date
    turn, folders = versions.current(spark, root)
    replaced = {f.split("/", 1)[1] for f in new}
    versions.record(spark, root, turn + 1, [f for f in folders if f.split("/", 1)[1] not in replaced] + new)


def ranking_file_paths(spark: SparkSession, root: str) -> list[str]:
    """The files that count now."""
    root = root.rstrip("/")
    parts = [(f, [p.split("=", 1)[1] for p in f.split("/")[1:]]) for f in versions.current(spark, root)[1]]
    return sorted((f"{root}/rows/{folder}/{model}_{date}.csv" for folder, (model, date) in parts), key=lambda p: p.rsplit("/", 1)[1])


def read_ranking_files(spark: SparkSession, root: str) -> DataFrame:
    """The records of all files as text: ``file``, ``position`` from 1 within the file, and its four fields."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path in batch["path"]:
                store, place = _place(path)
                with store.open_input_stream(place) as file:
                    records = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
                    next(records)
                    read_before = 0
                    while rows := list(islice(records, READ_ROWS)):
                        part = pd.DataFrame(rows, columns=HEADER)
                        part.insert(0, "position", range(read_before + 1, read_before + len(rows) + 1))
                        part.insert(0, "file", path.rsplit("/", 1)[1])
                        read_before += len(rows)
                        yield part

    paths = spark.createDataFrame([(p,) for p in ranking_file_paths(spark, root)], "path string")
    return paths.mapInPandas(
        read, "file string, position int, advertiser_id string, date string, product_id string, rank string"
    )
