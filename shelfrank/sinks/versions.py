"""Datasets that change by whole versions.

A dataset's files lie in folders under ``<root>/rows``, each written once and never changed.  A
version is a list of such folders, recorded by one small file in ``<root>/versions``; the latest one
counts.  Writers first write new folders and then record a version that names them, so readers see
all of a change or nothing of it, and a stopped writer leaves only folders that no version names.
One writer changes a dataset at a time.

A reader takes the folders of the version it finds and touches no others.  Folders that later
versions no longer name stay where they are, so reads that have begun finish.  This library deletes
none of them; :func:`retired` lists them for the storage's own clean-up.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shelfrank.sources.tables import read_or_empty

VERSION = StructType().add("turn", "long").add("folders", ArrayType(StringType()))


def current(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """Number of the latest version, from 1, and its folders; 0 and none if there is no version."""
    versions = read_or_empty(spark, f"{root}/versions", VERSION)
    turn = versions.agg(F.max("turn")).first()[0]
    return (0, []) if turn is None else (turn, versions.where(F.col("turn") == turn).first().folders)


def record(spark: SparkSession, root: str, turn: int, folders: list[str]) -> None:
    """Make ``folders`` version ``turn``, by one file."""
    listed = F.filter(F.split(F.lit("\n".join(folders)), "\n"), lambda f: f != "")
    row = spark.range(1, numPartitions=1).select(F.lit(turn).cast("long").alias("turn"), listed.alias("folders"))
    row.write.mode("append").parquet(f"{root}/versions")


def folders_in(spark: SparkSession, root: str, folder: str = "") -> list[str]:
    """Folders under ``<root>/rows``, or one folder there, that hold files.  Nothing is read from the files."""
    files = read_or_empty(spark, f"{root}/rows/{folder}", StructType()).inputFiles()
    return sorted({unquote(f).rsplit("/rows/", 1)[1].rsplit("/", 1)[0] for f in files})


def retired(spark: SparkSession, root: str) -> list[str]:
    """Folders under ``<root>/rows`` that the latest version doesn't name, those of a load being written included."""
    live = set(current(spark, root)[1])
    return [f for f in folders_in(spark, root) if f not in live]


def read(spark: SparkSession, root: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
    """Rows of the latest version, or of the given folders; filters on partition columns leave out folders."""
    folders = current(spark, root)[1] if folders is None else folders
    if not folders:
        return read_or_empty(spark, f"{root}/rows/none", schema)
    reader = spark.read.schema(schema).option("basePath", f"{root}/rows")
    return reader.parquet(*[f"{root}/rows/{f}" for f in folders]).select(*schema.fieldNames())
