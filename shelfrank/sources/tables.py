"""Readers for the input tables, with declared schemas.

Every job reads its inputs through :func:`read_table`, which checks the stored schema
against the declared one (names and types; nullability is ignored) and fails the run
on a mismatch instead of silently reading wrong columns.  Column selection and filters
applied afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: StructType, name: str, exact: bool = False) -> DataFrame:
    """Return ``df`` with the declared columns in their order, or raise :class:`SchemaMismatch`.

    Further columns are left out; with ``exact`` they are a mismatch too.
    """
    found = dict(_shape(df.schema))
    want = _shape(declared)
    problems = [
        f"{col}: expected {typ}, found {found.get(col, 'nothing')}"
        for col, typ in want
        if found.get(col) != typ
    ]
    if exact:
        problems += [f"{c}: not declared" for c in found if c not in declared.fieldNames()]
    if problems:
        raise SchemaMismatch(f"table {name!r} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[c for c, _ in want])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, exact: bool = False) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``, checked against its declared schema."""
    stored = spark.read.parquet(table_path(data_dir, name))
    return check_schema(stored, schemas.INPUT_SCHEMAS[name], name, exact)


def read_or_empty(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``root`` with ``schema``; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except Exception as err:  # a table that does not exist yet reads as empty
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.range(0).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        raise


# Null marker of CSV exports (the text-export convention of several databases); on
# read, an unquoted empty field is null too, and a quoted "" is an empty string.
CSV_NULL = "\\N"

# Texts that look like the marker are written with one more backslash.
LIKE_NULL = r"^\\+N\z"

# Files of a delivery whose headers are read at the same time.
HEADERS_AT_ONCE = 16


def read_csv(spark: SparkSession, path: str, declared: StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header, binding columns by name rather than by position.

    Every column is read as text and cast by name, so a reordered header cannot swap
    columns; with ANSI mode on, malformed values (a bad date, ``1.0`` as an integer)
    fail the read instead of turning into nulls.  Integers may be written as ``1.0``; array, map and struct
    columns are parsed from JSON text.  ``\\N`` and an unquoted empty field read as null,
    a quoted ``""`` as an empty string.  ``multi_line`` allows quoted values spanning lines; it reads
    each file in one task, so leave it off for large files without such values.
    """
    raw = _csv_reader(spark, multi_line).option("header", True).csv(path)
    _check_header(raw.columns, declared, path)
    return _typed(raw, declared)


def read_csv_delivery(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read all CSV files in and under the folder ``path``, each with a header and an order of columns of its own.

    Values are read as by :func:`read_csv` and may span lines, so each file is read by one task.
    A file that lacks a column fails this call, and a value that can't be cast fails the read.
    Further columns are left out, and files without a header hold no rows.

    The driver reads the first line of every file, several files at a time.  Files with the same
    header are then read by one scan.
    """
    reader = _csv_reader(spark, multi_line=True).option("recursiveFileLookup", True)
    files = [unquote(f) for f in reader.schema("line string").csv(path).inputFiles()]
    first_line = _csv_reader(spark, multi_line=False).option("header", True)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = pool.map(lambda file: tuple(first_line.csv(file).columns), files)
        by_header: dict[tuple[str, ...], list[str]] = {}
        for file, header in zip(files, headers, strict=True):
            by_header.setdefault(header, []).append(file)
    by_header.pop((), None)
    scans = []
    for header, alike in by_header.items():
        _check_header(header, declared, alike[0])
        texts = StructType([StructField(name, StringType()) for name in header])
        cells = _csv_reader(spark, multi_line=True).option("header", True).schema(texts).csv(alike)
        scans.append(cells.select(*declared.fieldNames()))
    nothing = spark.createDataFrame([], StructType([StructField(name, StringType()) for name in declared.fieldNames()]))
    return _typed(reduce(DataFrame.union, scans) if scans else nothing, declared)


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("inferSchema", False)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", multi_line)
    )


def _check_header(header: Sequence[str], declared: StructType, path: str) -> None:
    missing = [name for name in declared.fieldNames() if name not in header]
    if missing:
        raise SchemaMismatch(f"CSV {path!r} lacks columns {missing}")


def _typed(raw: DataFrame, declared: StructType) -> DataFrame:
    """Columns of text cast to their declared types."""
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        kind = f.dataType.simpleString()
        if kind in ("int", "bigint"):
            c = c.cast("decimal(38,18)").cast(f.dataType)
        elif kind.startswith(("array", "map", "struct")):
            c = F.from_json(c, f.dataType)
        elif kind == "string":
            c = F.when(c.rlike(LIKE_NULL), F.substring(c, 2, 1 << 30)).otherwise(c)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a relational table; ``predicates`` split the read into parallel range scans."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the recommendation job, read lazily from one folder."""

    spark: SparkSession
    data_dir: str
    exact: bool = False

    def advertiser_ids(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "advertiser_ids", self.exact)

    def catalogs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "catalogs", self.exact)

    def product_views(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "product_views", self.exact)

    def ads_views(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ads_views", self.exact)

    def reco_history(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reco_history", self.exact)
