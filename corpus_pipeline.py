"""From raw documents to token ids: the stages that prepare a text corpus for training.

``STAGES`` lists them by name.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe, mixing, ngram_join, toxicity
from shelfrank.llm.tables import corpus_table
from shelfrank.sinks.workspace import run_folder


def whole_rows(docs: DataFrame) -> Column:
    """The row as one struct, so that no column that a stage adds meets one of the same name."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels, does not reject."""
    model = toxicity.fit_documents(docs, corpus_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs.select("text", whole_rows(docs)), model).where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id.

    Ids may be null or repeated: each row is a document of its own, and null is the largest id.
    """
    folder = run_folder(spark, "numbered")  # written, so that each row keeps its number
    docs.select(whole_rows(docs), F.monotonically_increasing_id().alias("_row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = ngram_join.similar_texts(rows.select(F.col("_row").alias("doc_id"), "row.text"))
    ids = rows.select("_row", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "_row").alias("_place"))
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id")
        .join(ids, "_row")
        .groupBy("component_id")
        .agg(F.min("_place")["_row"].alias("_row"))
    )
    return rows.join(kept, "_row", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the order of the mix."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is read from its written form."""
    folder = run_folder(spark, "corpus")
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
