"""Mixing sources to target weights.

Weighted fair queueing: within a source the documents are shuffled by a hash of their id
and lined up, once for each pass over the source that its target needs.  A document's
virtual finish time is the number of source words up to its end divided by the source's
target, so at time 1 every source has given exactly its target.  The mix is the documents
in the order of their finish times, cut off at time 1, where the total budget is spent.

The running word counts are built from sums over ranges of the hash, so no task handles a
whole source however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table
from shelfrank.operators.indexing import dense_index

# A source gives each of its documents at most so many times.
MAX_REPEATS = 3

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

WORDS = r"[^\x20\x09-\x0D]+"

# Documents per hash range, on average.
RANGE_ROWS = 5_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size`` of the documents.

    The targets add up to the size of all sources.  A target stops at ``repeats`` times its
    source's size, and what is over is shared again by weight among the others.  A null
    source is a source of its own, and comes last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_index(totals, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    sources = ranked.withColumn("_weight", weight).drop("_rank").checkpoint()
    limit = F.col("source_size") * float(repeats)
    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:  # each turn fills at least one more source, or ends
        at_limit = limit <= F.col("_weight") * rate
        got = sources.agg(
            F.sum(F.when(at_limit, limit)).alias("given"),
            F.sum(F.when(~at_limit, F.col("_weight"))).alias("weight"),
            F.count(F.when(at_limit, 1)).alias("full"),
        ).first()
        if got["full"] == full or not got["weight"]:
            break
        full, rate = got["full"], (everything - (got["given"] or 0.0)) / got["weight"]
    target = F.least(limit, F.col("_weight") * rate)
    return sources.select("source", "source_size", target.alias("target"))


def mix(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = 17
) -> DataFrame:
    """What the mix takes of each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words, not null).  The result has the
    same rows with ``source_size``, ``target``, ``taken`` (words taken, all passes together;
    the last document of a source is taken in part), ``copies`` (whole documents taken, the
    last one if more than half of it fits) and ``finish`` (virtual finish time in the first
    pass).  Documents without words take no room: they are in the mix once.  Rows that are
    equal in all columns are documents of their own.
    """
    sizes = sizes.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("_draw")).checkpoint()
    rows = sizes.count()
    bits = max(0, min(40, (rows // RANGE_ROWS).bit_length()))
    drawn = sizes.withColumn("_range", F.shiftright(F.col("_draw"), 64 - bits) if bits else F.lit(0).cast("long"))
    targets = source_targets(sizes, weights, repeats)

    # words of the source before each range
    by_range = drawn.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        by_range.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .drop("_words")
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .select(F.col("source").alias("_s"), F.col("_range").alias("_r"), "_before", "source_size", "target")
    )
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))
    within = Window.partitionBy("source", "_range").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    lined_up = drawn.join(starts, same).withColumn("_end", F.col("_before") + F.sum("size").over(within))

    # the words this document gives in each pass, up to the source's target
    passes = [F.round("target") - F.col("source_size") * i - F.col("_end") + F.col("size") for i in range(repeats)]
    given = [F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long") for left in passes]
    whole = [(F.col("size") <= 2 * g).cast("int") for g in given]
    return lined_up.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sum(given[1:], given[0]).alias("taken"),
        F.when(F.col("size") == 0, 1).otherwise(sum(whole[1:], whole[0])).alias("copies"),
        F.coalesce(F.try_divide("_end", "target"), F.lit(0.0)).alias("finish"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as it says and in the order of their finish times.

    ``docs`` has ``doc_id``, ``source`` and ``text``; all its columns stay as they are.  Rows
    that share an id, or have none, are taken alike.
    """
    size = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = (
        mix(size, weights, repeats)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"), F.min("finish").alias("finish"),
             F.max(F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0))).alias("lap"))
        .where("copies > 0")
        .withColumnRenamed("doc_id", "id")
    )
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .orderBy(F.col("finish") + F.col("pass") * F.col("lap"), "id")
        .select("row.*")
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them, with the targets of their sources."""
    docs = corpus_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")
