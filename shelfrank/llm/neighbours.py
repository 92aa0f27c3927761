"""Nearest neighbours of vectors by inner product.

Shifted space-filling curves: vectors are projected to a few dimensions, and several Hilbert
curves, each through a projection and with a shift of its own, put them in order.  Vectors
close to each other are often close on at least one curve, so each query is compared with
the windows around it on all curves, and the merged windows are ranked again.

The windows' results are a lower bound for each query's list.  A second pass compares the
queries with all vectors in blocks along the first curve, skips the blocks whose centre and
radius rule out anything better, and keeps only what beats the bound.  So the lists are
exact even where the vectors have no structure that a curve could follow.

Equal vectors have equal scores, so only those with the smallest ids can be in a list, and
one search serves all queries among them.  A large group of copies costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.ranges import range_of, range_starts
from shelfrank.llm.tables import corpus_table

NEAREST = 20
CURVES = 4
DIMENSIONS = 8  # of a projection
BITS = 7  # per dimension of a curve
WINDOW = 200  # vectors looked at on either side
BLOCK = 2_000

PAIRS = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with non-negative coordinates under ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in reversed(range(1, bits)):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places of vectors on one of the curves; they depend on the directions only."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    projected = vectors @ random.normal(size=(vectors.shape[1], DIMENSIONS))
    projected /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = (projected / 8 + 0.5 + random.uniform(-0.1, 0.1, DIMENSIONS)) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _best(searches: np.ndarray, ids: np.ndarray, score: np.ndarray, least: np.ndarray, nearest: int) -> pd.DataFrame:
    """The best ``nearest`` ids for each search, from a matrix of scores; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, starts = np.unique(ids[order], return_index=True)
    score = np.maximum.reduceat(score[:, order], starts, axis=1)
    score = np.where(score < least[:, None], -np.inf, score)
    if len(ids) > nearest:
        cut = -np.partition(-score, nearest - 1, axis=1)[:, nearest - 1, None]
        better, tied = score > cut, score == cut
        tied &= np.cumsum(tied, axis=1) <= nearest - better.sum(axis=1, keepdims=True)
        score = np.where(better | tied, score, -np.inf)
    row, column = np.nonzero(score > -np.inf)
    return pd.DataFrame({"query_id": searches[row], "vec_id": ids[column], "score": score[row, column]})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _dot(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, each summed in the same order wherever it is computed."""
    return np.einsum("qd,vd->qv", queries, vectors, optimize=False)


def searched(rows: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, the ``most`` with the smallest ids; one of them is a query if any was.

    Adds ``search``, a number of its own for each row.
    """

    def first_of_equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The same within a batch, so that few rows of a large group of copies are sent on."""
        for batch in batches:
            batch = batch.assign(same=[(v + np.float32(0)).tobytes() for v in batch["embedding"]])
            batch["is_query"] = batch.groupby("same")["is_query"].transform("any")
            batch = batch.sort_values("vec_id").drop_duplicates(["same", "vec_id"])
            yield batch[batch.groupby("same").cumcount() < most].drop(columns="same")

    return (
        rows.mapInPandas(first_of_equal, rows.schema)
        .groupBy("embedding", "width")
        .agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, most).alias("_ids"), F.bool_or("is_query").alias("_any"))
        .select("embedding", "width", "_any", F.posexplode("_ids").alias("_at", "vec_id"))
        .select("vec_id", "embedding", "width", (F.col("_any") & (F.col("_at") == 0)).alias("is_query"),
                F.monotonically_increasing_id().alias("search"))
    )


def nearest(vectors: DataFrame, is_query: F.Column, count: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, zero or hold a null
    or a value that isn't finite take no part, nor do rows without an id; vectors are compared
    with those of the same length.  If an id occurs more than once, its best row counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding", F.size("embedding").alias("width"), is_query.alias("is_query")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("width"):
                matrix = _matrix(same["embedding"])
                for curve in range(CURVES):
                    yield same.assign(curve=curve, key=curve_keys(matrix, curve))

    most = count + 1  # as a query finds itself too
    placed = searched(rows, most).mapInPandas(
        place, "vec_id long, embedding array<float>, width int, is_query boolean, search long, curve int, key long"
    ).checkpoint()

    def look_around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare queries with the rows around them; the last rows wait for those after them."""

        def compare(rows: pd.DataFrame, start: int, end: int) -> Iterator[pd.DataFrame]:
            ids, asked, searches = (rows[c].to_numpy() for c in ("vec_id", "is_query", "search"))
            line = (rows["width"] * CURVES + rows["curve"]).to_numpy()
            for at in range(start, end, WINDOW):
                own = np.arange(at, min(at + WINDOW, end))
                own = own[asked[own]]
                near = np.arange(max(0, at - WINDOW), min(len(rows), at + 2 * WINDOW))
                for which in np.unique(line[own]):
                    q, v = own[line[own] == which], near[line[near] == which]
                    scores = _dot(_matrix(rows["embedding"].iloc[q]), _matrix(rows["embedding"].iloc[v]))
                    yield _best(searches[q], ids[v], scores, np.full(len(q), -np.inf), most)

        held, done = None, 0
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ready = max(done, len(held) - WINDOW)
            yield from compare(held, done, ready)
            drop = max(0, ready - WINDOW)
            held, done = held.iloc[drop:].reset_index(drop=True), ready - drop
        if held is not None:
            yield from compare(held, done, len(held))

    order = ["width", "curve", "key", "vec_id"]
    windows = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(look_around, PAIRS)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda pairs, count: (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= count)
    )
    first = ranked(windows, most).checkpoint()
    bounds = first.where(F.col("rank") == most).select(F.col("query_id").alias("_id"), F.col("score").alias("least"))

    once = placed.where("curve = 0")
    queries = once.where("is_query").join(bounds, F.col("search") == F.col("_id"), "left").drop("_id")
    starts = range_starts(once, "key", max(1, once.count() // BLOCK))
    parts = max(1, queries.count() // BLOCK)
    # vectors that share a place on the curve can't be parted by it, so a range of many is dealt into blocks
    ranged = once.withColumn("range", range_of(F.col("key"), starts))
    sizes = dict(ranged.groupBy("range").count().collect())
    dealt = [-(-sizes.get(i, 0) // (2 * BLOCK)) for i in range(1, len(starts) + 1)] or [1]
    before = F.element_at(F.lit(np.cumsum([0, *dealt]).tolist()), F.col("range"))
    own = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(dealt), F.col("range")))
    row_side = ranged.withColumn("block", (before + own).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    query_side = queries.withColumn("part", F.pmod(F.xxhash64("search"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(sum(dealt) - 1)))
    )

    def compare_block(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for width, same in rows.groupby("width"):
            q = asked[asked["width"] == width]
            if not len(q):
                continue
            matrix, wanted = _matrix(same["embedding"]), _matrix(q["embedding"])
            least = q["least"].fillna(-np.inf).to_numpy()
            centre = matrix.mean(axis=0)
            radius = np.linalg.norm(matrix - centre, axis=1).max()
            reach = wanted @ centre + np.linalg.norm(wanted, axis=1) * radius
            some = reach * (1 + 1e-9) + 1e-9 >= least
            if some.any():
                scores = _dot(wanted[some], matrix)
                searches = q["search"].to_numpy()[some]
                found.append(_best(searches, same["vec_id"].to_numpy(), scores, least[some], most))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["block", "part"]
    query_side = query_side.toDF(*query_side.columns)  # own columns, as both sides come from one table
    better = row_side.groupBy(*keys).cogroup(query_side.groupBy(*keys)).applyInPandas(compare_block, PAIRS)
    lists = (
        ranked(better.unionByName(first.drop("rank")), most)
        .groupBy(F.col("query_id").alias("_search"))
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("_found"))
    )
    answers = once.where("is_query").select("search", F.col("embedding").alias("_vector")).join(
        lists, F.col("search") == F.col("_search")
    )
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    pairs = asked.join(answers, F.col("embedding") == F.col("_vector")).select("query_id", F.inline("_found"))
    return ranked(pairs.where("vec_id != query_id"), count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    return nearest(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
