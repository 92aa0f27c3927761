"""Joining texts whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Texts that share that much nearly always share many of the few 5-grams that come first in a
hashed order, so they meet under a common key.  Each text leaves out those of its keys that
most texts have, such as those of a passage that the whole corpus quotes: it also shares a
rarer key with every text it links to.  Under each key the texts are points of a
count-vector R-tree: the 5-grams are hashed into groups, a point holds the count of each
group, and the sum over the groups of the smaller of two counts bounds from above how many
5-grams two texts share.  A leaf is a run of points of similar size, and leaves are compared
only if the bound on their boxes allows a link.  What survives is verified on the full sets.

Groups of copies stay cheap: equal sets are joined first and stand for one text, and from
then on only enough links to connect a group are written, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.components import components
from shelfrank.llm.tables import corpus_table

WORDS = 5

# Two sets link when 100 * shared >= PERCENT * united.
PERCENT = 80

# Keys per text.  Two texts that link have none in common with a chance of 0.2 ** KEYS at
# most; texts with up to 25 5-grams always have one.
KEYS = 32

# Two texts that link have more than this many keys in common, but for a chance of 4e-10.
SURELY_SHARED = 9

# Fewest and most groups of a count vector.  Longer texts have more, about one for each four
# 5-grams, as unlike texts look alike in groups that all hold many.
GROUPS = 64
MOST_GROUPS = 16_384

# Stands for this count or any larger one.
FULL = 255

# Texts compared at once; larger groups are dealt into tiles.
TILE = 1_500


# Words whose hashes a task remembers; they are forgotten when there are more.
HASHES_KEPT = 250_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import hashlib

        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word 5-grams.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer
    words has one, of all its words; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > HASHES_KEPT:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(h))
    count = len(h) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = _mixed(total + h[i : i + count])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets), ``keys`` and ``counts`` of each text."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, digests, keys, counts = [], [], [], []
            for text in batch["text"]:
                s = shingles(text, hashes)
                sizes.append(len(s))
                digests.append(_mixed(s).sum().tobytes() + np.bitwise_xor.reduce(s).tobytes() if len(s) else None)
                keys.append(s[:KEYS].view(np.int64))
                size = min(MOST_GROUPS, max(GROUPS, 1 << (len(s) // 4).bit_length()))
                groups = np.bincount((_mixed(s) % np.uint64(size)).astype(np.int64), minlength=size)
                counts.append(np.minimum(groups, FULL).astype(np.uint8).tobytes())
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "keys": keys, "counts": counts}
            )

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest binary, keys array<long>, counts binary"
    )


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows of every ``key`` with two or more, dealt into tiles of about ``TILE`` rows.

    Adds the group's number of ``tiles``, the row's ``tile``, and ``hub``, the group's smallest
    id, whose row is in every tile.
    """
    sizes = (
        rows.groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("doc_id").alias("hub"))
        .where("_rows > 1")
    )
    sized = rows.join(sizes, F.col(key) == F.col("_key")).withColumn("tiles", F.ceil(F.col("_rows") / TILE))
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("tiles")))
    places = F.when(F.col("doc_id") == F.col("hub"), _numbers("tiles")).otherwise(own)
    return sized.withColumn("tile", F.explode(places)).drop("_key", "_rows")


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def links_within(rows: DataFrame, key: str, compare, complete=lambda rows: rows) -> DataFrame:
    """``a`` and ``b``: links among the rows of each ``key``, enough to connect all that are linked.

    ``compare`` finds the links of whole groups and names the rows of a tile that are left
    ``apart`` from its hub.  What is connected to the hub is connected across tiles, so only
    rows left apart then meet all other tiles.  A large group of near copies leaves few of
    them, and so costs little more than one visit per row.  ``complete`` adds to the rows
    what ``compare`` needs.
    """
    by = [key, "tile", "part"]

    def met(placed: DataFrame) -> DataFrame:
        together = complete(placed).repartition(*by).sortWithinPartitions(*by)
        return together.mapInPandas(lambda batches: compare(groups_of(batches, by), by), "a long, b long, apart boolean")

    tiles = dealt(rows, key)
    first = tiles.withColumns({"part": F.lit(0).cast("long"), "settled": F.lit(False)})
    found = met(first).distinct().checkpoint()
    links = found.where("not apart").select("a", "b")
    apart = found.where("apart").select(F.col("a").alias("_key"), F.col("b").alias("_id"))
    if apart.isEmpty():
        return links
    parts = apart.groupBy(F.col("_key").alias("_group")).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    here = F.transform(_numbers("parts"), lambda part: F.struct(F.col("tile").alias("tile"), part.alias("part")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    there = F.transform(_numbers("tiles"), lambda tile: F.struct(tile.alias("tile"), own.alias("part")))
    again = (
        tiles.join(parts, F.col(key) == F.col("_group"))
        .join(apart, (F.col(key) == F.col("_key")) & (F.col("doc_id") == F.col("_id")), "left")
        .withColumn("_place", F.explode(F.when(F.col("_id").isNull(), here).otherwise(F.array_union(here, there))))
        .withColumns({"tile": F.col("_place.tile"), "part": F.col("_place.part"), "settled": F.col("_id").isNull()})
        .withColumn("tiles", F.lit(1).cast("long"))  # every tile has been met, so none is left to look for
        .drop("_group", "parts", "_key", "_id", "_place")
    )
    return links.union(met(again).where("not apart").select("a", "b"))


def meetings(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``key``: which texts (``doc_id``, ``n_shingles``, ``keys``) meet under which keys.

    Every two texts that link meet at least once.  They share more keys than each text leaves out, and
    each leaves out the keys that most texts have, so the rarest key that they share is still there.
    Of keys that the same texts have, one is enough.  Under a key of more than ``TILE`` texts only those of
    similar size meet: each goes to the band of its size, and to the next one if it can link into it.
    """
    keyed = texts.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"_members{i}") for i in range(2)]
    groups = keyed.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *members).where("_rows > 1")
    alike = Window.partitionBy("_rows", "_members0", "_members1")
    groups = groups.select("_key", "_rows", (F.min("_key").over(alike) == F.col("_key")).alias("_one"))
    few = F.when(F.col("n_shingles") * 100 <= KEYS * PERCENT, F.ceil(F.col("n_shingles") * PERCENT / 100) - 1)
    commonest = Window.partitionBy("doc_id").orderBy(F.desc("_rows"), F.desc("key"))
    held = keyed.join(groups, F.col("key") == F.col("_key")).withColumn("_place", F.row_number().over(commonest))
    rarer = F.col("_place") > F.coalesce(few, F.lit(SURELY_SHARED))
    band = F.length(F.bin("n_shingles"))  # sizes from 2 ** (band - 1) to 2 ** band - 1
    reaches_next = F.col("n_shingles") * 100 >= PERCENT * F.pow(F.lit(2.0), band)
    bands = F.when(reaches_next, F.array(band, band + 1)).otherwise(F.array(band))
    by_size = F.transform(bands, lambda b: F.xxhash64("key", b))
    places = F.when(F.col("_rows") > TILE, by_size).otherwise(F.array("key"))
    return held.where(rarer & F.col("_one")).select("doc_id", F.explode(places).alias("key")).checkpoint()


def groups_of(batches: Iterable[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``by``, several whole groups at a time."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[by] == batch[by].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if start:
            yield pd.concat([*kept, batch.iloc[:start]], ignore_index=True)
            kept = []
        elif kept and (kept[-1][by].iloc[-1] != batch[by].iloc[0]).any():
            yield pd.concat(kept, ignore_index=True)
            kept = []
        kept.append(batch.iloc[start:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def _may_link(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (100 + PERCENT) * shared.astype(np.int64) >= PERCENT * (a.astype(np.int64) + b)


def _spread(ids: np.ndarray, settled: np.ndarray, near) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near(row, others)`` connects: each row is looked up once.

    ``settled`` rows are connected with each other already, so they aren't looked up, and one
    link joins all that hangs together to them.
    """
    known, waiting = np.flatnonzero(settled), np.flatnonzero(~settled)
    while len(waiting):
        front, waiting, joined = [waiting[0]], waiting[1:], not len(known)
        while front and (len(waiting) or not joined):
            row = front.pop()
            if not joined:
                found = known[near(row, known)]
                if len(found):
                    joined = True
                    yield ids[row], ids[found[0]]
            if len(waiting):
                hit = near(row, waiting)
                for other in waiting[hit]:
                    yield ids[row], ids[other]
                front += list(waiting[hit])
                waiting = waiting[~hit]


# Points per leaf of the tree.
LEAF = 64


def _vectors(counts: np.ndarray, width: np.ndarray, groups: int) -> np.ndarray:
    """Count vectors with ``groups`` groups; those with more are folded, which adds up their groups."""
    out = np.empty((len(counts), groups), np.int32)
    for own in set(width.tolist()):
        rows = np.flatnonzero(width == own)
        vectors = np.frombuffer(b"".join(counts[rows]), np.uint8).reshape(-1, own // groups, groups).astype(np.int32)
        vectors[vectors == FULL] = 1 << 24
        out[rows] = vectors.sum(axis=1) if own > groups else vectors[:, 0]
    return out


class Points:
    """Texts as points: ids, numbers of 5-grams, count vectors and whether each is ``settled``."""

    def __init__(self, rows: pd.DataFrame):
        self.columns = [rows[c].to_numpy() for c in ("doc_id", "n_shingles", "counts", "settled")]
        self.columns.append(np.fromiter(map(len, self.columns[2]), np.int64, len(rows)))

    def links(self, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links among ``rows``, the texts of one key, that the count vectors allow, enough to connect them.

        Texts that link are of similar size, so their vectors have the same number of groups or one
        has twice as many as the other.
        """
        width = self.columns[4][rows]
        for groups in set(width.tolist()):
            band = rows[(width == groups) | (width == 2 * groups)]
            if len(band) > 1:
                yield from _links_of_band(*(c[band] for c in self.columns), groups)

    def links_of_pairs(self, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between each row of ``first`` and the next one, all at once."""
        ids, size, counts, _, width = self.columns
        groups = np.minimum(width[first], width[first + 1])
        for common in set(groups.tolist()):
            a = first[groups == common]
            b = a + 1
            shared = np.minimum(_vectors(counts[a], width[a], common), _vectors(counts[b], width[b], common)).sum(axis=1)
            ok = _may_link(shared, size[a], size[b])
            yield from zip(ids[a[ok]].tolist(), ids[b[ok]].tolist())


def _links_of_band(ids, size, counts, settled, width, groups: int) -> Iterator[tuple[int, int]]:
    order = np.lexsort((ids, size))
    ids, size, settled = ids[order], size[order], settled[order]
    count = _vectors(counts[order], width[order], groups)
    starts = np.arange(0, len(ids), LEAF)
    top = np.maximum.reduceat(count, starts)  # the leaves' boxes; only their upper corners bound what is shared
    least = size[starts]

    def near(row: int, others: np.ndarray) -> np.ndarray:
        leaf = _may_link(np.minimum(top, count[row]).sum(axis=1), least, size[row])
        hit = leaf[others // LEAF]
        some = others[hit]
        hit[hit] = _may_link(np.minimum(count[some], count[row]).sum(axis=1), size[some], size[row])
        return hit

    return _spread(ids, settled, near)


def true_links(texts: pd.DataFrame, hashes: dict[bytes, int]) -> Iterator[tuple[int, int]]:
    """Links among texts by their full sets, enough to connect them."""
    sets = [shingles(t, hashes) for t in texts["text"]]
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(size))
    marked = np.zeros(code.max() + 1, bool)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        fits = (100 * np.minimum(size[others], size[row]) >= PERCENT * np.maximum(size[others], size[row]))
        some = others[fits]
        if len(some):
            own = code[starts[row] : starts[row + 1]]
            marked[own] = True
            at = np.append(0, np.cumsum(size[some]))
            places = np.arange(at[-1]) + np.repeat(starts[some] - at[:-1], size[some])
            shared = np.add.reduceat(marked[code[places]].astype(np.int64), at[:-1])
            marked[own] = False
            fits[fits] = 100 * shared >= PERCENT * (size[some] + size[row] - shared)
        return fits

    return _spread(texts["doc_id"].to_numpy(), texts["settled"].to_numpy(), near)


def _apart(ids: np.ndarray, hub: int, pairs: list[tuple[int, int]]) -> Iterable[int]:
    """The rows of a tile that no links connect to its hub."""
    near: dict[int, list[int]] = {i: [] for i in ids.tolist()}
    for a, b in pairs:
        near[a].append(b)
        near[b].append(a)
    front = [hub]
    while front:
        front += near.pop(front.pop(), [])
    return near


def _found(rows: list[tuple[int, int, bool]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["a", "b", "apart"]).astype({"a": "int64", "b": "int64", "apart": bool})


def _compared(tiles: pd.DataFrame, by: list[str], links) -> list[tuple[int, int, bool]]:
    """The links that ``links(rows)`` finds in each tile and, where its group has more tiles, the rows left
    apart from the hub.  The tiles' rows come one after the other."""
    keys, ids, hubs, count = (tiles[c].to_numpy() for c in (by[0], "doc_id", "hub", "tiles"))
    place = tiles[by].to_numpy()
    borders = np.flatnonzero(np.append(len(tiles) > 0, (place[1:] != place[:-1]).any(axis=1)))
    out = []
    for start, end in zip(borders.tolist(), [*borders[1:].tolist(), len(tiles)]):
        pairs = list(links(np.arange(start, end))) if end > start + 1 else []
        out += [(a, b, False) for a, b in pairs]
        if count[start] > 1:
            out += [(keys[start], i, True) for i in _apart(ids[start:end], hubs[start], pairs)]
    return out


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links reach.  A text without words has no
    5-gram and links with nothing.  Rows without an id are left out; rows that share an id
    share their links.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketched = sketches(docs).checkpoint()
    owners = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"), F.first("counts").alias("counts"),
    ).checkpoint()
    points = owners.select(F.col("owner").alias("doc_id"), "n_shingles", "keys", "counts")

    def bounded(groups: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            group = rows.groupby(by, sort=False).ngroup().to_numpy()
            pairs = (np.bincount(group)[group] == 2) & (rows["tiles"] == 1).to_numpy()  # what most keys have
            found = Points(rows[pairs]).links_of_pairs(np.arange(0, pairs.sum(), 2))
            larger = rows[~pairs]
            yield _found([(a, b, False) for a, b in found] + _compared(larger, by, Points(larger).links))

    rough = components(links_within(
        meetings(points), "key", bounded, lambda rows: rows.join(points.drop("keys"), "doc_id")
    ))

    # texts that may be connected meet once more, now with their full sets
    clusters = rough.select("node", "component").union(rough.select("component", "component").distinct())
    clusters = clusters.withColumnRenamed("node", "doc_id")

    def verified(groups: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in groups:
            yield _found(_compared(texts, by, lambda rows: true_links(texts.iloc[rows], hashes)))

    linked = components(links_within(clusters, "component", verified, lambda rows: docs.join(rows, "doc_id")))
    owned = owners.select("digest", "owner").join(linked, F.col("owner") == F.col("node"), "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "owner").alias("_component")
    )
    return sketched.join(owned, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id")
    )


def ngram_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of word 5-grams and the group of similar texts it is in."""
    return similar_texts(corpus_table(spark, data_dir, "documents"))
