"""Finding stretches of a text that repeat themselves, word for word, with a fixed period.

Block convolution: at each scale the text is cut into blocks, twice as long as at the scale
before, and each block is laid over the window that follows it.  For all distances at once, a
number-theoretic transform sums the squared differences between the block's words and the
window's, as exact integers modulo a prime; a sum of zero marks a distance at which the block
occurs again.  From there the repeat is extended word by word in both directions, which also
settles whether it is one.  A run of any period holds a whole block of the scale that covers
this period, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrow_texts import list_column, text_parts

# Words in the shortest run.
SHORTEST = 12

# A prime whose multiplicative group has a subgroup of every size 2 ** k up to 2 ** 27, and a generator.
PRIME, GENERATOR = 15 * 2**27 + 1, 31

# Numbers that are transformed at once.
AT_ONCE = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo the prime, for ``i`` below ``count``, a power of two."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.append(out, out * pow(base, len(out), PRIME) % PRIME)
    return out


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, its entries in bit-reversed order."""
    rows, count = columns.shape
    size = rows
    while size > 1:
        half = size // 2
        turn = _powers(pow(GENERATOR, (PRIME - 1) // size, PRIME), half)[:, None]
        parts = columns.reshape(-1, size, count)
        low, high = parts[:, :half], parts[:, half:]
        columns = np.concatenate([(low + high) % PRIME, (low - high) % PRIME * turn % PRIME], axis=1)
        columns = columns.reshape(rows, count)
        size = half
    return columns


def transform_back(columns: np.ndarray) -> np.ndarray:
    """The columns whose :func:`transform` is given."""
    rows, count = columns.shape
    size = 2
    while size <= rows:
        half = size // 2
        turn = _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // size, PRIME), half)[:, None]
        parts = columns.reshape(-1, size, count)
        low, high = parts[:, :half], parts[:, half:] * turn % PRIME
        columns = np.concatenate([(low + high) % PRIME, (low - high) % PRIME], axis=1).reshape(rows, count)
        size *= 2
    return columns * pow(rows, PRIME - 2, PRIME) % PRIME


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int):
    """Starts of blocks and distances, ``nearest`` to ``farthest``, at which they seem to occur again.

    ``words`` are numbers.  All places where the block occurs are among them.
    """
    size, distances = 4 * block, np.arange(nearest, farthest + 1)
    padded = np.append(words, np.full(size + farthest, words.max() + 1))
    squares = np.append(0, np.cumsum(padded * padded % PRIME))
    for i in range(0, len(starts), max(1, AT_ONCE // size)):
        at = starts[i : i + max(1, AT_ONCE // size)]
        reversed_blocks = np.zeros((size, len(at)), np.int64)
        reversed_blocks[:block] = padded[at + np.arange(block)[::-1, None]]
        windows = np.zeros((size, len(at)), np.int64)
        reach = len(distances) + block - 1
        windows[:reach] = padded[at + nearest + np.arange(reach)[:, None]]
        products = transform_back(transform(reversed_blocks) * transform(windows) % PRIME)
        there = at + distances[:, None]
        own = squares[at + block] - squares[at]
        sums = own + squares[there + block] - squares[there] - 2 * products[block - 1 : reach]
        distance, which = np.nonzero(sums % PRIME == 0)
        yield at[which], distances[distance]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common prefix."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done += step
        step *= 4
    return len(a)


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by start and period.

    A run is a stretch of at least ``shortest`` words and two periods that no neighbouring word
    extends; its period is the smallest it has.  ``words`` are numbers from 0, equal for equal words.
    """
    n = len(words)
    if n < shortest:
        return []
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    again = np.full(n - 1, n)  # distance to the next place where a word and its successor stand
    repeated = np.flatnonzero(pairs[order[1:]] == pairs[order[:-1]])
    again[order[repeated]] = order[repeated + 1] - order[repeated]
    found: dict[tuple[int, int], int] = {}
    until, period = np.zeros(n, np.int64), np.ones(n, np.int64)  # a run that each word is in
    block = 2
    while 2 * block - 1 <= n // 2 or block == 2:
        nearest, farthest = (2 * block - 1 if block > 2 else 1), 4 * block - 2
        whole = (n - 1) // block * block
        starts = np.arange(0, whole, block)
        # a block whose pairs of words don't all come again within reach occurs nowhere in its window
        starts = starts[again[:whole].reshape(-1, block)[:, : block - 1].max(axis=1) <= farthest]
        hits = [np.stack(h) for h in occurrences(words, starts, block, nearest, farthest)] if len(starts) else []
        at, distance = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), np.int64)
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        borders = np.flatnonzero(np.diff(distance, prepend=-1, append=-1))
        for first, last in zip(borders[:-1], borders[1:]):
            d, places = int(distance[first]), at[first:last]
            # inside a run, distances of several periods only find the same run again
            places = places[(d % period[places] != 0) | (places + block + d > until[places])]
            reached = -1
            for place in places.tolist():
                if place < reached or place + d >= n:
                    continue
                reached = place + _same(words[place : n - d], words[place + d :])
                if reached < place + block:
                    continue
                start = place - _same(words[:place][::-1], words[d : place + d][::-1])
                end = reached + d
                if end - start >= max(shortest, 2 * d) and (start, end) not in found:
                    found[start, end] = d
                    until[start:end], period[start:end] = end, d
        block *= 2
    return sorted(((start, end - start, d) for (start, end), d in found.items()), key=lambda r: (r[0], r[2]))


def _runs_of(text: str) -> tuple[np.ndarray, str]:
    """The runs of a text, one per row, and the text without what they repeat."""
    words = text.encode().split()
    codes: dict[bytes, int] = {}
    numbers = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    runs = np.array(find_runs(numbers), np.int64).reshape(-1, 3)
    if len(runs):
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
    return runs, b" ".join(words).decode()


def runs_of(text: Column) -> Column:
    """A struct of ``starts``, ``lengths`` and ``periods`` of the runs in ``text``, and the ``collapsed`` text."""

    @F.arrow_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_parts(texts):
                runs, collapsed = zip(*map(_runs_of, part))
                columns = [list_column([r[:, i] for r in runs], "int64") for i in range(3)]
                names = ["starts", "lengths", "periods", "collapsed"]
                yield pa.StructArray.from_arrays([*columns, pa.array(collapsed, pa.string())], names)

    return found(text)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, an array of ``start``, ``length`` and ``period``, and the text ``collapsed``.

    Words are runs without ASCII white space, numbered from 0.  A run is at least 12 words and two
    periods long.  ``collapsed`` keeps the first period of each run and joins words by one space.
    Null and empty texts have no runs and collapse to an empty text.  One row per input row, repeated
    rows included; other columns stay, and columns of the two new names are replaced.
    """
    runs = F.transform(
        F.arrays_zip("_found.starts", "_found.lengths", "_found.periods"),
        lambda r: F.struct(r.starts.alias("start"), r.lengths.alias("length"), r.periods.alias("period")),
    )
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"), runs_of(F.col("text")).alias("_found"))
    return found.select(*kept, runs.alias("runs"), F.col("_found.collapsed").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then that with the smaller period; without a run its
    four columns are null.
    """
    order = F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = with_runs(docs.select("doc_id", "text")).withColumn("_longest", F.array_min(order))
    length, period = -F.col("_longest.shorter"), F.col("_longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
