"""Ranked search: the best-scoring documents for each of many short queries.

Every document is folded into a sketch of fixed width: each of its terms adds its impact, what it
would give to a score, to the coordinate that the term hashes to, where only the largest one stays.
Looking up a query's terms in the sketches bounds the scores of all documents at once from above.
Documents are then scored exactly from the highest bound down, until no bound reaches the score
of the last document in the query's list.  So the lists are exact, whatever the sketches' width.

Texts stay where they are: each task reads its documents once, keeps the best of them for each
query, and only these short lists are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrow_texts import text_parts
from shelfrank.llm.tables import corpus_table

# Length of the lists.
BEST = 10

# Coordinates of a sketch.
WIDTH = 1_024

# Documents whose sketches a task holds at once.
SKETCHED = 2_000

# Documents scored between two looks at the bounds.
RESCORED = 32

# Terms of the queries that are searched for in one pass over the documents.
TERMS_AT_ONCE = 500_000

# Terms consist of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

# What the statistics of the whole collection are filed under, next to the terms' numbers.
DOCUMENTS, LENGTH = -1, -2

# An id that sorts after all others, for documents without one.
LAST = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def query_blocks(queries: Iterable, most: int = TERMS_AT_ONCE) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Ids and distinct terms of queries, in blocks that hold up to about ``most`` terms."""
    block, size = [], 0
    for query in queries:
        found = sorted({t for text in query.texts for t in terms(text)})
        if found:
            block.append((query.item_id, found))
            size += len(found)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """In how many documents each known term is, by the term's number, next to the number of documents
    that have terms and the number of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                documents += bool(found)
                length += len(found)
                held[[vocabulary[t] for t in vocabulary.keys() & found]] += 1
        known = np.flatnonzero(held)
        columns = [np.append(known, [DOCUMENTS, LENGTH]), np.append(held[known], [documents, length])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "count"])

    counts = docs.select("text").mapInArrow(count, "term long, count long")
    return dict(counts.groupBy("term").agg(F.sum("count")).collect())


class Impacts:
    """What the known terms of some documents give to scores, sorted by document."""

    def __init__(self, texts: list[str], vocabulary: dict[bytes, int], weights: np.ndarray, documents: int, length: int):
        found, sizes, known = [], [], []
        for text in texts:
            words = terms(text)
            codes = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            codes = codes[codes >= 0]
            found.append(codes)
            sizes.append(len(words))
            known.append(len(codes))
        place = np.repeat(np.arange(len(texts)), known) * len(weights) + np.concatenate(found)
        place, times = np.unique(place, return_counts=True)
        self.document, self.term = np.divmod(place, len(weights))
        damping = 10 + 90 * np.array(sizes, np.int64) * documents // length
        self.value = weights[self.term] * (1_000_000_000 * times // (1_000 * times + 8 * damping[self.document]))
        self.starts = np.searchsorted(self.document, np.arange(len(texts) + 1))

    def sketches(self, coordinate: np.ndarray, width: int) -> np.ndarray:
        """The largest impact at each coordinate (rows) of each document (columns)."""
        out = np.zeros((width, len(self.starts) - 1), np.int64)
        upwards = np.argsort(self.value, kind="stable")  # the last value written to a place stays
        out[coordinate[self.term[upwards]], self.document[upwards]] = self.value[upwards]
        return out

    def scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of ``documents``; ``asked`` marks the query's terms."""
        counts = self.starts[documents + 1] - self.starts[documents]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1]) + np.repeat(self.starts[documents] - (ends - counts), counts)
        total = np.append(0, np.cumsum(self.value[places] * asked[self.term[places]]))
        return total[ends] - total[ends - counts]


class BestList:
    """The best documents so far for one query, equal scores by id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document with a smaller score has no place in the list."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]


def _best_of_block(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], best: int, width: int) -> DataFrame:
    """The best documents of each task for each query, as ``query`` (its place in the block), ``doc_id`` and ``score``."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in queries for t in found}))}
    counts = term_statistics(docs, vocabulary)
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    coordinate = np.array([crc32(t) % width for t in vocabulary], np.int64)
    asked_terms = [np.array([vocabulary[t] for t in found]) for _, found in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [BestList(best) for _ in asked_terms]
        asked = np.zeros(len(weights), bool)
        for batch in batches:
            for i in range(0, len(batch), SKETCHED):
                part = batch.slice(i, SKETCHED)
                ids, done = part.column(0).fill_null(LAST).to_numpy(), 0
                for texts in text_parts(part.column(1)):
                    own = ids[done : done + len(texts)]
                    done += len(texts)
                    impacts = Impacts(texts, vocabulary, weights, documents, max(length, 1))
                    sketches = impacts.sketches(coordinate, width)
                    for found, known in zip(lists, asked_terms):
                        bounds = sketches[coordinate[known]].sum(axis=0)
                        hopeful = np.flatnonzero(bounds >= found.least())
                        hopeful = hopeful[np.argsort(-bounds[hopeful], kind="stable")]
                        asked[known] = True
                        for j in range(0, len(hopeful), RESCORED):
                            if bounds[hopeful[j]] < found.least():
                                break
                            some = hopeful[j : j + RESCORED]
                            found.add(own[some], impacts.scores(some, asked))
                        asked[known] = False
        rows = [np.repeat(np.arange(len(lists)), [len(b.ids) for b in lists])]
        rows += [np.concatenate([b.ids for b in lists]), np.concatenate([b.scores for b in lists])]
        query, ids, scores = map(pa.array, rows)
        yield pa.RecordBatch.from_arrays([query, ids, scores], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, width: int = WIDTH) -> DataFrame:
    """For each query of ``queries`` (``item_id``, ``text``) the ``best`` documents of ``docs`` (``doc_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of documents with a score above 0;
    equal scores by id, documents without one last.  Rows of ``queries`` with the same id are one
    query with the terms of all; null is an id too.  Every row of ``docs`` is a document, repeated
    rows included.  Queries or documents without terms have no place in the result.

    The queries reach the tasks in blocks of a bounded number of terms, each with its own pass over
    the documents.
    """
    spark = docs.sparkSession
    grouped = queries.groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(grouped.toLocalIterator()):
        found = _best_of_block(docs, block, best, width)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query long, item_id long")
        result = result.union(ranked.join(F.broadcast(names), "query").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(int(LAST))).alias("doc_id"), "score"
        ))
    return result


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
