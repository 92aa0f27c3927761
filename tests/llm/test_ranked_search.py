import math
import random
import re
from collections import Counter

import pytest
from made_up import documents

from shelfrank.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, queries, best=10):
    """Every document scored for every query."""
    found = [(i, Counter(TERM.findall(lowered(text)))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in found)
    length = sum(sum(c.values()) for _, c in found)
    held = Counter(t for _, c in found for t in c)
    out = []
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(TERM.findall(lowered(text)))
    for item, terms in asked.items():
        scores = []
        for i, counts in found:
            score = 0
            for t in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                m = 100 - 90 + 90 * sum(counts.values()) * n_docs // length
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        scores.sort()
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(scores[:best], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    words = ["The", "émile", "漢字", "x1", "É", "a", "İ"] + [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(size):
        return "".join(w + rng.choice([" ", "-", ", ", "\n", "\x7f"]) for w in rng.choices(words, weights, k=size))

    docs = [(i, text(rng.randrange(120))) for i in range(700)]
    docs += [(i + 1_000, docs[i % 7][1]) for i in range(40)]  # ties
    docs += [(2_000, None), (2_001, ""), (2_002, " .,;"), (2_003, text(30_000)), (None, docs[3][1]), (5, docs[5][1])]
    queries = [(i, text(rng.randrange(1, 25))) for i in range(40)] + [(7, "w9 w8"), (None, "w5 w6"), (50, None), (51, "unheard"), (52, "")]
    return docs, queries


@pytest.mark.parametrize("width", [1, 16, ranked_search.WIDTH])
def test_same_lists_as_brute_force(spark, corpus, width):
    docs, queries = corpus
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(documents(spark, docs).repartition(5), items, width=width)
    assert Counter(map(tuple, found.collect())) == brute_force(docs, queries)


def test_queries_in_several_blocks(spark, corpus, monkeypatch):
    docs, queries = corpus
    blocks = ranked_search.query_blocks
    monkeypatch.setattr(ranked_search, "query_blocks", lambda queries: blocks(queries, most=200))
    items = spark.createDataFrame(queries[:30], "item_id long, text string")
    assert Counter(map(tuple, ranked_search.search(documents(spark, docs), items, 3).collect())) == brute_force(docs, queries[:30], 3)


def test_few_documents_are_scored(spark):
    """Most bounds stay below the list's last score, so most documents are never scored."""
    import numpy as np

    rng = random.Random(1)
    vocabulary = {f"w{i}".encode(): i for i in range(500)}
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(50)) for _ in range(2_000)]
    impacts = ranked_search.Impacts(texts, vocabulary, np.full(500, 3_000), 2_000, 100_000)
    coordinate = np.arange(500) % 256
    terms = np.arange(20)
    asked = np.isin(np.arange(500), terms)
    bounds = impacts.sketches(coordinate, 256)[coordinate[terms]].sum(axis=0)
    scores = impacts.scores(np.arange(2_000), asked)
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores)[-10]).sum() < 600


def test_odd_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(documents(spark, []), items).count() == 0
    assert ranked_search.search(documents(spark, {1: None}), items).count() == 0
    assert ranked_search.search(documents(spark, {1: "a"}), items.limit(0)).count() == 0
    clash = documents(spark, {1: "a"}).withColumnsRenamed({"lang": "query", "source": "score", "n_chars": "rank"})
    assert ranked_search.search(clash, items.withColumn("texts", items.text)).count() == 1
