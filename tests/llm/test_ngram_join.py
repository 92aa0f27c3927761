import random
import re
from collections import defaultdict

import pytest
from made_up import documents, prose, rows_by_id

from shelfrank.llm import components, ngram_join


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def changed(rng, text, count):
    words = text.split(" ")
    for _ in range(count):
        words[rng.randrange(len(words))] = f"c{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies(rng):
    texts = {}
    for length in (1, 3, 5, 6, 9, 30, 120, 800):
        for _ in range(6):
            text = prose(rng, length)
            for _ in range(6):  # chains of copies, around the similarity of 0.8
                texts[len(texts)] = text
                text = changed(rng, text, rng.choice([0, 1, max(1, length // 45), max(1, length // 60)]))
    return texts | {9_001: None, 9_002: "", 9_003: " \n", 9_004: "A b", 9_005: "a B", 9_006: "É x", 9_007: "é x"}


def test_groups_equal_those_of_all_pairs(spark):
    texts = near_copies(random.Random(8))
    expected = groups_by_hand(texts)
    found = rows_by_id(ngram_join.similar_texts(documents(spark, texts).repartition(5)))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
    assert 50 < len({c for _, c in expected.values()}) < len(texts) - 50


def test_large_groups_are_split_and_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 40)
    rng = random.Random(9)
    base = prose(rng, 200)
    texts = {i: changed(rng, base, 2) for i in range(300)} | {i: changed(rng, base, 12) for i in range(300, 500)}
    texts |= {i: base for i in range(500, 700)} | {i: base[:300] + " " + prose(rng, 150) for i in range(700, 800)}
    found = rows_by_id(ngram_join.similar_texts(documents(spark, texts)))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == groups_by_hand(texts)


def test_a_passage_in_many_unlike_texts(spark, monkeypatch):
    """Unlike texts don't meet under what all of them quote, but texts of little else do, and no link is lost."""
    monkeypatch.setattr(ngram_join, "TILE", 40)
    rng = random.Random(10)
    passage = prose(rng, 60)
    texts = {i: f"{prose(rng, 100)} {passage} {prose(rng, 100)}" for i in range(600)}
    texts |= {1_000 + i: changed(rng, texts[i], 2) for i in range(0, 600, 5)}
    texts |= {2_000 + i: f"{passage} {prose(rng, rng.randrange(1, 30))}" for i in range(80)}
    docs = documents(spark, texts)
    found = rows_by_id(ngram_join.similar_texts(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == groups_by_hand(texts)
    visits = {}
    for size in (300, 600):
        sketched = ngram_join.sketches(docs.where(docs.doc_id < size))
        visits[size] = ngram_join.meetings(sketched).count()
    assert visits[600] <= 2.5 * visits[300] + 60


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, None)], [(1, "a b"), (1, "c d"), (2, "C D")]])
def test_odd_tables(spark, rows):
    found = ngram_join.similar_texts(documents(spark, rows)).collect()
    assert len(found) == sum(i is not None for i, _ in rows)
    assert {r.component_id for r in found} <= {1}


def test_components(spark):
    rng = random.Random(10)
    links = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(300), 100 + rng.randrange(300)) for _ in range(180)]
    links += [(1_000, i) for i in range(1_001, 1_500)] + [(7_000, 7_000)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    expected, seen = {}, set()
    for start in sorted(near):
        stack = [] if start in seen else [start]
        while stack:
            node = stack.pop()
            if node not in seen:
                seen.add(node)
                expected[node] = start
                stack += near[node]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n != c}
