import random
from collections import Counter

import pytest
from made_up import documents, prose

from shelfrank.llm import mixing


def targets_by_hand(sizes, repeats=3, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    limit, full, left = {s: repeats * sizes[s] for s in names}, {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = {s: limit[s] for s in rest if share[s] >= limit[s]}
        if not over:
            return full | share
        full |= over
        if len(full) == len(names):
            return full


def uneven(spark):
    rng = random.Random(2)
    texts = {i: prose(rng, rng.randrange(1, 60)) for i in range(3_000)} | {4_000: None, 4_001: "", 4_002: "a\x0bb c"}
    pick = lambda i: "hot" if i % 3 else rng.choice(["a", "b", "", "é", "zz", None, "tiny" if i < 60 else "a"])
    return texts, documents(spark, texts, {i: pick(i) for i in texts}).cache()


def test_sources_come_near_their_targets(spark):
    texts, docs = uneven(spark)
    sizes = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    rows = mixing.mix(sizes).collect()
    assert len(rows) == len(texts)
    assert next(r.size for r in rows if r.doc_id == 4_002) == 2
    total, taken = Counter(), Counter()
    for r in rows:
        total[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = targets_by_hand(total)
    for r in rows:
        assert r.source_size == total[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in total)
    again = {r.doc_id: r.taken for r in mixing.mix(sizes.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mixed_documents_interleave_the_sources(spark):
    _, docs = uneven(spark)
    mixed = mixing.mixed_documents(docs.withColumnRenamed("lang", "_id")).collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len((r.text or "").split())
    half = Counter()
    for r in mixed[: len(mixed) // 2]:
        half[r.source] += len((r.text or "").split())
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3
    big = [s for s in words if words[s] > 2_000]
    assert len(big) > 2
    assert all(0.35 < half[s] / words[s] < 0.65 for s in big)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(None, "a b"), (3, "a"), (3, "a")]])
def test_odd_tables(spark, rows):
    docs = documents(spark, rows)
    sizes = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    assert mixing.mix(sizes).count() == len(rows)
    assert mixing.mixed_documents(docs).count() == len(rows)
