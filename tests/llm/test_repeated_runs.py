import hashlib
import random

import numpy as np
import pytest
from made_up import documents, rows_by_id

from shelfrank.llm import repeated_runs as rr


def brute_runs(words, shortest=12):
    """For each period, the stretches on which words that far apart are equal."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i - start + q >= max(shortest, 2 * q):
                    found.setdefault((start, i + q), q)  # smaller periods come first
                start = i + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, n):
    """Numbers with copies of earlier stretches, some of them many times over."""
    out = []
    while len(out) < n:
        if out and rng.random() < 0.5:
            size = rng.randrange(1, min(len(out), 60) + 1)
            out += out[-size:] * rng.randrange(1, 5)
        out += [rng.randrange(rng.choice([2, 5, 500])) for _ in range(rng.randrange(1, 30))]
    return out[:n]


def test_same_runs_as_brute_force():
    rng = random.Random(11)
    cases = [repetitive(rng, rng.randrange(400)) for _ in range(400)]
    cases += [[0] * n for n in (11, 12, 13, 300)] + [[0, 1] * 6, [0, 1, 2, 3, 4, 5] * 2, list(range(150)) * 2, [1, 0] * 99 + [0]]
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert sum(len(brute_runs(c)) for c in cases) > 1_000
    for case in [*cases, fibonacci[-1]]:
        assert rr.find_runs(np.array(case, np.int64)) == brute_runs(case), case


def test_transform_multiplies_exactly():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, rr.PRIME, (2, 16, 3))
    a[8:], b[8:] = 0, 0
    product = rr.transform_back(rr.transform(a) * rr.transform(b) % rr.PRIME)
    for column in range(3):
        for i in range(16):
            assert product[i, column] == sum(int(a[j, column]) * int(b[i - j, column]) for j in range(i + 1)) % rr.PRIME


@pytest.mark.parametrize("period", [1, 2, 7, 12_345])
def test_long_texts(period):
    rng = random.Random(period)
    words = np.array([rng.randrange(9_000) for _ in range(20_000)] + list(range(10_000, 10_000 + period)) * (60_000 // period))
    assert (20_000, 60_000 // period * period, period) in rr.find_runs(words)


def test_documents_and_report(spark):
    rng = random.Random(4)
    texts = {i: "\t ".join(f"w{x}é" for x in repetitive(rng, rng.randrange(200))) for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "a\xa0b " * 40, 104: "one two three " * 4 + "end"}
    docs = documents(spark, texts)
    found = rows_by_id(rr.with_runs(docs.withColumnRenamed("lang", "Runs").withColumnRenamed("n_chars", "_found")))
    report = rows_by_id(rr.run_report(docs))
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        collapsed = b" ".join(w for j, w in enumerate(words) if j not in dropped)
        assert found[i].collapsed == collapsed.decode()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        assert report[i].asDict() == {
            "doc_id": i, "n_runs": len(runs),
            "start": best and best[0], "length": best and best[1], "period": best and best[2],
            "exponent_milli": best and 1000 * best[1] // best[2],
            "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(),
            "collapsed_sha256": hashlib.sha256(collapsed).hexdigest(),
        }
    assert found[104].collapsed == "one two three end"


def test_odd_tables(spark):
    assert rr.with_runs(documents(spark, [])).count() == 0
    twice = rr.with_runs(documents(spark, [(None, "a"), (1, "a"), (1, "a")]))
    assert twice.count() == 3 and twice.columns == ["doc_id", "text", "lang", "source", "n_chars", "runs", "collapsed"]
