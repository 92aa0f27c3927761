import random

from made_up import documents, rows_by_id
from pyspark.sql import functions as F

from shelfrank.llm import spot_signatures as spots


def chains_by_hand(text):
    """Pairs of content words that follow an anchor, for texts of plain lower-case words."""
    words, found = text.split(), set()
    for i, word in enumerate(words):
        rest = [w for w in words[i + 1 :] if w not in spots.ANCHORS][:2]
        if word in spots.ANCHORS and len(rest) == 2:
            found.add(" ".join(rest))
    return found


def test_signatures_are_the_chains_after_anchors(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["the", "of", "und", *"abcdefghij"], k=rng.randrange(5, 60))) for i in range(200)}
    signed = rows_by_id(documents(spark, texts).select("doc_id", F.size(spots.signatures(F.col("text"))).alias("n")))
    for i, text in texts.items():
        assert signed[i].n == max(1, len(chains_by_hand(text))), text


def test_likeness_is_the_jaccard_similarity(spark):
    rng = random.Random(5)
    words = [f"x{i}" for i in range(50)]
    text = " ".join(f"the {rng.choice(words)} {rng.choice(words)}" for _ in range(200))
    pairs = [(text, text), (text, text[: len(text) // 2]), (text, "a menu"), ("", None), (None, "x"), ("", "the")]
    rows = spark.createDataFrame(list(enumerate(pairs)), "i int, p struct<a: string, b: string>").select(
        "i", spots.likeness(spots.signatures(F.col("p.a")), spots.signatures(F.col("p.b"))).alias("near")
    )
    near = {r.i: r.near for r in rows.collect()}
    a, b = chains_by_hand(pairs[1][0]), chains_by_hand(pairs[1][1])
    assert near[0] == near[3] == 1 and near[2] == near[4] == near[5] == 0
    assert abs(near[1] - len(a & b) / len(a | b)) < 0.02
