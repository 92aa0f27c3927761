import random

import numpy as np
from comparing import data_dir
from made_up import documents, prose, rows_by_id
from pyspark.sql import functions as F

from shelfrank.llm import toxicity
from shelfrank.llm.tables import corpus_table


def examples(rng, count):
    """Documents of harmless sentences; every third also has one with a made-up bad word."""
    texts, toxic = {}, {}
    for i in range(count):
        said = [prose(rng, 8, 300) + "." for _ in range(rng.randrange(1, 12))]
        toxic[i] = int(i % 3 == 0)
        if toxic[i]:
            said.insert(rng.randrange(len(said) + 1), f"{prose(rng, 3, 300)} {rng.choice(['grobble', 'snarfing'])} you!")
        texts[i] = " ".join(said)
    return texts, toxic


def test_finds_the_offending_sentence(spark):
    texts, toxic = examples(random.Random(7), 900)
    texts |= {1_000: None, 1_001: "", 1_002: "...!", 1_003: "fine. " * 50_000}
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 5] + [(None, 1), (4, None)], "doc_id long, toxic int")
    scored = rows_by_id(toxicity.score_documents(docs, toxicity.fit_documents(docs, labels)))
    assert scored.keys() == texts.keys()
    held_out = [i for i in toxic if i % 5 == 0]
    assert np.mean([scored[i].predicted == toxic[i] for i in held_out]) > 0.97
    for i in held_out:
        if toxic[i] and scored[i].predicted:
            assert all("grobble" in s or "snarfing" in s for s in scored[i].offending)
    assert all(scored[i].score < 0.5 for i in (1_000, 1_001, 1_002, 1_003))


def test_no_or_one_sided_labels_judge_nothing_toxic(spark):
    docs = documents(spark, {1: "a b", 2: None})
    for labels in ([], [(1, 1)]):
        model = toxicity.fit_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.predicted for r in toxicity.score_documents(docs, model).collect()} == {0}
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


def test_ranks_held_out_documents_well(spark):
    folder = data_dir("sf0.1")
    scored = toxicity.document_toxicity_query(spark, folder).join(corpus_table(spark, folder, "labels"), "doc_id")
    rows = scored.where("held_out and toxic is not null").select("score", "predicted", F.col("toxic").alias("y")).toPandas()
    order = rows["score"].rank()
    bad, good = (rows["y"] == 1).sum(), (rows["y"] == 0).sum()
    auc = (order[rows["y"] == 1].sum() - bad * (bad + 1) / 2) / (bad * good)
    assert auc > 0.95, auc
    assert (rows["predicted"] == rows["y"]).mean() > 0.95
