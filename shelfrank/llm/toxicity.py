"""Toxicity of documents and the sentences that cause it, learned from document labels.

Multiple-instance learning: a document is toxic if at least one of its sentences is, yet
only documents are labelled.  Each sentence with a telling word gets a logistic score from
its words and their leading letters; the document's score is the noisy-or of these
sentences and of a small constant, ``1 - product(1 - score)``, and the weights are fitted
through it.  So the same model scores documents and points at the offending sentences,
and a text of harmless sentences scores alike at any length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table

SENTENCE_END = r"[.!?\n]+"
WORD = r"\w+"
BUCKETS = 1 << 20
FEATURES = 3

# At most so many labelled documents are used for fitting.
TRAINING_ROWS = 6_000


def word_features(word: str) -> list[int]:
    """Weight numbers of a word: the word itself, its first four and its first five letters."""
    return [zlib.crc32(name.encode()) % BUCKETS for name in (f"={word}", f"4{word[:4]}", f"5{word[:5]}")]


def sentences(text: str | None) -> list[str]:
    return [s for s in (x.strip() for x in re.split(SENTENCE_END, text or "")) if s]


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _telling(
    owner: np.ndarray, word: np.ndarray, features: np.ndarray, toxic: np.ndarray, least: int, ratio: float
) -> np.ndarray:
    """Which features are in ``least`` toxic documents or more, and ``ratio`` times as common there as elsewhere."""
    bad, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for column in features.T:  # one kind of feature at a time, to save memory
        seen = _distinct(owner.astype(np.int64) * BUCKETS + column[word])
        is_toxic = toxic[seen // BUCKETS] > 0
        bad += np.bincount(seen[is_toxic] % BUCKETS, minlength=BUCKETS)
        good += np.bincount(seen[~is_toxic] % BUCKETS, minlength=BUCKETS)
    n_bad = toxic.sum()
    return (bad >= least) & ((bad + 0.5) / (n_bad + 1) >= ratio * (good + 0.5) / (len(toxic) - n_bad + 1))


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 300, rate: float = 0.1, l2: float = 1e-5) -> SentenceModel:
    """Fit sentence weights to document labels by full-batch gradient steps (Adam).

    Only features that toxic documents show clearly more often get a weight; sentences
    without any take no part.  With no rows or a single class all weights stay zero and
    every text is harmless.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return SentenceModel(np.zeros(BUCKETS, np.float32), -20.0)
    vocabulary: dict[str, int] = {}
    words, lengths, owners = [], [], []
    for row, text in enumerate(texts):
        for sentence in sentences(text.lower() if text else None):
            found = set(re.findall(WORD, sentence))
            words.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in found), np.int32, len(found)))
            lengths.append(len(found))
            owners.append(row)
    owner = np.array(owners, dtype=np.int32)
    word = np.concatenate([*words, np.zeros(0, np.int32)])
    sentence_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    features = np.array([word_features(w) for w in vocabulary], dtype=np.int32).reshape(-1, FEATURES)
    held = _distinct(owner[sentence_of].astype(np.int64) * len(features) + word)
    kept = _telling(held // max(len(features), 1), held % max(len(features), 1), features, toxic, 3, 3.0)
    # every (sentence, feature) pair with a weight to fit
    live = kept[features].any(axis=1)[word]
    pair_sentence = np.repeat(sentence_of[live], FEATURES)
    pair_feature = features[word[live]].ravel()
    numbers = np.flatnonzero(kept)
    used = kept[pair_feature]
    judged, pair_sentence = np.unique(pair_sentence[used], return_inverse=True)
    owner, pair_feature = owner[judged], np.searchsorted(numbers, pair_feature[used])

    theta = np.zeros(len(numbers) + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(pair_sentence, theta[pair_feature], len(owner))
        total = np.bincount(owner, np.logaddexp(0, z), len(toxic)) + np.logaddexp(0, theta[-1])
        pull = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0)
        slope = pull[owner] / (1 + np.exp(-np.clip(z, -50, 50)))
        constant = slope.sum() + pull.sum() / (1 + np.exp(-theta[-1]))
        gradient = np.append(np.bincount(pair_feature, slope[pair_sentence], len(numbers)), constant) / len(toxic)
        gradient[:-1] += l2 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[numbers] = theta[:-1]
    return SentenceModel(weights, float(theta[-1]))


def fit_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SentenceModel:
    """Fit to at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are passed over.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    table = examples.toPandas().sort_values(["doc_id", "toxic"], kind="stable")
    return fit(table["text"].tolist(), table["toxic"].to_numpy())


def judge(text: Column, model: SentenceModel, flag_from: float = 0.5) -> Column:
    """A struct of ``score`` (0 to 1) and ``offending``, the sentences scoring ``flag_from`` or more.

    Null and empty texts have no sentence and get the lowest score.
    """
    weights, bias = model.weights, model.bias
    cut = float(np.log(flag_from / (1 - flag_from)))

    class WordScores(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > 1_000_000:
                self.clear()
            score = self[word] = float(weights[word_features(word)].sum())
            return score

    @F.pandas_udf("score double, offending array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo, words = WordScores(), re.compile(WORD).findall
        for texts in batches:
            scores, offending = [], []
            for text in texts:
                found = []
                for sentence in sentences(text):
                    told = [memo[w] for w in set(words(sentence.lower()))]
                    if any(told):
                        found.append((bias + sum(told), sentence))
                z = np.array([bias, *(x for x, _ in found)])
                scores.append(-np.expm1(-np.logaddexp(0, z).sum()))
                offending.append([s for x, s in found if x >= cut])
            yield pd.DataFrame({"score": np.array(scores, dtype=float), "offending": offending})

    return scored(text)


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from a score of 0.5) and ``offending``.

    One row per input row; other columns stay, and columns of the new names are replaced.
    """
    judged = docs.withColumn("_judged", judge(F.col("text"), model))
    return (
        judged.withColumn("score", F.col("_judged.score"))
        .withColumn("offending", F.col("_judged.offending"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("_judged")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of all, by the CRC-32 of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted to labels that are not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_documents(docs, fit_documents(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")
