"""Small tables for the tests of the corpus operators.  All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 3_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts: dict | list, sources: dict | None = None):
    """The table of documents that holds ``texts``; rows are ``(id, text)`` or a dict of them."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    sources = sources or {}
    return spark.createDataFrame([(i, t, None, sources.get(i, "web"), len(t or "")) for i, t in rows], DOCS)


def rows_by_id(df, column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({r[column] for r in rows}) == len(rows)
    return {r[column]: r for r in rows}
