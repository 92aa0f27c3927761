"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Forced-boundary splitting: two neighbouring bytes that stand side by side inside no
vocabulary token can never be merged, so the text may be cut between them.  White space
is such a boundary everywhere, and further ones lie inside words.  What lies between white
space is cut at these and encoded piece by piece, once per task for each distinct fragment,
and the ids are concatenated.
The result is the same as encoding the text in one piece, while the work and memory per
call are bounded by the fragment rather than by the text.

Ids are packed as little-endian unsigned 32-bit integers, the layout of training shards.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Fragments remembered per task.  When there are more, only those of the texts at hand stay,
# which changes no result.
MEMO_SIZE = 500_000


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class FragmentEncoder:
    """Encodes texts fragment by fragment and remembers the packed ids of each fragment."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task keeps to its own core
        import tokenizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.whole = tokenizers.Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        bpe = tokenizers.models.BPE
        self.inner = tokenizers.Tokenizer(bpe(vocab=vocab, merges=merges))  # for pieces that don't end a word
        self.last = tokenizers.Tokenizer(bpe(vocab=vocab, merges=merges, end_of_word_suffix=suffix))
        plain = (t.removesuffix(suffix) for t in vocab)
        self.neighbours = {t[i : i + 2] for t in plain for i in range(len(t) - 1)}
        self.known: dict[str, bytes] = {"": b""}

    def _inside(self, fragment: str) -> list[int]:
        """Ids of a fragment, cut further at the boundaries inside its words."""
        ids: list[int] = []
        for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(fragment)):
            start = 0
            for i in range(1, len(word)):
                if word[i - 1 : i + 1] not in self.neighbours:
                    ids += self.inner.encode(word[start:i]).ids
                    start = i
            ids += self.last.encode(word[start:]).ids
        return ids

    def _learn(self, fragments: list[str]) -> None:
        for f in fragments:  # the tokenizer itself finds special tokens, which it takes whole
            special = any(s in f for s in self.special)
            self.known[f] = pack(self.whole.encode(f, add_special_tokens=False).ids if special else self._inside(f))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            fragments = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            out.append(fragments)
        needed = set().union(*out)
        if len(self.known) > MEMO_SIZE:
            self.known = {f: self.known[f] for f in needed & self.known.keys()}
        self._learn(list(needed - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, fragments)) for fragments in out]


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encoded(encoder: FragmentEncoder, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Packed ids of the texts, some hundred at a time, so that few wait in memory."""
    for texts in batches:
        for i in range(0, len(texts), 500):
            yield pd.Series(encoder.encode(texts[i : i + 500]), dtype=object)


def _decoder(path: str) -> Callable[[bytes | None], str]:
    """A function from packed ids to text, as the tokenizer file defines it."""
    import numpy as np
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    if tokenizer.decoder is None:  # then decoding joins the tokens with spaces
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        tokens = [tokenizer.id_to_token(i) or "" for i in range(size)]
        return lambda packed: " ".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))
    return lambda packed: tokenizer.decode(np.frombuffer(packed or b"", "<u4").tolist(), skip_special_tokens=False)


def encode(text: Column, path: str) -> Column:
    """Packed token ids of ``text`` (binary).  Null and empty texts give no ids."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _encoded(FragmentEncoder(path), batches)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Text of packed token ids, special tokens included."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = _decoder(path)
        for packed in batches:
            yield packed.map(read)

    return text(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct of ``ids``, as :func:`encode` gives them, and ``decoded``, in one pass over the texts."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        read = _decoder(path)
        for ids in _encoded(FragmentEncoder(path), batches):
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(read)})

    return both(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` (packed) and ``n_tokens``.

    One row per input row, repeated rows included; other columns stay, and columns of
    the two new names are replaced.
    """
    return docs.withColumn("ids", encode(F.col("text"), path)).withColumn(
        "n_tokens", (F.length("ids") / 4).cast("long")
    )


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for each document."""
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("coded")).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; its token count and both digests."""
    return token_report(corpus_table(spark, data_dir, "documents"), tokenizer_path())
