"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A SentencePiece model normalises a text before it looks for pieces: a compiled character map
replaces the longest prefix it knows at each place, spaces become marks, and a mark may be put
in front.  Here the normalisation is done first and records which characters of the source each
normalised character comes from.  The library then finds the pieces of the normalised text, with
its own normalisation switched off, and the record takes every piece back to a byte span of the
source.  Ids are the same as the library gives for the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.arrow_texts import list_column, text_parts
from shelfrank.llm.tables import corpus_table

MODEL_FILE = "piece_bpe_32k.model"

SPACE_MARK = "▁"

# Field numbers of the model file: its pieces and the normaliser's specification.
PIECE, NORMALIZER = 1, 3
PIECE_TEXT, PIECE_KIND = 1, 3
CHARACTER_MAP, ADD_PREFIX, DROP_EXTRA_SPACES, MARK_SPACES = 2, 3, 4, 5
USER_DEFINED = 4

# A specification that leaves texts as they are.  Appended to a model file, its fields
# replace those of the file's own specification.
NO_NORMALIZER = bytes([NORMALIZER << 3 | 2, 8, CHARACTER_MAP << 3 | 2, 0, ADD_PREFIX << 3, 0,
                       DROP_EXTRA_SPACES << 3, 0, MARK_SPACES << 3, 0])


def model_path(name: str = MODEL_FILE) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """A compiled character map: what replaces the longest prefix it knows.

    The map is a double-array trie of 32-bit units, with its size in bytes in front, and then the
    replacements, each ended by a zero byte.  A unit holds the label that leads to it, the offset
    of its children, and whether a key ends there, whose value is then the child of label 0.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.labels = (units & 0x800000FF).tolist()
        self.offsets = ((units >> 10) << ((units & 512) >> 6)).tolist()
        self.ends = (units >> 8 & 1).tolist()
        self.values = (units & 0x7FFFFFFF).tolist()
        self.texts = compiled[4 + size :]

    def first_bytes(self) -> list[int]:
        """Bytes that some known prefix begins with."""
        root = self.offsets[0] if self.labels else 0
        return [b for b in range(1, 256) if root ^ b < len(self.labels) and self.labels[root ^ b] == b]

    def longest(self, text: str, at: int) -> tuple[int, str] | None:
        """Length in characters, and replacement, of the longest known prefix of ``text`` from ``at`` on."""
        node, found = self.offsets[0], None
        for end in range(at, len(text)):
            for byte in text[end].encode():
                node ^= byte
                if node >= len(self.labels) or self.labels[node] != byte:
                    return found
                ended, node = self.ends[node], node ^ self.offsets[node]
            if ended:
                start = self.values[node]
                found = end + 1 - at, self.texts[start : self.texts.index(b"\0", start)].decode()
        return found


class Normalizer:
    """Normalises texts as a model's specification says, and tells where each character comes from."""

    def __init__(self, model: bytes):
        flags, compiled, fixed = {ADD_PREFIX: 1, DROP_EXTRA_SPACES: 1, MARK_SPACES: 1}, b"", []
        for field, value in message_fields(model):
            if field == NORMALIZER:
                spec = dict(message_fields(value))
                compiled = spec.get(CHARACTER_MAP, compiled)
                flags |= {f: spec[f] for f in flags if f in spec}
            elif field == PIECE:
                piece = dict(message_fields(value))
                if piece.get(PIECE_KIND) == USER_DEFINED:
                    fixed.append(piece[PIECE_TEXT].decode())
        self.add_prefix, self.drop_extra, self.mark = (bool(v) for v in flags.values())
        self.map = CharacterMap(compiled)
        first = self.map.first_bytes()
        begins = "".join(re.escape(chr(b)) for b in first if b < 128) + "\x80-\U0010ffff" * any(b > 127 for b in first)
        # places to look at: pieces that are never changed, the longest first, and what a known prefix may begin with
        places = [re.escape(f) for f in sorted(fixed, key=len, reverse=True)] + [f"([{begins}])"] * bool(begins)
        self.places = re.compile("|".join(places)) if places else None

    def _mapped(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text with the longest known prefix replaced at each place."""
        parts, starts, ends, done = [], [], [], 0

        def keep(until: int) -> None:
            parts.append(text[done:until])
            starts.append(np.arange(done, until))
            ends.append(np.arange(done + 1, until + 1))

        at = 0
        while self.places and (hit := self.places.search(text, at)):
            at = hit.end()
            known = self.map.longest(text, hit.start()) if hit.lastindex else None
            if known:
                size, new = known
                keep(hit.start())
                parts.append(new)
                starts.append(np.full(len(new), hit.start()))
                ends.append(np.full(len(new), hit.start() + size))
                at = done = hit.start() + size
        keep(len(text))
        return "".join(parts), np.concatenate(starts), np.concatenate(ends)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text and, for each of its characters, start and end in ``text``, in characters."""
        new, starts, ends = self._mapped(text)
        if self.drop_extra:
            space = np.frombuffer(new.encode("utf-32-le"), "<u4") == ord(" ")
            kept = ~(space & np.append(True, space[:-1])) if len(space) else space
            words = np.flatnonzero(~space)
            kept[words[-1] + 1 if len(words) else 0 :] = False
            new, starts, ends = re.sub(" +", " ", new.strip(" ")), starts[kept], ends[kept]
        if new and self.add_prefix:
            new, starts, ends = " " + new, np.append(starts[0], starts), np.append(starts[0], ends)
        return new.replace(" ", SPACE_MARK) if self.mark else new, starts, ends


class PieceEncoder:
    """Finds the ids of a text and the byte span of each."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as f:
            model = f.read()
        self.normalize = Normalizer(model)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + NO_NORMALIZER)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.length = np.array([len(n) for n in names])
        self.follows = np.zeros(len(names), bool)  # bytes that continue a character spelled in bytes
        for i, name in enumerate(names):
            if self.pieces.is_byte(i):
                self.follows[i] = 0x80 <= int(name[1:-1], 16) < 0xC0
                self.length[i] = not self.follows[i]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each the start and end of its characters in the UTF-8 bytes of ``text``.

        The mark put in front of a text has no bytes.  The pieces of a character that is spelled
        in bytes all have the span of the character.
        """
        new, starts, ends = self.normalize(text)
        ids = np.array(self.pieces.encode(new), np.int32)
        if not len(ids):
            return ids, ids, ids
        length = self.length[ids]
        if (ids == self.pieces.unk_id()).any():  # one such id may stand for several characters
            length = np.array([len(p) for p in self.pieces.encode(new, out_type=str)])
        until = np.cumsum(length)
        if until[-1] != len(new):
            raise ValueError(f"pieces cover {until[-1]} of {len(new)} characters")
        first = until - np.maximum(length, 1)
        raw = np.frombuffer(text.encode(), np.uint8)
        byte = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        return ids, byte[starts[first]].astype(np.int32), byte[ends[until - 1]].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.whole.decode(ids)


def encode(text: Column, path: str, decoded: bool = False) -> Column:
    """A struct of ``ids``, ``starts`` and ``ends`` (byte spans) of ``text``; with ``decoded``, also the text
    that the ids give back, made in the same pass.

    Null and empty texts give empty arrays, and an empty text back.
    """
    kind = "ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decoded

    @F.arrow_udf(kind)
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(path)
        for texts in batches:
            for part in text_parts(texts):
                found = [encoder.encode(t) for t in part]
                columns = [list_column(c, "int32") for c in zip(*found)]
                names = ["ids", "starts", "ends"]
                if decoded:
                    columns.append(pa.array([encoder.decode(ids.tolist()) for ids, _, _ in found], pa.string()))
                    names.append("decoded")
                yield pa.StructArray.from_arrays(columns, names)

    return coded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array of ids; null and no ids give an empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(path)
        for arrays in batches:
            yield pa.array([encoder.decode(a.as_py() or []) for a in arrays], pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``pieces``, an array of ``ids``, ``starts`` and ``ends``: each piece's id and byte span.

    One row per input row, repeated rows and rows without an id included.  Other columns stay; a
    column named ``pieces`` is replaced.
    """
    coded = docs.withColumn("pieces", encode(F.col("text"), path))
    return coded.withColumn("pieces", F.arrays_zip("pieces.ids", "pieces.starts", "pieces.ends"))


def piece_report(docs: DataFrame, path: str) -> DataFrame:
    """Number of pieces, digests of the ids and of the decoded text, and how many bytes of the text
    the pieces reach, for each document.  Texts are treated as in :func:`encode_documents`."""
    coded = docs.select("doc_id", encode(F.col("text"), path, decoded=True).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("coded.ends", F.lit(-1)), F.lit(0)).cast("long").alias("bytes_reached"),
    )


def piece_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; its number of pieces and both digests."""
    return piece_report(corpus_table(spark, data_dir, "documents"), model_path())
