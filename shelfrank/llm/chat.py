"""Conversations as training text with loss flags.

A declarative template names the marks around a turn, the roles whose texts are trained on
and which role may follow which.  A finite-state machine walks the turns of a conversation
in order, checks each step against the template and emits the turn as segments of text,
each flagged for the loss.  Marks inside texts are escaped reversibly, so the turns can be
read back from the formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = None


@dataclass(frozen=True)
class Template:
    opening: str = "<|"
    closing: str = "|>"
    end: str = "end"
    trained: tuple[str, ...] = ("assistant",)
    # role -> roles that may come next; START is the state before the first turn
    order: dict = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def _marks(self) -> str:
        return f"{re.escape(self.opening)}|{re.escape(self.closing)}"

    def escape(self, text: str) -> str:
        return re.sub(rf"\\|{self._marks()}", lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"\\(\\|{self._marks()})", lambda m: m[1], text)

    def segments(self, role: str, text: str) -> list[dict]:
        """The turn as pieces of text; only the text of a trained role counts for the loss."""
        return [
            {"text": f"{self.opening}{self.escape(role)}{self.closing}\n", "loss": False},
            {"text": self.escape(text), "loss": role in self.trained},
            {"text": f"{self.opening}{self.end}{self.closing}\n", "loss": False},
        ]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        marks = [m for m in re.finditer(rf"\\(?:\\|{self._marks()})|({self._marks()})", formatted) if m[1]]
        role = formatted[marks[0].end() : marks[1].start()]
        text = formatted[marks[1].end() + 1 : marks[2].start()]
        return self.unescape(role), self.unescape(text)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` (from 0), ``segments`` and ``in_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as
    empty.  Turns with equal numbers follow each other by role and text.  ``in_order`` is
    false where the template does not let the role follow the one before; such turns are
    formatted all the same.  The rows of a conversation stay together and in order, and
    stream through their task without being gathered.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, position = object(), START, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if conv_id != current:
                    current, state, position = conv_id, START, 0
                rows.append((conv_id, position, template.segments(role, text), role in template.order.get(state, ())))
                state, position = role, position + 1
            yield pd.DataFrame(rows, columns=["conv_id", "position", "segments", "in_order"])

    return (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(walk, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean")
    )


class _Conversation:
    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.in_order = conv_id, 0, True
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()
        self.trained_chars = self.chars = 0

    def row(self) -> tuple:
        digests = self.said.hexdigest(), self.trained_chars, self.trained.hexdigest()
        return self.conv_id, self.turns, *digests, self.chars, self.in_order


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, counts and digests of what the output of :func:`format_turns` says.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn, ``loss_sha256``
    the texts under the loss mask, both unescaped.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = "conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars in_order".split()
        now: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, segments, in_order in zip(batch["conv_id"], batch["segments"], batch["in_order"], strict=True):
                if now is None or conv_id != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Conversation(conv_id)
                whole = "".join(s["text"] for s in segments)
                now.said.update("{}\n{}\n".format(*template.read(whole)).encode())
                trained = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
                now.trained.update(trained.encode())
                now.trained_chars += len(trained)
                now.chars += len(whole)
                now.turns += 1
                now.in_order &= bool(in_order)
            yield pd.DataFrame(done, columns=columns)
        if now:
            yield pd.DataFrame([now.row()], columns=columns)

    return formatted.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
