"""Format conversations as training text, with a loss flag on every segment.

A declarative template names the marks around a turn, the roles whose text is learnt, and the
order in which roles may speak. A finite-state machine walks each conversation along that
order. Control strings inside texts are escaped, so no text can pose as a mark, and the
formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.tables import shuffle_partitions
from sensorkit.session import expose_package

FORMATTED = "conv_id {0}, place long, in_order boolean, segments array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """``<turn>role<says>text<end>`` with these marks.

    ``reserved`` lists further strings that must not appear in a text, such as the control
    strings of tokenizers. ``order`` maps each state to the roles that may speak next; a role
    is also the state it leads to, and the conversation starts in state ``""``.
    """

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learnt: frozenset[str] = frozenset({"assistant"})
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        controls = (self.turn, self.says, self.end, *self.reserved)
        if any(len(c) < 2 or "\\" in c for c in controls):
            raise ValueError("control strings have two characters or more and no backslash")
        if any(c[0] in mark[1:] for c in controls for mark in (self.turn, self.says, self.end)):
            raise ValueError("no control string may begin inside a mark")
        inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls)
        object.__setattr__(self, "_inside", re.compile(inside))
        object.__setattr__(self, "_whole", re.compile(
            f"{re.escape(self.turn)}(.*?){re.escape(self.says)}(.*?){re.escape(self.end)}", re.S))

    def escape(self, text: str) -> str:
        r"""Double backslashes, and part each control string with ``\.`` after its first character."""
        return self._inside.sub(r"\\.", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\\" if m[1] == "\\" else "", text)

    def segments(self, role: str, text: str) -> list[dict]:
        """The turn in segments; only the text of learnt roles counts for the loss."""
        return [{"text": self.turn + self.escape(role) + self.says, "loss": False},
                {"text": self.escape(text), "loss": role in self.learnt},
                {"text": self.end, "loss": False}]

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn in a formatted text."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self._whole.findall(formatted)]


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``place`` (0, 1, ...), ``in_order`` and ``segments``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by ``turn``, null
    last, then role and text; null roles and texts count as empty. ``in_order`` tells whether
    the conversation has kept to the template's order so far; turns out of order are
    formatted all the same. Rows without ``conv_id`` make one conversation. A conversation is
    streamed through its task turn by turn and never held as a whole.
    """
    expose_package(conversations.sparkSession)
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = (conversations.select("conv_id", "turn", blank("role"), blank("text"))
             .repartition(shuffle_partitions(conversations.sparkSession), "conv_id")
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, place, state, in_order = object(), 0, "", True
        for frame in frames:
            rows = []
            for own, role, text in zip(_plain(frame["conv_id"]), frame["role"], frame["text"]):
                if own != conv:
                    conv, place, state, in_order = own, 0, "", True
                in_order = in_order and role in template.order.get(state, ())
                rows.append((own, place, in_order, template.segments(role, text)))
                place, state = place + 1, role
            yield pd.DataFrame(rows, columns=["conv_id", "place", "in_order", "segments"])

    return turns.mapInPandas(formatted, FORMATTED.format(conversations.schema["conv_id"].dataType.simpleString()))


def _plain(ids: pd.Series) -> list:
    return [None if pd.isna(x) else x for x in ids]


def formatted_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_chars``
    and ``loss_sha256`` the unescaped text that counts for the loss; ``formatted_chars`` the
    formatted text. ``in_order`` tells whether all turns kept to the template's order.
    """
    expose_package(formatted.sparkSession)
    turns = (formatted.select("conv_id", "place", "in_order", "segments.text", "segments.loss")
             .repartition(shuffle_partitions(formatted.sparkSession), "conv_id")
             .sortWithinPartitions("conv_id", "place"))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, sums = None, None
        row = lambda: (conv, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4], sums[5])
        for frame in frames:
            rows = []
            for own, in_order, texts, loss in zip(_plain(frame["conv_id"]), frame["in_order"], frame["text"], frame["loss"]):
                if sums is None or own != conv:
                    if sums is not None:
                        rows.append(row())
                    conv, sums = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(texts)
                for role, text in template.turns(whole):
                    sums[0] += 1
                    sums[1].update(f"{role}\n{text}\n".encode())
                learnt = template.unescape("".join(t for t, counts in zip(texts, loss) if counts))
                sums[2] += len(learnt)
                sums[3].update(learnt.encode())
                sums[4] += len(whole)
                sums[5] = bool(in_order)
            yield pd.DataFrame(rows, columns=names)
        if sums is not None:
            yield pd.DataFrame([row()], columns=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, in_order boolean")
