"""Chat formatting at token level.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.  Each
segment is encoded by itself and the control tokens are spliced in as reserved ids, so no text
can produce one.  Control strings inside texts are escaped, which keeps the written form
readable too: a backslash goes between ``<`` and ``|``, one more if there are some already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import Encoder, Merges

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without control strings; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _line(text: str) -> str:
    """A role on one line; ``_unline`` gives it back."""
    return escape(text).replace("%", "%25").replace("\n", "%0A")


def _unline(text: str) -> str:
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


def assemble(segments: Sequence[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Joins encoded segments; the mask is 1 over those that are to be learned.

    The mask is the running sum of marks: +1 where a learned segment begins, -1 where it ends.
    """
    ends = np.cumsum([len(ids) for ids, _ in segments])
    marks = np.zeros(ends[-1] + 1, np.int64)
    for (ids, learned), end in zip(segments, ends):
        if learned:
            marks[end - len(ids)] += 1
            marks[end] -= 1
    return np.concatenate([ids for ids, _ in segments]), np.cumsum(marks[:-1])


def format_turns(spark: SparkSession, turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``conv_id`` and ``turn`` of every row of ``turns``, with ``ids`` and ``loss_mask``.

    ``turns`` also has ``role`` and ``text``; nulls are empty.  A conversation is the rows of
    its id in the order of ``turn``.  The two control tokens have the first ids after the
    vocabulary's.
    """
    shared = spark.sparkContext.broadcast(Merges(ranks))
    start, end = control_ids(ranks)

    def tokens(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        one = lambda i: (np.array([i], np.int64), False)
        for roles, texts in columns:
            roles = [r or "" for r in roles.to_pylist()]
            texts = [escape(t or "") for t in texts.to_pylist()]
            heads = encoder.encode([_line(r) + "\n" for r in roles])
            bodies = encoder.encode(texts)
            breaks = encoder.encode(["\n"])[0]
            rows = [assemble([one(start), (np.frombuffer(h, "<u4"), False),
                              (np.frombuffer(b, "<u4"), r == LEARNED_ROLE), one(end),
                              (np.frombuffer(breaks, "<u4"), False)])
                    for r, h, b in zip(roles, heads, bodies)]
            yield pa.StructArray.from_arrays(
                [pa.array([i for i, _ in rows], pa.list_(pa.int32())),
                 pa.array([m for _, m in rows], pa.list_(pa.int8()))], ["ids", "loss_mask"])

    made = F.arrow_udf(tokens, "ids array<int>, loss_mask array<tinyint>")
    return (turns.select("conv_id", "turn", made("role", "text").alias("made"))
            .select("conv_id", "turn", "made.ids", "made.loss_mask"))


def control_ids(ranks: dict[bytes, int]) -> tuple[int, int]:
    """The ids of the tokens that start and end a turn."""
    return max(ranks.values()) + 1, max(ranks.values()) + 2


class Reader:
    """Reads formatted turns back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.start, self.end = control_ids(ranks)
        self.tokens = {i: t for t, i in ranks.items()}
        self.tokens |= {self.start: START.encode(), self.end: END.encode()}

    def text(self, ids) -> str:
        """The written form of some ids."""
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8")

    def turn(self, ids: list[int]) -> tuple[str, str]:
        """The role and the text of a turn."""
        inner = self.text(ids[ids.index(self.start) + 1: ids.index(self.end)])
        role, _, text = inner.partition("\n")
        return _unline(role), unescape(text)
