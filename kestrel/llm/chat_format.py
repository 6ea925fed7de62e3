"""Conversations as training text with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow which, and whose text is learned.

    control: strings with a meaning to models.  Inside roles and texts a
    backslash goes behind their first character, one more if some are there
    already, so that ``unescape`` gives back every text.
    """

    opens: str = "<|turn|>"
    named: str = "\n"
    closes: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    control: tuple[str, ...] = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _marked(self, slashes: str) -> str:
        return "|".join(f"{re.escape(c[0])}{slashes}(?={re.escape(c[1:])})" for c in self.control)

    def escape(self, text: str) -> str:
        return re.sub(self._marked(r"\\*"), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._marked(r"\\+"), lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, whether it is learned)."""
        return [(f"{self.opens}{self.escape(role)}{self.named}", False), (self.escape(text), role in self.learned), (self.closes, False)]

    def role_of(self, opening: str) -> str:
        return self.unescape(opening[len(self.opens):len(opening) - len(self.named)])


SEGMENTS = "conv_id long, turn_index long, part int, text string, loss boolean, problem string"


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Three segments for each turn, in order within each partition: opening, text, closing.

    A conversation's formatted text is its segments end to end, by turn_index
    and part; loss marks what is learned.  problem tells, at the opening, that
    the role may not stand there, and is else null; the turn is formatted all
    the same.  Turns go by ``turn``, nulls first, then role and text, so ties
    have one order.  Null roles and texts are empty.  One task reads a
    conversation row by row, so its length does not matter.
    """

    def formatted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, index = None, "", 0
        for part in parts:
            rows = []
            for conv, role, text in zip(part["conv"], part["role"], part["text"]):
                if conv != conversation:
                    conversation, state, index = conv, "", 0
                problem = None if role in template.follows.get(state, ()) else f"{role or 'no role'} after {state or 'the start'}"
                state = role if role in template.follows else state
                for k, (piece, loss) in enumerate(template.segments(role, text)):
                    rows.append((int(conv) if conv else None, index, k, piece, loss, None if k else problem))
                index += 1
            out = pd.DataFrame(rows, columns=["conv_id", "turn_index", "part", "text", "loss", "problem"])
            yield out.astype({"conv_id": "Int64"})

    ordered = conversations.selectExpr("coalesce(cast(conv_id as string), '') as conv", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
    return ordered.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInPandas(formatted, SEGMENTS)


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back; a row for each with sizes and checksums.

    segments: as ``format_conversations`` returns them.  turns_sha256 is of
    role, line break, text, line break for each turn; loss_sha256 of the
    learned texts end to end; valid: no turn has a problem.
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now: list = []
        for part in parts:
            rows = []
            for conv, index, k, text, loss, problem in part.astype({"conv_id": "Int64"}).itertuples(index=False):
                if not index and not k:
                    rows += [closed(now)] if now else []
                    now = [None if conv is pd.NA else conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                now[5] += len(text)
                now[6] &= problem is None
                if k == 0:
                    now[1] += 1
                    now[2].update(template.role_of(text).encode() + b"\n")
                elif k == 1:
                    plain = template.unescape(text)
                    now[2].update(plain.encode() + b"\n")
                    if loss:
                        now[3] += len(plain)
                        now[4].update(plain.encode())
            yield frame(rows)
        yield frame([closed(now)] if now else [])

    def closed(now: list) -> tuple:
        return now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5], now[6]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return segments.mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
