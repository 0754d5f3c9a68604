"""Format conversations as training text with a loss mask, and read formatted text back.

A declarative template says how each role's turns are marked and which texts are learnt. A
finite-state machine over the roles checks the order of turns. Control strings inside a text are
escaped, so formatted text can always be split into the same turns again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before and after each role's texts, the roles that are learnt, and who may follow whom.

    Roles without marks of their own get ``other``, whose opening names the role.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s> ", " </s>"),
    })
    other: tuple[str, str] = ("<<ROLE {}>>\n", "\n<</ROLE>>\n")
    learnt: frozenset[str] = frozenset({"assistant"})
    order: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def _control(self, slashes: str) -> re.Pattern:
        """Control strings, with backslashes after their first character."""
        marks = [m.strip() for pair in self.marks.values() for m in pair] + ["<<ROLE ", "<</ROLE>>"]
        heads = "|".join(f"{re.escape(m[0])}(?={slashes}{re.escape(m[1:])})" for m in marks)
        return re.compile(f"({heads})")

    @cached_property
    def _plain(self) -> re.Pattern:
        return self._control(r"\\*")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(self._control(r"\\+").pattern + r"\\")

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of each control string, escaped ones included."""
        return self._plain.sub(r"\1" + r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text) if "\\" in text else text

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's text segments, each with its loss flag."""
        before, after = self.marks.get(role) or (self.other[0].format(quote(role, safe="")), self.other[1])
        return [(before, False), (self.escape(text), role in self.learnt), (after, False)]

    def follow(self, state: str, role: str) -> str:
        """The machine's next state; it never leaves ``broken``."""
        return role if role in self.order.get(state, ()) else "broken"

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, (before, after) in self.marks.items():
            if formatted.startswith(before):
                return role, self.unescape(formatted[len(before) : -len(after)])
        head, tail = self.other[0].split("{}")
        name, text = formatted[len(head) :].split(tail, 1)
        return unquote(name), self.unescape(text[: -len(self.other[1])])


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn, in order within each conversation: conv_id, segments and in_order.

    ``segments`` holds (text, loss); ``in_order`` is false from the first turn on that the machine
    does not accept. Turns are ordered by turn, then role and text; repeated rows are repeated turns.
    A null role or text is empty, and turns without conv_id form one conversation. Rows stream
    through a task in order, so no conversation is held in memory, however long.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), "start"
        for batch in batches:
            segments, ends, orderly = [], [0], []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != current:
                    current, state = conv, "start"
                state = template.follow(state, role or "")
                segments += template.segments(role or "", text or "")
                ends.append(len(segments))
                orderly.append(state != "broken")
            columns = [pa.array([t for t, _ in segments], pa.string()), pa.array([loss for _, loss in segments], pa.bool_())]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["text", "loss"]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], listed, pa.array(orderly, pa.bool_())], ["conv_id", "segments", "in_order"]
            )

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(arrange, "conv_id long, segments array<struct<text:string,loss:boolean>>, in_order boolean")


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what formatted conversations hold, one row per conversation.

    Takes the rows of ``format_conversations`` in their order. The turns are recovered from the
    formatted text alone: turns_sha256 covers role and text of each turn, loss_sha256 and
    loss_chars cover the text under the loss mask.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
        ])
        open_row: dict | None = None
        for batch in batches:
            done = []
            parts = batch["segments"].flatten()
            texts, losses = parts.field("text").to_pylist(), parts.field("loss").to_pylist()
            end = 0
            sizes = batch["segments"].value_lengths().to_pylist()
            for conv, in_order, size in zip(batch["conv_id"].to_pylist(), batch["in_order"].to_pylist(), sizes, strict=True):
                start, end = end, end + size
                if open_row is None or conv != open_row["conv_id"]:
                    done += [open_row] if open_row else []
                    open_row = {"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    open_row |= {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                whole = "".join(texts[start:end])
                learnt = template.unescape("".join(t for t, loss in zip(texts[start:end], losses[start:end]) if loss))
                role, text = template.read(whole)
                open_row["n_turns"] += 1
                open_row["loss_chars"] += len(learnt)
                open_row["formatted_chars"] += len(whole)
                open_row["in_order"] = in_order
                open_row["turns_sha256"].update(f"{role}\n{text}\n".encode())
                open_row["loss_sha256"].update(learnt.encode())
            yield pa.RecordBatch.from_pylist([_closed(r) for r in done], schema)
        if open_row:
            yield pa.RecordBatch.from_pylist([_closed(open_row)], schema)

    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )


def _closed(row: dict) -> dict:
    return row | {c: row[c].hexdigest() for c in ("turns_sha256", "loss_sha256")}
