"""Chat formatting with a loss mask, from a declarative template.

A template names the control strings around a turn, the roles whose texts are
learned, and which role may follow which.  A finite-state machine over the roles
walks through a conversation, notes the first turn that is out of order and
emits text segments with a loss flag each.  Control strings inside a text are
escaped, so that no message can end its own turn or open another one; reading
the formatted text back gives the turns exactly as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``opening role separator text closing``.

    ``opening`` and ``closing`` start with ``mark``, which never appears in an
    escaped text.  ``follows`` maps a role to the roles that may come next; the
    key ``None`` stands for the start.  ``learned`` lists the roles whose texts
    count for the loss.
    """

    mark: str = "<|"
    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str | None, tuple[str, ...]] = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        """``text`` with a backslash put into every ``mark``, and one more where there are some already."""
        head, tail = re.escape(self.mark[0]), re.escape(self.mark[1:])
        return re.sub(rf"({head}\\*)(?={tail})", r"\1\\", text)

    def unescape(self, text: str) -> str:
        head, tail = re.escape(self.mark[0]), re.escape(self.mark[1:])
        return re.sub(rf"({head}\\*)\\(?={tail})", r"\1", text)

    def segments(self, turns: list[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """The text segments with their loss flags, and the first turn out of order, if any."""
        out, state, wrong = [], None, None
        for i, (role, text) in enumerate(turns):
            if wrong is None and role not in self.follows.get(state, ()):
                wrong = i
            state = role
            name = self.escape(role).replace("\\", "\\\\").replace(self.separator, "\\n")
            out += [(self.opening + name + self.separator, False), (self.escape(text), role in self.learned),
                    (self.closing, False)]
        return out, wrong

    def parse(self, formatted: str) -> Iterator[tuple[str, str, int, int]]:
        """Role, text and the text's span in ``formatted``, per turn."""
        at = 0
        while at < len(formatted):
            role_at = at + len(self.opening)
            text_at = formatted.index(self.separator, role_at) + len(self.separator)
            end = formatted.index(self.closing, text_at)
            name = formatted[role_at: text_at - len(self.separator)]
            name = re.sub(r"\\(.)", lambda m: self.separator if m[1] == "n" else m[1], name)
            yield self.unescape(name), self.unescape(formatted[text_at:end]), text_at, end
            at = end + len(self.closing)


def _conversations(batches) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    """Each conversation of sorted rows; only one is held at a time."""
    current, turns = None, []
    for batch in batches:
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if turns and conv != current:
                yield current, turns
                turns = []
            current = conv
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


FORMATTED = "conv_id bigint, formatted string, loss_spans array<struct<start:int,end:int>>, first_wrong_turn int"


def format_conversations(rows: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation of ``(conv_id, turn, role, text)`` rows.

    ``formatted`` is the text to train on and ``loss_spans`` are the characters
    in it that are learned.  ``first_wrong_turn`` counts from 0 and is null when
    the roles come in a valid order; such conversations are formatted all the
    same.  Turns with equal numbers, or none, are ordered by role and text, null
    first; repeated rows stay.  Null roles and texts count as empty, and rows
    without ``conv_id`` form one conversation.
    """
    template = template or Template()

    def write(batches):
        for conv, turns in _conversations(batches):
            segments, wrong = template.segments(turns)
            spans, at = [], 0
            for text, learned in segments:
                if learned:
                    spans.append({"start": at, "end": at + len(text)})
                at += len(text)
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv, "formatted": "".join(t for t, _ in segments), "loss_spans": spans,
                  "first_wrong_turn": wrong}], schema)

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", span),
                        ("first_wrong_turn", pa.int32())])
    return (rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), "role", "text", "turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(write, FORMATTED))


def read_back(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """What formatted conversations say, taken from the text and the loss spans alone.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    first_wrong_turn``: the first digest is of role, line break, text and line
    break per turn, the second of all learned text, both unescaped.
    """
    template = template or Template()

    def read(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns, learned, chars, n = hashlib.sha256(), hashlib.sha256(), 0, 0
                for n, (role, text, _, _) in enumerate(template.parse(row["formatted"]), 1):
                    turns.update(f"{role}\n{text}\n".encode())
                for span in row["loss_spans"]:
                    text = template.unescape(row["formatted"][span["start"]: span["end"]])
                    chars += len(text)
                    learned.update(text.encode())
                out.append({"conv_id": row["conv_id"], "n_turns": n, "turns_sha256": turns.hexdigest(),
                            "loss_chars": chars, "loss_sha256": learned.hexdigest(),
                            "formatted_chars": len(row["formatted"]), "first_wrong_turn": row["first_wrong_turn"]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("first_wrong_turn", pa.int32())])
    return formatted.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint, first_wrong_turn int")
