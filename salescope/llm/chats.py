"""Training text for chat models from logs of conversations.

A log says what happened to each message: it began, text was streamed to it, it was
edited, or an answer was generated anew.  Events are dealt by conversation and sorted
by message and sequence.  One pass folds them into final messages and renders these,
and holds a single message at a time, so a conversation may have any length.

The template marks turns and escapes all such marks inside texts.  ``read_back`` undoes
both, to check what a model will see against the log.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

BEGIN, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
BATCH_ROWS = 2_000
BATCH_CHARS = 2 << 20
EVENT_COLUMNS = ["conv_id", "turn", "message", "seq", "kind", "role", "text"]

# What tokenizers of chat models may take for more than text: <|...|>, <s>, </s>, [INST]
# and [/INST].  Escaped, each has one more backslash after its first character.
_MARKS = r"<{0}(?=\\*(?:\||/?s>))|\[{0}(?=\\*/?INST\])"
_PLAIN, _ESCAPED = (re.compile(_MARKS.format(slash)) for slash in ("", r"\\"))
_TURN = re.compile(re.escape(BEGIN) + "([^\n]*)\n(.*)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any mark; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][0], text)


def render(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins."""
    line = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{BEGIN}{line}\n"
    return f"{head}{escape(text)}{END}\n", len(head)


def parse(turn: str) -> tuple[str, str]:
    """The role and text that ``render`` was given."""
    line, text = _TURN.fullmatch(turn).groups()
    role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(line))
    return role, unescape(text)


def fold(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Final messages (role, text) of one conversation, from its events in order of
    turn, message and sequence; each is (turn, message, seq, kind, role, text)."""
    redone = None
    for _, of_turn in groupby(events, itemgetter(0)):
        latest = redone
        for _, own in groupby(of_turn, itemgetter(1)):
            role, parts = None, None
            for _, _, seq, kind, says, text in own:
                seq = -1 if seq is None else seq
                if redone is not None and seq < redone:
                    continue
                if kind == "delta":
                    parts = parts or []
                elif kind in ("begin", "edit", "redo"):
                    parts = []
                else:
                    continue
                if kind == "redo":
                    latest = seq if latest is None else max(latest, seq)
                parts.append(text or "")
                role = says or role
            if parts is not None:
                yield role or "", "".join(parts)
        redone = latest


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None
             ) -> Iterator[pa.RecordBatch]:
    """Record batches of rows, bounded in rows and in characters of column ``text``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text]) if text is not None else 0
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)),
                                             schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def format_chats(events: DataFrame) -> DataFrame:
    """Render the conversations of a log, one row for each final message.

    ``events`` has conv_id and, for each event, the message's turn and id, seq (its
    place in the conversation's log), kind, role and text:

    - `begin` and `edit` set the message's text, `delta` adds to it;
    - `redo` sets the text of an answer generated anew, and drops what later turns had
      been told before it.

    Returns conv_id, position (of the message, from 0), formatted, and the bounds of
    the text to learn from, in characters of the whole conversation: loss_begin and
    loss_end, null unless the role is `assistant`.  Formatted texts in order of position
    make up the conversation.

    Nulls sort first; a null text or role counts as empty, a null seq as before all
    others.  Events of another kind are left out, and so is a message without events.
    Messages of one turn follow each other by id.  Other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, own in groupby(_rows(batches), itemgetter(0)):
            at = 0
            for position, (role, text) in enumerate(fold(event[1:] for event in own)):
                turn, head = render(role, text)
                learn = role == TRAINED_ROLE
                yield (conversation, position, turn, at + head if learn else None,
                       at + len(turn) - len(END) - 1 if learn else None)
                at += len(turn)

    conversation = events.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conversation)), ("position", pa.int64()),
                        ("formatted", pa.string()), ("loss_begin", pa.int64()),
                        ("loss_end", pa.int64())])
    ordered = (events.select(*EVENT_COLUMNS).repartition("conv_id")
               .sortWithinPartitions(*EVENT_COLUMNS[:4]))
    return ordered.mapInArrow(lambda batches: _batches(rows(batches), schema, 2), (
        f"conv_id {conversation.simpleString()}, position long, formatted string, "
        "loss_begin long, loss_end long"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, one row for each.

    ``formatted`` comes straight from ``format_chats``, or sorted by conv_id and position
    with no conversation in two partitions.  Returns conv_id, n_turns, turns_sha256 (of
    role, line feed, text and line feed of every turn), loss_chars and loss_sha256 (of
    all text within the bounds to learn from), and formatted_chars.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, own in groupby(_rows(batches), itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = learned = at = 0
            for _, _, turn, begin, end in own:
                turns.update("{}\n{}\n".format(*parse(turn)).encode())
                if begin is not None:
                    text = unescape(turn[begin - at:end - at])
                    loss.update(text.encode())
                    learned += len(text)
                n += 1
                at += len(turn)
            yield conversation, n, turns.hexdigest(), learned, loss.hexdigest(), at

    conversation = formatted.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conversation)), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "position", "formatted", "loss_begin", "loss_end").mapInArrow(
        lambda batches: _batches(rows(batches), schema), (
            f"conv_id {conversation.simpleString()}, n_turns long, turns_sha256 string, "
            "loss_chars long, loss_sha256 string, formatted_chars long"))
