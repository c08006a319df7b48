"""Rebuild conversations from event logs and render them for training.

A log row is an event of one message: ``message`` sets its text, ``delta``
appends a streamed part, ``edit`` replaces the text, ``regenerate`` discards
what was streamed and starts over with its own text.  Events are dealt out by
message, sorted by sequence number and folded in one pass, so a conversation
of any length is never held in one place.

A rendered message is ``<|turn|>role<|text|>text<|end|>``; a conversation is
its messages in order.  Control strings of this and other common templates
inside a role or text get a backslash after their first character, one more
than they may have already, which reading back removes.  The loss mask of a
message is the range of its text if an assistant wrote it, else empty.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"
PLAIN = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
MESSAGE = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
ROWS = 2000  # messages returned at once

RENDERED = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("message", T.LongType()), T.StructField("formatted", T.StringType()),
    T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType())])
DIGESTS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("n_turns", T.LongType()),
    T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
    T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, with the start and end of its loss mask."""
    head, body = TURN + escape(role) + TEXT, escape(text)
    mask = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return head + body + END, *mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered messages."""
    return [(unescape(role), unescape(text)) for role, text in MESSAGE.findall(formatted)]


def batch_of(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    arrow = to_arrow_schema(schema)
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], names=arrow.names)


def format_conversations(events: DataFrame) -> DataFrame:
    """One rendered message per row: conv_id, turn, message, formatted, loss_start, loss_end.

    ``events`` has conv_id, turn, message (tells messages of one turn apart),
    seq, kind, role and text.  A null role or text is empty, and a null key is
    a key of its own.  The last event with a role names it.  An event of
    unknown kind is an error.  Extra columns are left out.
    """
    keys = ["conv_id", "turn", "message"]
    kinds = F.col("kind").isin("message", "delta", "edit", "regenerate")
    checked = F.when(kinds, F.col("kind")).otherwise(
        F.raise_error(F.concat(F.lit("unknown event kind: "), F.coalesce("kind", F.lit("null")))))

    def fold(batches):
        key, role, parts, done = None, "", [], []
        for batch in batches:
            for *new, kind, who, text in zip(*[c.to_pylist() for c in batch.columns]):
                if new != key:
                    if key is not None:
                        done.append((*key, *render(role, "".join(parts))))
                    key, role, parts = new, "", []
                if kind != "delta":
                    parts.clear()
                parts.append(text or "")
                role = who or role
                if len(done) >= ROWS:
                    yield batch_of(done, RENDERED)
                    done = []
        if key is not None:
            done.append((*key, *render(role, "".join(parts))))
        yield batch_of(done, RENDERED)

    return (events.withColumn("kind", checked).repartition(*keys)
            .sortWithinPartitions(*keys, "seq", "kind", "text")
            .select(*[F.col(k).cast("long") for k in keys], "kind", "role", "text").mapInArrow(fold, RENDERED))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Read formatted conversations back and summarise each in one row.

    Messages stream through in order and only running digests are kept, so one
    very long conversation takes time but no memory.
    """
    order = ["conv_id", "turn", "message"]

    def digest(batches):
        key, state, done = None, None, []

        def close():
            n, turns, chars, loss, size = state
            done.append((key[0], n, turns.hexdigest(), chars, loss.hexdigest(), size))

        for batch in batches:
            for conv, _, _, formatted, a, b in zip(*[c.to_pylist() for c in batch.columns]):
                if key != [conv]:
                    if key is not None:
                        close()
                    key, state = [conv], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_back(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learnt = unescape(formatted[a:b])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(formatted)
                if len(done) >= ROWS:
                    yield batch_of(done, DIGESTS)
                    done = []
        if key is not None:
            close()
        yield batch_of(done, DIGESTS)

    return (format_conversations(events).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(digest, DIGESTS))
