"""Conversations rebuilt from an event log and rendered for training.

Each event belongs to a message of a conversation and has a sequence number:
``start`` names the role, ``delta`` appends text, ``edit`` replaces the whole text,
``regenerate`` discards it, ``delete`` removes the message. Folding them needs no
more than one message at a time: only what follows the last reset counts.

The rendered form marks each turn. Control strings inside a text are escaped by a
backslash in front of their first character, as is the backslash itself there, so
reading back gives the same text. Text of the assistant is under the loss mask.

Null text counts as empty and a null role as an empty role. Repeated events apply
once. Events of a message without ``start`` are kept, with an empty role. Ties in
the sequence are ordered by event kind and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A control string, or one that is escaped already, at any depth.
CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")


def escape(text: str) -> str:
    """No control string is left: each gains a backslash after its first character."""
    return CONTROL.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", text)


def fold_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role``, ``text`` from ``conv_id``, ``message``, ``seq``, ``event``, ``role``, ``text``.

    The last reset of each message comes from a combinable aggregate; its later deltas
    are then joined in order. A task holds single messages, never a conversation.
    """
    events = events.select("conv_id", "message", "seq", "event", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    key = ["conv_id", "message"]
    resets = F.col("event").isin("edit", "regenerate")
    message = Window.partitionBy(*key)
    since = events.withColumn("reset", F.max(F.when(resets, F.col("seq"))).over(message))
    part = F.when(F.col("event").isin("delta", "edit") & (F.col("reset").isNull() | (F.col("seq") >= F.col("reset"))),
                  F.struct("seq", F.when(F.col("event") == "edit", 0).otherwise(1).alias("order"), "text"))
    return (since.groupBy(*key)
            .agg(F.max(F.when(F.col("event") == "start", F.col("role"))).alias("role"),
                 F.array_sort(F.collect_list(part)).alias("parts"),
                 F.coalesce(F.bool_or(F.col("event") == "delete"), F.lit(False)).alias("deleted"))
            .where("not deleted")
            .select(*key, F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``formatted``, ``loss_start``, ``loss_end``: one row for each turn.

    A conversation's training text is its rows' ``formatted`` in order. The loss bounds are
    code points within the row; they are equal for turns that are not learned.
    """
    def write(batches):
        for batch in batches:
            out, starts, ends = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                head, body = f"{BEGIN}{escape(role or '')}\n", escape(text or "")
                out.append(f"{head}{body}{END}\n")
                starts.append(len(head))
                ends.append(len(head) + (len(body) if role == LEARNED_ROLE else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "message", "formatted", "loss_start", "loss_end"])

    return messages.select(F.col("conv_id").cast("long"), F.col("message").cast("long"), "role", "text").mapInArrow(
        write, "conv_id long, message long, formatted string, loss_start long, loss_end long")


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    head, _, rest = formatted.removeprefix(BEGIN).partition("\n")
    return unescape(head), unescape(rest.removesuffix(f"{END}\n"))


def digest(rendered: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its rendered turns.

    Turns arrive sorted and are hashed one by one, so a conversation of any length takes
    constant memory.
    """
    def rows(batches) -> Iterator[tuple]:
        now, turns = None, None
        for batch in batches:
            for conv, text, start, end in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if turns is None or conv != now:
                    if turns is not None:
                        yield now, n, turns.hexdigest(), learned, loss.hexdigest(), size
                    now, n, learned, size, turns, loss = conv, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, body = read_back(text)
                mask = unescape(text[start:end])
                n, learned, size = n + 1, learned + len(mask), size + len(text)
                turns.update(f"{role}\n{body}\n".encode())
                loss.update(mask.encode())
        if turns is not None:
            yield now, n, turns.hexdigest(), learned, loss.hexdigest(), size

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        found, many = [], 5000
        for row in rows(batches):
            found.append(dict(zip(names, row, strict=True)))
            if len(found) >= many:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .select("conv_id", "message", "formatted", "loss_start", "loss_end")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Turn count, digests and lengths of every conversation of an event log, read from its training text."""
    return digest(render(fold_messages(events)))
