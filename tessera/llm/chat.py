"""Rebuild conversations from their event logs and render them for training.

A log holds, for each conversation, numbered events: text streamed into a
message (``append``), a message replaced by its author (``edit``) and an answer
asked for again (``regenerate``), which clears that message and takes back all
later ones. The fold needs no state beyond one event per message: an event
counts if nothing after it reset its message.

The template marks each turn. Marks inside a text are escaped by a backslash
after their first character, which ``read_turns`` takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
# What must not appear unescaped in a text: this template's marks and those of other common ones.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.sub(r"([|\[\]])", r"\\\1", c[1:]) for c in CONTROLS)
_FIRST = r"([<\[])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: str) -> str:
    return re.sub(rf"{_FIRST}\\(\\*)(?={_REST})", r"\1\2", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of all conversations from ``conv_id, seq, message, kind, role, text``.

    ``message`` numbers a conversation's messages in their order, ``seq`` its
    events. Returns ``conv_id, message, role, text``. A null text counts as
    empty, a null kind as ``append``; the role is the message's latest non-null
    one. Messages that a regeneration took back and nobody wrote again are gone.
    """
    again = F.when(F.col("kind") == "regenerate", F.col("seq"))
    edited = F.when(F.col("kind") == "edit", F.col("seq"))
    up_to = Window.partitionBy("conv_id").orderBy("message")
    own = Window.partitionBy("conv_id", "message")
    counted = events.withColumns({
        "role": F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(own),
        "reset": F.greatest(F.max(again).over(up_to), F.max(edited).over(own)),
    }).where(F.col("reset").isNull() | (F.col("seq") >= F.col("reset")))
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.array_sort(F.collect_list(F.struct("seq", text.alias("text"))))
    return counted.groupBy("conv_id", "message").agg(
        F.first("role").alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Render each message as a segment; a conversation is its segments in order.

    Adds ``segment``, and ``loss_start`` and ``loss_length`` (code points), the
    part of it to learn: the text of ``learned_role``'s messages.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(BEGIN), escape(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    return messages.select(
        "conv_id", "message", F.concat(head, body, F.lit(END + "\n")).alias("segment"),
        F.char_length(head).alias("loss_start"),
        F.when(learned, F.char_length(body)).otherwise(0).alias("loss_length"),
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of rendered text."""
    turns = re.findall(rf"{re.escape(BEGIN)}(.*?)\n(.*?){re.escape(END)}\n", text, re.DOTALL)
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(body)) for role, body in turns]


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read rendered conversations back and digest them, one row each.

    A conversation streams through its task segment by segment, so its length
    doesn't matter for memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, segment, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state:
                        done.append(close(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(segment):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(segment[start : start + length])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(segment)
            if done:
                yield pack(done)
        if state:
            yield pack([close(current, state)])

    def close(conv: int | None, state: list) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]
        kinds = [pa.string() if "sha" in n else pa.int64() for n in names]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "segment", "loss_start", "loss_length").mapInArrow(digest, DIGEST_SCHEMA)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Replay a table of finished turns as an event log, render it and digest what can be read back.

    Every row is a message of its own; rows with the same turn keep an order by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.row_number().over(order).alias("message"),
        F.lit("append").alias("kind"), "role", "text",
    ).withColumn("seq", F.col("message"))
    return digest_conversations(render(fold_events(events)))
