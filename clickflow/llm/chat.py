"""Chat training text from event logs: fold the events into messages, then render them.

Events are rows of ``conv_id, seq, message, kind, role, text``.  ``kind`` is

* ``start``: a message begins, with its role and first text;
* ``delta``: more text, as a streaming model sends it;
* ``edit`` or ``regenerate``: what the message said is replaced by this text,
  which further deltas may continue.

``message`` is any number that is unique to the message in its conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def folded(events: DataFrame) -> DataFrame:
    """``conv_id, seq, role, text``: each message's final state, at the place where it started.

    Messages are grouped on their own, so a very long conversation is spread over
    many tasks.  Null texts add nothing; a role comes from the last event that
    names one; null conversation ids are one conversation.
    """
    own = ["conv_id", "message"]
    from_start = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(Window.partitionBy(*own))
    return (
        events.withColumn("_from", from_start)
        .groupBy(*own)
        .agg(
            F.min("seq").alias("seq"),
            F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
            F.array_sort(F.collect_list(F.when(F.coalesce(F.col("seq") >= F.col("_from"), F.lit(True)), F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))).alias("parts"),
        )
        .select("conv_id", "seq", "role", F.array_join("parts.text", "").alias("text"))
    )


def _escaped(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def rendered(messages: DataFrame) -> DataFrame:
    """``conv_id, seq, segment, loss_start, loss_length``: the training text, a row for each message.

    A conversation's text is its segments by ``seq``.  The loss mask covers what an
    assistant says, in code points of the segment.  Line breaks in roles are written
    as ``\\n``, and control strings in roles and texts are escaped; ``parsed`` undoes both.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), _escaped(role), F.lit("\n"))
    body = _escaped(F.coalesce("text", F.lit("")))
    return messages.select(
        "conv_id", "seq", F.concat(head, body, F.lit(END + "\n")).alias("segment"),
        F.length(head).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_length"),
    )


def parsed(segments: DataFrame) -> DataFrame:
    """``segments`` with ``role``, ``text`` and ``loss_text`` as they were before rendering."""
    inner = F.expr(f"substring(segment, {len(START) + 1}, length(segment) - {len(START) + len(END) + 1})")
    line_end = F.instr(inner, "\n")
    role = _plain(F.substring(inner, F.lit(1), line_end - 1))
    # Pairs of backslashes first become a character that the role's other escapes can't hold.
    role = F.array_join(F.transform(F.split(role, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")
    loss = F.substring("segment", F.col("loss_start") + 1, F.col("loss_length"))
    return segments.withColumns({"role": role, "text": _plain(F.substring(inner, line_end + 1, F.length(inner))), "loss_text": _plain(loss)})


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digests(turns: DataFrame) -> DataFrame:
    """``DIGEST`` of each conversation in ``parsed`` segments, to compare data sets by.

    A hash has to see a conversation in order, so one task reads it; it holds one
    batch at a time, however long the conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now: object = run
        state: list = []

        def close() -> None:
            if state:
                n, said, chars, learned, formatted = state
                done.append((now, n, said.hexdigest(), chars, learned.hexdigest(), formatted))

        for batch in batches:
            for conv, role, text, loss, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != now:
                    close()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            if len(done) > 10_000:
                yield _digest_batch(done)
                done = []
        close()
        if done:
            yield _digest_batch(done)

    ordered = turns.select("conv_id", "seq", "role", "text", "loss_text", F.length("segment").alias("size")).repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return ordered.drop("seq").mapInArrow(run, DIGEST)


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in DIGEST.split(", ")])
