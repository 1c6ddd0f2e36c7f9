"""Repair of damaged conversations by the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system message and then one or more pairs of
a user's and an assistant's message.  Roles count by their first letter.  The edits are

* ``Keep`` a message, for nothing;
* ``Rerole`` it to user or assistant, for 2;
* ``Delete`` it, for 3: what has to happen to blank and repeated ones;
* ``Insert`` an empty message of the user or assistant, for 2.

A truncated message that isn't deleted costs 1 more.  Of equally cheap edits, those whose
initials come first in ASCII are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDITS = "conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string"
REPORT = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
FAULTS = [None, "blank", "duplicate", "truncated"]
_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1
#: What a conversation so far ends with: nothing, a system, a user's or an assistant's message.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where a user's or assistant's message, whichever fits, leads to from each of these.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_BATCH_ROWS, _BATCH_CHARS = 1000, 4_000_000


def _kept(code: int, at: int) -> int | None:
    """Where keeping a message leads to from ``at``; None where its role doesn't fit."""
    role = code >> 2
    if role == _SYSTEM:
        return _SYSTEM if at == _NOTHING else None
    return role if role == _NEXT[at] else None


def _steps(code: int, at: int, costs: list[int]) -> Iterator[tuple[str, int, int]]:
    """Edits of the next message in ASCII order, what they lead to and cost; ``costs`` is for the rest."""
    fault = FAULTS[code & 3]
    yield "Delete", at, _DELETE + costs[at]
    if fault not in ("blank", "duplicate"):
        extra = _TRUNCATED if fault else 0
        to = _kept(code, at)
        if to is not None:
            yield "Keep", to, extra + costs[to]
        yield "Rerole", _NEXT[at], _REROLE + extra + costs[_NEXT[at]]


def _with_inserts(costs: list[int]) -> list[int]:
    """The costs once messages may also be inserted first; two in a row are the most that helps."""
    for _ in range(3):
        costs = [min(costs[at], _INSERT + costs[_NEXT[at]]) for at in range(4)]
    return costs


_FAR = 1 << 60
_END = _with_inserts([0, _FAR, _FAR, 0])


def _before(code: int, costs: list[int]) -> list[int]:
    """The cheapest costs from before a message on, given those from after it."""
    return _with_inserts([min(cost for _, _, cost in _steps(code, at, costs)) for at in range(4)])


def cheapest_edits(codes: bytes | bytearray) -> Iterator[tuple[str, int]]:
    """Edits and what they lead to, for messages given as ``4 * role + fault``.

    Costs are worked out from the end, but kept only at every ``sqrt(n)``-th message.  On the
    way forward each block between two of those is worked out again.  So memory is that of
    the codes and of about ``2 * sqrt(n)`` lists of four costs.
    """
    n = len(codes)
    block = isqrt(n) + 1
    costs, checkpoints = _END, {n: _END}
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    at = _NOTHING
    for start in range(0, n, block):
        end = min(start + block, n)
        after = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            after.append(_before(codes[i], after[-1]))
        for i in range(start, end):
            now, rest = after.pop(), after[-1]
            while True:
                steps = [*_steps(codes[i], at, rest), ("Insert", _NEXT[at], _INSERT + now[_NEXT[at]])]
                edit, to, _ = min(s for s in steps if s[2] == now[at])
                at = to
                yield edit, at
                if edit != "Insert":
                    break
    while _END[at]:
        at = _NEXT[at]
        yield "Insert", at


def _classified(turns: DataFrame) -> DataFrame:
    """Messages with ``tie``, a digest that orders those of one turn, and ``code``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.regexp_extract(text, r"([^ \t-\r])[ \t-\r]*\z", 1)
    first = F.substring(role, 1, 1)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({
        "tie": F.md5("text"),
        "kind": F.when(first == "s", _SYSTEM).when(first == "u", _USER).when(first == "a", _ASSISTANT).otherwise(0),
        "blank": last == "",
        "cut": ~last.isin(".", "!", "?"),
    })


def repaired(turns: DataFrame) -> DataFrame:
    """``EDITS`` that repair the conversations in ``conv_id, turn, role, text``, one row each.

    Messages are taken by turn, null first, then by role and a digest of the text.  A
    message is blank if it is all white space, a duplicate if an earlier one has its role
    and text, and truncated if it doesn't end in ``.``, ``!`` or ``?``; the first of these
    counts.  Null roles and texts are empty ones, and null ``conv_id`` are one conversation.
    Deleted messages are rows too; inserted ones have no ``fault``, ``turn`` and ``old_role``.

    A task reads a conversation twice, by the shuffle's sort: first a byte per message,
    to find the edits, then the texts.  It never holds the texts of more than one batch.
    """
    rows = _classified(turns)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "tie").orderBy("turn"))
    fault = F.when(F.col("blank"), 1).when(earlier > 1, 2).when(F.col("cut"), 3).otherwise(0)
    codes = rows.drop("text").withColumn("nth", earlier).select("conv_id", F.lit(0).alias("pass"), "turn", "role", "tie", "nth", (F.col("kind") * 4 + fault).alias("code"), F.lit(None).cast("string").alias("text"))
    texts = rows.select("conv_id", F.lit(1).alias("pass"), "turn", "role", "tie", F.lit(0).alias("nth"), F.lit(0).alias("code"), "text")
    order = ["conv_id", "pass", "turn", "role", "tie", "nth"]
    both = codes.unionByName(texts).repartition("conv_id").sortWithinPartitions(*order)
    return both.select("conv_id", "pass", "turn", "role", "code", "text").mapInArrow(_edit_batches, EDITS)


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    chars = 0
    for row in _edited(batches):
        out.append(row)
        chars += len(row[-1])
        if len(out) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
            yield _batch(out, EDITS)
            out, chars = [], 0
    if out:
        yield _batch(out, EDITS)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    codes, edits, conv = bytearray(), iter(()), None
    place = i = 0

    def inserts_at_end() -> Iterator[tuple]:
        for n, (edit, at) in enumerate(edits, place):
            yield conv, n, edit, None, None, None, _ROLE[at], ""

    for batch in batches:
        for now, second, turn, role, code, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not second:
                if i == len(codes):  # the last conversation's texts are through
                    yield from inserts_at_end()
                    codes, i, place, edits, conv = bytearray(), 0, 0, iter(()), now
                codes.append(code)
                continue
            if i == 0:
                edits = cheapest_edits(codes)
            for edit, at in edits:
                if edit != "Insert":
                    break
                yield conv, place, edit, None, None, None, _ROLE[at], ""
                place += 1
            yield conv, place, edit, FAULTS[codes[i] & 3], turn, role, _ROLE[at] if edit == "Rerole" else role, text
            place, i = place + 1, i + 1
    yield from inserts_at_end()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(c, {"long": pa.int64(), "string": pa.string()}[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def reports(edits: DataFrame) -> DataFrame:
    """``REPORT`` of each conversation in ``EDITS``: its faults, what the repair costs and gives.

    ``illegal`` counts neighbours whose roles don't follow each other in a sound
    conversation.  ``repaired_sha256`` is the digest of the repaired messages as
    ``role:text`` lines.  One task reads a conversation in order, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now, state = None, None
        for batch in batches:
            for conv, edit, fault, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != now:
                    if state:
                        done.append((now, *state.row()))
                    now, state = conv, _Summary()
                state.add(edit, fault, old_role, role, text)
            if len(done) >= _BATCH_ROWS:
                yield _batch(done, REPORT)
                done = []
        if state:
            done.append((now, *state.row()))
            yield _batch(done, REPORT)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "edit", "fault", "old_role", "role", "text").mapInArrow(run, REPORT)


_COST = {"Keep": 0, "Rerole": _REROLE, "Delete": _DELETE, "Insert": _INSERT}


class _Summary:
    def __init__(self) -> None:
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = 0
        self.last: str | None = None
        self.audit = bytearray()
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, edit: str, fault: str | None, old_role: str | None, role: str, text: str) -> None:
        self.audit += edit[0].encode()
        self.cost += _COST[edit] + (_TRUNCATED if fault == "truncated" and edit != "Delete" else 0)
        if edit != "Insert":
            self.faults[fault] += 1
            self.illegal += self.last is not None and self.last + old_role[:1] not in ("su", "ua", "au")
            self.last = old_role[:1]
        if edit != "Delete":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        faults = [self.faults[f] for f in FAULTS[1:]]
        return *faults, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def gaps(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps``: how many turns are missing between a conversation's first and last."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def structure(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``REPORT`` and ``gaps`` for each ``conv_id`` of ``conversations``, also if it has no turns left."""
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = reports(repaired(turns)).join(gaps(turns), "conv_id")
    columns = ["gaps", *[c.split()[0] for c in REPORT.split(", ")[1:]]]
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, "conv_id", "left").select("conv_id", *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in columns])
