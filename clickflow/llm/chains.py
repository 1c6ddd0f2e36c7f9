"""Rows with equal keys, linked in a chain: one link a row instead of one a pair.

``pre_linked`` combines what one task produces before the shuffle, so a key
shared by a third of all rows sends a few rows per task, not all of them.
``links`` then sorts by key and joins neighbours, holding one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm.words import mix

#: A row is an item under a key or, where ``other_id`` is given, a finished link.
ROW = "key long, id long, place long, other_id long, other_place long"
LINK = "id long, place long, other_id long, other_place long"
_NAMES = ["key", "id", "place", "other_id", "other_place"]
_HELD_ROWS = 1 << 20


def _partners(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For sorted rows: the row before that has the same key but another id, or -1."""
    run = np.ones(len(key), bool)
    run[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
    before = np.flatnonzero(run)[np.cumsum(run) - 1] - 1
    return np.where((before >= 0) & (key[before] == key), before, -1)


def _combined(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    key, ids, place = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.lexsort((place, ids, key))
    key, ids, place = key[order], ids[order], place[order]
    partner = _partners(key, ids)
    alone = partner < 0
    others = [pa.array(x[partner], mask=alone) for x in (ids, place)]
    spread = np.where(alone, key, mix((ids + place).astype(np.uint64)).astype(np.int64))  # finished links may go anywhere
    return pa.RecordBatch.from_arrays([pa.array(spread), pa.array(ids), pa.array(place), *others], _NAMES)


def pre_linked(items: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``ROW`` batches from a task's (key, id, place) arrays."""
    held, rows = [], 0
    for item in items:
        held.append(item)
        rows += len(item[0])
        if rows >= _HELD_ROWS:
            yield _combined(held)
            held, rows = [], 0
    if rows:
        yield _combined(held)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tail = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        done = batch["other_id"].is_valid()
        yield pa.RecordBatch.from_arrays([batch[x].filter(done) for x in _NAMES[1:]], _NAMES[1:])
        new = [batch[x].filter(batch["other_id"].is_null()).to_numpy(zero_copy_only=False) for x in _NAMES[:3]]
        key, ids, place = (np.concatenate(x) for x in zip(tail, new, strict=True))
        if not len(new[0]):
            continue
        partner = _partners(key, ids)
        found = np.flatnonzero(partner[len(tail[0]) :] >= 0) + len(tail[0])
        back = partner[found]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[found], place[found], ids[back], place[back])], _NAMES[1:])
        keep = [partner[-1], len(key) - 1] if partner[-1] >= 0 else [len(key) - 1]
        tail = [x[keep] for x in (key, ids, place)]


def links(rows: DataFrame) -> DataFrame:
    """``LINK`` rows: each item with one that has its key, another id and comes before it.

    ``id`` is always the greater one; an item that comes first under its key
    appears only as the other side.
    """
    return rows.repartition("key").sortWithinPartitions("key", "id", "place").mapInArrow(_linked, LINK)
