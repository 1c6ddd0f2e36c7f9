"""Tokenising documents and packing them into sequences of a fixed length.

Packing solves the configuration linear program over the histogram of lengths: a
configuration is a set of lengths that fit one sequence, and the program covers
all pieces with as few configurations as possible.  Multiplicative weights solve
it, with a knapsack dynamic program to price configurations; whole copies are
kept and what rounding leaves is packed best-fit.  Only the histogram, one count
for each length class, reaches the driver; Spark numbers the pieces of each class
and looks up each number's sequence.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import Words, slices, split, texts

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Length classes of the linear program; a sequence of 4096 tokens has classes of 8.
CLASSES = 512
#: Pieces of up to so many units are bundled, into up to ``_BUNDLED_UNITS``.
_SHORT_UNITS, _BUNDLED_UNITS = 16, 128
#: Configurations priced; also bounds the table that Spark broadcasts.
TURNS = 800
#: Parts in which the pieces of one length class are numbered.
PARTS = 256
#: Marks that are encoded apart from the word before them, so that fewer words are new.
MARKS = ".,;:!?)"
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_500_000


class WordIds:
    """Token ids of words, each encoded once.

    For tokenizers that drop white space and keep letters and marks apart, so that a
    text's ids are those of its words one after another.  New words are encoded many at
    a time.  Where one made of letters ends is told by the tokenizer's suffix for word
    ends; others get a digit as separator, and those that hold that digit are encoded alone.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Strings that are one token wherever they stand, also within a word.
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.separator = self.whole("0")[0]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether each id ends a word.
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool) if suffix else None
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(1 << 20, np.uint32), np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int64)
        self.used = 0

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _remember(self, keys: list[int], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add ``keys``, whose ids are ``ids[start:end]``."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        n = len(self.place)
        while n + len(keys) > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[n : n + len(keys)] = self.used + starts
        self.lengths[n : n + len(keys)] = ends - starts
        self.used += len(ids)
        self.place.update(zip(keys, range(n, n + len(keys)), strict=True))

    def _learn_joined(self, keys: list[int], words: list[str], chosen: list[int], separator: str) -> None:
        parts = [chosen[at : at + 256] for at in range(0, len(chosen), 256)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([separator.join([words[i] for i in p]) for p in parts], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            if separator == " ":
                ends = np.flatnonzero(self.ends[ids]) + 1
                starts = np.append(0, ends[:-1])
            else:
                between = np.flatnonzero(ids == self.separator)
                starts, ends = np.append(0, between + 1), np.append(between, len(ids))
            self._remember([keys[i] for i in part], ids, starts, ends)

    def learn(self, keys: list[int], words: list[str]) -> None:
        letters = [self.ends is not None and w.isalpha() for w in words]
        self._learn_joined(keys, words, [i for i, x in enumerate(letters) if x], " ")
        self._learn_joined(keys, words, [i for i, w in enumerate(words) if not letters[i] and "0" not in w], " 0 ")
        for i, w in enumerate(words):
            if "0" in w:
                ids = self.whole(w)
                self._remember([keys[i]], ids, np.zeros(1, np.int64), np.full(1, len(ids)))

    def of(self, w: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and where each text's ids begin."""
        keys, at, back = np.unique(w.hashes, return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_WORDS:
            self.forget()
        keys = keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.place]
        if new:
            raw, where = data.tobytes(), at[new]
            self.learn([keys[i] for i in new], [raw[a:b].decode() for a, b in zip(w.starts[where].tolist(), w.ends[where].tolist(), strict=True)])
        place = np.array([self.place[k] for k in keys], np.int64)[back]
        lengths = self.lengths[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[place] - total[:-1], lengths) + np.arange(total[-1])
        return self.ids[source], total[w.first]


_WORD_IDS: dict[str, WordIds] = {}


def _with_any(column: pa.Array, strings: list[str]) -> list[int]:
    """Places of the texts that hold any of ``strings``."""
    return sorted({i for x in strings for i in np.flatnonzero(pc.fill_null(pc.match_substring(column, x), False).to_numpy(zero_copy_only=False)).tolist()})


def token_pieces(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """``PIECES`` of every document: its token ids and ``end_id``, cut only where longer than ``size``.

    ``tokenizer`` is the path of a tokenizer file that drops white space, readable
    on every machine.  ``ids`` holds little-endian unsigned 32-bit numbers.  Null and
    empty texts give one piece with ``end_id`` alone.  Texts with one of the tokenizer's
    special strings are encoded whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WORD_IDS.setdefault(tokenizer, None) or _WORD_IDS.update({tokenizer: WordIds(tokenizer)}) or _WORD_IDS[tokenizer]
        for batch in batches:
            for part in slices(batch):
                t = texts(part["text"])
                ids, first = known.of(split(t, MARKS), t.data)
                whole = {i: known.whole(part["text"][i].as_py()) for i in _with_any(part["text"], known.special)}
                rows: list[tuple[int, int, int, int, bytes]] = []
                for i in range(len(part)):
                    own = np.append(whole[i] if i in whole else ids[first[i] : first[i + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(i, k, s, len(x := own[s : s + size]), x.tobytes()) for k, s in enumerate(range(0, len(own), size))]
                of, piece, start, length, content = zip(*rows, strict=True)
                columns = [part["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(content, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def _priced(value: np.ndarray) -> Counter:
    """The most valuable set of classes that fits one sequence; class c takes c of ``CLASSES``."""
    best, last = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1, int)
    for room in range(1, CLASSES + 1):
        gain = best[room - 1 :: -1] + value[1 : room + 1]
        c = int(gain.argmax())
        best[room], last[room] = (gain[c], c + 1) if gain[c] > best[room - 1] else (best[room - 1], 0)
    found, room = Counter(), CLASSES
    while room:
        found[int(last[room])] += 1
        room -= max(1, int(last[room]))
    found.pop(0, None)
    return found


def configurations(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Sets of classes and how many sequences to fill with each, covering all ``counts`` pieces.

    ``counts[c]`` pieces need c of a sequence's ``CLASSES`` units.
    """
    left = counts.astype(np.int64).copy()
    chosen: list[tuple[Counter, int]] = []
    demand = np.maximum(counts, 1).astype(float)
    weight = np.where(counts > 0, 1 / demand, 0.0)
    amounts: dict[tuple, float] = {}
    if counts.sum() > CLASSES:  # else rounding would leave nothing
        covered = np.zeros(CLASSES + 1)
        for _ in range(TURNS):
            config = _priced(weight * np.arange(CLASSES + 1))
            classes = np.array(list(config))
            each = np.array(list(config.values()))
            step = float((demand[classes] / each).min()) / 8
            amounts[key] = amounts.get(key := tuple(sorted(config.items())), 0.0) + step
            covered[classes] += each * step / demand[classes]
            weight[classes] *= np.exp(-each * step / demand[classes])
        scale = 1 / max(1e-9, float(np.average(covered, weights=counts * np.arange(CLASSES + 1))))
        for key, amount in sorted(amounts.items(), key=lambda x: -x[1]):
            n = min(int(amount * scale), *(int(left[c] // k) for c, k in key))
            if n > 0:
                chosen.append((Counter(dict(key)), n))
                for c, k in key:
                    left[c] -= n * k
    return chosen + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[Counter, int]]:
    """Pack the rest, longest first, each into the fullest sequence with room for it.

    Works on groups of equally filled sequences, so its cost depends on the
    number of classes, not of pieces.
    """
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    for c in np.flatnonzero(left)[::-1].tolist():
        n = int(left[c])
        while n:
            room = min((r for r in rooms if r >= c), default=CLASSES)
            held, many = rooms[room].pop() if room in rooms else (Counter(), -(-n // (CLASSES // c)))
            if room in rooms and not rooms[room]:
                del rooms[room]
            fit = min(room // c, n)
            take = min(many, n // fit)
            if many > take:
                if held:
                    rooms.setdefault(room, []).append((held, many - take))
            rooms.setdefault(room - fit * c, []).append((held + Counter({c: fit}), take))
            n -= take * fit
    return [x for group in rooms.values() for x in group]


@dataclass
class _Bundles:
    """How pieces of each kind are put together before sequences are planned.

    A sequence is planned in ``CLASSES`` units, and a few tokens that are rounded up to a
    unit would waste much of it.  So short pieces of one length, ``kind``, first fill
    bundles.  Longer ones stay alone; their kinds are units.  ``rest`` is the last bundle.
    """

    each: np.ndarray
    full: np.ndarray
    units: np.ndarray
    first: np.ndarray
    rest_units: np.ndarray
    rest_first: np.ndarray

    @staticmethod
    def of(pieces: np.ndarray, short: int, unit: int) -> tuple[_Bundles, np.ndarray]:
        """Bundles of ``pieces[kind]`` pieces, and how many there are of each number of units."""
        kinds = np.arange(len(pieces))
        length = np.where(kinds <= short, np.maximum(kinds, 1), (kinds - short) * unit)
        each = np.where(kinds <= short, np.maximum(1, _BUNDLED_UNITS * unit // length), 1)
        full, rest = np.divmod(pieces, each)
        units, rest_units = -(-each * length // unit), -(-rest * length // unit)
        counts = np.zeros(CLASSES + 1, np.int64)
        first, rest_first = np.zeros_like(full), np.zeros_like(full)
        for many, size, at in ((full, units, first), (np.minimum(rest, 1), rest_units, rest_first)):
            for kind in np.flatnonzero(many):
                at[kind] = counts[size[kind]]
                counts[size[kind]] += many[kind]
        return _Bundles(each, full, units, first, rest_units, rest_first), counts

    def place(self, kind: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units of the bundle that holds each piece, and the bundle's number among those."""
        bundle = number // self.each[kind]
        last = bundle >= self.full[kind]
        return np.where(last, self.rest_units[kind], self.units[kind]), np.where(last, self.rest_first[kind], self.first[kind] + bundle)


def packed(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length``) of at most ``size`` tokens.

    ``pieces`` is read twice, so hand over a written table.  Offsets run without
    gaps from 0.  An empty table gives no rows; repeated rows are packed as often as
    they come.
    """
    unit = -(-size // CLASSES)
    short = _SHORT_UNITS * unit
    kind = F.when(F.col("length") <= short, F.col("length")).otherwise(short + F.ceil(F.col("length") / unit)).cast("int")
    classed = pieces.withColumn("_kind", kind).withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    before = Window.partitionBy("_kind").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = classed.groupBy("_kind", "_part").count()
    held = np.zeros(short + CLASSES + 1, np.int64)
    for k, n in parts.groupBy("_kind").agg(F.sum("count")).collect():  # at most one row a kind
        held[k] = n
    bundles, counts = _Bundles.of(held, short, unit)
    starts: dict[int, list[tuple[int, int, int]]] = {}
    done, sequences = Counter(), 0
    for config, copies in configurations(counts):
        for c, each in config.items():
            starts.setdefault(c, []).append((done[c], sequences, each))
            done[c] += each * copies
        sequences += copies
    table = {c: np.array(x, np.int64) for c, x in starts.items()}

    @F.pandas_udf("long")
    def sequence(kind: pd.Series, number: pd.Series) -> pd.Series:
        units, bundle = bundles.place(kind.to_numpy(), number.to_numpy())
        out = np.zeros(len(kind), np.int64)
        for c in np.unique(units).tolist():
            rows = np.flatnonzero(units == c)
            first, base, each = table[c].T
            at = np.searchsorted(first, bundle[rows], "right") - 1
            out[rows] = base[at] + (bundle[rows] - first[at]) // each[at]
        return pd.Series(out)

    offsets = parts.select("_kind", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_kind", "_part").orderBy("doc_id", "piece", "length")
    numbered = classed.withColumn("_number", F.row_number().over(own)).join(offsets, ["_kind", "_part"])
    placed = numbered.withColumn("sequence_id", sequence("_kind", F.col("_before") + F.col("_number") - 1))
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "_number", "_kind", "_part").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's token pieces with their ids, packed into sequences."""
    return packed(stored(token_pieces(documents, tokenizer, size, end_id), "token_pieces"), size)
