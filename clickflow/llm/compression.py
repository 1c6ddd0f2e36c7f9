"""Language-model scores by prediction by partial matching over bytes.

A text is its lower-cased words with one space between them and an end mark.  The model is a trie
of byte contexts: a byte is predicted from the longest context in which it was
seen, after an escape from each longer one.  An escape is as likely as the
context has different successors, and the shorter context leaves out those
successors, which the escape has ruled out.

The trie is counted over all training texts in Spark and cut into shards by the last two
bytes of the context, so that a task holds one shard however large the corpus is; each shard
scores the bytes that fall to it, and the sums are added up.  Word counts for a
unigram baseline are kept and looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import LOWER, Texts, Words, mix, slices, split, texts

#: Bytes of the longest context.
ORDER = 5
#: Contexts or words in one shard, about.
SHARD_ROWS = 4_000_000
_END = 255  # no UTF-8 text has this byte
_SYMBOL = np.uint64(255)
_HELD = 1 << 22
_SMOOTHING = 0.1
#: Stands for the end of a text among the word hashes.
_END_WORD = np.int64(0)


def _context(order: int) -> np.uint64:
    """The bits of a key that hold the last ``order`` bytes before the symbol."""
    return np.uint64(((1 << 8 * order) - 1) << (64 - 8 * order) if order else 0)


def keys(t: Texts, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Context and symbol of every byte, the latest byte on top and the symbol lowest, and where each text begins."""
    bare = np.flatnonzero(np.diff(w.first) == 0)
    starts, ends = (np.insert(x, w.first[bare], 0) for x in (w.starts, w.ends))
    words = w.first + np.searchsorted(bare, np.arange(len(w.first)))
    sizes = ends - starts
    total = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(total[-1], 32, np.uint64)
    shift = np.repeat(starts - total[:-1], sizes)
    at = np.arange(len(shift)) + np.repeat(np.arange(len(sizes)), sizes)
    data[at] = LOWER[t.data[at + shift]]
    first = total[words]
    data[first[1:] - 1] = _END
    place = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    key = data.copy()
    for k in range(1, ORDER + 1):
        before = np.full(len(data), _END, np.uint64)
        before[k:] = np.where(place[k:] >= k, data[:-k], _END)
        key |= before << np.uint64(64 - 8 * k)
    return key, first


def _sums(key: np.ndarray, amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([key[:1] == key[:1], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(amount[order], first) if len(first) else amount[:0]


def _counts(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = np.sort(key)
    first = np.flatnonzero(np.concatenate([key[:1] == key[:1], key[1:] != key[:-1]]))
    return key[first], np.diff(np.append(first, len(key)))


def counted(documents: DataFrame) -> DataFrame:
    """``word, key, count`` over all texts: of context and symbol where ``word`` is false, else of word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {False: [], True: []}

        def flush(word: bool) -> pa.RecordBatch:
            key, count = _sums(*(np.concatenate(x) for x in zip(*held[word], strict=True)))
            held[word] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), word)), pa.array(key.view(np.int64)), pa.array(count)], ["word", "key", "count"])

        for batch in batches:
            for part in slices(batch):
                t = texts(part["text"])
                w = split(t)
                held[False].append(_counts(keys(t, w)[0]))
                held[True] += [_counts(w.hashes), (np.array([_END_WORD], np.uint64), np.array([len(part)]))]
                for word in held:
                    if sum(len(x[0]) for x in held[word]) > _HELD:
                        yield flush(word)
        for word in held:
            if held[word]:
                yield flush(word)

    return documents.mapInArrow(run, "word boolean, key long, count long").groupBy("word", "key").agg(F.sum("count").alias("count"))


class Table(NamedTuple):
    """Values by 64-bit key: hashes in order, with a directory by their first bits."""

    hashes: np.ndarray
    values: np.ndarray
    directory: np.ndarray
    shift: np.uint64

    def get(self, key: np.ndarray) -> np.ndarray:
        """The keys' values; nan where there is none."""
        out = np.full(len(key), np.nan)
        if not len(self.hashes):
            return out
        sought = mix(key)
        slot = (sought >> self.shift).astype(np.int64)
        at, end, rows = self.directory[slot], self.directory[slot + 1], None
        while len(sought):
            at = np.minimum(at, len(self.hashes) - 1)
            hit = self.hashes[at] == sought
            found = np.flatnonzero(hit)
            out[found if rows is None else rows[found]] = self.values[at[found]]
            left = np.flatnonzero(~hit & (at + 1 < end))
            rows = left if rows is None else rows[left]
            sought, at, end = sought[left], at[left] + 1, end[left]
        return out


def table(key: np.ndarray, values: np.ndarray) -> Table:
    hashes = mix(key)
    order = np.argsort(hashes)
    bits = max(1, int(len(key)).bit_length())
    shift = np.uint64(64 - bits)
    directory = np.searchsorted(hashes[order] >> shift, np.arange((1 << bits) + 1).astype(np.uint64)).astype(np.int32)
    return Table(hashes[order], values[order], directory, shift)


class Level(NamedTuple):
    """Contexts of one length: the sums that predict a byte after an escape from a longer context, or without."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


class Trie(NamedTuple):
    longest: Table
    levels: list[Level]
    """From the longest contexts to the empty one."""


def _level(order: int, key: np.ndarray, count: np.ndarray) -> Level:
    contexts, first = np.unique(key & _context(order), return_index=True)
    sums = np.add.reduceat(count, first) if len(first) else count[:0]
    return Level(key, count, contexts, sums, np.diff(np.append(first, len(key))))


def trie(key: np.ndarray, count: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> Trie:
    """From counts of the longest contexts of a shard and, in ``short``, of one-byte contexts of the whole corpus."""
    levels = []
    key, count = _sums(key, count)
    for order in range(ORDER, -1, -1):
        if order == 1:
            key, count = short
        key, count = _sums(key & (_context(order) | _SYMBOL), count)
        levels.append(_level(order, key, count))
    top = levels[0]
    of = np.repeat(np.arange(len(top.contexts)), top.kinds)
    return Trie(table(top.keys, np.log10(top.counts / (top.total + top.kinds)[of]).astype(np.float32)), levels)


def _find(ordered: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ordered`` and whether they hold what is sought."""
    if not len(ordered):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.minimum(np.searchsorted(ordered, sought), len(ordered) - 1)
    return at, ordered[at] == sought


def log_probability(model: Trie, key: np.ndarray) -> np.ndarray:
    """log10 of the probability of each byte in its context."""
    out = model.longest.get(key)
    rows = np.flatnonzero(np.isnan(out))
    out[rows] = 0
    longer: Level | None = None
    for order, level in zip(range(ORDER, -1, -1), model.levels, strict=True):
        sought = key[rows]
        at, seen = _find(level.contexts, sought & _context(order))
        mass, kinds = (np.where(seen, x[at] if len(x) else 0, 0).astype(float) for x in (level.total, level.kinds))
        if longer is not None:
            known, there = _find(longer.contexts, sought & _context(order + 1))
            excluded = _excluded(longer, level, order, known[there])
            mass[there] -= excluded
            kinds[there] -= longer.kinds[known[there]]
        at, hit = _find(level.keys, sought & (_context(order) | _SYMBOL))
        whole = np.maximum(mass + kinds, 1)
        out[rows[hit]] += np.log10(level.counts[at[hit]] / whole[hit])
        escaped = ~hit & (kinds > 0)
        out[rows[escaped]] += np.log10(kinds[escaped] / whole[escaped])
        rows, longer = rows[~hit], level
    out[rows] -= np.log10(256)  # never seen anywhere
    return out


def _excluded(longer: Level, level: Level, order: int, contexts: np.ndarray) -> np.ndarray:
    """How often the shorter context had the successors that each of the longer ``contexts`` knows."""
    if not len(contexts):
        return np.zeros(0)
    first = np.cumsum(longer.kinds) - longer.kinds
    own, back = np.unique(contexts, return_inverse=True)
    sizes = longer.kinds[own]
    begin = np.cumsum(sizes) - sizes
    at = np.repeat(first[own] - begin, sizes) + np.arange(sizes.sum())
    found = np.searchsorted(level.keys, longer.keys[at] & (_context(order) | _SYMBOL))
    return np.add.reduceat(level.counts[found], begin)[back].astype(float)


def scored(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text by what the rows where ``training`` holds teach.

    Gives ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of
    ``documents`` (``doc_id, text``).  Tokens are words and one end per text; ``base_score`` is
    their smoothed unigram log10 probability and ``score`` that of the trie.  Null counts as an empty
    text.  With nothing to learn from, all bytes are equally likely.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("_training"))
    counts = stored(counted(source.where("_training").select("text")), "context_counts")
    sizes = {r["word"]: r for r in counts.groupBy("word").agg(F.count("*").alias("rows"), F.sum("count").alias("total")).collect()}
    tokens, kinds = (sizes[True]["total"], sizes[True]["rows"]) if True in sizes else (0, 0)
    shards = max([r["rows"] for r in sizes.values()], default=0) // SHARD_ROWS + 1
    last_two = F.shiftrightunsigned("key", 48)
    placed = counts.withColumn("shard", F.pmod(F.xxhash64(F.when(F.col("word"), F.col("key")).otherwise(last_two)), F.lit(shards)))
    one_byte = F.col("key").bitwiseAND(F.lit(int((_context(1) | _SYMBOL).view(np.int64))))
    short = _arrays(counts.where("not word").groupBy(one_byte.alias("key")).agg(F.sum("count").alias("count")))  # at most 65,536 rows
    rows = source.drop("_training").withColumn("row", F.monotonically_increasing_id())
    parts = [_scored_by(rows, placed.where(F.col("shard") == s), short, s, shards, tokens, kinds) for s in range(shards)]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    total = both.groupBy("row", "doc_id").agg(F.max("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
    return total.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.select("key", "count").toArrow()
    return rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()


def _shard_of(values: np.ndarray, shards: int) -> np.ndarray:
    """Spark's ``pmod(xxhash64(value), shards)`` of long values."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    h = np.full(len(values), 42, np.uint64) + p5 + np.uint64(8)
    h ^= turned(values * p2, 31) * p1
    h = turned(h, 27) * p1 + p4
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return np.mod((h ^ h >> np.uint64(32)).view(np.int64), shards)


def _scored_by(rows: DataFrame, shard: DataFrame, short: tuple, number: int, shards: int, tokens: int, kinds: int) -> DataFrame:
    """What one shard knows about each text."""
    word_keys, word_counts = _arrays(shard.where("word"))
    floor = tokens + _SMOOTHING * (kinds + 1)
    model = rows.sparkSession.sparkContext.broadcast((
        trie(*_arrays(shard.where("not word")), short),
        table(word_keys, np.log10((word_counts + _SMOOTHING) / floor)),
    ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, words = model.value
        for batch in batches:
            for part in slices(batch):
                t = texts(part["text"])
                w = split(t)
                n_tokens = np.diff(w.first) + 1
                token = np.insert(w.hashes, w.first[1:], np.uint64(_END_WORD))
                text = np.repeat(np.arange(len(part)), n_tokens)
                key, first = keys(t, w)
                of = np.repeat(np.arange(len(part)), np.diff(first))
                if shards > 1:
                    own = _shard_of(token, shards) == number
                    token, text = token[own], text[own]
                    own = _shard_of(key >> np.uint64(48), shards) == number
                    key, of = key[own], of[own]
                base = words.get(token)
                known = ~np.isnan(base)
                base[~known] = np.log10(_SMOOTHING / floor)
                sums = [np.bincount(text, x, len(part)) for x in (known, base)]
                score = np.bincount(of, log_probability(contexts, key), len(part))
                columns = [pa.array(n_tokens), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(score)]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *columns], ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    return rows.mapInArrow(run, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
