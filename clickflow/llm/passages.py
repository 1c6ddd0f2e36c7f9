"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes only those at minimisers are kept: places whose next words have
the least hash within a window, so equal passages keep equal places.  Suffixes are
sorted by their first words; where neighbours agree, all long runs of words around
them are compared in the same way, so a passage is found whichever document has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.chains import ROW, links, pre_linked
from clickflow.llm.tables import free_name
from clickflow.llm.words import Words, mix, runs_hash, slices, split, texts

#: Every repeat of this many words is found.
LEAST_WORDS = 50
#: Words whose hash is compared to choose a place.
_SEED = 5
#: Places of which one is kept; a run of ``LEAST_WORDS`` begins less than this before a kept suffix.
_WINDOW = 16


def _window(values: np.ndarray, size: int, extreme: np.ufunc) -> np.ndarray:
    """``extreme`` of each value and the ``size - 1`` after it, ``size`` a power of two; the end repeats."""
    step = 1
    while step < size:
        values = extreme(values, np.concatenate([values[step:], np.repeat(values[-1:], min(step, len(values)))])[: len(values)])
        step *= 2
    return values


def kept_suffixes(w: Words, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each kept suffix's first word, and a hash of its first ``prefix`` words."""
    n = len(w.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.repeat(w.first[1:], np.diff(w.first))
    place = np.arange(n)
    seeds = runs_hash(w.hashes, place, np.minimum(place + _SEED, n))
    least = _window(seeds, _WINDOW, np.minimum)
    least[place + _WINDOW + _SEED - 1 > ends] = 0  # the window leaves the text
    back = _window(least[::-1], _WINDOW, np.maximum)[::-1]
    # A place is the least of some window that begins up to a window before it.
    chosen = seeds == least
    for k in range(1, _WINDOW):
        chosen[k:] |= seeds[k:] == least[:-k]
    kept = np.flatnonzero(chosen & (back > 0) & (place + prefix <= ends))
    return kept, runs_hash(w.hashes, kept, kept + prefix)


def repeated(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, start, words, earlier_id``: passages that a document with a smaller id has too.

    ``start`` counts words from 0.  Every passage of at least ``least_words`` lower-cased
    words is reported in all documents but the first, and no other words are.  Parts that
    overlap are one passage; ``earlier_id`` has at least ``least_words`` of it.  Repeats within one document don't count, nor do rows without an id; null and
    empty texts have no passages; repeated rows are one document.
    """
    prefix = least_words - _WINDOW + 1
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def items() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for part in slices(batch):
                    w = split(texts(part["text"]))
                    at, key = kept_suffixes(w, prefix)
                    text = np.searchsorted(w.first, at, "right") - 1
                    yield key.view(np.int64), part["doc_id"].to_numpy()[text], at - w.first[text]

        return pre_linked(items())

    matches = links(source.mapInArrow(suffixes, ROW))
    sides = F.explode(F.array(F.struct(F.col("id").alias("doc"), "place"), F.struct(F.col("other_id").alias("doc"), F.col("other_place").alias("place"))))
    by_doc = matches.select(sides.alias("side")).groupBy("side.doc").agg(F.collect_set("side.place").alias("places"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def items() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for part in slices(batch):
                    w = split(texts(part["text"]))
                    places = part["places"]
                    asked = places.flatten().to_numpy() + np.repeat(w.first[:-1], places.value_lengths().to_numpy())
                    start = _runs_around(w, asked, prefix, least_words)
                    text = np.searchsorted(w.first, start, "right") - 1
                    yield runs_hash(w.hashes, start, start + least_words).view(np.int64), part["doc_id"].to_numpy()[text], start - w.first[text]

        return pre_linked(items())

    again = links(source.join(by_doc, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "places").mapInArrow(runs, ROW))
    starts = again.groupBy("id", "place").agg(F.min("other_id").alias("earlier_id"))
    span = F.col("place") - F.row_number().over(Window.partitionBy("id").orderBy("place"))
    return (
        starts.withColumn("span", span).groupBy("id", "span")
        .agg(F.min("place").alias("start"), (F.max("place") - F.min("place") + least_words).alias("words"), F.min("earlier_id").alias("earlier_id"))
        .select(F.col("id").alias("doc_id"), "start", "words", "earlier_id")
    )


def _runs_around(w: Words, asked: np.ndarray, prefix: int, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words that hold a kept suffix's prefix, for suffixes that begin like one at ``asked``."""
    at, key = kept_suffixes(w, prefix)
    text = np.searchsorted(w.first, at, "right") - 1
    own = mix(key + text.astype(np.uint64))  # a text can have the same words in several places
    at = at[np.isin(own, own[np.isin(at, asked)])]
    text = np.searchsorted(w.first, at, "right") - 1
    start = at[:, None] - np.arange(_WINDOW)
    inside = (start >= w.first[text][:, None]) & (start + size <= w.first[text + 1][:, None])
    return np.unique(start[inside])


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` less the given passages (``doc_id, start, words``), with ``n_chars`` as it is then.

    Texts of which nothing but white space is left go; all others, blank ones
    too, stay.
    """
    columns, name, cut_id = documents.columns, free_name(documents, "cuts"), free_name(documents, "cut_id")
    cuts = passages.groupBy(F.col("doc_id").alias(cut_id)).agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias(name))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                new, rest = part["text"].to_pylist(), np.ones(len(part), bool)
                rows = np.flatnonzero(part[name].is_valid().to_numpy(zero_copy_only=False))
                if len(rows):
                    t = texts(part["text"])
                    w = split(t)
                for k in rows.tolist():
                    begin, end = int(t.offsets[k]), int(t.offsets[k + 1])
                    starts = np.append(w.starts[w.first[k] : w.first[k + 1]], end)
                    pieces = []
                    for c in part[name][k].as_py():
                        if (to := int(starts[min(c["start"], len(starts) - 1)])) > begin:
                            pieces.append(t.data[begin:to].tobytes())
                        begin = max(begin, int(starts[min(c["start"] + c["words"], len(starts) - 1)]))
                    new[k] = b"".join([*pieces, t.data[begin:end].tobytes()]).decode()
                    rest[k] = bool(new[k].strip())
                out = [pa.array(new, pa.string()) if c == "text" else part[c] for c in columns]
                yield pa.RecordBatch.from_arrays(out, columns).filter(pa.array(rest))

    schema = documents.schema
    left = documents.join(cuts, F.col("doc_id") == F.col(cut_id), "left").select(*columns, name).mapInArrow(cut, schema)
    return left.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in columns else left
