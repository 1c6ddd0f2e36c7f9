"""Toxicity scores from a linear classifier on character n-grams.

Features are a text's runs of four and of six bytes, hashed into buckets.  Each counts with
the logarithm of its frequency, scaled by its naive Bayes log-count ratio between toxic
and other texts; logistic regression weighs them.  The classifier learns from a bounded sample of labelled rows, in which each class
weighs as much as it does among all labels, and keeps the buckets that tell the classes apart best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import LOWER, SPACE, Texts, mix, slices, texts

#: Labelled rows of each class that training reads at most.
SAMPLE_ROWS = 4000
BUCKET_BITS = 20
KEPT_BUCKETS = 2000
RUN_BYTES = (4, 6)
_TURNS = 150
_DECAY = 1e-4


class Classifier(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _runs(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run, and the text it is in, by text; white space is alike, and surrounds each text."""
    gap = max(RUN_BYTES)
    text = np.repeat(np.arange(len(t.offsets) - 1), np.diff(t.offsets))
    at = np.arange(len(t.data)) + gap * (text + 1)
    data = np.full(len(t.data) + gap * (len(t.offsets) + 1), 32, np.uint64)
    data[at] = np.where(SPACE[t.data], 32, LOWER[t.data])
    found = np.empty((len(at), len(RUN_BYTES)), np.int64)
    for column, size in enumerate(RUN_BYTES):
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key += data[at - 1 + k] << np.uint64(8 * k + 8)
        found[:, column] = mix(key) >> np.uint64(64 - BUCKET_BITS)
    return found.ravel(), np.repeat(text, len(RUN_BYTES))


def _counted(bucket: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct buckets and the logarithm of one plus how often they occur."""
    keys = np.sort(text * (1 << BUCKET_BITS) + bucket)
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[first] >> BUCKET_BITS, keys[first] & ((1 << BUCKET_BITS) - 1), np.log1p(np.diff(np.append(first, len(keys))))


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much of each bucket a task's toxic and other texts have."""
    sums = np.zeros((2, 1 << BUCKET_BITS))
    for batch in batches:
        for part in slices(batch):
            text, bucket, amount = _counted(*_runs(texts(part["text"])))
            toxic = part["toxic"].to_numpy()[text]
            for t in (0, 1):
                sums[t] += np.bincount(bucket[toxic == t], amount[toxic == t], 1 << BUCKET_BITS)
    found = np.flatnonzero(sums.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, sums[1, found], sums[0, found])], ["bucket", "yes", "no"])


def trained(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``labels`` (``doc_id, toxic``) of ``documents``; null labels are skipped.

    With labels of one class only, or none, every text gets their smoothed share.
    """
    documents = documents.select("doc_id", "text")
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = stored(known.join(documents.select("doc_id"), F.col("labelled") == F.col("doc_id"), "left_semi").dropDuplicates(["labelled"]), "usable_labels")
    labelled = dict(known.groupBy("toxic").count().collect())
    parts = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE_ROWS) for t in (0, 1)]
    sample = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * SAMPLE_ROWS rows of two numbers
    chosen = documents.join(sample, F.col("doc_id") == F.col("labelled")).select("labelled", F.col("text").cast("string").alias("text"), "toxic")
    chosen = stored(chosen.dropDuplicates(["labelled"]).select("text", "toxic"), "labelled_texts")
    sizes = dict(chosen.groupBy("toxic").count().collect())
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        share = (labelled.get(1, 0) + 1) / (sum(labelled.values()) + 2)
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    tally = chosen.mapInArrow(_tallied, "bucket long, yes double, no double").groupBy("bucket")
    tally = stored(tally.agg((F.sum("yes") + 1).alias("yes"), (F.sum("no") + 1).alias("no")), "bucket_tally")
    yes, no = tally.agg(F.sum("yes"), F.sum("no")).first()
    contrast = F.abs(F.col("yes") / positive - F.col("no") / negative) / F.sqrt(F.col("yes") + F.col("no"))
    best = tally.orderBy(contrast.desc(), "bucket").limit(KEPT_BUCKETS).collect()
    best.sort()
    kept = np.array([r["bucket"] for r in best])
    ratio = np.log([r["yes"] / yes * no / r["no"] for r in best])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BUCKET_BITS, -1)
        place[kept] = np.arange(len(kept))
        for batch in batches:
            for part in slices(batch):
                text, bucket, amount = _counted(*_runs(texts(part["text"])))
                there = place[bucket] >= 0
                text, bucket, amount = text[there], place[bucket[there]], amount[there]
                first = np.searchsorted(text, np.arange(len(part) + 1))
                columns = [[x[first[i] : first[i + 1]].astype(kind).tobytes() for i in range(len(part))] for x, kind in ((bucket, "<i4"), (amount, "<f4"))]
                yield pa.RecordBatch.from_arrays([part["toxic"], *(pa.array(x, pa.binary()) for x in columns)], ["toxic", "buckets", "amounts"])

    rows = chosen.mapInArrow(features, "toxic int, buckets binary, amounts binary").toArrow()
    buckets, amounts = ([np.frombuffer(x, kind) for x in rows[c].to_pylist()] for c, kind in (("buckets", "<i4"), ("amounts", "<f4")))
    toxic = rows["toxic"].to_numpy()
    stands_for = np.array([labelled[0] / negative, labelled[1] / positive])[toxic]
    weights, bias = fitted(buckets, amounts, ratio, toxic.astype(float), stands_for)
    return Classifier(kept, weights * ratio, bias)


def fitted(buckets: list[np.ndarray], amounts: list[np.ndarray], ratio: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on ``amounts * ratio``, by Adam; a row counts as often as ``stands_for`` says."""
    part = stands_for / stands_for.sum()
    own = np.repeat(np.arange(len(buckets)), [len(x) for x in buckets])
    flat = np.concatenate(buckets)
    value = np.concatenate(amounts) * ratio[flat]
    weights = np.zeros(len(ratio) + 1)  # the last is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, _TURNS + 1):
        score = np.bincount(own, weights[flat] * value, len(toxic)) + weights[-1]
        miss = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic) * part
        slope = np.append(np.bincount(flat, miss[own] * value, len(ratio)) + _DECAY * weights[:-1], miss.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        rate = 0.1 if turn < 0.6 * _TURNS else 0.03
        weights -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _scores(batch: pa.RecordBatch, classifier: Classifier, table: np.ndarray) -> np.ndarray:
    bucket, text = _runs(texts(batch["text"]))
    hit = np.flatnonzero(table[bucket])
    text, bucket, amount = _counted(bucket[hit], text[hit])
    total = np.bincount(text, table[bucket] * amount, len(batch)) + classifier.bias
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _table(classifier: Classifier) -> np.ndarray:
    table = np.zeros(1 << BUCKET_BITS)
    table[classifier.buckets] = classifier.weights
    return table


def scored(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``documents`` with ``score``, the probability that the text is toxic; null counts as empty.

    It takes the place of a column of that name.
    """
    columns = [c for c in documents.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(classifier)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_scores(part, classifier, table))], [*columns, "score"])

    return documents.select(*columns).mapInArrow(run, documents.select(*columns).schema.add("score", "double"))


def without_toxic(documents: DataFrame, classifier: Classifier, least: float = 0.7) -> DataFrame:
    """``documents`` that score less than ``least``, with all their columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(classifier)
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(_scores(part, classifier, table) < least))

    return documents.mapInArrow(run, documents.schema)
