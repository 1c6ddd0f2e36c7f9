"""Exact Jaccard join of documents on word n-grams, by partition-and-enumerate signatures.

Two sets of m and n features with a Jaccard similarity of at least t differ in
at most (1 - t) / (1 + t) * (m + n) features.  Sizes fall into bands, each with
the largest such difference k of its sets.  The feature domain is dealt into more
than k parts, so two similar sets agree on a whole part, and the hash of that part
is a signature both have.  Parts in which a set has nothing say little: with
``spare`` further parts a non-empty part agrees too unless both sets have more
empty parts than that, and only sets with so many have signatures for them.

Sets that share signatures are chained (a link a row, never all pairs) into
clusters.  At 80% a part holds only about four features, so texts that merely share
a passage share signatures too and clusters grow large.  Within a cluster, similar
sets have one of their rarest features in common; links by those alone leave small
clusters, which are compared exactly, large ones in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.chains import ROW, links, pre_linked
from clickflow.llm.components import components
from clickflow.llm.tables import stored
from clickflow.llm.words import mix, shingle_sets, slices, split, texts

#: Features of one side of a block comparison; larger clusters take more blocks.
BLOCK_FEATURES = 1_000_000
_BAND_GROWTH = 1.3
_SALT = np.uint64(0xA0761D6478BD642F)


def _set_id(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set, whatever the order of its features; 0 for empty sets."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ _SALT), out=total[1:])
    sizes = np.diff(first)
    return np.where(sizes > 0, mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64)), 0).astype(np.int64)


def _differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The most features in which two sets of this size can differ and still link."""
    return 2 * sizes * (100 - percent) // (100 + percent)


def _bands(largest: int, percent: int) -> np.ndarray:
    """Largest set size of each band, growing until ``largest`` is covered."""
    tops = [0]
    while tops[-1] < largest:
        k = _differences(np.int64(tops[-1] + 1), percent)
        same_k = int((k + 1) * (100 + percent) - 1) // (2 * (100 - percent)) if percent < 100 else largest
        tops.append(max(same_k, int(tops[-1] * _BAND_GROWTH)))
    return np.array(tops)


def signatures(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of its set) for sets of sorted feature hashes."""
    sizes = np.diff(first)
    largest_partner = sizes * 100 // percent
    tops = _bands(int(largest_partner.max(initial=0)), percent)
    low, high = np.searchsorted(tops, sizes), np.searchsorted(tops, largest_partner)
    found = []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(hashes ^ _SALT)
    for step in range(int((high - low).max(initial=0)) + 1):
        band = low + step
        differ = np.where((band <= high) & (sizes > 0), _differences(tops[np.minimum(band, len(tops) - 1)], percent), 0)
        spare = 2 + differ // 12
        parts = np.where(differ > 0, differ + 1 + spare, 0)  # sets that may not differ at all need no signature
        start = np.cumsum(parts) - parts
        used = parts[owner] > 0
        part = start[owner[used]] + ((hashes[used] & np.uint64(0xFFFFFFFF)) * parts[owner[used]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        n = int(parts.sum())
        halves = [np.bincount(part, (spread[used] >> np.uint64(s) & np.uint64(0xFFFFFFF)).astype(float), n) for s in (0, 32)]
        of = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(n) - start[of]
        content = mix(halves[0].astype(np.uint64) ^ halves[1].astype(np.uint64) << np.uint64(30))
        empty = halves[0] + halves[1] == 0
        many = np.bincount(of[empty], minlength=len(sizes)) > spare
        keep = ~empty | many[of]
        key = mix(content + (band[of].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        found.append((key[keep].astype(np.int64), of[keep]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under the exact similarity."""
    sizes = np.array([len(x) for x in sets])
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    features = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(features.max(initial=0)) + 1, np.int64)
    open_sets: list[int] = []
    flat, at, among = features, first[:-1], left
    while len(left):
        if not open_sets:
            open_sets, left = [int(left[0])], left[1:]
            root[open_sets[0]] = open_sets[0]
        if len(left) < 0.7 * len(among):  # compare with what is left only
            among = left
            flat = np.concatenate([features[first[i] : first[i + 1]] for i in among]) if len(among) else features[:0]
            at = np.cumsum(sizes[among]) - sizes[among]
        if not len(left):
            break
        one = open_sets.pop()
        own = features[first[one] : first[one + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat], at)
        marked[own] = 0
        near = 100 * common >= percent * (sizes[among] + sizes[one] - common)
        near = among[near & (root[among] < 0)]
        root[near] = root[one]
        open_sets += near.tolist()
        left = left[root[left] < 0]
    return root


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    Documents link when ``100 * common >= percent * all`` over their distinct runs
    of ``words`` lower-cased words; a shorter text is one run.  ``component_id`` is
    the smallest ``doc_id`` that links lead to.  Null, empty and blank texts have no
    runs and link with nothing; repeated rows come out as often as they went in;
    null ids are kept and never chosen while the component has another.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(split(texts(part["text"])), words)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(first)), pa.array(_set_id(hashes, first))], ["doc_id", "n_shingles", "set_id"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def items() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for part in slices(batch):
                    hashes, first = shingle_sets(split(texts(part["text"])), words)
                    key, of = signatures(hashes, first, percent)
                    yield key, _set_id(hashes, first)[of], np.zeros(len(key), np.int64)

        return pre_linked(items())

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(source.mapInArrow(described, "doc_id long, n_shingles long, set_id long"), "document_sets")
    candidates = links(source.select("text").mapInArrow(signed, ROW))
    clusters = components(candidates.select(F.col("id").alias("a"), F.col("other_id").alias("b")))
    clusters = components(_rarely_linked(source, sets, clusters, words, percent))
    joined = components(_compared(source, sets, clusters, words, percent))
    roots = sets.join(joined, sets.set_id == joined.node, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root")
    )
    least = roots.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return roots.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _rarely_linked(source: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between sets of a cluster that share one of their rarest features.

    Similar sets have ``percent`` of each one's features in common.  With the features
    that other sets have too in one order, rarest first, the first common one is
    therefore followed by nearly that many in both sets, and only features with so many
    after them need to link.  Every two similar sets end up connected.
    """
    members = sets.join(clusters, sets.set_id == clusters.node).groupBy("set_id", F.col("root").alias("cluster")).agg(F.min("doc_id").alias("doc_id"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(split(texts(part["text"])), words)
                sizes, ids = np.diff(first), part["set_id"].to_numpy()
                same = np.repeat(_set_id(hashes, first) == ids, sizes)  # a repeated id may have another text
                key = mix(hashes ^ np.repeat(mix(part["cluster"].to_numpy().view(np.uint64)), sizes)).view(np.int64)
                columns = [key, np.repeat(ids, sizes), np.repeat(sizes, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(x[same]) for x in columns], ["key", "id", "size"])

    features = source.join(members, "doc_id").select("text", "set_id", "cluster").mapInArrow(keyed, "key long, id long, size long")
    shared = features.withColumn("owners", F.count("*").over(Window.partitionBy("key"))).where("owners > 1")
    ordered = shared.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("owners", "key"))).alias("features"))
    linking = F.size("features") - F.ceil(F.col("size") * percent / 100) + 1
    rare = ordered.where(linking > 0).select("id", F.explode(F.slice("features", F.lit(1), linking.cast("int"))).alias("feature"))
    none = F.lit(None).cast("long")
    rows = rare.select(F.col("feature.key").alias("key"), "id", F.lit(0).cast("long").alias("place"), none.alias("other_id"), none.alias("other_place"))
    return links(rows).select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def _compared(source: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join every component of truly similar sets within the clusters."""
    members = sets.join(clusters, sets.set_id == clusters.node).groupBy("set_id", F.col("root").alias("cluster")).agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")
    )
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_FEATURES).alias("blocks"))
    members = members.join(blocks, "cluster").select("doc_id", "set_id", "cluster", "blocks")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(split(texts(part["text"])), words)
                same = _set_id(hashes, first) == part["set_id"].to_numpy()  # a repeated id may have another text
                rows = part.filter(pa.array(same))
                features = [hashes[first[i] : first[i + 1]].tobytes() for i in np.flatnonzero(same)]
                yield pa.RecordBatch.from_arrays([rows["set_id"], rows["cluster"], rows["blocks"], pa.array(features, pa.binary())], ["set_id", "cluster", "blocks", "features"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        root = linked_sets([np.frombuffer(x, np.uint64) for x in group.features], percent)
        ids = group.set_id.to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]

    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    return (
        source.join(members, "doc_id")
        .select("text", "set_id", "cluster", "blocks")
        .mapInArrow(hashed, "set_id long, cluster long, blocks long, features binary")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInPandas(compare, "a long, b long")
    )


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that are near copies of one with a smaller id.

    An id that repeats stays once.  Rows without an id can't be told apart and stay.
    """
    kept = near_duplicates(documents, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    columns = documents.columns
    first = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(documents.where("doc_id is null")).select(*columns)
