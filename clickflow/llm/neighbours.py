"""Nearest vectors by cosine, found through randomly rotated one-bit codes.

A vector's code is the signs of its rotated coordinates.  The inner product of a
query with the code, divided by the vector's own product with it, estimates the
cosine; the error has a bound that the same number gives.  Only vectors whose
bound reaches a query's current k-th best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.storage import run_dir

INDEX = "vec_id long, dimension int, vector binary, code binary, fit double"
FOUND = "query_id long, vec_id long, score double"
#: Queries compared at once, and so held by each task.
QUERY_BLOCK = 2048
#: Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 4.0
_ROWS = 2048


def _rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))[0]


def indexed(vectors: DataFrame) -> DataFrame:
    """``INDEX`` rows of ``vec_id, embedding``.

    Null and zero vectors, and those with null or non-finite components, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            data = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # null components become nan
            starts = np.cumsum(sizes) - sizes
            for dimension in np.unique(sizes[sizes > 0]).tolist():
                at = np.flatnonzero(sizes == dimension)
                x = data[starts[at][:, None] + np.arange(dimension)]
                usable = np.isfinite(x).all(axis=1) & x.any(axis=1)
                at, x = at[usable], x[usable]
                unit = x / np.abs(x).max(axis=1, keepdims=True, initial=0)
                turned = unit / np.linalg.norm(unit, axis=1, keepdims=True) @ _rotation(dimension)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(dimension)
                binary = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (x, np.packbits(turned > 0, axis=1))]
                columns = [batch["vec_id"].take(pa.array(at)), pa.array(np.full(len(at), dimension, np.int32)), *binary, pa.array(fit)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "dimension", "vector", "code", "fit"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").mapInArrow(run, INDEX)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class _Best:
    """The ``k`` best vectors so far of each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.dimension = queries.shape[1]
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        self.turned = (unit @ _rotation(self.dimension) / np.sqrt(self.dimension)).astype(np.float32)
        self.query, self.vec, self.score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def _keep(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]) | (score[1:] != score[:-1])
        query, vec, score = query[new], vec[new], score[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.vec, self.score = query[kept], vec[kept], score[kept]
        full = rank == self.k - 1
        self.least[query[full]] = score[full]

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> None:
        signs = np.unpackbits(codes, axis=1, count=self.dimension).astype(np.float32) * 2 - 1
        estimate = self.turned @ signs.T / fit
        error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, self.dimension - 1)) + 1e-6
        if np.isinf(self.least).any():  # the best estimates first, so that the bound can rule out the rest
            top = np.argpartition(-estimate, min(2 * self.k, len(ids)) - 1, axis=1)[:, : 2 * self.k]
            self._compare(np.repeat(np.arange(len(self.ids)), top.shape[1]), top.ravel(), ids, vectors)
        self._compare(*np.nonzero(estimate + error >= self.least[:, None]), ids, vectors)

    def _compare(self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        for at in range(0, len(query), 1 << 16):
            q, r = query[at : at + (1 << 16)], row[at : at + (1 << 16)]
            self._keep(q, ids[r], _cosine(self.queries[q], vectors[r]))


def _search(index: DataFrame, block: list, k: int) -> DataFrame:
    groups: dict[int, list] = {}
    for row in block:
        groups.setdefault(row.dimension, []).append(row)
    asked = [(np.array([r.vec_id for r in rows]), np.stack([np.frombuffer(r.vector) for r in rows])) for rows in groups.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {queries.shape[1]: _Best(ids, queries, k) for ids, queries in asked}
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in best.keys() & set(dimensions.tolist()):
                rows = batch.filter(pa.array(dimensions == dimension))
                for at in range(0, len(rows), _ROWS):
                    part = rows.slice(at, _ROWS)
                    vectors, codes = (np.stack([np.frombuffer(x, kind) for x in part[name].to_pylist()]) for name, kind in (("vector", float), ("code", np.uint8)))
                    best[dimension].add(part["vec_id"].to_numpy(), vectors, codes, part["fit"].to_numpy())
        for b in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(b.ids[b.query]), pa.array(b.vec), pa.array(b.score)], ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, FOUND)


def nearest(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of an index for each query.

    ``queries`` are rows of the same index.  Score is the cosine in double precision; ties
    go to the smaller id.  A query doesn't find its own id, and an id that repeats
    counts once.  Vectors of another length aren't compared.  Queries go to the tasks
    in blocks of bounded size, each of which is compared with all rows and its result
    written before the next one's turn, so only one block is in memory anywhere.
    """
    spark = index.sparkSession
    blocks = queries.count() // QUERY_BLOCK + 1
    dealt = queries.dropDuplicates(["vec_id"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    path = f"{run_dir(spark, 'nearest_vectors')}/rows"
    spark.createDataFrame([], FOUND).write.parquet(path)
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("vec_id", "dimension", "vector").collect()
        if rows:
            _search(index, rows, k).write.mode("append").parquet(path)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(FOUND).parquet(path).distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Index ``vectors`` and search it for those whose id is divisible by ``every``."""
    index = stored(indexed(vectors), "vector_codes")
    return nearest(index, index.where(F.col("vec_id") % every == 0), k)
