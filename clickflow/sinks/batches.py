"""Tables that micro-batches write to: plain Parquet, partitioned by ``batch_id``.

Writing a batch again replaces its own folder and nothing else, so at-least-once
delivery of micro-batches leaves exact contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.sinks import files


class BatchTable:
    """Rows of all micro-batches; ``by`` names columns that are folders within a batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: Sequence[str] = ()):
        self.spark, self.root, self.schema, self.by = spark, root, schema, list(by)
        self.stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").partitionBy(*self.by).parquet(self._folder(batch_id))

    def newest(self) -> int | None:
        """The last finished batch.  Only the newest can be unfinished: the next one starts after it."""
        ids = sorted(int(n.split("=")[1]) for n in files.child_names(self.spark, self.root) if n.startswith("batch_id="))
        if ids and not files.committed(self.spark, self._folder(ids[-1])):
            ids.pop()
        return ids[-1] if ids else None

    def read(self, before: int | None = None) -> DataFrame:
        """The rows, with ``batch_id``, of all batches or of those before ``before``."""
        newest = self.newest()
        if newest is None:
            return self.spark.createDataFrame([], self.stored)
        end = newest + 1 if before is None else min(before, newest + 1)
        rows = self.spark.read.schema(self.stored).parquet(self.root)
        return rows.where(F.col("batch_id") < end).select(*self.stored.names)

    def left_by(self, batch_id: int | None) -> DataFrame:
        """The rows of one batch; none for a batch before the first."""
        if batch_id is None or batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id)).select(*self.schema.names)


class ServingTable:
    """A table's first content and what micro-batches changed since.

    A batch writes its own changes only, however large the table is.  Reading folds
    them: ``newest`` gets the changes with their ``batch_id`` and leaves one row per
    key.  Without ``keys`` the table only grows: changes are further rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Sequence[str] = (),
        newest: Callable[[DataFrame], DataFrame] = lambda changes: changes,
        by: Sequence[str] = (),
    ):
        self.first = BatchTable(spark, f"{root}/first", schema, by)
        self.changes = BatchTable(spark, f"{root}/changes", schema, by)
        self.schema, self.keys, self.newest = schema, list(keys), newest

    def initialize(self, rows: DataFrame | None) -> None:
        """Write the table's first content, unless an earlier run did."""
        if self.first.newest() is None:
            self.first.write(0, self.first.left_by(None) if rows is None else rows)

    def write(self, batch_id: int, changes: DataFrame) -> None:
        self.changes.write(batch_id, changes)

    def current(self, before: int | None = None, pending: DataFrame | None = None) -> DataFrame:
        """The table after all batches, or as it was before batch ``before``.

        ``pending`` are changes that no batch has written yet.
        """
        changes = self.changes.read(before)
        if pending is not None:
            changes = changes.unionByName(pending.withColumn("batch_id", F.lit(1 << 62)))
        folded = self.newest(changes).select(*self.schema.names)
        base = self.first.read().select(*self.schema.names)
        if self.keys:
            base = base.join(folded.select(*self.keys), self.keys, "left_anti").select(*self.schema.names)
        return base.unionByName(folded)
