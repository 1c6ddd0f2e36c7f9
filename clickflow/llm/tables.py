"""Reading the corpus tables, and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.storage import run_dir

#: Rows per Arrow batch sent to Python: keeps a batch of long texts small.
BATCH_ROWS = 1000
#: Parts that the rows of one group are dealt into, to spread a huge group over tasks.
PARTS = 256


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and read back.

    This cuts the lineage: the written rows outlive any executor, and later
    steps read only the columns they need.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``groups``, one row each ``keys``, or nulls where there is none.

    ``rows`` has ``part``, a number below ``PARTS``: only rows of one part of a group meet in a task.
    """
    parts = rows.select(*keys, "part").distinct().join(groups, keys, "left")
    return rows.join(parts, [*keys, "part"])


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``documents``."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name
