"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the greater to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); root is the component's smallest node.

    Each turn ties a node's greater neighbours, then its smaller ones, to the
    smallest node it knows, so even long chains shrink in a few turns.  Hot
    nodes are handled by partial aggregation and adaptive skew joins.  Links
    with a null end are ignored; an empty graph gives no rows.
    """
    links = stored(_down(links), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_down(small.unionByName(least.withColumnRenamed("low", "b"))), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.toDF("node", "root").unionByName(roots)
