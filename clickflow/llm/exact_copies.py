"""Exact copies of texts, found by a stream that never forgets a text.

The stream keeps one entry per distinct text in Spark's disk-backed state store: the
text's digest, the smallest ``doc_id`` that has it, and where that document lies.
Nothing expires, so a copy is found however much later it comes, also in a later run on
the same ``memory`` folder, which reads only files it hasn't read yet.

A digest alone doesn't make a copy.  Texts are also compared in full; those that
share a digest but differ become groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import PARTS, stored, with_group
from clickflow.storage import run_dir
from clickflow.streaming.runner import Trigger, run, start

_STATE = "spark.sql.streaming.stateStore."
_ON_DISK = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Stores would each set aside megabytes of disk before their first entry.
    f"{_STATE}rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _sightings(documents: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """``digest, text, at``: every text with single spaces for white space, and where it is.

    ``at`` orders documents: by ``doc_id``, null last, then by file and row.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    at = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", file.alias("file"), row.alias("row"))
    return documents.select(text.alias("text"), at.alias("at")).select(fingerprint(F.col("text")).alias("digest"), "text", "at")


def remembered(spark: SparkSession, path: str, memory: str, fingerprint: Callable[[Column], Column] = sha256) -> DataFrame:
    """``digest, first, size`` of all texts seen so far, once the stream has read what is new in ``path``."""
    # A pattern lets the file source watch a table that is a single file.
    files = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    state = _sightings(files, fingerprint).groupBy("digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    _configure(spark, _ON_DISK)
    try:
        backlog = Trigger.backlog()
        run(start(state, memory, backlog, output_mode="update", sink=lambda writer: writer.format("noop")), backlog)
        entries = spark.read.format("statestore").load(memory)
        return stored(entries.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("size")), "seen_texts")
    finally:
        _configure(spark, before)


def _configure(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def copies(spark: SparkSession, path: str, memory: str | None = None, fingerprint: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest``: for every document at ``path``, the one that stays in its place.

    Texts are equal when they are the same after each run of white space became one
    space; null counts as empty.  Of equal texts the smallest ``doc_id`` stays, a null
    one only if there is no other; of repeated rows with that id, one.  Only ``doc_id``
    and ``text`` are read, so other columns may have any name.  With a ``memory`` of
    earlier runs, sizes and ``keep_id`` also count the documents of those.
    """
    seen = remembered(spark, path, memory or run_dir(spark, "text_memory"), fingerprint)
    texts = _sightings(spark.read.parquet(path), fingerprint).withColumn("part", F.pmod(F.hash("at.file", "at.row"), F.lit(PARTS)))
    rows = stored(texts.drop("text"), "text_digests")
    different = texts.groupBy("digest", "text").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    shared = stored(different.groupBy("digest").count().where("count > 1").select("digest"), "shared_digests")
    found = with_group(rows.join(shared, "digest", "left_anti"), seen, ["digest"])
    if not shared.isEmpty():
        apart = with_group(texts.join(shared, "digest", "left_semi"), different.join(shared, "digest", "left_semi"), ["digest", "text"])
        found = found.unionByName(apart.drop("text"))
    return found.select(
        F.col("at.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        ((F.col("at.file") == F.col("first.file")) & (F.col("at.row") == F.col("first.row"))).alias("kept"), "digest",
    )
