"""From raw documents to packed training sequences, in five stages.

``run(spark, base_dir)`` reads ``documents`` and, for the classifier, ``labels`` from the
folder.  Each stage gets what the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import jaccard, mixing, packing, passages, toxicity
from clickflow.llm.queries import word_tokenizer
from clickflow.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier gives less than 0.7."""
    classifier = toxicity.trained(docs, read(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, classifier)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages of 50 words or more that an earlier one has."""
    return passages.without_repeats(docs, passages.repeated(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target."""
    return mixing.repeated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and their places in sequences of 4096."""
    return packing.packed_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the last one's rows are the result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
