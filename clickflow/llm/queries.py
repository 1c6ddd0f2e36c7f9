"""The operators applied to the tables of a corpus folder, each over all of its rows.

Every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import articles, compression, exact_copies, jaccard, line_rules, mixing, neighbours, packing, passages, toxicity, whitening
from clickflow.llm.tables import read, stored


def word_tokenizer() -> str:
    """The tokenizer that packing uses, from the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word runs."""
    return jaccard.near_duplicates(read(spark, base_dir, "documents"), words=3, percent=90)


def weighted_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = mixing.mixed(read(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated(read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    pieces = packing.token_pieces(read(spark, base_dir, "documents"), word_tokenizer())
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(stored(narrow, "piece_lengths"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out of training."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read(spark, base_dir, "labels").where(fold != 1)
    scored = toxicity.scored(documents, toxicity.trained(documents, labels))
    return scored.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extracted(read(spark, base_dir, "pages"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable a byte model and a unigram baseline find each text; a tenth is held out of training."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = compression.scored(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.neighbours(read(spark, base_dir, "embeddings"))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep what its frequent lines leave."""
    return line_rules.with_line_verdict(read(spark, base_dir, "documents")).drop("text")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's first four whitened coordinates, and how well the whitening holds."""
    vectors = whitening.on_grid(read(spark, base_dir, "embeddings"))
    models = whitening.fitted(vectors)
    error = F.lit(whitening.identity_error(vectors, models)).cast("double")
    return whitening.whitened(vectors, models).withColumn("identity_error", error)


def exact_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one with the same text that stays in its place."""
    found = exact_copies.copies(spark, f"{base_dir.rstrip('/')}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
