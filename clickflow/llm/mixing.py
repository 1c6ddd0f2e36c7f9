"""Mixing sources to target weights: repeat or thin each source's documents to its share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Draws tried per source; the one whose total comes nearest to the target is used.
SEEDS = 16
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn.

    The rank is the row's place in its sorted partition plus the rows of the
    partitions before it, so no task sorts all sources.
    """
    placed = stored(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(2**33 - 1)
    choices = F.array(*map(F.lit, weights))
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part")  # one row per partition of a sort
    return ranked.withColumn("weight", F.get(choices, (rank % len(weights)).cast("int"))).drop("part", "before", "place")


def with_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target``: each source's part of all words by ``weight``, at most ``most`` times its ``source_size``.

    What a full source leaves over is shared among the others by weight, until
    none is above its limit.  Each turn is one sum over the sources.
    """
    level, full = 0.0, -1
    limit = F.col("source_size") * most
    while True:
        capped = limit < F.col("weight") * F.lit(level)
        got = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, limit)).alias("held"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
            F.count(F.when(capped, 1)).alias("full"),
        ).first()
        if got["full"] == full or not got["weight"]:
            break
        level, full = (got["all"] - (got["held"] or 0)) / got["weight"], got["full"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def _mixed(documents: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``document, size, source_size, target, copies``, the first a struct of the document's own columns."""
    sized = documents.select(F.struct("*").alias("document"), "doc_id", "source", word_count("text").alias("size"))
    sizes = stored(sized.select("doc_id", "source", "size"), "document_sizes")
    sources = stored(cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "weighted_sources")
    rated = with_targets(sources, most).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    def extra(seed: int | F.Column) -> F.Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "doc_id"), 11) / F.lit(2.0**53)
        return (draw < F.col("rate") % 1).cast("long")

    rates = rated.select(F.col("source").alias("rated_source"), "source_size", "target", "rate")
    same = F.col("source").eqNullSafe(F.col("rated_source"))
    drawn = sizes.join(rates, same).groupBy("rated_source").agg(*[F.sum(F.col("size") * extra(s)).alias(f"draw{s}") for s in range(SEEDS)])
    wanted = (F.col("rate") % 1) * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"draw{s}") - wanted).alias("gap"), F.lit(s).alias("seed")) for s in range(SEEDS)]))
    chosen = stored(
        rates.join(drawn.withColumnRenamed("rated_source", "drawn_source"), F.col("rated_source").eqNullSafe(F.col("drawn_source")))
        .select("rated_source", "source_size", "target", "rate", nearest["seed"].alias("seed")),
        "source_rates",
    )
    copies = F.floor("rate") + extra(F.col("seed"))
    return sized.join(chosen, same).select("document", "size", "source_size", "target", copies.alias("copies"))


def mixed(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``documents`` with ``size, source_size, target, copies``: how often the mix takes each document.

    A source's rate is its target divided by its words.  Each document comes
    floor(rate) times, and once more where a hash of its id falls below the
    fraction.  The hash has ``SEEDS`` variants; each source uses the one that
    brings its words nearest to the target.  The result depends only on the rows,
    so reruns agree.  Null texts have no words; null is a source of its own;
    rows that repeat get the same number of copies.  The four take the place of
    columns of those names.
    """
    added = ["size", "source_size", "target", "copies"]
    return _mixed(documents, weights, most).select(*[F.col(f"document.`{c}`") for c in documents.columns if c not in added], *added)


def repeated(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: each document, with all its columns, as often as ``mixed`` takes it."""
    mix = _mixed(documents, weights, most).where("copies > 0")
    return mix.select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("document.*")
