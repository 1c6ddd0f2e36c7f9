"""Quality rules on words, symbols and lines, with line frequencies across documents.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text."""
    places = F.sequence(F.lit(1), F.size(words) - window + 1)
    runs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: F.transform(places, lambda i: F.xxhash64(F.slice(hashed, i, window))))

    def covered(runs: Column) -> Column:
        # Sorted by content, a repeated run has an equal neighbour.
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            twice = F.filter(
                F.transform(
                    ordered,
                    lambda x, k: F.when((x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]), x["i"]),
                ),
                lambda i: i.isNotNull(),
            )
            return F.sort_array(twice)

        def length(at: Column) -> Column:
            return F.aggregate(
                at,
                F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                lambda s, i: F.struct((s["n"] + F.least(F.lit(window), i - s["last"])).alias("n"), i.alias("last")),
                lambda s: s["n"],
            )

        return _let(_let(ordered, starts), length)

    return F.when(F.size(words) <= window, 0).otherwise(
        _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _line(line: Column) -> Column:
    """Hash of a line without surrounding white space and letter case."""
    return F.xxhash64(F.lower(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")))


def _described(documents: DataFrame) -> DataFrame:
    """``documents`` with word, symbol and repetition counts, and ``_lines``: those with a word."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = documents.withColumn("_text", text).withColumn("_words", F.regexp_extract_all("_text", F.lit(_WORD), F.lit(0)))
    return (
        counted.withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(_WORD)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(_SYMBOL)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("_words"), 8).cast("long"))
        .drop("_text", "_words")
    )


def _known(lines: DataFrame, most: int) -> DataFrame:
    """``host, known``: lines (``doc_id, row, source, line``) that more than ``most`` documents of a source have.

    Rows with one id are one document; each row without an id is another.
    """
    document = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("row"))
    held = lines.groupBy(F.col("source").alias("host"), F.col("line").alias("known")).agg(F.count_distinct(document).alias("documents"))
    return held.where(F.col("documents") > most).select("host", "known")


def _is_known() -> Column:
    return (F.col("line") == F.col("known")) & F.col("source").eqNullSafe(F.col("host"))


def frequent_lines(documents: DataFrame, most: int = 10) -> DataFrame:
    """``doc_id, source, frequent``: the hashes of each document's lines that more than ``most`` documents of its source have.

    Null is a source of its own.
    """
    split = F.filter(F.split(F.col("text").cast("string"), "\n", -1), lambda x: x.rlike(_WORD))
    row = F.monotonically_increasing_id().alias("row")
    lines = stored(documents.select("doc_id", row, "source", F.explode(F.array_distinct(F.transform(split, _line))).alias("line")), "lines")
    return lines.join(_known(lines, most), _is_known()).groupBy("doc_id", "source").agg(F.collect_set("line").alias("frequent"))


def _with_lines_left(documents: DataFrame, most: int) -> DataFrame:
    """``documents`` with ``text`` less its frequent lines, ``full_text`` and ``_words_left``.

    Lines are hashed, and their words counted, before the frequent ones are joined: where
    nobody asks for the texts, only these numbers are shuffled.
    """
    frequent = stored(frequent_lines(documents, most), "frequent_lines").toDF("_id", "_host", "_frequent")
    lines = F.split("full_text", "\n", -1)
    numbers = {"_hashes": F.transform(lines, _line), "_counts": F.transform(lines, lambda x: F.regexp_count(x, F.lit(_WORD)))}
    hashed = documents.withColumn("full_text", F.col("text").cast("string")).withColumns(numbers)
    found = hashed.join(frequent, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_host")), "left")

    def left(values: Column) -> Column:
        """Those ``values``, one for each line, whose line stays."""
        return F.when(F.col("_frequent").isNull(), values).otherwise(
            F.filter(values, lambda _, i: ~F.array_contains("_frequent", F.get("_hashes", i)))
        )

    words = F.aggregate(left(F.col("_counts")), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.withColumns({"text": F.array_join(left(lines), "\n"), "_words_left": F.coalesce(words, F.lit(0))}).drop(
        "_hashes", "_counts", "_id", "_host", "_frequent"
    )


def without_frequent_lines(documents: DataFrame, most: int = 10) -> DataFrame:
    """``documents`` (``doc_id, text, source``) less the lines that more than ``most`` documents of the source have.

    ``full_text`` is the text as it was.  All other lines stay as they are, blank ones too.
    """
    return _with_lines_left(documents, most).select(*documents.columns, "full_text")


def with_line_verdict(documents: DataFrame, most: int = 10, depleted: float = 0.5) -> DataFrame:
    """``doc_id``, ``text`` and scores of documents (``doc_id, text, source``), ``base_failed`` and ``kept``.

    ``text`` is what is left without frequent lines, see :func:`without_frequent_lines`;
    the scores are those of the whole text.  ``base_failed``: under 20 words, or over 30% of
    them in repeated runs of eight.  A document isn't kept if more than ``depleted`` of its
    words, ``n_frequent_words``, went with its frequent lines.  Null texts count as empty
    and fail; repeated rows are judged alike.
    """
    scores = _described(documents.select("doc_id", "source", "text")).drop("_lines")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = _with_lines_left(scores, most).withColumns({"n_frequent_words": F.col("n_words") - F.col("_words_left"), "base_failed": failed})
    kept = ~failed & (F.col("n_frequent_words") <= depleted * F.col("n_words"))
    columns = ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent_words", "base_failed"]
    return judged.select(*columns, kept.alias("kept"))
