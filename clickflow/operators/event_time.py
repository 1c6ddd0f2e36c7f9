"""Event time for user-action messages and the watermark that closes windows.

Inherited event time
    A message has its own time when it is a ``newsearn`` message whose
    ``content`` is readable and carries a ``time`` that is a signed 64-bit
    decimal integer.  A present time with any other text is ``bad_time``:
    it gets no event time and changes nothing.  Every other message inherits
    the time of the nearest earlier message of its source partition (by
    ``seq``) that had its own time, or 0.

    A source partition is one ordered log, so the fill runs in two levels to
    keep every task bounded however long a partition grows: the log is cut
    into blocks of ``block_rows`` offsets, each block's last own time is
    found by a grouped aggregate, carried forward across blocks by a window
    over that small block table, and the fill within a block is a window
    over at most one block of rows.

Arrival batches and the watermark
    Rows arrive in micro-batches: rows with equal ``floor(arrival_ms /
    batch_ms)`` form one batch.  A batch's watermark is the largest event
    time among all rows of earlier batches, minus the delay.  The running
    maximum over batches is again computed in two levels (per batch, then
    per block of batches), so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.filters import PROJECT
from clickflow.operators.parsing import BAD_TIME, annotate_actions
from clickflow.schemas import RAW_COLUMNS
from clickflow.storage import shared_dir

_INTEGER = r"^[+-]?[0-9]+\z"
DEFAULT_BLOCK_ROWS = 1 << 17
DEFAULT_BATCH_BLOCK = 4096


def with_own_time(annotated: DataFrame) -> DataFrame:
    """Add ``own_ms`` (the message's usable time) and ``bad_time`` (flag)."""
    has_time = (
        (F.col("project") == F.lit(PROJECT)) & F.col("content_ok") & F.col("time_text").isNotNull()
    )
    parsed = F.when(F.col("time_text").rlike(_INTEGER), F.col("time_text").try_cast("long"))
    return annotated.withColumn("own_ms", F.when(has_time, parsed)).withColumn(
        "bad_time", F.coalesce(has_time & parsed.isNull(), F.lit(False))
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Used where one parsed input feeds several branches of a plan: none of them
    parses the messages again, and a lost executor costs a re-read.  Spark
    removes the rows once the result is no longer used, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fill_event_time(
    timed: DataFrame,
    initial: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``event_ms``: own time, else the last own time earlier in the partition.

    ``timed`` must carry ``src_part``, ``seq``, ``own_ms`` and ``bad_time``.
    ``initial`` optionally gives ``src_part, carry_ms``: the last own time seen
    before these rows (used when a stream continues from an earlier batch).
    """
    blk = F.floor(F.col("seq") / F.lit(block_rows)).cast("long")
    rows = timed.withColumn("_blk", blk)
    # Last own time of each block (the own-timed row with the largest seq).
    tails = rows.groupBy("src_part", "_blk").agg(
        F.max_by(F.col("own_ms"), F.when(F.col("own_ms").isNotNull(), F.col("seq"))).alias("_tail")
    )
    if initial is not None:
        seed = initial.select(
            "src_part", F.lit(-1).cast("long").alias("_blk"), F.col("carry_ms").cast("long").alias("_tail")
        )
        tails = tails.unionByName(seed)
    before = Window.partitionBy("src_part").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("src_part", "_blk", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    inside = Window.partitionBy("src_part", "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn("_in", F.last("own_ms", ignorenulls=True).over(inside))
    out = filled.join(carry, ["src_part", "_blk"], "left")
    event_ms = F.when(~F.col("bad_time"), F.coalesce(F.col("_in"), F.col("_carry"), F.lit(0).cast("long")))
    return out.withColumn("event_ms", event_ms).drop("_blk", "_in", "_carry")


def stamp_event_time(raw: DataFrame, *kept: Column | str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Give every raw action message its event time.

    The result has ``src_part, seq, arrival_ts, own_ms, bad_time, event_ms`` and the
    parsed columns or expressions in ``kept``.  Only those are shuffled and
    checkpointed, so leave the message text out where no output needs it.  Runs
    before any filter, so filtered-out messages still pass their time on.
    """
    timed = with_own_time(annotate_actions(raw)).select("src_part", "seq", "arrival_ts", "own_ms", "bad_time", *kept)
    if "value" in timed.columns:
        return checkpointed(fill_event_time(timed, block_rows=block_rows))
    # The fill reads its rows twice.  Without the text they are small, and keeping them saves a second parse.
    timed = timed.persist()
    try:
        return checkpointed(fill_event_time(timed, block_rows=block_rows))
    finally:
        timed.unpersist()


def text_of_rejects(timed: DataFrame) -> DataFrame:
    """``timed`` with the message text of those rows only that will be set aside, as rejects are all that needs it."""
    return timed.withColumn("value", F.when(F.col("reject_reason").isNotNull() | F.col("bad_time"), F.col("value")))


def inherited_event_time(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Raw columns plus ``event_ms`` (null for ``bad_time`` rows)."""
    return stamp_event_time(raw, "value", block_rows=block_rows).select(*RAW_COLUMNS, "event_ms")


def bad_time_rejects(stamped: DataFrame) -> DataFrame:
    """Messages whose present time is not an integer, as reject rows."""
    return stamped.where(F.col("bad_time")).select(*RAW_COLUMNS, F.lit(BAD_TIME).alias("reject_reason"))


def arrival_batch(batch_ms: int) -> Column:
    return F.floor(F.unix_millis("arrival_ts") / F.lit(batch_ms)).cast("long")


def partition_progress(stamped: DataFrame, batch_ms: int, before: DataFrame) -> DataFrame:
    """``src_part, carry_seq, carry_ms, read_batch`` of each source partition read so far.

    ``carry_ms`` is its last own time, that of offset ``carry_seq``; offsets that are
    delivered again don't set it back.  ``read_batch`` is the arrival batch that the
    partition was read up to.  ``before`` is what earlier micro-batches left.
    """
    own = F.max(F.when(F.col("own_ms").isNotNull(), F.struct(F.col("seq").alias("carry_seq"), F.col("own_ms").alias("carry_ms"))))
    read = stamped.groupBy("src_part").agg(own.alias("_own"), F.max(arrival_batch(batch_ms)).alias("_batch"))
    last = F.greatest("_own", F.struct("carry_seq", "carry_ms"))
    return before.join(read, "src_part", "full_outer").select("src_part", last.alias("_last"), F.greatest("_batch", "read_batch").alias("read_batch")).select(
        "src_part", "_last.carry_seq", "_last.carry_ms", "read_batch"
    )


def batch_maxima(stamped: DataFrame, batch_ms: int) -> DataFrame:
    """Per arrival batch: ``_batch`` and ``_bmax``, the largest event time among its rows (null if none)."""
    return stamped.groupBy(arrival_batch(batch_ms).alias("_batch")).agg(F.max("event_ms").alias("_bmax"))


def batch_watermark_base(per_batch: DataFrame, batch_block: int = DEFAULT_BATCH_BLOCK, reached_ms: int | None = None) -> DataFrame:
    """Per arrival batch: ``_batch`` and ``wm_base``, the largest event time of earlier batches.

    ``per_batch`` is what ``batch_maxima`` gives, and is read twice.  ``reached_ms`` is the
    largest event time before the first of them, if any.
    ``wm_base`` is null for a batch with nothing before it.
    """
    per_batch = per_batch.withColumn("_bblk", F.floor(F.col("_batch") / F.lit(batch_block)).cast("long"))
    blocks = per_batch.groupBy("_bblk").agg(F.max("_bmax").alias("_blkmax"))
    # The block table has one row per block of batches (time span / block
    # length), independent of data volume, so a single ordered window is cheap.
    earlier_blocks = Window.orderBy("_bblk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_bblk", F.max("_blkmax").over(earlier_blocks).alias("_prior_blocks"))
    earlier_in_block = Window.partitionBy("_bblk").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    base = per_batch.withColumn("_prior_in", F.max("_bmax").over(earlier_in_block)).join(
        F.broadcast(blocks), "_bblk", "left"
    )
    wm = F.greatest(F.col("_prior_in"), F.col("_prior_blocks"), F.lit(reached_ms).cast("long"))
    return base.select("_batch", wm.alias("wm_base"))
