"""Tumbling-window click counts.

``event_time_counts`` reproduces a streaming watermark exactly in batch: each
counted row is checked against the watermark of its own arrival batch, and a
row whose window had closed by then is dropped as late.  ``late_rows`` lists
those rows, ``backfill`` recounts without any drop, and ``loss_by_delay``
evaluates several delays in one pass by recording each row's slack (how far
its window end lies behind the undelayed watermark).

Counts aggregate partially before the shuffle, so a hot user costs one
partial row per task, not one row per click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clock import floor_ms, from_ms
from clickflow.operators.event_time import arrival_batch, batch_maxima, batch_watermark_base, stamp_event_time
from clickflow.operators.filters import DEFAULT_RAW_TERMS, contains_all
from clickflow.schemas import RAW_COLUMNS

WINDOW_MS = 1000
DELAY_MS = 1000
BATCH_MS = 200


def is_counted(terms: Sequence[str] = DEFAULT_RAW_TERMS) -> Column:
    """``counted``: whether a parsed message matches the raw terms, is readable and has a user."""
    match = contains_all(F.col("value"), list(terms)) & F.col("reject_reason").isNull() & F.col("user_id").isNotNull()
    return F.coalesce(match, F.lit(False)).alias("counted")


def counted_clicks(stamped: DataFrame) -> DataFrame:
    """Rows the event-time count considers: ``counted`` ones with an event time."""
    return stamped.where(F.col("event_ms").isNotNull() & F.col("counted"))


def with_lateness(
    stamped: DataFrame,
    window_ms: int = WINDOW_MS,
    batch_ms: int = BATCH_MS,
    reached_ms: int | None = None,
    per_batch: DataFrame | None = None,
) -> DataFrame:
    """Counted rows with ``window_start_ms``, ``_batch`` and ``slack_ms``.

    ``slack_ms`` is the batch's undelayed watermark minus the row's window end;
    the row is late under delay ``d`` exactly when ``slack_ms >= d``.  It is
    null when no earlier batch exists.  ``reached_ms`` is the largest event time of
    rows that were handled before, and ``per_batch`` the ``batch_maxima`` of ``stamped``,
    where the caller has them.
    """
    base = batch_watermark_base(batch_maxima(stamped, batch_ms) if per_batch is None else per_batch, reached_ms=reached_ms)
    rows = counted_clicks(stamped).withColumn("window_start_ms", floor_ms(F.col("event_ms"), window_ms))
    rows = rows.withColumn("_batch", arrival_batch(batch_ms))
    joined = rows.join(base, "_batch", "left")
    return joined.withColumn("slack_ms", F.col("wm_base") - (F.col("window_start_ms") + F.lit(window_ms)))


def is_late(delay_ms: int):
    return F.coalesce(F.col("slack_ms") >= F.lit(delay_ms), F.lit(False))


def count_windows(rows: DataFrame, window_ms: int) -> DataFrame:
    """``window_start, window_end, user_id, cnt`` from rows with ``window_start_ms``."""
    return (
        rows.groupBy("window_start_ms", "user_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            from_ms(F.col("window_start_ms")).alias("window_start"),
            from_ms(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
            "user_id",
            "cnt",
        )
    )


def event_time_counts(
    raw: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Clicks per user per event-time window, without rows that arrived after
    their window closed."""
    rows = with_lateness(stamp_event_time(raw, "user_id", is_counted()), window_ms, batch_ms)
    return count_windows(rows.where(~is_late(delay_ms)), window_ms)


def late_rows(
    raw: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, batch_ms: int = BATCH_MS
) -> DataFrame:
    """The counted rows that ``event_time_counts`` drops as late."""
    rows = with_lateness(stamp_event_time(raw, "value", "user_id", is_counted()), window_ms, batch_ms)
    return rows.where(is_late(delay_ms)).select(
        *RAW_COLUMNS, "event_ms", "user_id", from_ms(F.col("window_start_ms")).alias("window_start")
    )


def late_rows_per_batch(
    raw: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Number of late rows per arrival batch: ``batch_start, late_rows``."""
    rows = with_lateness(stamp_event_time(raw, "user_id", is_counted()), window_ms, batch_ms)
    return (
        rows.where(is_late(delay_ms))
        .groupBy("_batch")
        .agg(F.count(F.lit(1)).alias("late_rows"))
        .select(from_ms(F.col("_batch") * F.lit(batch_ms)).alias("batch_start"), "late_rows")
    )


def loss_by_delay(
    raw: DataFrame, delays_ms: Sequence[int], window_ms: int = WINDOW_MS, batch_ms: int = BATCH_MS
) -> DataFrame:
    """For each candidate delay: counted rows, rows dropped as late, and the share."""
    rows = with_lateness(stamp_event_time(raw, "user_id", is_counted()), window_ms, batch_ms)
    aggs = [F.count(F.lit(1)).alias("counted")] + [
        F.count(F.when(is_late(d), F.lit(1))).alias(f"d{i}") for i, d in enumerate(delays_ms)
    ]
    totals = rows.agg(*aggs)
    per_delay = F.array(
        *[
            F.struct(F.lit(int(d)).cast("long").alias("delay_ms"), F.col(f"d{i}").alias("dropped"))
            for i, d in enumerate(delays_ms)
        ]
    )
    out = totals.select("counted", F.inline(per_delay))
    return out.select(
        "delay_ms",
        "counted",
        "dropped",
        F.when(F.col("counted") == 0, F.lit(0.0))
        .otherwise(F.col("dropped") / F.col("counted"))
        .alias("dropped_share"),
    )


def backfill_counts(raw: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Clicks per user per event-time window over all history, none dropped."""
    rows = counted_clicks(stamp_event_time(raw, "user_id", is_counted())).withColumn(
        "window_start_ms", floor_ms(F.col("event_ms"), window_ms)
    )
    return count_windows(rows, window_ms)


def arrival_time_counts(clicks: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Clicks per user per tumbling window of arrival time; nothing is late."""
    rows = clicks.withColumn("window_start_ms", floor_ms(F.unix_millis("arrival_ts"), window_ms))
    return count_windows(rows, window_ms)


def running_counts(clicks: DataFrame) -> DataFrame:
    """All-time clicks per user."""
    return clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
