"""The warehouse's end-to-end streaming jobs.

Each job reads its topic(s) as a stream and handles every micro-batch with
the same DataFrame operators the batch queries use.  State that must outlive
a micro-batch (the last event time of each source partition, the event-time
progress, the changes of the stores) is kept in tables keyed by the
micro-batch id, so a batch replayed after a failure writes exactly the same
rows again: restarts neither lose nor double-apply anything.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.clock import from_ms, local_date
from clickflow.functions.conversions import STORE_TYPES
from clickflow.functions.records import action_stat_text, changelog_text, join_result_text, user_action_text
from clickflow.operators import filters, parsing
from clickflow.operators.conform import TargetColumn, conform, key_columns, split_keyed_inserts
from clickflow.operators.event_time import (
    arrival_batch,
    bad_time_rejects,
    batch_maxima,
    checkpointed,
    fill_event_time,
    partition_progress,
    text_of_rejects,
    with_own_time,
)
from clickflow.operators.joins import JOIN_COLUMNS
from clickflow.operators.windows import is_counted, is_late, with_lateness
from clickflow.schemas import RAW_COLUMNS, RAW_TOPIC
from clickflow.sinks import files
from clickflow.sinks.batches import BatchTable, ServingTable
from clickflow.sinks.serving import (
    CELL_KEYS,
    CELL_STORE,
    COUNT_STORE,
    latest_actions,
    newest_cells,
    newest_window_per_user,
    newest_windows,
)
from clickflow.sources.topics import widen
from clickflow.storage import run_dir

REJECTS = T.StructType(RAW_TOPIC.fields + [T.StructField("reject_reason", T.StringType())])
PROGRESS = T.StructType(
    [
        T.StructField("src_part", T.IntegerType()),
        T.StructField("carry_seq", T.LongType()),
        T.StructField("carry_ms", T.LongType()),
        T.StructField("read_batch", T.LongType()),
        T.StructField("reached_ms", T.LongType()),
    ]
)
WAITING = T.StructType(
    [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("counted", T.BooleanType()),
    ]
)
CHANGELOG = T.StructType([T.StructField("is_add", T.BooleanType())] + [T.StructField(c, T.StringType()) for c in JOIN_COLUMNS])


class StopRequested(RuntimeError):
    """Raised by a planned stop, to exercise recovery from a checkpoint."""


@dataclass
class PlannedStop:
    """Stop a job once, in the first micro-batch with rows from ``batch_id`` on, after part of its output."""

    batch_id: int
    marker: str

    def check(self, spark: SparkSession, batch_id: int) -> None:
        if batch_id >= self.batch_id and not files.exists(spark, self.marker):
            files.write_text(spark, self.marker, str(batch_id))
            raise StopRequested(f"planned stop in micro-batch {batch_id}")


def _print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(*row)


def _console(df: DataFrame, wanted: bool) -> None:
    """Print every row, each on the console of the task that has it."""
    if wanted:
        df.foreachPartition(_print_rows)


@dataclass
class JobDirs:
    """A job's folder: its checkpoint, stores and rejects.  A job started again on it goes on where it stopped."""

    root: str

    @staticmethod
    def of(spark: SparkSession, name: str, job_dir: str | None = None, brokers: str | None = None) -> JobDirs:
        if brokers and not job_dir:
            raise ValueError("a job that consumes a broker needs a job_dir, to go on from after a restart")
        return JobDirs(job_dir.rstrip("/") if job_dir else run_dir(spark, name))

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def store(self, name: str) -> str:
        return f"{self.root}/{name}"


# --------------------------------------------------------------------------
# Event-time click counts into the per-user count table.
# --------------------------------------------------------------------------


class ClickCountJob:
    """Event-time click counts per user, upserted into the count table.

    Per micro-batch: stamp event time (carrying each partition's last time), set
    rejects aside, and let the rows wait until every source partition was read past
    their arrival batch.  Rows so released come in arrival order, however far one
    partition is read ahead of another.  Of those, drop the ones whose window had
    closed, count per user and window, and upsert each user's newest window.

    ``source_partitions`` is the number of the topic's partitions; without it, rows
    wait for those that were read at all.  Rows that still wait count in ``result``
    as if nothing came before them any more.  They hold no message text.
    """

    def __init__(
        self,
        spark: SparkSession,
        dirs: JobDirs,
        initial: DataFrame | None,
        window_ms: int = 1000,
        delay_ms: int = 1000,
        batch_ms: int = 200,
        console: bool = True,
        stop: PlannedStop | None = None,
        source_partitions: int = 0,
    ):
        self.spark, self.dirs = spark, dirs
        self.window_ms, self.delay_ms, self.batch_ms = window_ms, delay_ms, batch_ms
        self.console, self.stop, self.source_partitions = console, stop, source_partitions
        self.store = ServingTable(spark, dirs.store("click_pv"), COUNT_STORE, ["userid"], newest_windows)
        self.progress = BatchTable(spark, dirs.store("progress"), PROGRESS)
        self.waiting = BatchTable(spark, dirs.store("waiting"), WAITING)
        self.rejects = BatchTable(spark, dirs.store("rejects"), REJECTS)
        base = None if initial is None else initial.select("userid", "cnt", F.lit(None).cast("long").alias("window_ms"))
        self.store.initialize(base)

    def _counts(self, rows: DataFrame, reached_ms: int | None, per_batch: DataFrame | None = None) -> DataFrame:
        """Clicks per user and window of rows in arrival order, after those that reached ``reached_ms``."""
        kept = with_lateness(rows, self.window_ms, self.batch_ms, reached_ms, per_batch).where(~is_late(self.delay_ms))
        return kept.groupBy(F.col("window_start_ms").alias("window_ms"), "user_id").agg(F.count(F.lit(1)).alias("cnt"))

    def _print(self, counts: DataFrame) -> None:
        _console(counts.select(action_stat_text(F.col("user_id"), F.col("cnt")).alias("text")), self.console)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        df = widen(self.spark, df)
        before = self.progress.left_by(batch_id - 1).persist()
        parsed = with_own_time(parsing.annotate_actions(df)).withColumn("counted", is_counted())
        timed = text_of_rejects(parsed).drop("project", "content_ok", "time_text", "article_id", "action").persist()
        # This pass parses the messages and keeps them.  It has to be a single scan: where two read
        # rows at once that aren't kept yet, on different executors, both parse them.
        progress = partition_progress(timed, self.batch_ms, before.drop("reached_ms")).persist()
        read = progress.agg(F.count(F.lit(1)).alias("partitions"), F.min("read_batch").alias("through")).first()
        rejects = timed.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")
        self.rejects.write(batch_id, rejects.unionByName(bad_time_rejects(timed.where(F.col("reject_reason").isNull()))))

        stamped = fill_event_time(timed, initial=before)
        all_read = read["partitions"] >= max(self.source_partitions, 1)
        released = (arrival_batch(self.batch_ms) < F.lit(read["through"])) if all_read else F.lit(False)
        rows = self.waiting.left_by(batch_id - 1).unionByName(stamped.select(*WAITING.names)).persist()
        self.waiting.write(batch_id, rows.where(~released))
        ready = rows.where(released)
        reached = before.agg(F.max("reached_ms")).first()[0]
        # The watermark reads the largest event time of each arrival batch twice, so they are kept.
        per_batch = batch_maxima(ready, self.batch_ms).persist()
        reached_now = per_batch.agg(F.greatest(F.max("_bmax"), F.lit(reached).cast("long"))).first()[0]
        counts = self._counts(ready, reached, per_batch).persist()
        self._print(counts)
        self.store.write(batch_id, newest_window_per_user(counts))
        if self.stop:
            self.stop.check(self.spark, batch_id)
        self.progress.write(batch_id, progress.withColumn("reached_ms", F.lit(reached_now).cast("long")))
        for d in (counts, per_batch, rows, progress, timed, before):
            d.unpersist()

    def result(self) -> DataFrame:
        """The count table; what still waits is counted, and printed, as well."""
        newest = self.progress.newest()
        reached = self.progress.left_by(newest).agg(F.max("reached_ms")).first()[0]
        counts = checkpointed(self._counts(self.waiting.left_by(newest), reached))
        self._print(counts)
        return self.store.current(pending=newest_window_per_user(counts)).select("userid", "cnt")


# --------------------------------------------------------------------------
# Arrival-time click counts into the key-value cache.
# --------------------------------------------------------------------------


class ClickCacheJob:
    """Arrival-time click counts per user, newest window kept as text by key."""

    def __init__(self, spark, dirs: JobDirs, window_ms: int = 5000, console: bool = True, stop: PlannedStop | None = None):
        self.spark, self.dirs, self.window_ms = spark, dirs, window_ms
        self.console, self.stop = console, stop
        self.store = ServingTable(spark, dirs.store("cache"), COUNT_STORE, ["userid"], newest_windows)
        self.rejects = BatchTable(spark, dirs.store("rejects"), REJECTS)
        self.store.initialize(None)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        df = widen(self.spark, df)
        annotated = parsing.annotate_actions(df).persist()
        self.rejects.write(
            batch_id, annotated.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")
        )
        clicks = filters.valid_clicks(parsing.accepted_actions(annotated))
        w = F.floor(F.unix_millis("arrival_ts") / F.lit(self.window_ms)).cast("long") * F.lit(self.window_ms)
        counts = clicks.groupBy(w.alias("window_ms"), "user_id").agg(F.count(F.lit(1)).alias("cnt")).persist()
        _console(counts.select(action_stat_text(F.col("user_id"), F.col("cnt")).alias("text")), self.console)
        self.store.write(batch_id, newest_window_per_user(counts))
        if self.stop:
            self.stop.check(self.spark, batch_id)
        for d in (counts, annotated):
            d.unpersist()

    def result(self) -> DataFrame:
        return self.store.current().select(F.col("userid").alias("key"), F.col("cnt").cast("string").alias("value"))


# --------------------------------------------------------------------------
# Last click-like action per user into the wide-column store.
# --------------------------------------------------------------------------


class LastActionJob:
    """Each user's newest click-like action as a rendered cell, keyed by user."""

    def __init__(
        self,
        spark,
        dirs: JobDirs,
        initial: DataFrame | None,
        terms=(filters.CLICK,),
        console: bool = True,
        stop: PlannedStop | None = None,
    ):
        self.spark, self.dirs, self.terms = spark, dirs, list(terms)
        self.console, self.stop = console, stop
        self.store = ServingTable(spark, dirs.store("user_action"), CELL_STORE, CELL_KEYS, newest_cells)
        self.rejects = BatchTable(spark, dirs.store("rejects"), REJECTS)
        base = None
        if initial is not None:
            base = initial.select(
                "row_key",
                "family",
                "qualifier",
                "value",
                F.lit(None).cast("timestamp").alias("order_ts"),
                F.lit(None).cast("int").alias("order_part"),
                F.lit(None).cast("long").alias("order_seq"),
            )
        self.store.initialize(base)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        matched = filters.raw_contains(widen(self.spark, df), self.terms)
        empty_key = F.col("user_id").isNull() | (F.col("user_id") == "")
        reason = F.coalesce("reject_reason", F.when(empty_key, F.lit(parsing.NULL_KEY)))
        annotated = parsing.annotate_actions(matched).withColumn("reject_reason", reason).persist()
        # One scan finds all rejects and keeps the parsed rows.  Two at once, on different executors, would both parse them.
        self.rejects.write(batch_id, annotated.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason"))
        keyed = parsing.accepted_actions(annotated)
        _console(
            keyed.select(user_action_text(F.col("user_id"), F.col("article_id"), F.col("action")).alias("text")),
            self.console,
        )
        self.store.write(batch_id, latest_actions(keyed))
        if self.stop:
            self.stop.check(self.spark, batch_id)
        annotated.unpersist()

    def result(self) -> DataFrame:
        return self.store.current().select("row_key", "family", "qualifier", "value")


# --------------------------------------------------------------------------
# Click-to-experiment attribution.
# --------------------------------------------------------------------------


def click_stream(raw: DataFrame) -> DataFrame:
    return filters.valid_clicks(parsing.parse_actions(raw.where(filters.may_name(filters.CLICK))))


def assignment_stream(raw: DataFrame, domain: str = filters.CONTENT_RECOMMENDATION) -> DataFrame:
    return filters.experiment_domain(parsing.parse_experiments(raw), domain)


def windowed_pairs(clicks: DataFrame, assignments: DataFrame, window_ms: int, delay_ms: int) -> DataFrame:
    """Stream-stream join of clicks and assignments of one user in one arrival window.

    Both sides are watermarked on arrival time and the window is part of the
    join key, so Spark releases a window's state once both watermarks pass it.
    The window is each side's only event-time column; arrival times travel
    along as epoch milliseconds (``c_ms``, ``a_ms``).
    """
    size = f"{window_ms} milliseconds"
    delay = f"{delay_ms} milliseconds"
    c = (
        clicks.where(F.col("user_id").isNotNull())
        .withWatermark("arrival_ts", delay)
        .select(
            F.col("user_id").alias("c_user"),
            "article_id",
            "action",
            F.unix_millis("arrival_ts").alias("c_ms"),
            F.window("arrival_ts", size).alias("c_win"),
        )
    )
    a = (
        assignments.where(F.col("user_id").isNotNull())
        .withWatermark("arrival_ts", delay)
        .select(
            F.col("user_id").alias("a_user"),
            F.col("experiment_name").alias("exp_name"),
            F.unix_millis("arrival_ts").alias("a_ms"),
            F.window("arrival_ts", size).alias("a_win"),
        )
    )
    joined = c.join(a, (F.col("c_user") == F.col("a_user")) & (F.col("c_win") == F.col("a_win")))
    return joined.select(
        F.col("c_user").alias("userid"),
        "article_id",
        "action",
        "exp_name",
        F.col("c_win.start").alias("window_start"),
        "c_ms",
        "a_ms",
    )


_BUCKET = "key_bucket"
#: Folders that a fact table's keys are dealt into.  It is part of the table: keep it for the life of a ``job_dir``.
KEY_BUCKETS = 64


class FactInsertJob:
    """Attribution pairs conformed to the fact table and inserted, first row winning.

    The table lies in folders by a hash of its keys, and a micro-batch looks up its keys
    in their own folders only.
    """

    def __init__(
        self,
        spark,
        dirs: JobDirs,
        target: list[TargetColumn],
        initial: DataFrame | None,
        stop: PlannedStop | None = None,
    ):
        self.spark, self.dirs, self.target, self.stop = spark, dirs, target, stop
        self.keys = key_columns(target)
        self.schema = T.StructType([T.StructField(c.name, STORE_TYPES[c.type_name.upper()]) for c in target])
        bucketed = T.StructType([*self.schema.fields, T.StructField(_BUCKET, T.IntegerType())])
        self.store = ServingTable(spark, dirs.store("facts"), bucketed, by=[_BUCKET])
        self.store.initialize(None if initial is None else self._bucketed(initial.select(*self.schema.names)))
        refused = T.StructType([*self.schema.fields, T.StructField("reject_reason", T.StringType())])
        self.rejects = BatchTable(spark, dirs.store("rejects"), refused)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        """Rows with their bucket, one task for each, so that a batch adds one file to a folder."""
        return rows.withColumn(_BUCKET, F.pmod(F.hash(*self.keys), F.lit(KEY_BUCKETS))).repartition(_BUCKET)

    def stored_keys(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Keys stored before ``batch_id`` in the buckets that ``candidates`` touch."""
        touched = [row[0] for row in candidates.select(F.pmod(F.hash(*self.keys), F.lit(KEY_BUCKETS))).distinct().collect()]
        return self.store.current(before=batch_id).where(F.col(_BUCKET).isin(touched)).select(*self.keys)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        candidates = conform(df.select(*JOIN_COLUMNS), self.target).persist()
        if candidates.isEmpty():
            # A batch that only advanced the watermark inserts nothing.
            candidates.unpersist()
            return
        fresh, refused = split_keyed_inserts(candidates, self.stored_keys(candidates, batch_id), self.keys)
        self.rejects.write(batch_id, refused)
        if self.stop:
            self.stop.check(self.spark, batch_id)
        self.store.write(batch_id, self._bucketed(fresh))
        candidates.unpersist()

    def result(self) -> DataFrame:
        return self.store.current().drop(_BUCKET)


def daily_folder_rows(pairs: DataFrame, zone: str) -> DataFrame:
    """Pairs with ``dt``: the date in ``zone`` of the later of the two arrival times."""
    return pairs.select(*JOIN_COLUMNS, local_date(from_ms(F.greatest("c_ms", "a_ms")), zone).alias("dt"))


class ChangelogJob:
    """A SQL query over named streams, delivered as an add/retract changelog."""

    def __init__(self, spark, dirs: JobDirs, console: bool = True):
        self.spark, self.dirs, self.console = spark, dirs, console
        self.log = BatchTable(spark, dirs.store("changelog"), CHANGELOG)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        # Pairs can be very many: they are made once, written, and printed from what was written.
        self.log.write(batch_id, df)
        record = join_result_text(F.col("userid"), F.col("article_id"), F.col("action"), F.col("exp_name"))
        _console(self.log.left_by(batch_id).select(changelog_text(F.col("is_add"), record).alias("text")), self.console)

    def result(self) -> DataFrame:
        return self.log.read().drop("batch_id")


__all__ = [
    "ClickCountJob",
    "ClickCacheJob",
    "LastActionJob",
    "FactInsertJob",
    "ChangelogJob",
    "JobDirs",
    "PlannedStop",
    "StopRequested",
    "click_stream",
    "assignment_stream",
    "windowed_pairs",
    "daily_folder_rows",
]
