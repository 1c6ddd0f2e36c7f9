"""End-to-end jobs: topics in, stores out.

Each job function runs the streaming job over the topic backlog under
``base_dir`` (or a broker, when ``brokers`` is given), waits for it to drain,
and returns what its store holds afterwards.  ``job_dir`` holds the job's
checkpoint, stores and rejects: called again with the same folder, a job goes on
where it stopped.  Jobs that consume a broker need one.  ``source`` takes what
``TopicStream`` takes: ``brokers``, ``group_id``, ``starting_offsets`` and the
limits of a micro-batch.  The ``*_resume`` variants
replay the topics segment by segment, restarting the job from its checkpoint
for every segment and stopping it once in the middle of a micro-batch, and
return the store after the last segment; it must equal an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.clock import CHINA_ZONE, DAY_MS, from_ms, local_date
from clickflow.operators import filters, parsing
from clickflow.operators.changelog import as_additions
from clickflow.operators.conform import target_definition
from clickflow.operators.event_time import stamp_event_time
from clickflow.operators.joins import JOIN_COLUMNS, busy_users, spread
from clickflow.operators.windows import running_counts
from clickflow.sinks import files
from clickflow.sinks.batches import BatchTable, ServingTable
from clickflow.sinks.restated import RestatedDays
from clickflow.sinks.serving import latest_batch
from clickflow.sources.tables import read_table, tuple_table
from clickflow.sources.topics import ACTION_TOPIC, EXPERIMENT_TOPIC, backlog_partitions, read_topic, read_topic_kafka, segment_ids, stage_segment
from clickflow.storage import run_dir
from clickflow.streaming.jobs import (
    ChangelogJob,
    ClickCacheJob,
    ClickCountJob,
    FactInsertJob,
    JobDirs,
    LastActionJob,
    PlannedStop,
    assignment_stream,
    click_stream,
    daily_folder_rows,
    windowed_pairs,
)
from clickflow.streaming.outcomes import ViewOutcomesJob
from clickflow.streaming.runner import Trigger, run, start
from clickflow.streaming.sources import TopicStream
from clickflow.streaming.unique import UNIQUE, DeliveredClicks, first_seen

RESUME_SEGMENT_MS = 6 * DAY_MS
LAST_ACTION_INTERVAL = "5 seconds"
#: How far one source partition may be read behind another without losing pairs.  Pairs
#: come out at once whatever it is; windows stay in the join's state for this long.
PARTITION_LAG_MS = DAY_MS


def _drain(spark, stream: DataFrame, dirs: JobDirs, handler, trigger: Trigger, output_mode: str = "append", state_partitions: int | None = None):
    return run(start(stream, dirs.checkpoint, trigger, handler=handler, output_mode=output_mode, state_partitions=state_partitions), trigger)


def replay_in_segments(
    spark: SparkSession, base_dir: str, topics: list[str], dirs: JobDirs, run_once: Callable[[str], None], segment_ms: int
) -> None:
    """Feed the topics segment by segment; after each segment restart the job.

    ``run_once(staged_dir)`` starts the job from its checkpoint over the staged
    folder and drains it.  A planned stop raises inside a micro-batch; the job
    is then simply started again, as an operator would after a failure.
    """
    staged = dirs.store("staged")
    # Each topic is read once and kept while its segments are cut from it.
    raws = {t: read_topic(spark, base_dir, t).persist() for t in topics}
    try:
        for seg in segment_ids(list(raws.values()), segment_ms):
            for t, raw in raws.items():
                stage_segment(raw, staged, t, segment_ms, seg)
            for _attempt in range(3):
                try:
                    run_once(staged)
                    break
                except StreamingQueryException as err:
                    if "planned stop" not in str(err):
                        raise
    finally:
        for raw in raws.values():
            raw.unpersist()


# ---------------------------------------------------------------- counts


def job_click_pv(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topic: str = ACTION_TOPIC,
    window_ms: int = 1000,
    delay_ms: int = 1000,
    batch_ms: int = 200,
    trigger: Trigger | None = None,
    console: bool = True,
    source_partitions: int = 0,
    **source,
) -> DataFrame:
    """Event-time click counts per user upserted into the count table, newest window winning.

    ``source_partitions`` tells how many partitions the topic has.  Give it where the
    first micro-batch may bring rows of only some: counts wait for the others.
    """
    dirs = JobDirs.of(spark, "job_click_pv", job_dir, source.get("brokers"))
    initial = read_table(spark, base_dir, "click_pv")
    job = ClickCountJob(spark, dirs, initial, window_ms, delay_ms, batch_ms, console=console, source_partitions=source_partitions)
    stream = TopicStream(topic, base_dir=base_dir, **source).open(spark)
    _drain(spark, stream, dirs, job.handle, trigger or Trigger.backlog())
    return job.result()


def job_click_pv_resume(
    spark: SparkSession, base_dir: str, segment_ms: int = RESUME_SEGMENT_MS, stop_batch: int = 1, console: bool = False, job_dir: str | None = None
) -> DataFrame:
    """The click-count job stopped once mid-batch and restarted per segment."""
    dirs = JobDirs.of(spark, "job_click_pv_resume", job_dir)
    stop = PlannedStop(stop_batch, dirs.store("stopped"))
    job = ClickCountJob(spark, dirs, read_table(spark, base_dir, "click_pv"), console=console, stop=stop)

    def once(staged: str) -> None:
        stream = TopicStream(ACTION_TOPIC, base_dir=staged).open(spark)
        _drain(spark, stream, dirs, job.handle, Trigger.backlog())

    replay_in_segments(spark, base_dir, [ACTION_TOPIC], dirs, once, segment_ms)
    return job.result()


def job_unique_clicks(
    spark: SparkSession, base_dir: str, job_dir: str | None = None, topic: str = ACTION_TOPIC, trigger: Trigger | None = None, **source
) -> DataFrame:
    """Each click message once, in a table by China date, without replays and producer retries."""
    dirs = JobDirs.of(spark, "job_unique_clicks", job_dir, source.get("brokers"))
    delivered = DeliveredClicks(spark, dirs)
    table = BatchTable(spark, dirs.store("unique_clicks"), UNIQUE, by=["dt"])
    trigger = trigger or Trigger.backlog()
    _drain(spark, TopicStream(topic, base_dir=base_dir, **source).open(spark), dirs, delivered.handle, trigger)
    second = JobDirs(dirs.store("first_seen"))
    state_partitions = None if source.get("brokers") else backlog_partitions(spark, base_dir, topic)
    _drain(spark, first_seen(delivered.stream()), second, lambda df, batch_id: table.write(batch_id, df), trigger, "update", state_partitions)
    return table.read().select("user_id", "article_id", "event_ms", "src_part", "seq", "arrival_ts", "dt")


def job_view_outcomes(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topic: str = ACTION_TOPIC,
    trigger: Trigger | None = None,
    source_partitions: int = 0,
    stop_batch: int | None = None,
    **source,
) -> DataFrame:
    """Whether and when each article view led to a click within half an hour.

    ``source_partitions`` is as for :func:`job_click_pv`.  With ``stop_batch`` the job stops
    once, in the middle of that micro-batch.
    """
    dirs = JobDirs.of(spark, "job_view_outcomes", job_dir, source.get("brokers"))
    stop = None if stop_batch is None else PlannedStop(stop_batch, dirs.store("stopped"))
    job = ViewOutcomesJob(spark, dirs, source_partitions=source_partitions, stop=stop)
    _drain(spark, TopicStream(topic, base_dir=base_dir, **source).open(spark), dirs, job.handle, trigger or Trigger.backlog())
    return job.result()


def job_daily_restatement(spark: SparkSession, base_dir: str, job_dir: str | None = None) -> DataFrame:
    """Each day's click figures as they were known at the end of every day that brought clicks of it.

    Runs once for each day of arrival, in order; started again on its ``job_dir``, from
    the newest published day on.  Event time passes from message to message, so it is
    found over the whole topic first.
    """
    dirs = JobDirs.of(spark, "job_daily_restatement", job_dir)
    event_day = local_date(from_ms(F.col("event_ms"))).alias("event_day")
    stamped = stamp_event_time(read_topic(spark, base_dir, ACTION_TOPIC), "user_id", "article_id", "action", "reject_reason")
    clicks = filters.valid_clicks(parsing.accepted_actions(stamped)).select(event_day, "user_id", local_date(F.col("arrival_ts")).alias("known_day"))
    arrived = f"{run_dir(spark, 'restated_clicks')}/clicks"
    clicks.where(F.col("event_day") <= F.lit("9999-12-31").cast("date")).write.partitionBy("known_day").parquet(arrived)
    rows = spark.read.schema(clicks.schema).parquet(arrived)
    table = RestatedDays(spark, dirs.root)
    newest = table.figures.newest() or 0
    for day in sorted(row[0] for row in rows.select("known_day").distinct().collect()):
        if day.toordinal() >= newest:
            table.publish(rows.where(F.col("known_day") == F.lit(day)), day)
    return table.published()


HANDOVER = datetime(2026, 3, 9, tzinfo=timezone.utc)
_OFFSETS = T.StructType([T.StructField("src_part", T.IntegerType()), T.StructField("last_seq", T.LongType())])
_COUNTS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("cnt", T.LongType())])


def job_history_handover(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topic: str = ACTION_TOPIC,
    moment: datetime = HANDOVER,
    trigger: Trigger | None = None,
    **source,
) -> DataFrame:
    """Clicks per user: history up to ``moment`` in one batch, what comes after as a stream.

    Each source partition is handed over at its last offset from before the moment.
    Offsets and history are written once; started again on its ``job_dir``, the job
    only goes on with the stream.
    """
    dirs = JobDirs.of(spark, "job_history_handover", job_dir, source.get("brokers"))
    moment_ms = int(moment.timestamp() * 1000)
    offsets = BatchTable(spark, dirs.store("handover"), _OFFSETS)
    history = BatchTable(spark, dirs.store("history"), _COUNTS)
    live = ServingTable(spark, dirs.store("live"), _COUNTS, ["user_id"], latest_batch(["user_id"]))
    live.initialize(None)
    brokers = source.get("brokers")
    if history.newest() is None:
        raw = read_topic_kafka(spark, brokers, topic, moment_ms) if brokers else read_topic(spark, base_dir, topic)
        offsets.write(0, raw.where(F.unix_millis("arrival_ts") < moment_ms).groupBy("src_part").agg(F.max("seq").alias("last_seq")))
        past = click_stream(raw).join(F.broadcast(offsets.left_by(0)), "src_part").where("seq <= last_seq")
        history.write(0, running_counts(past))
    stream = TopicStream(topic, base_dir=base_dir, starting_ms=moment_ms if brokers else None, **source).open(spark)
    # One row per source partition.  A broker starts past these offsets anyway, files are read from their start.
    after = click_stream(stream).join(F.broadcast(offsets.left_by(0)), "src_part", "left").where("last_seq is null or seq > last_seq")
    _drain(spark, running_counts(after), dirs, lambda df, batch_id: live.write(batch_id, df), trigger or Trigger.backlog(), "update")
    before, since = (F.coalesce(F.col(f"{side}.cnt"), F.lit(0)) for side in ("h", "l"))
    both = history.left_by(0).alias("h").join(live.current().alias("l"), F.col("h.user_id") == F.col("l.user_id"), "full_outer")
    return both.select(
        F.coalesce("h.user_id", "l.user_id").alias("user_id"), before.alias("history_clicks"), since.alias("live_clicks"), (before + since).alias("cnt")
    )


def job_click_cache(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topic: str = ACTION_TOPIC,
    window_ms: int = 5000,
    trigger: Trigger | None = None,
    console: bool = True,
    **source,
) -> DataFrame:
    """Arrival-time click counts per user kept as text in a key-value store."""
    dirs = JobDirs.of(spark, "job_click_cache", job_dir, source.get("brokers"))
    job = ClickCacheJob(spark, dirs, window_ms, console=console)
    stream = TopicStream(topic, base_dir=base_dir, **source).open(spark)
    _drain(spark, stream, dirs, job.handle, trigger or Trigger.backlog())
    return job.result()


# ---------------------------------------------------------------- last action


def job_last_action(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topic: str = ACTION_TOPIC,
    trigger: Trigger | None = None,
    console: bool = True,
    **source,
) -> DataFrame:
    """Each user's newest click-like action as a cell of the wide-column store.

    Consuming from a broker, it runs a checkpointed micro-batch every 5
    seconds unless another trigger is given; a backlog run drains and stops.
    """
    dirs = JobDirs.of(spark, "job_last_action", job_dir, source.get("brokers"))
    job = LastActionJob(spark, dirs, read_table(spark, base_dir, "user_action"), console=console)
    stream = TopicStream(topic, base_dir=base_dir, **source).open(spark)
    if trigger is None:
        trigger = Trigger.every(LAST_ACTION_INTERVAL) if source.get("brokers") else Trigger.backlog()
    _drain(spark, stream, dirs, job.handle, trigger)
    return job.result()


def job_last_action_resume(
    spark: SparkSession, base_dir: str, segment_ms: int = RESUME_SEGMENT_MS, stop_batch: int = 1, console: bool = False, job_dir: str | None = None
) -> DataFrame:
    """The last-action job stopped once mid-batch and restarted per segment."""
    dirs = JobDirs.of(spark, "job_last_action_resume", job_dir)
    stop = PlannedStop(stop_batch, dirs.store("stopped"))
    job = LastActionJob(spark, dirs, read_table(spark, base_dir, "user_action"), console=console, stop=stop)

    def once(staged: str) -> None:
        stream = TopicStream(ACTION_TOPIC, base_dir=staged).open(spark)
        _drain(spark, stream, dirs, job.handle, Trigger.backlog())

    replay_in_segments(spark, base_dir, [ACTION_TOPIC], dirs, once, segment_ms)
    return job.result()


# ---------------------------------------------------------------- attribution


def _topics(spark: SparkSession, base_dir: str, topics: tuple[str, str], source: dict) -> tuple[DataFrame, DataFrame]:
    """Clicks and assignments, as streams of the action and the experiment topic."""
    actions, experiments = (TopicStream(topic, base_dir=base_dir, **source).open(spark) for topic in topics)
    return click_stream(actions), assignment_stream(experiments)


TOPICS = (ACTION_TOPIC, EXPERIMENT_TOPIC)


def job_attribution(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topics: tuple[str, str] = TOPICS,
    target_table: str = "click_exp",
    window_ms: int = 10_000,
    delay_ms: int = PARTITION_LAG_MS,
    trigger: Trigger | None = None,
    **source,
) -> DataFrame:
    """Clicks attributed to same-window assignments, inserted into the fact table, first row winning."""
    dirs = JobDirs.of(spark, "job_attribution", job_dir, source.get("brokers"))
    target = target_definition(read_table(spark, base_dir, "fact_columns"), target_table)
    job = FactInsertJob(spark, dirs, target, read_table(spark, base_dir, target_table))
    pairs = windowed_pairs(*_topics(spark, base_dir, topics, source), window_ms, delay_ms)
    _drain(spark, pairs, dirs, job.handle, trigger or Trigger.backlog())
    return job.result()


def job_attribution_resume(
    spark: SparkSession, base_dir: str, segment_ms: int = RESUME_SEGMENT_MS, stop_batch: int = 1, job_dir: str | None = None
) -> DataFrame:
    """The fact-table attribution job stopped once mid-batch and restarted per segment."""
    dirs = JobDirs.of(spark, "job_attribution_resume", job_dir)
    target = target_definition(read_table(spark, base_dir, "fact_columns"), "click_exp")
    stop = PlannedStop(stop_batch, dirs.store("stopped"))
    job = FactInsertJob(spark, dirs, target, read_table(spark, base_dir, "click_exp"), stop=stop)

    def once(staged: str) -> None:
        pairs = windowed_pairs(*_topics(spark, staged, TOPICS, {}), 10_000, PARTITION_LAG_MS)
        _drain(spark, pairs, dirs, job.handle, Trigger.backlog())

    replay_in_segments(spark, base_dir, [ACTION_TOPIC, EXPERIMENT_TOPIC], dirs, once, segment_ms)
    return job.result()


DAILY = T.StructType([T.StructField(c, T.StringType()) for c in JOIN_COLUMNS] + [T.StructField("dt", T.DateType())])


def _write_daily(rows: DataFrame, checkpoint: str, out_dir: str, trigger: Trigger) -> None:
    def sink(writer):
        return writer.format("parquet").option("path", out_dir).partitionBy("dt")

    run(start(rows, checkpoint, trigger, sink=sink), trigger)


def _read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    if not files.exists(spark, out_dir):
        return spark.createDataFrame([], DAILY)
    return spark.read.schema(DAILY).parquet(out_dir)


def job_attribution_daily(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topics: tuple[str, str] = TOPICS,
    window_ms: int = 10_000,
    delay_ms: int = PARTITION_LAG_MS,
    zone: str = CHINA_ZONE,
    trigger: Trigger | None = None,
    **source,
) -> DataFrame:
    """Windowed attribution written as Parquet in daily folders by China Standard Time.

    The folders are ``job_dir/daily``.  The file sink commits each micro-batch's
    files through its metadata log, so readers see only committed files and a
    restart writes nothing twice.
    """
    dirs = JobDirs.of(spark, "job_attribution_daily", job_dir, source.get("brokers"))
    pairs = windowed_pairs(*_topics(spark, base_dir, topics, source), window_ms, delay_ms)
    _write_daily(daily_folder_rows(pairs, zone), dirs.checkpoint, dirs.store("daily"), trigger or Trigger.backlog())
    return _read_daily(spark, dirs.store("daily"))


def job_attribution_daily_resume(
    spark: SparkSession, base_dir: str, segment_ms: int = RESUME_SEGMENT_MS, job_dir: str | None = None
) -> DataFrame:
    """The daily Parquet attribution job stopped once during a write and restarted per segment."""
    dirs = JobDirs.of(spark, "job_attribution_daily_resume", job_dir)
    marker = dirs.store("stopped")

    def once(staged: str) -> None:
        rows = daily_folder_rows(windowed_pairs(*_topics(spark, staged, TOPICS, {}), 10_000, PARTITION_LAG_MS), CHINA_ZONE)
        if not files.exists(spark, marker):
            # Some rows fail while others are being written.
            failing = F.pmod(F.xxhash64("userid", "article_id"), F.lit(2)) == 0
            rows = rows.withColumn("action", F.when(failing, F.raise_error(F.lit("planned stop")).cast("string")).otherwise(F.col("action")))
        try:
            _write_daily(rows, dirs.checkpoint, dirs.store("daily"), Trigger.backlog())
        except StreamingQueryException as err:
            if "planned stop" in str(err):
                files.write_text(spark, marker, "during a write")
            raise

    replay_in_segments(spark, base_dir, [ACTION_TOPIC, EXPERIMENT_TOPIC], dirs, once, segment_ms)
    return _read_daily(spark, dirs.store("daily"))


def daily_attribution_report(
    spark: SparkSession,
    base_dir: str,
    first_dt: date | str | None = None,
    last_dt: date | str | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Per day and experiment of the daily attribution folder: pairs, users, articles.

    ``job_dir`` is the folder of a daily attribution job; without one, the job runs
    first.  Only the ``dt`` folders in ``[first_dt, last_dt]`` are read (partition pruning).
    """
    rows = _read_daily(spark, f"{job_dir.rstrip('/')}/daily") if job_dir else job_attribution_daily(spark, base_dir)
    if first_dt is not None:
        rows = rows.where(F.col("dt") >= F.lit(first_dt).cast("date"))
    if last_dt is not None:
        rows = rows.where(F.col("dt") <= F.lit(last_dt).cast("date"))
    return rows.groupBy("dt", "exp_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("userid").alias("users"),
        F.countDistinct("article_id").alias("articles"),
    )


def job_attribution_sql(
    spark: SparkSession,
    base_dir: str,
    job_dir: str | None = None,
    topics: tuple[str, str] = TOPICS,
    console: bool = True,
    trigger: Trigger | None = None,
    salt_buckets: int = 64,
    busy: Sequence[str] | None = None,
    **source,
) -> DataFrame:
    """Clicks attributed to experiments over all history in SQL, as a changelog.

    Both streams are registered as views (``useraction``, ``experiment``); the
    join keeps both inputs in state without expiry, and only ever adds rows.

    The clicks of ``busy`` users are spread over ``salt_buckets`` sub-keys, so that no
    state key holds all of one; their assignments are copied to each.  By default
    these are the users with over 1% of the backlog's clicks, or of its pairs of a click and
    an assignment; name them when the topic comes from a broker.  Users and sub-keys are part of the state: the first
    start on a ``job_dir`` writes down the users, and ``salt_buckets`` has to stay.
    """
    dirs = JobDirs.of(spark, "job_attribution_sql", job_dir, source.get("brokers"))
    chosen = BatchTable(spark, dirs.store("busy_users"), _USERS)
    if chosen.newest() is None:
        if busy is None and not source.get("brokers"):
            backlog = [read_topic(spark, base_dir, topic) for topic in topics]
            chosen.write(0, busy_users(click_stream(backlog[0]), assignment_stream(backlog[1])))
        else:
            chosen.write(0, spark.createDataFrame([(user,) for user in busy or ()], _USERS))
    names = [row.user_id for row in chosen.left_by(0).collect()]  # at most two hundred
    clicks, assignments = spread(*_topics(spark, base_dir, topics, source), names, salt_buckets)
    clicks.createOrReplaceTempView("useraction")
    assignments.createOrReplaceTempView("experiment")
    joined = spark.sql(ATTRIBUTION_SQL)
    job = ChangelogJob(spark, dirs, console)
    state_partitions = None if source.get("brokers") else backlog_partitions(spark, base_dir, *topics)
    _drain(spark, as_additions(joined), dirs, job.handle, trigger or Trigger.backlog(), state_partitions=state_partitions)
    return job.result().select("is_add", "userid", "article_id", "action", "exp_name")


_USERS = T.StructType([T.StructField("user_id", T.StringType())])
ATTRIBUTION_SQL = """
SELECT u.user_id AS userid, u.article_id, u.action, e.experiment_name AS exp_name
FROM experiment e JOIN useraction u ON e.user_id = u.user_id AND e.salt = u.salt
"""


def render_join_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL attribution changelog as the text its console prints."""
    from clickflow.functions.records import changelog_text, join_result_text

    changes = job_attribution_sql(spark, base_dir, console=False)
    record = join_result_text(F.col("userid"), F.col("article_id"), F.col("action"), F.col("exp_name"))
    return changes.select(changelog_text(F.col("is_add"), record).alias("text"))


# ---------------------------------------------------------------- table copy


ROSTER_COLUMNS = ["name", "sex", "age"]


def job_roster_copy(spark: SparkSession, base_dir: str, name: str = "Cris", table: str | None = None) -> DataFrame:
    """Select the people with one name through SQL and append them to a second table.

    The roster is given column names from a positional list and registered
    under two names; the target is a real catalog table stored in the shared
    folder.
    """
    roster = tuple_table(read_table(spark, base_dir, "roster"), ROSTER_COLUMNS)
    roster.createOrReplaceTempView("student")
    spark.table("student").createOrReplaceTempView("stu")
    dirs = JobDirs.of(spark, "job_roster_copy")
    table = table or f"roster_copy_{dirs.root.rsplit('/', 1)[-1][:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (name STRING, sex STRING, age INT) USING parquet LOCATION '{dirs.store('copy')}'")
    chosen = spark.sql("SELECT * FROM stu WHERE name = :name", args={"name": name})
    chosen.write.insertInto(table)
    return spark.table(table)


__all__ = [
    "job_click_pv",
    "job_click_pv_resume",
    "job_unique_clicks",
    "job_view_outcomes",
    "job_daily_restatement",
    "job_history_handover",
    "job_click_cache",
    "job_last_action",
    "job_last_action_resume",
    "job_attribution",
    "job_attribution_resume",
    "job_attribution_daily",
    "job_attribution_daily_resume",
    "daily_attribution_report",
    "job_attribution_sql",
    "render_join_results",
    "job_roster_copy",
]
