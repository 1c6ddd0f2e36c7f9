"""Jobs stopped mid-batch and restarted from their checkpoints end as if never stopped."""

import datetime as dt
import os
import tempfile

import pytest

from clickflow.plans import expected_sql as sql
from clickflow.plans import jobs
from clickflow.schemas import RAW_TOPIC
from clickflow.sinks import files
from tests.support import diff, duckdb_rows, spark_rows

RESUMES = [
    (jobs.job_click_pv_resume, sql.CLICK_PV_AFTER_JOB),
    (jobs.job_last_action_resume, sql.LAST_ACTION_CELLS),
    (jobs.job_attribution_resume, sql.CLICK_EXP_AFTER_JOB),
    (jobs.job_attribution_daily_resume, sql.DAILY_ATTRIBUTION_FOLDER),
]


@pytest.mark.parametrize("query,statement", RESUMES, ids=[q.__name__ for q, _ in RESUMES])
def test_restart_equals_uninterrupted(spark, data_root, query, statement):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="resume-")
    got = spark_rows(query(spark, base, segment_ms=3 * 86_400_000, job_dir=folder))
    want = duckdb_rows(statement, base)
    assert got == want, diff(got, want)
    assert files.exists(spark, f"{folder}/stopped"), "the job was never stopped"


def test_click_pv_across_many_micro_batches_equals_batch(spark, data_root):
    """Micro-batch boundaries on arrival-batch edges change nothing."""
    base = os.path.join(data_root, "sf0.001")
    got = spark_rows(jobs.job_click_pv_resume(spark, base, segment_ms=86_400_000, stop_batch=3))
    assert got == duckdb_rows(sql.CLICK_PV_AFTER_JOB, base)


AGAIN = [
    (jobs.job_click_pv, sql.CLICK_PV_AFTER_JOB),
    (jobs.job_unique_clicks, sql.UNIQUE_CLICKS),
    (jobs.job_history_handover, sql.CLICKS_AROUND_HANDOVER),
    (jobs.job_view_outcomes, sql.VIEW_OUTCOMES),
    (jobs.job_daily_restatement, sql.RESTATED_DAYS),
    (jobs.job_click_cache, sql.CLICK_CACHE_AFTER_JOB),
    (jobs.job_last_action, sql.LAST_ACTION_CELLS),
    (jobs.job_attribution, sql.CLICK_EXP_AFTER_JOB),
    (jobs.job_attribution_daily, sql.DAILY_ATTRIBUTION_FOLDER),
    (jobs.job_attribution_sql, sql.ATTRIBUTION_CHANGELOG),
]


@pytest.mark.parametrize("job,statement", AGAIN, ids=[j.__name__ for j, _ in AGAIN])
def test_second_call_goes_on_where_the_first_stopped(spark, data_root, job, statement):
    """Half of the days first, then all; each call makes new job objects on the same folder."""
    base, source = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="halves-")
    for table in ("click_pv", "user_action", "click_exp", "fact_columns"):
        os.symlink(f"{base}/{table}.parquet", f"{source}/{table}.parquet")
    for half in ("arrival_ts < '2026-03-09'", "arrival_ts >= '2026-03-09'"):
        for topic in ("action_log", "abtest_log"):
            rows = spark.read.schema(RAW_TOPIC).parquet(f"{base}/{topic}.parquet").where(half)
            rows.coalesce(1).write.mode("append").parquet(f"{source}/{topic}.parquet")
        got = spark_rows(job(spark, source, job_dir=f"{source}/job"))
    want = duckdb_rows(statement, base)
    assert got == want, diff(got, want)


def test_a_broker_needs_a_job_folder(spark, data_root):
    with pytest.raises(ValueError, match="job_dir"):
        jobs.job_click_pv(spark, os.path.join(data_root, "sf0.001"), brokers="none:9092")


def test_attribution_keeps_pairs_of_a_partition_read_an_hour_late(spark, data_root):
    """Made-up messages: partition 0 is read up to 01:00 before anything of partition 1."""
    source = tempfile.mkdtemp(prefix="lag-")
    for table in ("click_exp", "fact_columns"):
        os.symlink(f"{data_root}/sf0.001/{table}.parquet", f"{source}/{table}.parquet")
    click = '{"project": "newsearn", "content": {"event": "AppClick", "properties": {"userId": "%d", "article_id": "7"}}}'
    assignment = '{"userid": "%d", "domain_name": "内容推荐", "experiment_name": "late"}'
    for part, (user, second) in enumerate([(1, 3600), (2, 1)]):
        at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
        for topic, text in (("action_log", click), ("abtest_log", assignment)):
            spark.createDataFrame([(text % user, part, 0, at)], RAW_TOPIC).write.mode("append").parquet(f"{source}/{topic}.parquet")
        facts = jobs.job_attribution(spark, source, job_dir=f"{source}/job")
        assert {r.userid for r in facts.where("exp_name = 'late'").collect()} == set(range(1, part + 2))


@pytest.mark.parametrize("told", [True, False])
def test_click_counts_of_a_partition_read_an_hour_ahead(spark, data_root, told):
    """Made-up messages: partition 0 is read to its end before partition 1, or but for one row of it."""
    source = tempfile.mkdtemp(prefix="ahead-")
    os.symlink(f"{data_root}/sf0.001/click_pv.parquet", f"{source}/click_pv.parquet")
    text = '{"project": "newsearn", "content": {"event": "AppClick", "time": %d, "properties": {"userId": "p%d-%d", "article_id": "7"}}}'
    begin = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def row(part, second):
        at = begin + dt.timedelta(seconds=second)
        # Every seventh message is late: its window closed a minute before.
        time = at - dt.timedelta(seconds=60 if second % 7 == 6 else 0)
        return text % (time.timestamp() * 1000, part, second % 5), part, second, at

    ahead, behind = [row(0, s) for s in range(0, 3600, 60)], [row(1, s) for s in range(30, 3600, 60)]
    parts = [ahead, behind[:20], behind[20:]] if told else [ahead + behind[:1], behind[1:20], behind[20:]]
    for rows in parts:
        spark.createDataFrame(rows, RAW_TOPIC).write.mode("append").parquet(f"{source}/action_log.parquet")
        got = spark_rows(jobs.job_click_pv(spark, source, job_dir=f"{source}/job", console=False, source_partitions=2 if told else 0))
    want = duckdb_rows(sql.CLICK_PV_AFTER_JOB.replace("action_log", f"read_parquet('{source}/action_log.parquet/*.parquet')"), f"{data_root}/sf0.001")
    assert got == want, diff(got, want)


def test_replays_store_no_click_twice(spark, data_root):
    """The whole topic, then all of its earlier half again, as another file."""
    base, source = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="replay-")
    rows = spark.read.schema(RAW_TOPIC).parquet(f"{base}/action_log.parquet")
    for part in (rows, rows.where("arrival_ts < '2026-03-09'")):
        part.write.mode("append").parquet(f"{source}/action_log.parquet")
        got = spark_rows(jobs.job_unique_clicks(spark, source, job_dir=f"{source}/job"))
        assert got == duckdb_rows(sql.UNIQUE_CLICKS, base)


def test_another_handover_moment_moves_clicks_only(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    want = {row[0]: row[1] for row in duckdb_rows(sql.RUNNING_COUNTS, base)}
    history = []
    for day in (1, 5, 30):
        found = jobs.job_history_handover(spark, base, moment=dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)).collect()
        assert {r.user_id: r.cnt for r in found} == want
        history.append(sum(r.history_clicks for r in found))
    assert history[0] == 0 < history[1] < history[2] == sum(want.values())
