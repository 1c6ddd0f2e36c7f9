"""Empty topics give empty results (or zero totals), never errors."""

import os
import tempfile

import pytest

from clickflow.plans import jobs
from clickflow.schemas import RAW_TOPIC


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    base = tempfile.mkdtemp(prefix="empty-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))
    for topic in ("action_log", "abtest_log"):
        spark.createDataFrame([], RAW_TOPIC).write.parquet(os.path.join(base, f"{topic}.parquet"))
    for table in ("click_pv", "user_action", "click_exp", "fact_columns", "roster"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).write.parquet(
            os.path.join(base, f"{table}.parquet")
        )
    return base


def test_jobs_on_empty_topics_keep_the_stores(spark, empty_dir, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "click_pv.parquet")).count()
    assert jobs.job_click_pv(spark, empty_dir, console=False).count() == stored
    facts = spark.read.parquet(os.path.join(data_root, "sf0.001", "click_exp.parquet")).count()
    assert jobs.job_attribution(spark, empty_dir).count() == facts
