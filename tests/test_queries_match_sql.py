"""Every query with an expected-result SQL statement returns exactly its rows."""

import os

import pytest

from clickflow.plans import expected_sql as sql
from clickflow.plans import jobs
from tests.support import diff, duckdb_rows, spark_rows


def test_roster_copy_with_a_present_name(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = spark_rows(jobs.job_roster_copy(spark, base, name="Cael"))
    want = duckdb_rows(sql.ROSTER_NAMED_CAEL, base)
    assert got == want and sum(want.values()) > 0


def test_sql_attribution_with_other_sub_keys(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = spark_rows(jobs.job_attribution_sql(spark, base, console=False, salt_buckets=3))
    want = duckdb_rows(sql.ATTRIBUTION_CHANGELOG, base)
    assert got == want, diff(got, want)
