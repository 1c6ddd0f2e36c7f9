"""Only JSON objects count as messages, and any 64-bit time has a window or none.

The messages are made up for the tests; several are deliberately not JSON.
"""

import pytest
from pyspark.sql import functions as F

from clickflow.functions.clock import bucket_index, floor_ms, from_ms
from clickflow.operators.parsing import reject_experiments
from clickflow.schemas import RAW_TOPIC

GOOD = '{"userid": "1", "domain_name": "d", "experiment_name": "e"}'


@pytest.mark.parametrize("text", [f"{GOOD} xyz", GOOD * 2, f"{GOOD},{GOOD}", GOOD.replace('"', "'"), '{"userid": NaN}', "[1]", "null", "1", "{bad", "", None])
def test_what_is_not_one_object_is_malformed(spark, text):
    raw = spark.createDataFrame([(text, 0, 1, None), (GOOD, 0, 2, None)], RAW_TOPIC)
    assert [(r.seq, r.reject_reason) for r in reject_experiments(raw).collect()] == [(1, "malformed_json")]


def test_windows_of_extreme_times(spark):
    times = [2**63 - 1, -(2**63), 1_772_409_600_000_000_000, 2**53 + 1, -1, 0, 999, None]
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    got = rows.select("t", bucket_index(F.col("t"), 1000), floor_ms(F.col("t"), 1000), from_ms(F.col("t")).isNull()).collect()
    for t, index, start, unseen in got:
        if t is not None and t > -(2**63) + 1000:
            assert (index, start) == (t // 1000, t // 1000 * 1000)
        assert unseen == (t is None or abs(t) > 2**53)
