"""Approximate queries stay within their stated error; their exact columns are exact."""

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from clickflow.operators import analytics
from clickflow.operators.event_time import with_own_time
from clickflow.operators.parsing import annotate_actions
from clickflow.plans import inputs

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def rank_error(values, found, share):
    """How far, as a share of all values, ``found`` lies from the asked rank."""
    values = sorted(values)
    low, high = bisect_left(values, found), bisect_right(values, found)
    asked = share * len(values)
    return max(low - asked, asked - high, 0) / len(values)


def worst(values, row):
    return max(rank_error(values, row[name], share) for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))


@SCALES
def test_arrival_lag_quantiles(spark, data_root, scale):
    timed = with_own_time(annotate_actions(inputs.actions_raw(spark, os.path.join(data_root, scale)))).persist()
    lags = [r[0] for r in timed.where("own_ms is not null").select(F.unix_millis("arrival_ts") - F.col("own_ms")).collect()]

    def total(accuracy):
        row = analytics.arrival_lag_quantiles(timed, accuracy).where("src_part is null").orderBy(F.desc("n")).first()
        assert (row.n, row.max_lag_ms) == (len(lags), max(lags))
        return {"p50": row.p50_ms, "p90": row.p90_ms, "p99": row.p99_ms}

    allowed = 1 / analytics.QUANTILE_ACCURACY + 1 / len(lags)
    assert worst(lags, total(analytics.QUANTILE_ACCURACY)) <= allowed
    assert worst(lags, total(3)) > allowed  # the bound can tell a coarse estimate
