"""The command line runs a query into a Parquet folder."""

import os
import tempfile

from clickflow import cli


def test_cli_writes_a_query_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", "")) + "/hourly"
    cli.main(["hourly_clickers", "--base-dir", os.path.join(data_root, "sf0.001"), "--out", out], spark=spark)
    written = spark.read.parquet(out)
    assert written.columns == ["hour", "clicks", "users"]
    assert written.count() > 0
