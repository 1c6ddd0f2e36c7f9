"""Where jobs keep checkpoints, stores and written tables.

Everything a job writes goes under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, read from the session.  Only a local-mode session
without that setting (a developer machine or a unit test) gets a fresh
temporary folder; on a cluster the setting is required, because executors
must all see the same path and survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and tables."""
    value = spark.conf.get(_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            # getCheckpointDir appends a per-application folder; keep it.
            spark.conf.set(_CONF, value)
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="clickflow-")
        spark.conf.set(_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Name of a new folder for one run of one job; whatever writes there first makes it."""
    return f"{shared_dir(spark)}/clickflow/{name}/{uuid.uuid4().hex}"
