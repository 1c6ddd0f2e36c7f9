"""Locations of the tables queries and jobs write, under the shared folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from clickflow.storage import shared_dir


def table_location(spark: SparkSession, name: str, base_dir: str) -> str:
    """A stable table folder for ``name`` built from the inputs in ``base_dir``.

    Stable, so a rerun over the same inputs replaces the same table.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/clickflow/tables/{name}/{tag}"
