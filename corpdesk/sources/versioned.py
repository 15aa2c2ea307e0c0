"""Versioned output folders: ``<root>/v=<id>/...`` plus a commit record per finished version.

A run writes everything into a new version and appends its id to ``<root>/_commits``
last, so readers always see the newest complete version and a failed run leaves the
earlier ones readable.  Commit records are written and read with Spark itself, so the
same code works on any file system Spark can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

COMMITS = "_commits"


def new_version(root: str) -> tuple[str, str]:
    """A fresh version id (ordered by creation time) and its folder under ``root``."""
    vid = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return vid, f"{root.rstrip('/')}/v={vid}"


def commit(spark: SparkSession, root: str, vid: str) -> None:
    """Record ``vid`` as complete; call only after every part of the version is written."""
    spark.createDataFrame([(vid,)], "version string").coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/{COMMITS}"
    )


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Ids of the complete versions under ``root``, oldest first."""
    try:
        rows = spark.read.schema("version string").json(f"{root.rstrip('/')}/{COMMITS}").collect()
    except AnalysisException:
        return []
    return sorted({r.version for r in rows})


def latest_path(spark: SparkSession, root: str) -> str | None:
    vs = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v={vs[-1]}" if vs else None
