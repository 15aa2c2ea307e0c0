"""Comparing the rows of a group pair by pair when a group may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sizes(rows: DataFrame, group: str) -> DataFrame:
    """Rows of groups of two or more, with the group's size as ``group_size``."""
    return rows.join(rows.groupBy(group).agg(F.count("*").alias("group_size")).where("group_size > 1"), group)


def deal(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Sized rows with the ``task`` in which to compare them, sorted by it.

    A group of at most ``most`` rows is one task.  A larger one is cut into blocks by a hash of
    ``member``, and each pair of blocks is a task, so no task holds more than about twice
    ``most`` rows and yet all pairs of the group meet.  ``block`` is a row's block and
    ``mixed`` tells tasks in which only rows of different blocks need comparing.
    """
    placed = rows.withColumn("_blocks", F.ceil(F.col("group_size") / F.lit(most)).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    )
    met = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    task = F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))
    dealt = met.select("*", task.alias("task"), (F.col("block") != F.col("_other")).alias("mixed"))
    return dealt.drop("group_size", "_blocks", "_other").repartition("task").sortWithinPartitions("task")
