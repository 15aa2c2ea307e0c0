"""Relational building blocks that Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def anti_join_null_aware(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.key NOT IN (SELECT key FROM right)`` with SQL's null rule.

    Rows whose key occurs on the right are removed, and a single null key on the right
    removes every row.  The null test is a one-row EXISTS subquery, so the right side
    is never broadcast whole, whatever its size.
    """
    kept = left.join(right.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    right_has_null = right.where(F.col(key).isNull()).select(F.lit(1).alias("_null_key")).limit(1)
    return kept.where(~right_has_null.exists())


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows in the given order (a global TakeOrderedAndProject, no window)."""
    return df.orderBy(*order).limit(k)


def distinct_count_with_null(df: DataFrame, col: str) -> Column:
    """Scalar: number of distinct values of ``col`` where null counts as one value."""
    return df.agg(
        (F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).alias("n")
    ).select(F.coalesce("n", F.lit(0))).scalar()

