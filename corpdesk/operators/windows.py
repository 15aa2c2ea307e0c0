"""Window-style operators that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpdesk.session import work_dir


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str, chunks: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` in ``order``, null while every term so far is null.

    A plain window would sort each key's rows in one task.  Here rows are range
    partitioned on (key, order...), so a hot key is spread over several chunks; each
    chunk sums locally, and a small table of per-chunk totals supplies the offset of
    all earlier chunks of the same key.  The partitioned rows are written once to the shared work
    folder: partitioning them again could place the chunks' limits elsewhere.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "running-sum")
    df.repartitionByRange(n, key, *order).withColumn("_chunk", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(local_w))
    totals = local.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_chunk_total").over(before)).drop("_chunk_total")
    joined = local.join(offsets, [key, "_chunk"], "left")
    total = F.when(
        F.col("_local").isNull() & F.col("_offset").isNull(), F.lit(None)
    ).otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_offset", F.lit(0)))
    return joined.withColumn(out, total).drop("_chunk", "_local", "_offset")


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, salt_on: str, buckets: int | None = None,
                    out: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending within ``group`` is at most ``k`` (ties share a rank).

    Two phases keep a hot group out of one task: rows are first ranked within
    (group, hash bucket of ``salt_on``) and only each bucket's top ``k`` (ties kept) go on
    to the final rank per group.  Any row of global rank at most ``k`` survives its
    bucket, and so does every row above it, so the final ranks are exact.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(salt_on), F.lit(n)))
    local = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc())
    candidates = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k).drop("_local", "_bucket")
    final = Window.partitionBy(group).orderBy(F.col(value).desc())
    return candidates.withColumn(out, F.rank().over(final).cast("int")).where(F.col(out) <= k)
