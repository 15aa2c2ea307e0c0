"""Parallel import from and export to a relational database over JDBC.

Connection options (URL, user, password, driver) come from the caller and are passed
to Spark unchanged; nothing here prints or logs them.  Spark itself redacts options
matching ``spark.sql.redaction.options.regex`` in plans and logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpdesk.sources.tables import as_database, conform


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              lower: int | None = None, upper: int | None = None, options: dict | None = None,
              declared: str | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of its integer ``key``.

    Spark's range split sends keys below the first bound (and nulls) to the first range
    and keys above the last bound to the last, so every row is read exactly once
    whatever bounds are chosen.  Without bounds, one query fetches the key's min and max.
    When ``declared`` names a table of this database, columns get its declared types.
    """
    opts = dict(options or {})
    if lower is None or upper is None:
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
            .options(**opts).load().first()
        )
        lower = int(bounds[0]) if bounds[0] is not None else 0
        upper = int(bounds[1]) if bounds[1] is not None else 0
    df = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", key).option("lowerBound", str(lower)).option("upperBound", str(max(upper, lower + 1)))
        .option("numPartitions", str(max(1, partitions))).options(**opts).load()
    )
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, declared) if declared else df


def write_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None, partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` with one connection per partition (atomic per partition only)."""
    out = df if partitions is None else df.repartition(partitions)
    out.write.format("jdbc").option("url", url).option("dbtable", table).options(**dict(options or {})).mode(
        "append"
    ).save()


def export_sales(spark: SparkSession, root, url: str, table: str, options: dict | None = None) -> DataFrame:
    """Append the sales table to a database table and read the target back, typed."""
    db = as_database(spark, root)
    write_jdbc(db.table("sales_history"), url, table, options)
    return read_jdbc(spark, url, table, "sale_id", spark.sparkContext.defaultParallelism, options=options,
                     declared="sales_history")


__all__ = ["read_jdbc", "write_jdbc", "export_sales"]
