"""Catalogue jobs: table inventory, column profiles and free-form SQL over the database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.plans.views import define_views
from corpdesk.sources.tables import as_database


def table_inventory(spark: SparkSession, root) -> DataFrame:
    """One row per stored table with its number of stored rows, repeats included.

    Each count is a metadata-only aggregate over its own scan; the twelve one-row
    results are unioned.
    """
    db = as_database(spark, root)
    counts = [
        db.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in schema.TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def column_profile(spark: SparkSession, root, table: str = "person") -> DataFrame:
    """Declared type, key membership, position and observed null count of every column of a table.

    All null counts come from a single pass over the table; the one-row result is
    unpivoted and joined to the declared metadata.
    """
    db = as_database(spark, root)
    name = schema.canonical_name(table)
    fields = schema.SCHEMAS[name].fields
    counts = db.table(name).agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
    long = counts.unpivot([], [f.name for f in fields], "column_name", "null_count")
    keys = set(schema.KEYS[name])
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.name in keys, i + 1) for i, f in enumerate(fields)],
        "column_name string, data_type string, is_key boolean, ordinal int",
    )
    return meta.join(long, "column_name").select(
        "column_name", "data_type", "is_key", "ordinal", F.col("null_count").cast("bigint")
    )


def register_tables(spark: SparkSession, root) -> None:
    """Register the stored tables and the four views as temporary views for SQL."""
    db = as_database(spark, root)
    for t in schema.TABLE_NAMES:
        db.table(t).createOrReplaceTempView(t)
    define_views(spark, db)


DEFAULT_ADHOC_SQL = """
SELECT d.name AS department_name, count(j.job_id) AS postings, min(j.posted_date) AS first_posted
FROM department d LEFT JOIN job_position j ON j.department_id = d.department_id
GROUP BY d.department_id, d.name
"""


def adhoc_sql(spark: SparkSession, root, text: str = DEFAULT_ADHOC_SQL, args: dict | None = None) -> DataFrame:
    """Run a user's Spark SQL over the stored tables and views, with optional named parameters."""
    register_tables(spark, root)
    return spark.sql(text, args=args) if args else spark.sql(text)
