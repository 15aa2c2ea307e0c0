"""Approximate aggregates: distinct counts, percentiles and heavy hitters.

Sketches (HyperLogLog++ for distinct counts, quantile summaries for percentiles) are
built per partition and merged, so the shuffle carries one small sketch per key and
map task, however many rows a hot key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.operators.children import employee_department_rows_of
from corpdesk.sources.tables import as_database

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the percentile sketch: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_customers_per_product(spark: SparkSession, root, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per product over lines whose sale exists; 0 when none is known."""
    db = as_database(spark, root)
    lines = db.table("sale_product").select("sale_id", "product_id")
    sales = db.table("sales_history").select("sale_id", "customer_id")
    return lines.join(sales, "sale_id").groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def approx_salary_percentiles(spark: SparkSession, root, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact payment count and approximate median and 90th percentile of amounts per department.

    A payment counts for every department its employee has held, past ones included.
    """
    db = as_database(spark, root)
    pay = db.distinct("employee_salary").where(F.col("amount").isNotNull()).select("employee_id", "amount")
    held = employee_department_rows_of(db.table("employee").select("employee_id", "departments")).select(
        "employee_id", "department_id"
    )
    q = pay.join(held, "employee_id").groupBy("department_id").agg(
        F.count("*").alias("payments"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "department_id", "payments",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"), F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def approx_top_products(spark: SparkSession, root, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the distinct sale lines, with their line counts.

    Counts are reduced per product map-side, so the shuffle carries one row per product
    and map task; the threshold is a scalar subquery over the same counts.
    """
    db = as_database(spark, root)
    lines = db.distinct("sale_product").select("product_id")
    counts = lines.groupBy("product_id").agg(F.count("*").alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= total * F.lit(share))
