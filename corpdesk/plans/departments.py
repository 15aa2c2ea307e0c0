"""Reports that book amounts to departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.dates import month_start
from corpdesk.operators.assignments import departments_on
from corpdesk.plans.views import MONEY_SUM
from corpdesk.sources.tables import as_database


def department_cost_and_revenue(spark: SparkSession, root) -> DataFrame:
    """Payments and sales per department and month, each booked where its employee belonged on that day.

    Rows are first added up per employee and day, so an employee with a large share of all sales
    brings at most one row per day to the look-up of departments.
    """
    db = as_database(spark, root)
    pay = db.distinct("employee_salary").groupBy("employee_id", F.col("pay_date").alias("day")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("pay")
    )
    sold = db.table("sales_history").groupBy("employee_id", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("total_amount").alias("revenue")
    )
    days = pay.unionByName(sold, allowMissingColumns=True)
    return departments_on(days, db.table("employee"), "day").groupBy("department_id", month_start("day").alias("month")).agg(
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"), F.sum("pay").cast(MONEY_SUM).alias("pay"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
