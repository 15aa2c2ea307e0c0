"""Employees' department assignments in time: who belonged where on a day, and for how long without a break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdesk.operators.children import employee_department_rows_of
from corpdesk.sources.tables import as_database


def assignment_lists(employee: DataFrame) -> DataFrame:
    """(employee_id, assignments): each employee's dated assignments, latest start first, then smallest department."""
    rows = employee_department_rows_of(employee).where("start_date is not null")
    entry = F.struct((-F.unix_date("start_date")).alias("order"), "department_id", "start_date", "end_date")
    return rows.groupBy("employee_id").agg(F.array_sort(F.collect_list(entry)).alias("assignments"))


def covers(assignment: Column, day: Column) -> Column:
    """Whether a dated assignment holds on ``day``; both ends belong to it, and without an end it goes on."""
    return (assignment["start_date"] <= day) & (assignment["end_date"].isNull() | (assignment["end_date"] >= day))


def departments_on(days: DataFrame, employee: DataFrame, day: str) -> DataFrame:
    """``days`` with ``department_id``: where the row's employee belonged on its ``day``, null if nowhere.

    Of several assignments, that of the latest start counts, then of the smallest department.  An employee's
    assignments arrive as one list, so a row meets one row and never multiplies.
    """
    joined = days.join(assignment_lists(employee), "employee_id", "left")
    held = F.filter("assignments", lambda a: covers(a, F.col(day)))
    return joined.withColumn("department_id", F.get(held, 0)["department_id"]).drop("assignments")


def merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (start_date, end_date) of each key, with those that overlap or adjoin merged; a null end is open.

    Periods without a start, and those that end before they start, cover no day and are left out.
    """
    real = periods.where("start_date is not null and (end_date is null or end_date >= start_date)")
    last = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    order = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    reached = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_date") <= F.date_add(reached, 1), 0).otherwise(1)
    numbered = real.withColumn("_begins", begins).withColumn(
        "_spell", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_spell").agg(
        F.min("start_date").alias("start_date"),
        F.when(F.count("end_date") == F.count("*"), F.max("end_date")).alias("end_date"),
    ).drop("_spell")


def department_spells(spark: SparkSession, root) -> DataFrame:
    """Unbroken periods of every employee in each department, and, under a null department, in any department."""
    periods = as_database(spark, root).table("employee").select("employee_id", F.explode("departments").alias("d")).where(
        "d.department_id is not null"
    ).select("employee_id", F.explode(F.array("d.department_id", F.lit(None).cast("bigint"))).alias("department_id"), "d.start_date", "d.end_date")
    return merge_periods(periods, ["employee_id", "department_id"])
