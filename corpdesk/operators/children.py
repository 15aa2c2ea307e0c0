"""Child tables carried as list columns of their parents, turned into rows.

Each explode is a narrow, per-row operation; only the final de-duplication shuffles,
and it is keyed on the child key, so no single parent's list lands in one task
beyond that parent's own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.text import trimmed_list
from corpdesk.sources.tables import as_database


def phone_rows_of(person: DataFrame) -> DataFrame:
    """(person_id, phone_number): trimmed, non-empty numbers, one row per distinct pair."""
    return (
        person.select("person_id", F.explode(trimmed_list("phone_numbers")).alias("phone_number"))
        .dropDuplicates()
    )


def employee_department_rows_of(employee: DataFrame) -> DataFrame:
    """(employee_id, department_id, start_date, end_date), one row per assignment pair.

    start_date is the earliest non-null start of the pair; end_date is null when any
    element is open (null end), else the latest end.
    """
    el = employee.select("employee_id", F.explode("departments").alias("d")).where(
        F.col("d.department_id").isNotNull()
    )
    return el.groupBy("employee_id", F.col("d.department_id").alias("department_id")).agg(
        F.min("d.start_date").alias("start_date"),
        F.when(F.count_if(F.col("d.end_date").isNull()) > 0, F.lit(None).cast("date"))
        .otherwise(F.max("d.end_date"))
        .alias("end_date"),
    )


def interview_panel_rows_of(interview: DataFrame) -> DataFrame:
    """(interview_id, employee_id), one row per distinct non-null panel member."""
    return (
        interview.select("interview_id", F.explode("panel").alias("employee_id"))
        .where(F.col("employee_id").isNotNull())
        .dropDuplicates()
    )


def product_part_rows_of(product: DataFrame) -> DataFrame:
    """(product_id, part_id, quantity): quantities of a part listed twice are added."""
    el = product.select("product_id", F.explode("parts").alias("p")).where(F.col("p.part_id").isNotNull())
    return el.groupBy("product_id", F.col("p.part_id").alias("part_id")).agg(
        F.sum("p.quantity").cast("bigint").alias("quantity")
    )


def vendor_rows_of(component: DataFrame) -> DataFrame:
    """(vendor_id, vendor_name) for every vendor named on a component; the non-null name wins."""
    el = component.select(F.explode("vendors").alias("v")).where(F.col("v.vendor_id").isNotNull())
    return el.groupBy(F.col("v.vendor_id").alias("vendor_id")).agg(F.max("v.vendor_name").alias("vendor_name"))


def vendor_part_rows_of(component: DataFrame) -> DataFrame:
    """(vendor_id, part_id), one row per distinct supplier of a part."""
    return (
        component.select(F.explode("vendors.vendor_id").alias("vendor_id"), "part_id")
        .where(F.col("vendor_id").isNotNull())
        .dropDuplicates()
    )


def phone_rows(spark: SparkSession, root) -> DataFrame:
    """The Phone table: one row per person and trimmed phone number."""
    return phone_rows_of(as_database(spark, root).table("person"))


def employee_department_rows(spark: SparkSession, root) -> DataFrame:
    """The Employee_Department table, from employee.departments."""
    return employee_department_rows_of(as_database(spark, root).table("employee"))


def interview_panel_rows(spark: SparkSession, root) -> DataFrame:
    """The Interview_Interviewer table, from interview.panel."""
    return interview_panel_rows_of(as_database(spark, root).table("interview"))


def product_part_rows(spark: SparkSession, root) -> DataFrame:
    """The Product_Part table, from product.parts."""
    return product_part_rows_of(as_database(spark, root).table("product"))


def vendor_rows(spark: SparkSession, root) -> DataFrame:
    """The Vendor table, from component.vendors."""
    return vendor_rows_of(as_database(spark, root).table("component"))


def vendor_part_rows(spark: SparkSession, root) -> DataFrame:
    """The Vendor_Part table, from component.vendors."""
    return vendor_part_rows_of(as_database(spark, root).table("component"))
