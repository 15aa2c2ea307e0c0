"""The four views of the database, each a function that returns a lazy DataFrame.

Aggregations reduce by their most selective key first (employee, application,
product) and only then join the catalogue or parent table, so map-side partial
aggregation collapses hot keys before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpdesk.functions.grades import is_top_grade
from corpdesk.functions.text import folded
from corpdesk.sources.tables import Database, as_database

MONEY_SUM = T.DecimalType(38, 2)


def salary_stats(db: Database) -> DataFrame:
    """Per existing employee with a payment: sum and count of non-null amounts (exact repeats once)."""
    pay = db.distinct("employee_salary", "transaction_number", "employee_id", "amount")
    stats = (
        pay.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n"))
    )
    return stats.join(db.table("employee").select("employee_id").distinct(), "employee_id", "left_semi")


def mean_amount(scale: int, precision: int) -> F.Column:
    """Mean of the amounts rounded half up once to ``scale`` places.

    A decimal(20,2) sum over a count divides to 20 decimal places, so the single rounding
    is exact for any realistic number of payments.
    """
    mean = F.try_divide(F.col("amount_sum"), F.col("amount_n"))
    return F.round(mean, scale).cast(T.DecimalType(precision, scale))


def avg_salary(spark: SparkSession, root) -> DataFrame:
    """View1: mean salary payment per employee, rounded to two places.

    Despite the column name it is a mean per payment.  Employees without payments,
    and payments of unknown employees, are absent.
    """
    db = as_database(spark, root)
    return salary_stats(db).select("employee_id", mean_amount(2, 14).alias("avg_monthly_salary"))


def passed_rounds(spark: SparkSession, root) -> DataFrame:
    """View2: interviews graded A or A+ (ignoring case and accents) per existing application."""
    db = as_database(spark, root)
    top = (
        db.distinct("interview", "interview_id", "application_id", "grade").where(is_top_grade("grade"))
    )
    per_app = top.groupBy("application_id").agg(F.count("*").alias("passed_rounds"))
    return per_app.join(db.table("job_application").select("application_id").distinct(), "application_id", "left_semi")


def units_by_product(db: Database) -> DataFrame:
    """Distinct sale lines reduced per product: units, revenue and line count.

    A sum skips terms with a null factor and is null when no term remains.
    """
    lines = db.distinct("sale_product")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )


def typed_products(db: Database) -> DataFrame:
    """Products with a collated type key, for grouping type spellings together."""
    return db.table("product").select("product_id", "product_type", folded("product_type").alias("type_key"))


def items_sold(spark: SparkSession, root) -> DataFrame:
    """View3: units sold per product type, spellings grouped ignoring case and accents."""
    db = as_database(spark, root)
    sold = units_by_product(db).join(typed_products(db), "product_id")
    return sold.groupBy("type_key").agg(
        F.min("product_type").alias("product_type"),
        F.sum("units").cast("bigint").alias("total_items_sold"),
    ).drop("type_key")


def part_cost_of(db: Database) -> DataFrame:
    """Bill-of-materials cost per product, one level deep, over parts that exist."""
    comp = db.table("component").select("part_id", "price")
    el = db.table("product").select("product_id", F.explode("parts").alias("p")).select(
        "product_id", F.col("p.part_id").alias("part_id"), F.col("p.quantity").alias("quantity")
    )
    costed = el.join(comp, "part_id")
    return costed.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("price")).cast(MONEY_SUM).alias("total_part_cost")
    )


def part_cost(spark: SparkSession, root) -> DataFrame:
    """View4: quantity times part price, summed per product; a part listed twice counts twice."""
    return part_cost_of(as_database(spark, root))


VIEWS = {
    "v1_avg_salary": ("View1", avg_salary),
    "v2_passed_rounds": ("View2", passed_rounds),
    "v3_items_sold": ("View3", items_sold),
    "v4_part_cost": ("View4", part_cost),
}


def define_views(spark: SparkSession, root) -> dict[str, DataFrame]:
    """Register the four views under their names and as View1..View4, for ad-hoc SQL."""
    db = as_database(spark, root)
    out = {}
    for name, (alias, fn) in VIEWS.items():
        df = fn(spark, db)
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(alias)
        out[name] = df
    return out


def view_query(spark: SparkSession, root) -> DataFrame:
    """Define the views, then read View4 back like a table."""
    define_views(spark, root)
    return spark.table("view4")


__all__ = ["avg_salary", "passed_rounds", "items_sold", "part_cost", "define_views", "view_query"]
