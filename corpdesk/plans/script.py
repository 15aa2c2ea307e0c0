"""The fifteen script reports.

They ask nearly the same questions as the console reports but often compute different
things: a name that filters the interviewer, a whole-table emptiness test instead of a
per-site one, other grade scales, unrounded means.  Where the rows are the same as a
console report's, the code is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.dates import in_month, in_range
from corpdesk.functions.grades import is_top_grade
from corpdesk.functions.text import text_equals, trimmed_list
from corpdesk.operators.children import (
    employee_department_rows_of,
    interview_panel_rows_of,
    vendor_part_rows_of,
    vendor_rows_of,
)
from corpdesk.plans import console
from corpdesk.plans.console import DEFAULT_APPLICANT
from corpdesk.operators.relational import top_k
from corpdesk.plans.views import mean_amount, salary_stats, units_by_product
from corpdesk.sources.tables import Database, as_database


def interviews_by_interviewer(spark: SparkSession, root, name: str = DEFAULT_APPLICANT, job_id: int = 11111) -> DataFrame:
    """Script report 1: the named interviewer's interviews for a job, one row per interview sat."""
    db = as_database(spark, root)
    iv = console._interviews_for_job(db, job_id)
    sat = interview_panel_rows_of(iv.select("interview_id", "panel").dropDuplicates(["interview_id"]))
    staff = console._named_employees(db, "name").where(text_equals("name", name))
    return sat.join(staff, "employee_id").select("employee_id", "name")


def jobs_in_month(spark: SparkSession, root, year: int = 2024, month: int = 12) -> DataFrame:
    """Script report 2: jobs posted in a calendar month by any department."""
    db = as_database(spark, root)
    return db.table("job_position").where(in_month("posted_date", year, month)).select("job_id")


def no_supervisees(spark: SparkSession, root) -> DataFrame:
    """Script report 3: the rows of console report 3 under the column name ``name``."""
    return console._no_supervisees(as_database(spark, root), "name")


def sites_if_no_sales(spark: SparkSession, root, year: int = 2011, month: int = 3) -> DataFrame:
    """Script report 4: every site when the month has no sale at all, otherwise none.

    The script's inner column binds to the outer row, which turns the per-site test into
    a whole-table emptiness test; an EXISTS subquery states that directly.
    """
    db = as_database(spark, root)
    month_sales = db.table("sales_history").where(in_month("sale_date", year, month)).select("sale_id").limit(1)
    return db.table("marketing_site").where(~month_sales.exists()).select("site_id", "location")


def unfilled_jobs_numeric(spark: SparkSession, root, as_of=None, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """Script report 5: console report 5 on the numeric scale, where letter grades score 0."""
    return console._unfilled_jobs(as_database(spark, root), "numeric", as_of, min_avg, min_rounds)


def sold_any_premium(spark: SparkSession, root, price=200) -> DataFrame:
    """Script report 6: employees who sold any product listed above ``price``; all if none is."""
    db = as_database(spark, root)
    premium = db.table("product").where(F.col("list_price") > F.lit(price)).select("product_id")
    lines = db.table("sale_product").select("sale_id", "product_id").join(premium, "product_id", "left_semi")
    sellers = (
        db.table("sales_history").select("sale_id", "employee_id").where(F.col("employee_id").isNotNull())
        .join(lines.select("sale_id").distinct(), "sale_id", "left_semi").select("employee_id").distinct()
    )
    staff = console._named_employees(db, "name").join(sellers.withColumn("_sold", F.lit(True)), "employee_id", "left")
    return staff.where(F.col("_sold").isNotNull() | ~premium.limit(1).exists()).select("employee_id", "name")


def departments_if_no_posts(spark: SparkSession, root, start="2011-01-01", end="2011-02-01") -> DataFrame:
    """Script report 7: every department when the range has no posting at all, otherwise none."""
    db = as_database(spark, root)
    posts = db.table("job_position").where(in_range("posted_date", start, end)).select("job_id").limit(1)
    return db.table("department").where(~posts.exists()).select("department_id", "name")


def internal_applicants_assigned(spark: SparkSession, root, job_id: int = 12345) -> DataFrame:
    """Script report 8: console report 8 without the employees who have no department."""
    return console._internal_applicants(as_database(spark, root), job_id, "name", "department_id", False)


def best_selling_type(spark: SparkSession, root) -> DataFrame:
    """Script report 9: the same rows as console report 9."""
    return console.best_selling_type(spark, root)


def profit_less_max_cost(spark: SparkSession, root) -> DataFrame:
    """Script report 10: revenue less the type's largest single product part cost, subtracted once."""
    db = as_database(spark, root)
    t = console.type_revenue_and_costs(db).select(
        "product_type",
        (F.col("revenue") - F.coalesce("max_cost", F.lit(0))).cast("decimal(38,2)").alias("profit"),
    )
    return console._top_type(t, "profit")


def worked_in_all_departments(spark: SparkSession, root) -> DataFrame:
    """Script report 11: employees assigned at some time to every department (true division).

    Unknown department ids neither help nor hurt; with no departments everyone qualifies.
    """
    db = as_database(spark, root)
    dept = db.table("department").select("department_id")
    required = dept.distinct().agg(F.count("*")).scalar()
    held = (
        employee_department_rows_of(db.table("employee").select("employee_id", "departments"))
        .select("employee_id", "department_id")
        .join(dept.distinct(), "department_id", "left_semi")
        .groupBy("employee_id").agg(F.count("*").alias("held"))
    )
    staff = console._named_employees(db, "name")
    return (
        staff.join(held, "employee_id", "left")
        .where(F.coalesce("held", F.lit(0)) == required)
        .select("employee_id", "name")
    )


def selected_coarse(spark: SparkSession, root, min_avg=70, min_rounds: int = 2) -> DataFrame:
    """Script report 12: people selected on the coarse grade scale, pooled over their applications."""
    db = as_database(spark, root)
    person = db.table("person").select("name", "person_id")
    return person.join(console._selected_people(db, "coarse", min_avg, min_rounds), "person_id", "left_semi").select(
        "name", "person_id"
    )


def top_grade_contacts(spark: SparkSession, root) -> DataFrame:
    """Script report 13: one row per A or A+ interview and phone number of its applicant.

    Repeats stay; a person with no phone gives one row with a null number.
    """
    db = as_database(spark, root)
    top = (
        db.distinct("interview", "interview_id", "application_id", "grade").where(is_top_grade("grade"))
    )
    apps = db.table("job_application").select("application_id", "person_id")
    person = db.table("person").select("person_id", "name", "email", trimmed_list("phone_numbers").alias("phones"))
    return (
        top.join(apps, "application_id").join(person, "person_id")
        .select("name", F.explode_outer("phones").alias("phone_number"), "email")
    )


def top_paid_unrounded(spark: SparkSession, root) -> DataFrame:
    """Script report 14: the highest unrounded (6-place) mean payment, ties to the smallest id."""
    db = as_database(spark, root)
    stats = salary_stats(db).select("employee_id", mean_amount(6, 14).alias("avg_salary"))
    staff = console._named_employees(db, "name")
    ranked = stats.join(staff, "employee_id")
    return top_k(ranked, 1, F.col("avg_salary").desc_nulls_last(), F.col("employee_id")).select(
        "employee_id", "name", "avg_salary"
    )


def cheapest_vendors(spark: SparkSession, root, part_type: str = "Cup", max_price=4) -> DataFrame:
    """Script report 15: every vendor-part pair for the cheapest parts of a type below a price."""
    db = as_database(spark, root)
    comp = db.table("component")
    typed = comp.where(text_equals("part_type", part_type))
    m = typed.where(F.col("price") < F.lit(max_price)).agg(F.min("price")).scalar()
    parts = typed.where(F.col("price") == m)
    pairs = vendor_part_rows_of(parts.select("part_id", "vendors"))
    return pairs.join(vendor_rows_of(comp), "vendor_id").select("vendor_id", F.col("vendor_name").alias("name"))


REPORTS = {
    "s01_interviews_by_interviewer": interviews_by_interviewer,
    "s02_jobs_in_month": jobs_in_month,
    "s03_no_supervisees": no_supervisees,
    "s04_sites_if_no_sales": sites_if_no_sales,
    "s05_unfilled_jobs_numeric": unfilled_jobs_numeric,
    "s06_sold_any_premium": sold_any_premium,
    "s07_departments_if_no_posts": departments_if_no_posts,
    "s08_internal_applicants_assigned": internal_applicants_assigned,
    "s09_best_selling_type": best_selling_type,
    "s10_profit_less_max_cost": profit_less_max_cost,
    "s11_worked_in_all_departments": worked_in_all_departments,
    "s12_selected_coarse": selected_coarse,
    "s13_top_grade_contacts": top_grade_contacts,
    "s14_top_paid_unrounded": top_paid_unrounded,
    "s15_cheapest_vendors": cheapest_vendors,
}


def shared_results(db: Database) -> list[DataFrame]:
    """What several reports build on: named employees (1, 3, 6, 11 and 14) and units sold per product (9 and 10)."""
    return [console._named_employees(db, "name"), units_by_product(db)]
