"""The fifteen console reports, as parameterised DataFrame jobs.

Each report takes a session and a database folder (or a :class:`Database`) plus the
report's own parameters, whose defaults are the constants the application ships with.
Text parameters are compared ignoring case and accents; blanks stay significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.dates import in_month, in_range, month_cutoff
from corpdesk.functions.text import folded, joined_sorted, text_equals, trimmed_list
from corpdesk.operators.children import interview_panel_rows_of, vendor_rows_of
from corpdesk.operators.relational import anti_join_null_aware, distinct_count_with_null, top_k
from corpdesk.plans import selection
from corpdesk.plans.views import avg_salary, items_sold, part_cost_of, typed_products, units_by_product
from corpdesk.sources.tables import Database, as_database

# The applicant that the shipped console report asks about.
DEFAULT_APPLICANT = "Hellen Cole"


def _named_employees(db: Database, name_col: str = "name") -> DataFrame:
    """Employees whose person exists, with that person's name as stored."""
    person = db.table("person").select("person_id", F.col("name").alias(name_col))
    return db.table("employee").select("employee_id", "person_id").join(person, "person_id")


def _interviews_for_job(db: Database, job_id: int) -> DataFrame:
    """Distinct interviews whose application exists, is for ``job_id``, and whose job exists."""
    apps = (
        db.table("job_application").where(F.col("job_id") == F.lit(job_id))
        .select("application_id", "person_id", "job_id")
        .join(db.table("job_position").select("job_id").distinct(), "job_id", "left_semi")
    )
    iv = db.table("interview").select("interview_id", "application_id", "panel").where(
        F.col("application_id").isNotNull()
    )
    return iv.join(apps, "application_id")


def interviewers_of_applicant(spark: SparkSession, root, name: str = DEFAULT_APPLICANT, job_id: int = 11111) -> DataFrame:
    """Console report 1: who interviewed the named applicant for a job, one row per interview sat."""
    db = as_database(spark, root)
    applicants = db.table("person").where(text_equals("name", name)).select("person_id")
    iv = _interviews_for_job(db, job_id).join(applicants, "person_id", "left_semi")
    sat = interview_panel_rows_of(iv.select("interview_id", "panel").dropDuplicates(["interview_id"]))
    staff = _named_employees(db, "interviewer_name")
    return sat.join(staff, "employee_id").select("employee_id", "interviewer_name")


def department_jobs_in_month(spark: SparkSession, root, department: str = "Marketing", year: int = 2011,
                             month: int = 1) -> DataFrame:
    """Console report 2: jobs posted in a calendar month by departments with the given name."""
    db = as_database(spark, root)
    depts = db.table("department").where(text_equals("name", department)).select("department_id")
    jobs = db.table("job_position").where(in_month("posted_date", year, month))
    return jobs.join(depts, "department_id", "left_semi").select("job_id", "description")


def _no_supervisees(db: Database, name_col: str) -> DataFrame:
    bosses = db.table("employee").select(F.col("supervised_by").alias("employee_id")).where(
        F.col("employee_id").isNotNull()
    ).distinct()
    return _named_employees(db, name_col).join(bosses, "employee_id", "left_anti").select("employee_id", name_col)


def no_supervisees(spark: SparkSession, root) -> DataFrame:
    """Console report 3: employees who supervise nobody (self-supervision counts as supervising)."""
    return _no_supervisees(as_database(spark, root), "employee_name")


def sites_without_sales(spark: SparkSession, root, year: int = 2011, month: int = 3) -> DataFrame:
    """Console report 4: marketing sites with no sale in the calendar month."""
    db = as_database(spark, root)
    sold = db.table("sales_history").where(in_month("sale_date", year, month)).select("site_id").where(
        F.col("site_id").isNotNull()
    ).distinct()
    return db.table("marketing_site").join(sold, "site_id", "left_anti").select(
        "site_id", F.col("name").alias("site_name"), "location"
    )


def _unfilled_jobs(db: Database, scale: str, as_of, min_avg, min_rounds) -> DataFrame:
    groups = selection.pool_totals(selection.application_totals(db, scale), "job_id")
    passing = groups.where(selection.passes(min_avg, min_rounds)).select("job_id")
    jobs = db.table("job_position").where(F.col("posted_date") < month_cutoff(as_of, 1))
    return anti_join_null_aware(jobs, passing, "job_id").select("job_id", "description")


def unfilled_jobs(spark: SparkSession, root, as_of=None, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """Console report 5: jobs posted over a month before ``as_of`` whose pooled interviews fail the rule.

    Interviews are pooled per job on the fine scale, applications without a job
    forming one group.  If that group passes, the report is empty (SQL's NOT IN rule).
    """
    return _unfilled_jobs(as_database(spark, root), "fine", as_of, min_avg, min_rounds)


def _seller_premium_types(db: Database, price) -> DataFrame:
    """(employee_id, type_key): premium types with a non-null key that each employee sold."""
    premium = (
        db.table("product").where(F.col("list_price") > F.lit(price))
        .select("product_id", folded("product_type").alias("type_key")).where(F.col("type_key").isNotNull())
    )
    lines = db.table("sale_product").select("sale_id", "product_id").join(premium, "product_id")
    sales = db.table("sales_history").select("sale_id", "employee_id").where(F.col("employee_id").isNotNull())
    return lines.join(sales, "sale_id").select("employee_id", "type_key").dropDuplicates()


def sold_all_premium_types(spark: SparkSession, root, price=200) -> DataFrame:
    """Console report 6: sellers who sold a premium product of every premium product type.

    Relational division: the number of premium types an employee sold is compared with
    the number of premium types, where a null type counts and can never be matched.
    """
    db = as_database(spark, root)
    premium_types = db.table("product").where(F.col("list_price") > F.lit(price)).select(
        folded("product_type").alias("type_key")
    )
    required = distinct_count_with_null(premium_types, "type_key")
    sellers = db.table("sales_history").select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    candidates = _named_employees(db, "salesman_name").join(sellers, "employee_id", "left_semi")
    sold = _seller_premium_types(db, price).groupBy("employee_id").agg(F.count("*").alias("sold_types"))
    return (
        candidates.join(sold, "employee_id", "left")
        .where(F.coalesce("sold_types", F.lit(0)) == required)
        .select("employee_id", "salesman_name")
    )


def departments_without_posts(spark: SparkSession, root, start="2011-01-01", end="2011-02-28") -> DataFrame:
    """Console report 7: departments with no job posted between ``start`` and ``end`` inclusive."""
    db = as_database(spark, root)
    posted = db.table("job_position").where(in_range("posted_date", start, end)).select("department_id").where(
        F.col("department_id").isNotNull()
    ).distinct()
    return db.table("department").join(posted, "department_id", "left_anti").select(
        "department_id", F.col("name").alias("department_name")
    )


def _internal_applicants(db: Database, job_id: int, name_col: str, dept_col: str, keep_empty: bool) -> DataFrame:
    applied = db.table("job_application").where(F.col("job_id") == F.lit(job_id)).select("person_id").distinct()
    person = db.table("person").select("person_id", F.col("name").alias(name_col)).join(applied, "person_id", "left_semi")
    emp = db.table("employee").select(
        "employee_id", "person_id",
        F.array_distinct(F.filter("departments.department_id", lambda d: d.isNotNull())).alias("dept_ids"),
    )
    explode = F.explode_outer if keep_empty else F.explode
    return (
        emp.join(person, "person_id")
        .select(name_col, "employee_id", explode("dept_ids").alias(dept_col))
        .dropDuplicates()
    )


def internal_applicants(spark: SparkSession, root, job_id: int = 12345) -> DataFrame:
    """Console report 8: employees who applied for a job, once per department they have belonged to.

    Past and unknown departments count; an employee with none gets one row with null.
    """
    return _internal_applicants(as_database(spark, root), job_id, "applicant_name", "current_department_id", True)


def _top_type(df: DataFrame, measure: str) -> DataFrame:
    return top_k(df, 1, F.col(measure).desc_nulls_last(), F.col("product_type").asc_nulls_last())


def best_selling_type(spark: SparkSession, root) -> DataFrame:
    """Console report 9: the product type group with the most units sold (ties to the smallest label)."""
    return _top_type(items_sold(spark, root), "total_items_sold").select("product_type")


def type_revenue_and_costs(db: Database) -> DataFrame:
    """Per product type group: revenue, summed unit part cost, and largest product part cost.

    Lines are reduced per product before the product join, so a hot product costs one
    row per map task in the shuffle.
    """
    per_product = units_by_product(db).join(typed_products(db), "product_id").join(
        part_cost_of(db), "product_id", "left"
    )
    return per_product.groupBy("type_key").agg(
        F.min("product_type").alias("product_type"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("units") * F.col("total_part_cost")).alias("unit_cost"),
        F.max("total_part_cost").alias("max_cost"),
    )


def most_profitable_type(spark: SparkSession, root) -> DataFrame:
    """Console report 10: type group with the highest revenue less quantity times unit part cost."""
    db = as_database(spark, root)
    t = type_revenue_and_costs(db).select(
        "product_type",
        (F.col("revenue") - F.coalesce("unit_cost", F.lit(0))).cast("decimal(38,2)").alias("profit"),
    )
    return _top_type(t, "profit")


def worked_in_all_departments(spark: SparkSession, root) -> DataFrame:
    """Console report 11: employees whose distinct department count equals the department row count.

    Counted per employee row from its own list, so no shuffle of employees is needed.
    """
    db = as_database(spark, root)
    n_departments = db.table("department").agg(F.count("*")).scalar()
    emp = db.table("employee").select(
        "employee_id", "person_id",
        F.coalesce(F.size(F.array_distinct(F.filter("departments.department_id", lambda d: d.isNotNull()))),
                   F.lit(0)).alias("n_depts"),
    )
    person = db.table("person").select("person_id", F.col("name").alias("employee_name"))
    return emp.where(F.col("n_depts") == n_departments).join(person, "person_id").select("employee_id", "employee_name")


def _selected_people(db: Database, scale: str, min_avg, min_rounds) -> DataFrame:
    pooled = selection.pool_totals(selection.application_totals(db, scale), "person_id").where(
        selection.passes(min_avg, min_rounds)
    )
    return pooled.select("person_id")


def selected_interviewees(spark: SparkSession, root, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """Console report 12: people whose interviews, pooled over all their applications, pass the rule."""
    db = as_database(spark, root)
    person = db.table("person").select(
        F.col("name").alias("interviewee_name"), F.col("email").alias("interviewee_email"), "person_id"
    )
    return person.join(_selected_people(db, "fine", min_avg, min_rounds), "person_id", "left_semi").select(
        "interviewee_name", "interviewee_email", "person_id"
    )


def selected_for_all_jobs(spark: SparkSession, root, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """Console report 13: people whose every application passes the rule, with their phone numbers.

    An application without interviews fails; at least one application must name a job.
    """
    db = as_database(spark, root)
    apps = (
        db.table("job_application").select("application_id", "job_id", "person_id")
        .where(F.col("person_id").isNotNull())
        .join(selection.interview_totals(db), "application_id", "left")
        .select("person_id", "job_id",
                F.coalesce(selection.passes(min_avg, min_rounds), F.lit(False)).alias("ok"))
    )
    people = apps.groupBy("person_id").agg(
        F.bool_and("ok").alias("all_ok"), F.bool_or(F.col("job_id").isNotNull()).alias("has_job")
    ).where(F.col("all_ok") & F.col("has_job"))
    person = db.table("person").select(
        "person_id", "name", "email", joined_sorted(trimmed_list("phone_numbers")).alias("phone_numbers")
    )
    return person.join(people, "person_id", "left_semi").select("name", "email", "phone_numbers")


def top_paid_employee(spark: SparkSession, root) -> DataFrame:
    """Console report 14: the employee with the highest rounded mean payment (ties to smallest id)."""
    db = as_database(spark, root)
    staff = _named_employees(db, "employee_name")
    v1 = avg_salary(spark, db).join(staff, "employee_id")
    return top_k(v1, 1, F.col("avg_monthly_salary").desc_nulls_last(), F.col("employee_id")).select(
        "employee_id", "employee_name", "avg_monthly_salary"
    )


def cheapest_vendor(spark: SparkSession, root, part_type: str = "Cup", max_weight=4) -> DataFrame:
    """Console report 15: lowest-numbered vendor of the cheapest part of a type below a weight.

    Empty when no cheapest part has a vendor; there is no fall-back to the next price.
    """
    db = as_database(spark, root)
    comp = db.table("component")
    cand = comp.where(text_equals("part_type", part_type) & (F.col("weight") < F.lit(max_weight))
                      & F.col("price").isNotNull())
    m = cand.agg(F.min("price")).scalar()
    cheapest = cand.where(F.col("price") == m).select(
        "price", F.explode("vendors.vendor_id").alias("vendor_id")
    ).where(F.col("vendor_id").isNotNull())
    best = cheapest.groupBy("price").agg(F.min("vendor_id").alias("vendor_id"))
    return best.join(vendor_rows_of(comp), "vendor_id").select("vendor_id", "vendor_name", "price")
