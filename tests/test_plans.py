"""Plan checks: no Cartesian products, nested-loop joins or Python evaluation; date ranges reach the scan."""

import pytest

from corpdesk.operators import approx, checks, children
from corpdesk.operators.assignments import department_spells
from corpdesk.plans import analytics, baskets, catalog, console, departments, hiring, sales, script, views
from corpdesk.sources.tables import Database, rows_by_key
from tests.helpers import data_dir

JOBS = [getattr(views, n) for n in ("avg_salary", "passed_rounds", "items_sold", "part_cost")]
JOBS += [getattr(console, n) for n in (
    "interviewers_of_applicant", "department_jobs_in_month", "no_supervisees", "sites_without_sales", "unfilled_jobs",
    "sold_all_premium_types", "departments_without_posts", "internal_applicants", "best_selling_type",
    "most_profitable_type", "worked_in_all_departments", "selected_interviewees", "selected_for_all_jobs",
    "top_paid_employee", "cheapest_vendor")]
JOBS += list(script.REPORTS.values())
JOBS += [getattr(analytics, n) for n in (
    "monthly_sales_by_site", "sales_rollup", "monthly_payroll", "salary_running_total", "application_funnel",
    "interviewer_workload", "time_to_first_interview", "latest_interview_per_application", "product_margin",
    "cheapest_vendor_per_part_type", "sale_total_reconciliation", "person_email_match", "department_headcount_as_of",
    "customer_purchase_summary", "top_sellers_per_site", "grade_scores", "dedup_sale_lines", "salary_outliers")]
JOBS += [checks.check_not_null, checks.check_unique, checks.check_foreign_key, checks.check_domain,
         catalog.table_inventory, children.phone_rows, children.vendor_rows,
         approx.approx_distinct_customers_per_product, approx.approx_salary_percentiles, approx.approx_top_products]

JOBS += [baskets.products_bought_together, baskets.product_recommendations, departments.department_cost_and_revenue,
         department_spells, hiring.interviewer_clashes, hiring.interview_grade_quality, hiring.job_fill_time,
         sales.customer_retention, sales.part_consumption_by_month, sales.vendor_dependence]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JOBS, ids=[f"{f.__module__.split('.')[-1]}.{f.__name__}" for f in JOBS])
def test_no_banned_operators(spark, fn):
    plan = plan_of(fn(spark, Database(spark, data_dir("sf0.01"))))
    found = [b for b in BANNED if b in plan]
    assert not found, f"{fn.__name__} plans {found}"


@pytest.mark.parametrize("fn,column", [
    (console.department_jobs_in_month, "posted_date"),
    (console.sites_without_sales, "sale_date"),
    (script.jobs_in_month, "posted_date"),
    (script.sites_if_no_sales, "sale_date"),
    (console.departments_without_posts, "posted_date"),
])
def test_date_ranges_reach_the_scan(spark, fn, column):
    plan = plan_of(fn(spark, Database(spark, data_dir("sf0.01"))))
    assert f"GreaterThanOrEqual({column}" in plan and "LessThan" in plan


def test_key_values_reach_the_scan(spark):
    db = Database(spark, data_dir("sf0.01"))
    plan = plan_of(rows_by_key(spark, db, "Sale_Product", (70010990, 100000)))
    assert "EqualTo(sale_id,70010990)" in plan and "EqualTo(product_id,100000)" in plan
    assert rows_by_key(spark, db, "sale_product", (None, 100000)).count() == 0
    with pytest.raises(ValueError):
        rows_by_key(spark, db, "sale_product", (70010990,))
