"""Analytics, catalogue and child-table jobs compared with their SQL statements."""

import pytest

from corpdesk import sqltext
from corpdesk.operators import assignments, children, hierarchy
from corpdesk.plans import analytics, baskets, catalog, departments, hiring, sales
from corpdesk.sources.tables import Database, rows_by_key
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (analytics.monthly_sales_by_site, "corpdesk.plans", "monthly_sales_by_site"),
    (analytics.sales_rollup, "corpdesk.plans", "sales_rollup"),
    (analytics.monthly_payroll, "corpdesk.plans", "monthly_payroll"),
    (analytics.salary_running_total, "corpdesk.plans", "salary_running_total"),
    (analytics.application_funnel, "corpdesk.plans", "application_funnel"),
    (analytics.interviewer_workload, "corpdesk.plans", "interviewer_workload"),
    (analytics.time_to_first_interview, "corpdesk.plans", "time_to_first_interview"),
    (analytics.latest_interview_per_application, "corpdesk.plans", "latest_interview_per_application"),
    (analytics.product_margin, "corpdesk.plans", "product_margin"),
    (analytics.cheapest_vendor_per_part_type, "corpdesk.plans", "cheapest_vendor_per_part_type"),
    (analytics.sale_total_reconciliation, "corpdesk.plans", "sale_total_reconciliation"),
    (analytics.person_email_match, "corpdesk.plans", "person_email_match"),
    (analytics.department_headcount_as_of, "corpdesk.plans", "department_headcount_as_of"),
    (analytics.customer_purchase_summary, "corpdesk.plans", "customer_purchase_summary"),
    (analytics.top_sellers_per_site, "corpdesk.plans", "top_sellers_per_site"),
    (analytics.grade_scores, "corpdesk.plans", "grade_scores"),
    (analytics.dedup_sale_lines, "corpdesk.plans", "dedup_sale_lines"),
    (analytics.vendor_pricing_summary, "corpdesk.plans", "vendor_pricing_summary"),
    (analytics.headcount_by_month, "corpdesk.plans", "headcount_by_month"),
    (catalog.table_inventory, "corpdesk.plans", "table_inventory"),
    (catalog.adhoc_sql, "corpdesk.plans", "adhoc_department_postings"),
    (baskets.products_bought_together, "corpdesk.plans", "products_bought_together"),
    (departments.department_cost_and_revenue, "corpdesk.plans", "department_cost_and_revenue"),
    (hiring.interviewer_clashes, "corpdesk.plans", "interviewer_clashes"),
    (hiring.interview_grade_quality, "corpdesk.plans", "interview_grade_quality"),
    (hiring.job_fill_time, "corpdesk.plans", "job_fill_time"),
    (sales.customer_retention, "corpdesk.plans", "customer_retention"),
    (sales.part_consumption_by_month, "corpdesk.plans", "part_consumption_by_month"),
    (sales.vendor_dependence, "corpdesk.plans", "vendor_dependence"),
    (sales.sale_line_facts, "corpdesk.plans", "sale_line_facts"),
    (rows_by_key, "corpdesk.plans", "open_application_pool"),
    (assignments.department_spells, "corpdesk.operators", "department_spells"),
    (hierarchy.supervision_span_by_department, "corpdesk.operators", "supervision_span_by_department"),
    (children.phone_rows, "corpdesk.operators", "phone_rows"),
    (children.employee_department_rows, "corpdesk.operators", "employee_department_rows"),
    (children.interview_panel_rows, "corpdesk.operators", "interview_panel_rows"),
    (children.product_part_rows, "corpdesk.operators", "product_part_rows"),
    (children.vendor_rows, "corpdesk.operators", "vendor_rows"),
    (children.vendor_part_rows, "corpdesk.operators", "vendor_part_rows"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,package,sql_name", CASES, ids=[c[2] for c in CASES])
def test_matches_sql(spark, folder, fn, package, sql_name):
    root = data_dir(folder)
    got = fn(spark, Database(spark, root)).collect()
    expected = duck_rows(root, sqltext.load(package, sql_name))
    assert_same_rows(got, expected, f"{fn.__name__} on {folder}")


def test_column_profile_person(spark):
    root = data_dir("sf0.01")
    rows = {r.column_name: r for r in catalog.column_profile(spark, Database(spark, root), "PERSON").collect()}
    assert [rows[c].ordinal for c in ("person_id", "name", "phone_numbers")] == [1, 2, 13]
    assert rows["phone_numbers"].data_type == "array<string>"
    assert rows["age"].data_type == "int" and rows["person_id"].is_key and not rows["name"].is_key
    nulls = duck_rows(root, "SELECT count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE phone_numbers IS NULL) FROM person")[0]
    assert (rows["name"].null_count, rows["phone_numbers"].null_count) == nulls
