"""Named batch jobs, each a function of (spark, root, **parameters) returning a DataFrame."""

from __future__ import annotations

from corpdesk.operators import approx, assignments, checks, children, entity_resolution, hierarchy
from corpdesk.plans import (
    analytics, baskets, catalog, console, departments, edit_jobs, forecasting, hiring, loading, sales, script, selection_model, view_refresh, views,
)
from corpdesk.sources import tables

JOBS = {
    "scan": tables.scan,
    "rows_by_key": tables.rows_by_key,
    "avg_salary": views.avg_salary,
    "passed_rounds": views.passed_rounds,
    "items_sold": views.items_sold,
    "part_cost": views.part_cost,
    "view_query": views.view_query,
    **{f"console.{f.__name__}": f for f in (
        console.interviewers_of_applicant, console.department_jobs_in_month, console.no_supervisees,
        console.sites_without_sales, console.unfilled_jobs, console.sold_all_premium_types,
        console.departments_without_posts, console.internal_applicants, console.best_selling_type,
        console.most_profitable_type, console.worked_in_all_departments, console.selected_interviewees,
        console.selected_for_all_jobs, console.top_paid_employee, console.cheapest_vendor)},
    **{f"script.{f.__name__}": f for f in script.REPORTS.values()},
    **{f.__name__: f for f in (
        analytics.monthly_sales_by_site, analytics.sales_rollup, analytics.monthly_payroll,
        analytics.salary_running_total, analytics.application_funnel, analytics.interviewer_workload,
        analytics.time_to_first_interview, analytics.latest_interview_per_application, analytics.product_margin,
        analytics.cheapest_vendor_per_part_type, analytics.sale_total_reconciliation, analytics.person_email_match,
        analytics.department_headcount_as_of, analytics.customer_purchase_summary, analytics.top_sellers_per_site,
        analytics.grade_scores, analytics.dedup_sale_lines, analytics.salary_outliers, analytics.vendor_pricing_summary,
        analytics.headcount_by_month,
        catalog.table_inventory, catalog.column_profile, catalog.adhoc_sql,
        children.phone_rows, children.employee_department_rows, children.interview_panel_rows,
        children.product_part_rows, children.vendor_rows, children.vendor_part_rows,
        checks.check_not_null, checks.check_unique, checks.check_foreign_key, checks.check_domain,
        checks.integrity_audit, hierarchy.supervision_chain, hierarchy.supervision_subtree_size,
        approx.approx_distinct_customers_per_product, approx.approx_salary_percentiles, approx.approx_top_products,
        edit_jobs.update_salaries_where, edit_jobs.delete_salaries_where,
        loading.load_typed_tables, loading.run_script_reports, loading.write_deduplicated_tables, forecasting.demand_forecast,
        baskets.products_bought_together, baskets.product_recommendations, departments.department_cost_and_revenue,
        assignments.department_spells, hierarchy.supervision_span_by_department, hiring.interviewer_clashes,
        hiring.interview_grade_quality, hiring.job_fill_time, hiring.panel_adjusted_scores, sales.customer_retention,
        sales.part_consumption_by_month, sales.vendor_dependence, sales.sale_line_facts, view_refresh.write_views,
        selection_model.selection_outcome_model, entity_resolution.person_duplicate_resolution)},
}
