"""Reports over the de-duplicated copy equal reports over the stored tables, without the de-duplicating shuffle."""

import pytest

from corpdesk.plans import analytics, console, loading, script, views
from corpdesk.sources.tables import Database
from tests.helpers import assert_same_rows, data_dir

JOBS = [views.avg_salary, views.passed_rounds, views.items_sold, console.most_profitable_type,
        console.unfilled_jobs, console.selected_for_all_jobs, script.top_grade_contacts, script.profit_less_max_cost,
        analytics.sales_rollup, analytics.monthly_payroll, analytics.grade_scores, analytics.dedup_sale_lines]


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    root = data_dir("odd")
    out = str(tmp_path_factory.mktemp("clean"))
    counts = {r.table_name: r.row_count for r in loading.write_deduplicated_tables(spark, root, out).collect()}
    return Database(spark, root), loading.deduplicated_database(spark, out), counts


def test_copy_has_distinct_rows(copies):
    raw, _, counts = copies
    assert counts["sale_product"] == raw.table("sale_product").distinct().count()
    assert counts["interview"] == raw.table("interview").distinct().count()


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_same_answers(spark, copies, fn):
    raw, clean, _ = copies
    assert_same_rows(fn(spark, clean).collect(), [tuple(r) for r in fn(spark, raw).collect()], fn.__name__)


def test_no_aggregate_over_all_sale_line_columns(spark, copies):
    _, clean, _ = copies
    plan = views.items_sold(spark, clean)._jdf.queryExecution().executedPlan().toString()
    assert "keys=[sale_id" not in plan
