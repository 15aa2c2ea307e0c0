"""The script's whole run gives each report's own rows, and computes once what several reports need."""

import os

import pytest

from corpdesk import schema
from corpdesk.plans import loading, script
from corpdesk.sources import versioned
from corpdesk.sources.tables import Database
from tests.helpers import assert_same_rows
from tests.test_small_company import TABLES

# Rows made up for the test: a null in every column but the key, and a copy of one with values.
ODD = {
    "employee": [(14, None, None, None, None, None)],
    "employee_salary": [(7, None, None, None)],
    "interview": [(46, None, None, None, None), (41, 31, "A", None, [10, 11, 10])],
    "person": [(5, *[None] * 12)],
    "sale_product": [(83, 51, None, None), (82, 53, None, None)],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    frames = {t: spark.createDataFrame(rows + ODD.get(t, []), schema.SCHEMAS[t]) for t, rows in TABLES.items()}
    return Database(spark, str(tmp_path_factory.mktemp("company")), frames)


def test_written_reports_equal_the_reports(spark, company, tmp_path):
    out = str(tmp_path / "run")
    counts = {r.report: r.row_count for r in loading.run_script_reports(spark, company, out).collect()}
    written = versioned.latest_path(spark, f"{out}/reports")
    for name, report in script.REPORTS.items():
        rows = spark.read.parquet(f"{written}/{name}").collect()
        assert counts[name] == len(rows)
        assert_same_rows(rows, [tuple(r) for r in report(spark, company).collect()], name)
    assert sorted(os.listdir(out)) == ["reports", "typed"]  # interviews are written once, in the typed tables


def test_reports_read_shared_results(spark, company):
    def readers():
        plans = {name: report(spark, company)._jdf.queryExecution().executedPlan().toString() for name, report in script.REPORTS.items()}
        return {name[:3] for name, plan in plans.items() if "InMemoryTableScan" in plan}

    with loading.computed_once(script.shared_results(company)):
        assert readers() == {"s01", "s03", "s06", "s09", "s10", "s11", "s14"}
    assert not readers()


def test_distinct_rows_come_from_the_written_copy(spark, company):
    copy = spark.createDataFrame([(1, 2, "A", None)], schema.scalar_schema("interview"))
    db = Database(spark, company.root, {"interview": company.table("interview")}, distinct_copies={"interview": copy})
    assert db.distinct("interview", "interview_id", "grade").collect() == [(1, "A")]
    assert db.distinct("interview", "interview_id", "panel").count() == 6  # the copy has no panels
    replaced = db.with_table("interview", company.table("interview"))
    assert replaced.distinct("interview", "interview_id", "grade").count() == 6
