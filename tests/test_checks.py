"""Integrity checks: compared with SQL statements, and planted violations are found."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corpdesk import schema, sqltext
from corpdesk.operators import checks
from corpdesk.sources.tables import Database
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (checks.check_not_null, "check_not_null"),
    (checks.check_unique, "check_unique"),
    (checks.check_foreign_key, "check_foreign_key"),
    (checks.check_domain, "check_domain"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, folder, fn, sql_name):
    root = data_dir(folder)
    got = fn(spark, Database(spark, root)).collect()
    expected = duck_rows(root, sqltext.load("corpdesk.operators", sql_name))
    assert_same_rows(got, expected, f"{sql_name} on {folder}")


def test_unique_keys_are_counted_by_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_PER_TASK", 500)
    root = data_dir("sf0.001")
    plan = checks.check_unique(spark, root)._jdf.queryExecution().executedPlan().toString()
    rows = Database(spark, root).table("sale_product").count()
    assert f", {-(-rows // 500)}), REPARTITION_BY_NUM" in plan
    assert_same_rows(checks.check_unique(spark, root).collect(), duck_rows(root, sqltext.load("corpdesk.operators", "check_unique")))


def test_planted_violations(spark):
    root = data_dir("sf0.001")
    db = Database(spark, root)
    sal = db.table("employee_salary")
    # A repeated key, a dangling employee and a null key, made up for the test.
    extra = spark.createDataFrame(
        [(1, 20000, dt.date(2020, 1, 31), Decimal("1.00")), (1, 20000, dt.date(2020, 2, 29), Decimal("2.00")),
         (2, 999999999, dt.date(2020, 1, 31), Decimal("3.00")), (None, 20000, None, None)],
        sal.schema,
    )
    planted = db.with_table("employee_salary", sal.unionByName(extra))
    found = checks.all_violations(planted).where(F.col("table_name") == "employee_salary").collect()
    keys = {(r.rule, r.row_key, r.value) for r in found}
    assert ("unique", "1", "2") in keys
    assert ("foreign_key", "2", "999999999") in keys
    assert ("not_null", "", None) in keys


def test_restrict_ignores_rows_deleted_together(spark):
    root = data_dir("sf0.001")
    db = Database(spark, root)
    emp = db.table("employee")
    # Employee 1 supervises 2; both go in one batch, and 3 supervises itself.
    rows = spark.createDataFrame([(1, None, None, None, None, None), (2, None, None, None, 1, None),
                                  (3, None, None, None, 3, None)], emp.schema)
    small = db.with_table("employee", rows)
    keys = spark.createDataFrame([(1,), (2,), (3,)], "employee_id bigint")
    out = checks.check_restrict_of(small, "employee", keys).where(F.col("referenced_by") == "employee.supervised_by")
    assert out.count() == 0
    keys1 = spark.createDataFrame([(1,)], "employee_id bigint")
    out1 = checks.check_restrict_of(small, "employee", keys1).where(F.col("referenced_by") == "employee.supervised_by")
    assert [(r.employee_id, r.rows) for r in out1.collect()] == [(1, 1)]


def test_each_table_is_read_once(spark):
    db = Database(spark, data_dir("sf0.001"))
    for check in (checks.check_not_null, checks.check_domain):
        plan = check(spark, db)._jdf.queryExecution().executedPlan().toString()
        for table in schema.TABLE_NAMES:
            assert plan.count(f"/{table}.parquet") <= 1, (check.__name__, table)
    for table, refs in checks.stored_references(db).items():
        plan = refs._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1, table


def test_no_violations_in_empty_tables(spark, tmp_path):
    empty = Database(spark, str(tmp_path), {t: spark.createDataFrame([], s) for t, s in schema.SCHEMAS.items()})
    assert checks.all_violations(empty).collect() == []


def test_dangling_references_are_grouped_once(spark):
    # Employees made up for the test: 2 reports to a missing 8, 3 and its copy to a missing 9, a row without a key to 1.
    employees = [(1, None, None, None, None, None), (2, 7, None, None, 8, None), (3, 7, None, None, 9, [(5, None, None), (None, None, None)]),
                 (3, 7, None, None, 9, [(5, None, None), (None, None, None)]), (None, 6, None, None, 1, [])]
    rows = {"employee": employees, "person": [(6, *[None] * 12), (None, *[None] * 12)], "employee_salary": [(1, 8, None, None), (2, 1, None, None), (3, None, None, None)]}
    db = Database(spark, "", {t: spark.createDataFrame(rows.get(t, []), schema.SCHEMAS[t]) for t in schema.TABLE_NAMES})
    found = checks.dangling_references(db)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted((schema.REFERENCES[r.ref].path, r.value) for r in found.collect()) == [
        ("employee.person_id", 7), ("employee.supervised_by", 8), ("employee.supervised_by", 9),
        ("employee_department.department_id", 5), ("employee_salary.employee_id", 8)]
    rows_found = [(r.table_name, r.row_key, r.value) for r in checks.check_foreign_key_of(db).collect()]
    assert sorted(rows_found) == [("employee", "2", "7"), ("employee", "2", "8"), ("employee", "3", "7"), ("employee", "3", "9"),
                                  ("employee_department", "3,5", "5"), ("employee_salary", "1", "8")]
