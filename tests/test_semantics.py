"""Edge cases on small databases built in the test: null rules, division, collation, ties and clocks.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from corpdesk import schema
from corpdesk.plans import console, script, views
from corpdesk.sources.tables import Database


def make_db(spark, tmp_path, **tables):
    frames = {name: spark.createDataFrame(rows, schema.SCHEMAS[name]) for name, rows in tables.items()}
    for name in schema.TABLE_NAMES:
        frames.setdefault(name, spark.createDataFrame([], schema.SCHEMAS[name]))
    return Database(spark, str(tmp_path), frames)


def person(pid, name, email=None, phones=None):
    return (pid, name, None, None, None, None, None, None, None, None, None, email, phones)


def employee(eid, pid, sup=None, depts=None):
    return (eid, pid, None, None, sup, depts)


def interviews(app, grades, start=1):
    return [(start * 1000 + i, app, g, dt.datetime(2020, 1, 1 + i), None) for i, g in enumerate(grades)]


JOBS = [(1, "Old job", dt.date(2010, 1, 4), None), (2, "Other job", dt.date(2010, 2, 1), None)]


def test_null_job_group_that_passes_empties_unfilled_jobs(spark, tmp_path):
    apps = [(10, 1, None, None), (11, None, None, None)]
    good = interviews(11, ["A", "A+", "B+", "90", "A"], start=2)
    db = make_db(spark, tmp_path, job_position=JOBS, job_application=apps, interview=good)
    assert console.unfilled_jobs(spark, db, as_of="2024-01-01").count() == 0
    db2 = make_db(spark, tmp_path, job_position=JOBS, job_application=apps, interview=interviews(11, ["D"] * 5, start=2))
    assert sorted(r.job_id for r in console.unfilled_jobs(spark, db2, as_of="2024-01-01").collect()) == [1, 2]


def test_unfilled_jobs_cutoff_clamps_to_month_end(spark, tmp_path):
    jobs = [(1, "a", dt.date(2024, 2, 29), None), (2, "b", dt.date(2024, 2, 28), None)]
    db = make_db(spark, tmp_path, job_position=jobs)
    assert [r.job_id for r in console.unfilled_jobs(spark, db, as_of="2024-03-31").collect()] == [2]


def test_grades_scale_and_rule(spark, tmp_path):
    apps = [(10, 1, 100, None)]
    # Five interviews; ' A ' is padded so it scores its (absent) leading integer, 0.
    iv = interviews(10, ["a+", "Á", "77.9", None, " A "])
    db = make_db(spark, tmp_path, person=[person(100, "P")], job_application=apps, interview=iv, job_position=JOBS)
    # Fine mean over non-null scores: (95 + 90 + 77 + 0) / 4 = 65.5, so nobody passes at 70 ...
    assert console.selected_interviewees(spark, db).count() == 0
    # ... but passes at 65, with the null grade counted as the fifth interview.
    assert console.selected_interviewees(spark, db, min_avg=65).count() == 1
    assert console.selected_interviewees(spark, db, min_avg=65, min_rounds=6).count() == 0


def test_division_edge_cases(spark, tmp_path):
    people = [person(1, "A"), person(2, "B")]
    emps = [employee(10, 1), employee(11, 2)]
    sales = [(100, None, 10, dt.date(2020, 1, 1), None, None), (101, None, 11, dt.date(2020, 1, 1), None, None)]
    cheap = [(1, "Cup", None, None, None, Decimal("5.00"), None)]
    lines = [(100, 1, 1, Decimal("5.00"))]
    db = make_db(spark, tmp_path, person=people, employee=emps, sales_history=sales, product=cheap, sale_product=lines)
    # No premium product: every seller qualifies.
    assert sorted(r.employee_id for r in console.sold_all_premium_types(spark, db).collect()) == [10, 11]
    premium = cheap + [(2, "Cup", None, None, None, Decimal("300.00"), None), (3, "CUP", None, None, None, Decimal("250.00"), None)]
    db2 = make_db(spark, tmp_path, person=people, employee=emps, sales_history=sales, product=premium,
                  sale_product=lines + [(100, 3, 1, Decimal("250.00"))])
    # One premium type under two spellings; selling either spelling covers it.
    assert [r.employee_id for r in console.sold_all_premium_types(spark, db2).collect()] == [10]
    with_null = premium + [(4, None, None, None, None, Decimal("400.00"), None)]
    db3 = make_db(spark, tmp_path, person=people, employee=emps, sales_history=sales, product=with_null,
                  sale_product=lines + [(100, 3, 1, None), (100, 4, 1, None)])
    # A premium product with a null type can never be matched.
    assert console.sold_all_premium_types(spark, db3).count() == 0


def test_worked_in_all_departments_counts_unknown_ids_only_in_console_report(spark, tmp_path):
    depts = [(1, "X"), (2, "Y")]
    e = [employee(10, 1, depts=[(1, None, None), (99, None, None)]), employee(11, 2, depts=[(1, None, None), (2, None, None), (2, None, None)])]
    db = make_db(spark, tmp_path, department=depts, employee=e, person=[person(1, "A"), person(2, "B")])
    assert sorted(r.employee_id for r in console.worked_in_all_departments(spark, db).collect()) == [10, 11]
    assert [r.employee_id for r in script.worked_in_all_departments(spark, db).collect()] == [11]
    empty = make_db(spark, tmp_path, employee=e, person=[person(1, "A"), person(2, "B")])
    assert script.worked_in_all_departments(spark, empty).count() == 2


def test_types_group_ignoring_case_and_accents_with_binary_smallest_label(spark, tmp_path):
    products = [(1, "cup", None, None, None, None, None), (2, "CUP", None, None, None, None, None),
                (3, "Cúp", None, None, None, None, None), (4, None, None, None, None, None, None),
                (5, "Mug", None, None, None, None, None)]
    lines = [(1, 1, 2, None), (1, 2, 3, None), (2, 3, 1, None), (2, 3, 1, None), (3, 4, 7, None), (4, 5, 6, None)]
    db = make_db(spark, tmp_path, product=products, sale_product=lines)
    got = {r.product_type: r.total_items_sold for r in views.items_sold(spark, db).collect()}
    assert got == {"CUP": 6, None: 7, "Mug": 6}
    # 'CUP' and 'Mug' tie at 6 after 7 for the null label; ties go to the smaller label.
    top = console.best_selling_type(spark, db).collect()
    assert [r.product_type for r in top] == [None]
    db2 = make_db(spark, tmp_path, product=products, sale_product=lines[:-2])
    assert [r.product_type for r in console.best_selling_type(spark, db2).collect()] == ["CUP"]


def test_text_parameters_keep_blanks_significant(spark, tmp_path):
    depts = [(1, "Marketing"), (2, "marketing"), (3, " Marketing")]
    jobs = [(10, "a", dt.date(2011, 1, 5), 1), (11, "b", dt.date(2011, 1, 31), 2), (12, "c", dt.date(2011, 1, 9), 3),
            (13, "d", dt.date(2011, 2, 1), 1)]
    db = make_db(spark, tmp_path, department=depts, job_position=jobs)
    assert sorted(r.job_id for r in console.department_jobs_in_month(spark, db).collect()) == [10, 11]


def test_top_paid_ties_go_to_smallest_id_and_rounding_differs(spark, tmp_path):
    d = dt.date(2020, 1, 31)
    # Employee 10 averages 10.005 (10.01 when rounded half up), employee 11 exactly 10.01.
    sal = [(1, 10, d, Decimal("10.00")), (2, 10, d, Decimal("10.01")), (3, 11, d, Decimal("10.01")),
           (4, 12, d, None), (4, 12, d, None)]
    db = make_db(spark, tmp_path, employee_salary=sal, employee=[employee(10, 1), employee(11, 2), employee(12, 3)],
                 person=[person(1, "A"), person(2, "B"), person(3, "C")])
    v1 = {r.employee_id: r.avg_monthly_salary for r in views.avg_salary(spark, db).collect()}
    assert v1 == {10: Decimal("10.01"), 11: Decimal("10.01"), 12: None}
    assert [r.employee_id for r in console.top_paid_employee(spark, db).collect()] == [10]
    assert [(r.employee_id, r.avg_salary) for r in script.top_paid_unrounded(spark, db).collect()] == [(11, Decimal("10.010000"))]
