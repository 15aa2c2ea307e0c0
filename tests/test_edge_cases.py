"""Hand-written edge cases, one small made-up database each."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from corpdesk.operators import checks
from corpdesk.plans import console, script, views
from tests.test_semantics import JOBS, employee, interviews, make_db, person


def test_site_emptiness_differs_between_reports(spark, tmp_path):
    sites = [(1, "A", "X"), (2, "B", "Y")]
    sales = [(10, None, None, dt.date(2011, 3, 5), None, 1)]
    db = make_db(spark, tmp_path, marketing_site=sites, sales_history=sales)
    assert [r.site_id for r in console.sites_without_sales(spark, db).collect()] == [2]
    assert script.sites_if_no_sales(spark, db).count() == 0


def test_rule_grains(spark, tmp_path):
    people = [person(1, "P1"), person(2, "P2"), person(3, "P3"), person(4, "P4")]
    apps = [(11, 1, 1, None), (21, 1, 2, None), (22, 2, 2, None), (31, 1, 3, None), (32, 2, 3, None),
            (41, 1, 4, None)]
    iv = (interviews(11, ["C"] * 5, 1) + interviews(21, ["A"] * 3, 2) + interviews(22, ["A"] * 3, 3)
          + interviews(31, ["A"] * 4 + [None], 4) + interviews(41, ["A"] * 4, 5))
    db = make_db(spark, tmp_path, person=people, job_application=apps, interview=iv, job_position=JOBS)
    # Person 1: five C grades fail; person 2: six A grades over two applications pass when pooled;
    # person 3: four A and a NULL pass in one application, but the other has no interview;
    # person 4: four A grades are too few.
    assert sorted(r.person_id for r in console.selected_interviewees(spark, db).collect()) == [2, 3]
    assert console.selected_for_all_jobs(spark, db).count() == 0
    one = make_db(spark, tmp_path, person=people, job_application=[(31, 1, 3, None)], interview=iv, job_position=JOBS)
    got = console.selected_for_all_jobs(spark, one).collect()
    assert [(r.name, r.phone_numbers) for r in got] == [("P3", None)]


def test_premium_types_any_versus_all(spark, tmp_path):
    prods = [(1, "Coat", None, None, None, Decimal("300.00"), None), (2, "Boot", None, None, None, Decimal("250.00"), None)]
    sales = [(10, None, 5, dt.date(2020, 1, 1), None, None)]
    lines = [(10, 1, 1, Decimal("300.00"))]
    db = make_db(spark, tmp_path, product=prods, sales_history=sales, sale_product=lines,
                 employee=[employee(5, 1)], person=[person(1, "Seller")])
    assert [r.employee_id for r in script.sold_any_premium(spark, db).collect()] == [5]
    assert console.sold_all_premium_types(spark, db).count() == 0


def test_product_without_parts_profits_its_revenue(spark, tmp_path):
    prods = [(1, "Hat", None, None, None, None, None), (2, "hat", None, None, None, None, [(9, 2)]),
             (3, "Mug", None, None, None, None, [])]
    comp = [(9, "Band", Decimal("1.00"), None, None)]
    lines = [(1, 1, 2, Decimal("5.00")), (1, 2, 1, Decimal("5.00")), (2, 3, 4, Decimal("3.00"))]
    db = make_db(spark, tmp_path, product=prods, component=comp, sale_product=lines)
    assert sorted(tuple(r) for r in views.items_sold(spark, db).collect()) == [("Hat", 3), ("Mug", 4)]
    # Hat: revenue 15.00 less 1 unit x 2.00; Mug: 12.00 with no parts.
    assert [tuple(r) for r in console.most_profitable_type(spark, db).collect()] == [("Hat", Decimal("13.00"))]
    mug = make_db(spark, tmp_path, product=prods, component=comp, sale_product=lines[2:])
    assert [tuple(r) for r in console.most_profitable_type(spark, mug).collect()] == [("Mug", Decimal("12.00"))]


def test_cheapest_part_without_vendor_gives_nothing(spark, tmp_path):
    comp = [(1, "Cup", Decimal("1.00"), Decimal("1.00"), []), (2, "cup", Decimal("2.00"), Decimal("1.00"), [(7, "V")])]
    db = make_db(spark, tmp_path, component=comp)
    assert console.cheapest_vendor(spark, db).count() == 0
    assert script.cheapest_vendors(spark, db).count() == 0


def test_grade_longer_than_five_characters_is_a_domain_violation(spark, tmp_path):
    iv = [(1, None, "A+", None, None), (2, None, "Superb", None, None)]
    db = make_db(spark, tmp_path, interview=iv)
    got = checks.check_domain_of(db).where(F.col("table_name") == "interview").collect()
    assert [(r.column_name, r.row_key, r.value) for r in got] == [("interview.grade", "2", "Superb")]


def test_monthly_headcount_ignores_assignments_that_cover_no_month_start(spark, tmp_path):
    from corpdesk.plans.analytics import headcount_by_month

    # Assignments made up for the test: one normal, one ending before it starts, one open.
    e = [employee(1, 1, depts=[(5, dt.date(2020, 1, 15), dt.date(2020, 3, 31))]),
         employee(2, 2, depts=[(5, dt.date(2020, 5, 10), dt.date(2020, 3, 1))]),
         employee(3, 3, depts=[(5, dt.date(2020, 3, 1), None)])]
    db = make_db(spark, tmp_path, employee=e)
    got = {r.month: r.headcount for r in headcount_by_month(spark, db).collect()}
    assert got == {dt.date(2020, 2, 1): 1, dt.date(2020, 3, 1): 2, dt.date(2020, 4, 1): 1, dt.date(2020, 5, 1): 1}
