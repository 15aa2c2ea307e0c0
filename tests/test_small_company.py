"""Every view and report on a small workshop made up for these tests, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest

from corpdesk import schema
from corpdesk.plans import console, script, views
from corpdesk.sources.tables import Database

PEOPLE = {1: ("Mara Quill", None), 2: ("Odo Fenn", []), 3: ("Ines Vale", ["44", " 45 ", "44"]), 4: ("Teo Brandt", ["46"])}

TABLES = {
    "department": [(1, "Kiln"), (2, "marketing")],
    "marketing_site": [(91, "Pier", "Oslo"), (92, "Mill", "Lyon")],
    "person": [(i, name, *[None] * 9, f"{i}@workshop.example", phones) for i, (name, phones) in PEOPLE.items()],
    # Employee 13 has no person, and 11 was in department 2 twice.
    "employee": [
        (10, 1, None, None, None, [(1, None, None), (2, None, None)]),
        (11, 2, None, None, 10, [(1, None, None), (2, None, None), (2, None, None)]),
        (12, 3, None, None, 10, None),
        (13, 99, None, None, 12, None),
    ],
    # Payment 1 is stored twice; payment 6 went to nobody on record.
    "employee_salary": [
        (1, 10, None, Dec("100.00")), (1, 10, None, Dec("100.00")), (2, 10, None, Dec("101.01")),
        (3, 11, None, Dec("100.50")), (4, 11, None, None), (5, 12, None, None), (6, 77, None, Dec("900.00")),
    ],
    "job_position": [
        (21, "Glazer", dt.date(2011, 1, 5), 2), (22, "Packer", dt.date(2011, 2, 10), 1), (23, "Courier", dt.date(2011, 3, 31), None),
    ],
    "job_application": [(31, 21, 3, None), (32, 21, 4, None), (33, 22, 3, None), (34, 23, 2, None)],
    "interview": [
        (41, 31, "A", None, [10, 11, 10]), (42, 31, "b+", None, [12]), (43, 32, "60", None, [11]),
        (44, 33, "A+", None, None), (44, 33, "A+", None, None), (45, 34, "D", None, [13]),
    ],
    "product": [
        (51, "Vase", None, None, None, Dec("250.00"), [(61, 2), (62, 1)]),
        (52, "vase", None, None, None, Dec("80.00"), [(61, 1), (61, 1)]),
        (53, "Bowl", None, None, None, Dec("300.00"), None),
        (54, "Tile", None, None, None, Dec("10.00"), [(99, 1)]),
    ],
    "component": [
        (61, "Clay", Dec("0.50"), None, [(71, "Pit & Sons")]),
        (62, "Cup", Dec("3.00"), Dec("2.00"), [(72, "Rim Ltd"), (71, None)]),
        (63, "cup", Dec("3.00"), Dec("5.00"), [(73, "Handle Co")]),
    ],
    "sales_history": [(81, 1, 10, dt.date(2011, 3, 2), None, 91), (82, 2, 11, dt.date(2011, 4, 1), None, 92)],
    "sale_product": [
        (81, 51, 1, Dec("250.00")), (81, 52, 3, Dec("70.00")), (81, 52, 3, Dec("70.00")), (82, 53, 2, Dec("200.00")),
    ],
}


@pytest.fixture(scope="module")
def workshop(spark, tmp_path_factory):
    frames = {t: spark.createDataFrame(rows, schema.SCHEMAS[t]) for t, rows in TABLES.items()}
    return Database(spark, str(tmp_path_factory.mktemp("workshop")), frames)


@pytest.fixture
def ask(spark, workshop):
    """Runs a report over the workshop; its rows are sorted by their text."""
    return lambda report, **options: sorted((tuple(r) for r in report(spark, workshop, **options).collect()), key=str)


def ids(rows, at=0):
    return [r[at] for r in rows]


def test_views(ask):
    assert ask(views.avg_salary) == [(10, Dec("100.51")), (11, Dec("100.50")), (12, None)]
    assert ask(views.passed_rounds) == [(31, 1), (33, 1)]
    assert ask(views.items_sold) == [("Bowl", 2), ("Vase", 4)]
    assert ask(views.part_cost) == [(51, Dec("4.00")), (52, Dec("1.00"))]


def test_interviewers(ask):
    assert ask(console.interviewers_of_applicant, name="ines vale", job_id=21) == [
        (10, "Mara Quill"), (11, "Odo Fenn"), (12, "Ines Vale")]
    assert ask(script.interviews_by_interviewer, name="ODO FENN", job_id=21) == [(11, "Odo Fenn")] * 2


def test_postings(ask):
    assert ask(console.department_jobs_in_month, department="Marketing", year=2011, month=1) == [(21, "Glazer")]
    assert ask(script.jobs_in_month, year=2011, month=3) == [(23,)]
    assert ask(console.departments_without_posts, start="2011-01-01", end="2011-02-10") == []
    assert ask(console.departments_without_posts, start="2011-01-01", end="2011-02-09") == [(1, "Kiln")]
    assert ask(script.departments_if_no_posts, start="2011-01-01", end="2011-02-09") == []
    assert ids(ask(script.departments_if_no_posts, start="2012-01-01", end="2012-12-31")) == [1, 2]


def test_sites(ask):
    assert ask(console.sites_without_sales, year=2011, month=3) == [(92, "Mill", "Lyon")]
    assert ask(script.sites_if_no_sales, year=2011, month=3) == []
    assert ids(ask(script.sites_if_no_sales, year=2011, month=5)) == [91, 92]


def test_supervision_and_departments(ask):
    assert ask(console.no_supervisees) == ask(script.no_supervisees) == [(11, "Odo Fenn")]
    everywhere = [(10, "Mara Quill"), (11, "Odo Fenn")]
    assert ask(console.worked_in_all_departments) == ask(script.worked_in_all_departments) == everywhere


def test_unfilled_jobs(ask):
    # A month before 30 April is 30 March, so the job of 31 March is not due until May.
    assert ids(ask(console.unfilled_jobs, as_of="2011-04-30", min_rounds=2)) == [22]
    assert ids(ask(console.unfilled_jobs, as_of="2011-05-01", min_rounds=2)) == [22, 23]
    assert ids(ask(script.unfilled_jobs_numeric, as_of="2011-04-30", min_rounds=2)) == [21, 22]


def test_premium_sellers(ask):
    assert ask(console.sold_all_premium_types, price=200) == []
    assert ask(console.sold_all_premium_types, price=260) == [(11, "Odo Fenn")]
    assert ids(ask(console.sold_all_premium_types, price=1000)) == [10, 11]
    assert ids(ask(script.sold_any_premium, price=200)) == [10, 11]
    assert ids(ask(script.sold_any_premium, price=1000)) == [10, 11, 12]


def test_internal_applicants(ask):
    assert ask(console.internal_applicants, job_id=21) == [("Ines Vale", 12, None)]
    assert ask(script.internal_applicants_assigned, job_id=21) == []
    both = [("Odo Fenn", 11, 1), ("Odo Fenn", 11, 2)]
    assert ask(console.internal_applicants, job_id=23) == ask(script.internal_applicants_assigned, job_id=23) == both


def test_product_types(ask):
    assert ask(console.best_selling_type) == ask(script.best_selling_type) == [("Vase",)]
    # 460.00 of revenue, less 1 x 4.00 and 3 x 1.00 of parts, or less the dearest product's 4.00 once.
    assert ask(console.most_profitable_type) == [("Vase", Dec("453.00"))]
    assert ask(script.profit_less_max_cost) == [("Vase", Dec("456.00"))]


def test_selection(ask):
    assert ids(ask(console.selected_interviewees, min_rounds=2), 2) == [3]
    assert ask(console.selected_for_all_jobs, min_rounds=1) == [("Ines Vale", "3@workshop.example", "44,45")]
    assert ask(console.selected_for_all_jobs, min_rounds=2) == []
    # On the coarse scale b+ scores 0, which leaves a mean of 61.7.
    assert ask(script.selected_coarse) == []
    assert ask(script.selected_coarse, min_avg=60) == [("Ines Vale", 3)]
    contacts = [("Ines Vale", phone, "3@workshop.example") for phone in ("44", "44", "45", "45")]
    assert ask(script.top_grade_contacts) == contacts


def test_top_paid(ask):
    assert ask(console.top_paid_employee) == [(10, "Mara Quill", Dec("100.51"))]
    got = ask(script.top_paid_unrounded)
    assert got == [(10, "Mara Quill", Dec("100.505"))] and str(got[0][2]) == "100.505000"


def test_cheapest_vendors(ask):
    assert ask(console.cheapest_vendor) == [(71, "Pit & Sons", Dec("3.00"))]
    assert ask(script.cheapest_vendors) == [(71, "Pit & Sons"), (72, "Rim Ltd"), (73, "Handle Co")]
