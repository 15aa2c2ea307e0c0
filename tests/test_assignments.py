"""Assignments in time against going through the days one by one, on random made-up employees."""

import datetime as dt
import random

from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.operators.assignments import department_spells
from corpdesk.operators.hierarchy import spans_of, subtree_sizes_of
from corpdesk.plans.departments import department_cost_and_revenue
from corpdesk.sources.tables import Database

START = dt.date(2024, 1, 1)


def random_employees(chance, n):
    """Employees with short, overlapping, reversed, open and undated assignments, and supervisors on cycles."""
    def day():
        return None if chance.random() < 0.08 else START + dt.timedelta(chance.randrange(40))

    def assignment():
        return chance.choice([1, 2, None, 9]), day(), chance.choice([None, day(), day()])

    return [(i, i, None, None, chance.choice([None, i, *range(n)]), chance.choice([None, [assignment() for _ in range(chance.randrange(5))]]))
            for i in range(n)]


def test_spells_equal_runs_of_days(spark):
    rows = random_employees(random.Random(1), 200)
    employee = spark.createDataFrame(rows, schema.SCHEMAS["employee"])
    expected, horizon = set(), START + dt.timedelta(60)
    for number, *_, assignments in rows:
        covered = {}
        for department, start, end in assignments or []:
            if department is not None and start is not None:
                days = {start + dt.timedelta(i) for i in range(((end or horizon) - start).days + 1)}
                for key in (department, None):
                    covered.setdefault(key, set()).update(days)
        for key, days in covered.items():
            for first in days:
                if first - dt.timedelta(1) not in days:
                    last = first
                    while last + dt.timedelta(1) in days:
                        last += dt.timedelta(1)
                    expected.add((number, key, first, None if last == horizon else last))
    told = department_spells(spark, Database(spark, "", {"employee": employee})).collect()
    assert {tuple(r) for r in told} == expected and len(told) == len(expected) > 100


def test_every_payment_and_sale_is_booked_once(spark):
    chance = random.Random(2)
    rows = random_employees(chance, 30)
    days = [None, *[START + dt.timedelta(i) for i in range(45)]]
    pay = [(i, chance.choice([None, 77, *range(30)]), chance.choice(days), chance.choice([None, 10, -3])) for i in range(500)]
    sold = [(i, None, chance.choice([None, 5, 5, *range(30)]), chance.choice(days), chance.choice([None, 7]), None) for i in range(500)]
    frames = {name: spark.createDataFrame(data, schema.SCHEMAS[name].simpleString().replace("decimal(10,2)", "int")).selectExpr("*")
              for name, data in (("employee_salary", pay), ("sales_history", sold))}
    frames["employee"] = spark.createDataFrame(rows, schema.SCHEMAS["employee"])
    db = Database(spark, "", {})
    for name, df in frames.items():
        db = db.with_table(name, df)

    def booked(employee, day):
        spans = {}
        for department, start, end in (rows[employee][5] or []) if employee is not None and employee < 30 else []:
            if department is not None:
                spans.setdefault(department, []).append((start, end))
        open_ = []
        for department, parts in spans.items():
            starts, ends = [s for s, _ in parts if s], [e for _, e in parts]
            if day and starts and min(starts) <= day and (None in ends or max(ends) >= day):
                open_.append((-min(starts).toordinal(), department))
        return min(open_)[1] if open_ else None

    expected = {}
    for kind, data in ((0, [(e, d, a) for _, e, d, a in pay]), (2, [(e, d, a) for _, _, e, d, a, _ in sold])):
        for employee, day, amount in data:
            cell = expected.setdefault((booked(employee, day), day and day.replace(day=1)), [0, None, 0, None])
            cell[kind] += 1
            if amount is not None:
                cell[kind + 1] = (cell[kind + 1] or 0) + amount
    told = {(r.department_id, r.month): [r.payments, r.pay, r.sales, r.revenue] for r in department_cost_and_revenue(spark, db).collect()}
    assert told == expected


def test_spans_by_department_add_up_to_subtrees(spark):
    """On random hierarchies with cycles; with one current department each, a manager's rows sum to all reports."""
    chance = random.Random(4)
    rows = [(i, i, None, None, s, chance.choice([None, [(i % 3, START, None)]])) for i, *_, s, _ in random_employees(chance, 80)]
    employee = spark.createDataFrame(rows, schema.SCHEMAS["employee"])
    spans = spans_of(employee, "2024-06-30")
    sums = {r.manager_id: (r.d, r.n) for r in spans.groupBy("manager_id").agg(F.sum("direct_reports").alias("d"), F.sum("all_reports").alias("n")).collect()}
    assert sums == {r.employee_id: (r.direct_reports, r.all_reports) for r in subtree_sizes_of(employee).collect() if r.all_reports}
    above = {i: s for i, *_, s, _ in rows}
    expected = {}
    for i, *_, departments in rows:
        seen, at = set(), above[i]
        while at is not None and at not in seen:
            seen.add(at)
            at = above[at]
        for manager in seen - {i}:
            key = manager, departments[0][0] if departments else None
            expected[key] = expected.get(key, 0) + 1
    assert {(r.manager_id, r.department_id): r.all_reports for r in spans.collect()} == expected
