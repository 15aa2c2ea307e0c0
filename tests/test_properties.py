"""Properties on random small tables: division is set containment, edits undo and repeat cleanly."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpdesk import schema
from corpdesk.operators import edits
from corpdesk.plans import script
from corpdesk.sources.tables import Database

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

dept_ids = st.integers(min_value=1, max_value=6)
assignments = st.dictionaries(
    st.integers(min_value=100, max_value=110),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), dept_ids), max_size=6)),
    max_size=8,
)


@SETTINGS
@given(depts=st.sets(dept_ids, max_size=4), emps=assignments)
def test_division_is_set_containment(spark, tmp_path_factory, depts, emps):
    root = str(tmp_path_factory.mktemp("division"))
    frames = {
        "department": spark.createDataFrame([(d, f"D{d}") for d in sorted(depts)], schema.SCHEMAS["department"]),
        "employee": spark.createDataFrame(
            [(e, e, None, None, None, None if ds is None else [(d, None, None) for d in ds]) for e, ds in emps.items()],
            schema.SCHEMAS["employee"]),
        "person": spark.createDataFrame(
            [(e, f"P{e}", None, None, None, None, None, None, None, None, None, None, None) for e in emps],
            schema.SCHEMAS["person"]),
    }
    got = {r.employee_id for r in script.worked_in_all_departments(spark, Database(spark, root, frames)).collect()}
    want = {e for e, ds in emps.items() if depts <= {d for d in (ds or []) if d is not None}}
    assert got == want


salary_rows = st.dictionaries(
    st.integers(min_value=1, max_value=60),
    st.tuples(st.one_of(st.none(), st.integers(1, 5)),
              st.one_of(st.none(), st.integers(-500, 500).map(lambda c: Decimal(c) / 100))),
    min_size=1, max_size=12,
)


def _salaries(spark, rows):
    d = dt.date(2020, 1, 31)
    return spark.createDataFrame([(k, e, d, a) for k, (e, a) in rows.items()], schema.SCHEMAS["employee_salary"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(table=salary_rows, batch=salary_rows)
def test_insert_then_delete_restores_the_table(spark, table, batch):
    before = _salaries(spark, table)
    new = _salaries(spark, {k + 1000: v for k, v in batch.items()})
    after = edits.delete_by_key(edits.insert_rows(before, new), new.select("transaction_number"), "transaction_number")
    assert _rows(after) == _rows(before)


@SETTINGS
@given(table=salary_rows, changes=salary_rows)
def test_repeating_an_update_affects_no_rows(spark, table, changes):
    before = _salaries(spark, table)
    change = _salaries(spark, changes).select("transaction_number", "amount")
    once = edits.update_by_key(before, change, "transaction_number", ["amount"])
    twice = edits.update_by_key(once, change, "transaction_number", ["amount"])
    assert edits.affected_rows(once, twice, "transaction_number").first().affected == 0
    expected = sum(1 for k, (e, a) in table.items() if k in changes and changes[k][1] != a)
    assert edits.affected_rows(before, once, "transaction_number").first().affected == expected
