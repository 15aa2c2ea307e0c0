"""Erasing persons from a small made-up company."""

import pytest

from corpdesk import schema
from corpdesk.operators import erasure
from corpdesk.sources.tables import Database

ROWS = {
    "person": [(i, f"p{i}") + (None,) * 11 for i in range(1, 6)],
    "employee": [(10, 1, None, None, None, None), (20, 2, None, None, 10, None), (30, 3, None, None, 20, None), (40, None, None, None, 99, None)],
    "employee_salary": [(1, 10, None, None), (2, 20, None, None), (2, 20, None, None), (3, None, None, None)],
    "job_application": [(100, 7, 1, None), (200, 7, 4, None), (300, 7, None, None)],
    "interview": [(1, 100, "A", None, [20]), (2, 200, "A", None, [10, None, 10]), (3, 200, None, None, [10, 20, 99]), (3, 200, None, None, [10, 20, 99]),
                  (4, None, None, None, None)],
    "sales_history": [(1, 1, 10, None, None, None), (2, 10, 20, None, None, None), (3, None, None, None, None, None)],
}


@pytest.fixture
def company(spark):
    return Database(spark, "", {name: spark.createDataFrame(rows, schema.SCHEMAS[name]) for name, rows in ROWS.items()})


def request(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "person_id long")


def test_own_records_go_and_others_lose_only_the_link(spark, company, tmp_path):
    out = str(tmp_path / "erased")
    told = {r.table_name: (r.removed, r.changed, r.kept) for r in erasure.erase_persons(spark, company, request(spark, 1, 1, 777, None), out).collect()}
    assert told == {"person": (1, 0, 4), "employee": (1, 1, 3), "employee_salary": (1, 0, 2), "job_application": (1, 0, 2),
                    "interview": (1, 2, 3), "sales_history": (0, 1, 3)}
    left = erasure.erased_database(spark, company, out)
    assert {r.interview_id: r.panel for r in left.table("interview").collect()} == {2: [None], 3: [20, 99], 4: None}
    assert {r.employee_id: r.supervised_by for r in left.table("employee").collect()} == {20: None, 30: 20, 40: 99}
    assert {r.sale_id: r.employee_id for r in left.table("sales_history").collect()} == {1: None, 2: 20, 3: None}
    again = erasure.erase_persons(spark, left, request(spark, 1), str(tmp_path / "again")).collect()
    assert all((r.removed, r.changed) == (0, 0) for r in again)


def test_a_failed_run_leaves_the_earlier_tables(spark, company, tmp_path, monkeypatch):
    out = str(tmp_path / "erased")
    erasure.erase_persons(spark, company, request(spark, 1), out)

    def broken(frames, version):
        frames["person"].write.parquet(f"{version}/person")
        raise OSError("the disk is full")

    monkeypatch.setattr(erasure, "write_all", broken)
    with pytest.raises(OSError):
        erasure.erase_persons(spark, company, request(spark, 1, 2), out)
    assert erasure.erased_database(spark, company, out).table("person").count() == 4
