"""Streaming jobs survive a failure inside a micro-batch: the batch replays without double counting."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from corpdesk import schema
from corpdesk.streaming import jobs


def land(spark, rows, landing):
    spark.createDataFrame(rows, schema.SCHEMAS["employee_salary"]).coalesce(1).write.mode("append").parquet(landing)


def test_keyed_sink_replay_is_idempotent(spark, tmp_path, monkeypatch):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    d = dt.date(2020, 1, 31)
    # Payments made up for the test; transaction 3 arrives twice, once in each file.
    land(spark, [(1, 10, d, Decimal("100.00")), (2, 10, d, Decimal("50.00")), (3, 11, d, Decimal("7.00"))], landing)
    land(spark, [(3, 11, d, Decimal("7.00")), (4, 11, d, Decimal("9.00")), (5, 10, d, None)], landing)
    employee = spark.createDataFrame([(10, None, None, None, None, None), (11, None, None, None, None, None)],
                                     schema.SCHEMAS["employee"])
    write, failures = jobs.write_batch, iter([RuntimeError("made-up failure after the write")])

    def failing_once(batch, batch_id, path):
        """Writes the batch, then fails once before Spark can commit it, as a lost executor would."""
        write(batch, batch_id, path)
        if batch_id == 1 and (failure := next(failures, None)):
            raise failure

    monkeypatch.setattr(jobs, "write_batch", failing_once)
    with pytest.raises(StreamingQueryException):
        jobs.salary_means(spark, landing, employee, out, ckpt).awaitTermination()
    jobs.salary_means(spark, landing, employee, out, ckpt).awaitTermination()
    got = {r.employee_id: r.avg_monthly_salary for r in jobs.salary_means_result(jobs.read_latest(spark, out, ["employee_id"])).collect()}
    assert got == {10: Decimal("75.00"), 11: Decimal("8.00")}


def _land_sales(spark, rows, landing):
    spark.createDataFrame(rows, schema.SCHEMAS["sales_history"]).coalesce(1).write.mode("append").parquet(landing)


def test_site_sales_count_every_late_row(spark, tmp_path):
    # Sales made up for the test: the third file holds one row 100 days late and one 10 days late.
    files = [
        [(1, None, None, dt.date(2020, 1, 5), Decimal("10.00"), 7)],
        [(2, None, None, dt.date(2020, 6, 1), Decimal("20.00"), 7)],
        [(3, None, None, dt.date(2020, 2, 22), Decimal("1.00"), 7), (4, None, None, dt.date(2020, 5, 22), Decimal("2.00"), 7)],
    ]
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in files:
        _land_sales(spark, rows, landing)
    jobs.sales_by_site_day(spark, landing, out, str(tmp_path / "ckpt")).awaitTermination()
    got = {r.month.month: r.sales for r in jobs.monthly_from_daily(jobs.read_latest(spark, out, ["site_id", "day"])).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 6: 1}


def test_newest_row_of_every_key(spark, tmp_path):
    out = str(tmp_path / "out")
    assert jobs.read_latest(spark, out, ["k"]) is None
    jobs.write_batch(spark.createDataFrame([], "k bigint, v int"), 0, out)
    table = jobs.read_latest(spark, out, ["k"])
    assert table.columns == ["k", "v"] and table.isEmpty()
    jobs.write_batch(spark.range(200).selectExpr("id as k", "cast(0 as int) as v"), 1, out)
    for _ in range(2):  # a replayed batch replaces itself
        jobs.write_batch(spark.createDataFrame([(7, 1), (8, None)], "k bigint, v int"), 10, out)
    got = {r.k: r.v for r in jobs.read_latest(spark, out, ["k"]).collect()}
    assert got == {k: {7: 1, 8: None}.get(k, 0) for k in range(200)}


def test_a_new_checkpoint_needs_its_own_output(spark, tmp_path):
    out, d = str(tmp_path / "out"), dt.date(2020, 1, 5)
    # Sales made up for the test.
    for sale in (1, 2):
        _land_sales(spark, [(sale, None, None, d, Decimal("10.00"), 7)], str(tmp_path / "in"))
    jobs.sales_by_site_day(spark, str(tmp_path / "in"), out, str(tmp_path / "first")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.sales_by_site_day(spark, str(tmp_path / "in"), out, str(tmp_path / "second")).awaitTermination()
    assert [(r.site_id, r.sales) for r in jobs.read_latest(spark, out, ["site_id", "day"]).collect()] == [(7, 2)]
