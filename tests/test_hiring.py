"""Interviewer clashes and job fill times on interviews made up for the tests."""

import datetime as dt

import pytest

from corpdesk import schema
from corpdesk.plans.hiring import interviewer_clashes, job_fill_time
from corpdesk.sources.tables import Database


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham"])
def test_clashes_around_hours_midnight_and_clock_changes(spark, zone):
    rows = [(1, 1, None, at("2024-04-06 23:30:00"), [7, 7, None]), (2, 1, None, at("2024-04-07 00:29:59.999999"), [7, 8]),
            (3, 1, None, at("2024-04-07 00:30:00"), [7]), (4, 1, None, at("2024-04-07 02:50:00"), [8]), (5, 1, None, at("2024-04-07 03:10:00.5"), [8]),
            (6, 1, None, at("1969-12-31 23:59:59"), [9]), (7, 1, None, at("1970-01-01 00:00:01"), [9]), (8, 1, None, at("1970-01-01 00:00:01"), [9]),
            (9, 1, None, None, [9]), (9, 1, None, None, [9]), (10, 1, None, at("2024-04-07 03:10:00"), None)]
    interviews = spark.createDataFrame(rows, schema.SCHEMAS["interview"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        told = sorted(tuple(r) for r in interviewer_clashes(spark, Database(spark, "", {"interview": interviews})).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert told == [(7, 1, 2, 3599), (7, 2, 3, 0), (8, 4, 5, 1200), (9, 6, 7, 2), (9, 6, 8, 2), (9, 7, 8, 0)]


def test_share_of_open_jobs_by_hand(spark):
    """Five jobs: filled after 10 and 20 days and before posting, open for 15 and 365 days."""
    posted = {1: dt.date(2025, 1, 1), 2: dt.date(2025, 1, 1), 3: dt.date(2025, 2, 1), 4: dt.date(2025, 12, 16), 5: dt.date(2024, 12, 31), 6: None,
              7: dt.date(2026, 1, 1)}
    filled = {1: "2025-01-11", 2: "2025-01-21", 3: "2025-01-20"}
    interviews, n = [], 0
    for job, day in filled.items():
        for i in range(6):  # the fifth interview fills the job, a poor one later changes nothing
            n += 1
            when = at(day) - dt.timedelta(4 - i) if i < 5 else at("2025-06-01")
            interviews.append((n, job, "A" if i < 5 else "0", when, None))
    interviews += [(100 + i, 5, "A", None if i else at("2025-01-05"), None) for i in range(9)]
    db = Database(spark, "", {
        "job_position": spark.createDataFrame([(job, None, day, None) for job, day in posted.items()], schema.SCHEMAS["job_position"]),
        "job_application": spark.createDataFrame([(job, job, None, None) for job in posted], schema.SCHEMAS["job_application"]),
        "interview": spark.createDataFrame(interviews, schema.SCHEMAS["interview"]),
    })
    told = [tuple(r) for r in job_fill_time(spark, db).orderBy("days").collect()]
    assert [r[:3] for r in told] == [(0, 5, 1), (10, 4, 1), (20, 2, 1)]
    assert [r[3] for r in told] == pytest.approx([4 / 5, 4 / 5 * 3 / 4, 4 / 5 * 3 / 4 * 1 / 2])
