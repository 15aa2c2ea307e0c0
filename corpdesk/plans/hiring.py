"""Reports on how hiring runs: interviewers booked twice, unreadable grades, fair scores, and how long jobs stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdesk.functions.dates import month_start
from corpdesk.functions.grades import FINE_LETTERS, LEADING_INTEGER, fine_score
from corpdesk.functions.text import folded
from corpdesk.operators.two_way import two_way_effects
from corpdesk.plans.selection import passes, pool_columns
from corpdesk.sources.tables import as_database

MICROS = 1_000_000
#: Letters that the coarse scale reads; the fine scale also reads the others.
COARSE = ("a+", "a", "b", "c")


def _micros(moment: str) -> Column:
    """Microseconds of a timestamp without zone since the start of 1970, whatever the session's time zone."""
    since = F.expr(f"`{moment}` - TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    whole = (F.extract(F.lit("DAY"), since).cast("long") * 24 + F.extract(F.lit("HOUR"), since)) * 60 + F.extract(F.lit("MINUTE"), since)
    return whole * (60 * MICROS) + (F.extract(F.lit("SECOND"), since) * MICROS).cast("long")


def interviewer_clashes(spark: SparkSession, root, minutes: int = 60) -> DataFrame:
    """Pairs of interviews that share an interviewer and lie less than ``minutes`` apart, with the seconds between them.

    Time is cut into slots as long as the limit.  The earlier interview of a pair is
    looked for in its own slot and the next, so each pair meets once, under a key of interviewer and slot.
    """
    limit = minutes * 60 * MICROS
    seats = as_database(spark, root).distinct("interview", "interview_id", "date_time", "panel").where(
        "interview_id is not null and date_time is not null"
    ).select("interview_id", _micros("date_time").alias("at"), F.explode(F.array_distinct("panel")).alias("employee_id")).where(
        "employee_id is not null"
    ).withColumn("slot", F.floor(F.col("at") / limit))
    first = seats.withColumn("slot", F.explode(F.array(F.col("slot"), F.col("slot") + 1))).alias("x")
    later = (F.col("y.at") > F.col("x.at")) | ((F.col("y.at") == F.col("x.at")) & (F.col("y.interview_id") > F.col("x.interview_id")))
    met = first.join(seats.alias("y"), [F.col("x.employee_id") == F.col("y.employee_id"), F.col("x.slot") == F.col("y.slot"),
                                        later, F.col("y.at") - F.col("x.at") < limit])
    ids = F.col("x.interview_id"), F.col("y.interview_id")
    return met.select("x.employee_id", F.least(*ids).alias("interview_a"), F.greatest(*ids).alias("interview_b"),
                      F.floor((F.col("y.at") - F.col("x.at")) / MICROS).alias("seconds"))


def interview_grade_quality(spark: SparkSession, root) -> DataFrame:
    """Per interviewer and month: interviews with a grade, and the share of grades that each scale cannot read."""
    graded = as_database(spark, root).distinct("interview", "interview_id", "grade", "date_time", "panel").where("grade is not null")
    number, letter = F.col("grade").rlike(LEADING_INTEGER), folded("grade")
    junk = {"fine_junk": ~(number | letter.isin(*FINE_LETTERS)), "coarse_junk": ~letter.isin(*COARSE), "numeric_junk": ~number}
    told = graded.select(month_start("date_time").alias("month"), "panel", *[c.cast("int").alias(name) for name, c in junk.items()])
    seats = told.withColumn("employee_id", F.explode(F.array_distinct("panel"))).where("employee_id is not null")
    return seats.groupBy("employee_id", "month").agg(F.count("*").alias("grades"), *[F.avg(name).alias(name) for name in junk])


def panel_adjusted_scores(spark: SparkSession, root) -> DataFrame:
    """Per application: its mean interview score, and the score with the leniency of its interviewers taken out.

    Each score counts once for every interviewer on the panel.  Leniencies are told apart through
    interviewers who graded the same applications; among interviewers linked in this way they average 0.
    """
    graded = as_database(spark, root).distinct("interview", "interview_id", "application_id", "grade", "panel")
    seats = graded.select("application_id", fine_score("grade").alias("score"), F.explode(F.array_distinct("panel")).alias("employee_id"))
    return two_way_effects(seats, "application_id", "employee_id", "score").withColumnsRenamed(
        {"mean": "mean_score", "effect": "adjusted_score"}
    )


def job_fill_time(spark: SparkSession, root, as_of: str = "2025-12-31", min_avg=70, min_rounds: int = 5) -> DataFrame:
    """The share of jobs still open after each number of days, jobs that are open on ``as_of`` counted up to then.

    A job is filled on the first day on which the interviews so far of one of its applications meet the selection rule.
    Days are as few as the calendar has, so the last step, over one row per duration, stays small.
    """
    db = as_database(spark, root)
    held = F.to_date("date_time")
    rounds = db.distinct("interview", "interview_id", "application_id", "grade", "date_time").where(
        F.col("application_id").isNotNull() & (held <= F.lit(as_of).cast("date"))
    ).select("interview_id", "application_id", held.alias("day"), fine_score("grade").alias("score"))
    daily = rounds.groupBy("application_id", "day").agg(*pool_columns())
    so_far = Window.partitionBy("application_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select("application_id", "day", *[F.sum(c).over(so_far).alias(c) for c in ("score_sum", "scored", "interviews")])
    chosen = running.where(passes(min_avg, min_rounds)).groupBy("application_id").agg(F.min("day").alias("day"))
    filled = chosen.join(db.table("job_application").select("application_id", "job_id"), "application_id").groupBy("job_id").agg(
        F.min("day").alias("filled_on")
    )
    jobs = db.table("job_position").select("job_id", "posted_date").where(F.col("posted_date") <= F.lit(as_of).cast("date"))
    lasted = F.greatest(F.date_diff(F.coalesce("filled_on", F.lit(as_of).cast("date")), "posted_date"), F.lit(0))
    counts = jobs.join(filled, "job_id", "left").groupBy(lasted.alias("days")).agg(F.count("*").alias("jobs"), F.count("filled_on").alias("filled"))
    longer = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("jobs").over(longer)).where("filled > 0")
    return at_risk.select("days", "at_risk", "filled", F.product(1 - F.col("filled") / F.col("at_risk")).over(shorter).alias("open_share"))
