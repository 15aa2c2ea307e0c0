"""The selection rule: mean score strictly above a threshold over at least N interviews.

The same rule is applied at three grains: pooled per job, per person, and per
application.  A null score counts as an interview but stays out of the mean.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpdesk.functions.grades import SCALES
from corpdesk.sources.tables import Database


def interview_totals(db: Database, scale: str = "fine") -> DataFrame:
    """Rule totals (score_sum, scored, interviews) per application_id, from distinct interviews."""
    iv = (
        db.distinct("interview", "interview_id", "application_id", "grade")
        .where(F.col("application_id").isNotNull())
        .withColumn("score", SCALES[scale]("grade"))
    )
    return iv.groupBy("application_id").agg(*pool_columns())


def application_totals(db: Database, scale: str = "fine") -> DataFrame:
    """:func:`interview_totals` of existing applications, with their job_id and person_id.

    The totals are additive, so pooling by job or person sums them; a heavily interviewed
    application reaches the join as one row.
    """
    apps = db.table("job_application").select("application_id", "job_id", "person_id")
    return interview_totals(db, scale).join(apps, "application_id")


def pool_totals(totals: DataFrame, by: str) -> DataFrame:
    """Sum per-application totals per ``by`` group."""
    return totals.groupBy(by).agg(
        F.sum("score_sum").alias("score_sum"), F.sum("scored").alias("scored"), F.sum("interviews").alias("interviews")
    )


def pool_columns() -> list[Column]:
    """Aggregates behind the rule: exact score sum, non-null score count, interview count."""
    return [
        F.sum(F.col("score").cast(T.DecimalType(20, 0))).alias("score_sum"),
        F.count("score").alias("scored"),
        F.count("interview_id").alias("interviews"),
    ]


def pool(scored: DataFrame, by: str) -> DataFrame:
    """Score sum, scored count and number of interviews per ``by`` group."""
    return scored.groupBy(by).agg(*pool_columns())


def passes(min_avg, min_rounds: int) -> Column:
    """Mean of non-null scores strictly above ``min_avg``, compared exactly as sum > avg * n."""
    threshold = F.lit(Decimal(str(min_avg))) * F.col("scored")
    return (F.col("scored") > 0) & (F.col("score_sum") > threshold) & (F.col("interviews") >= F.lit(min_rounds))
