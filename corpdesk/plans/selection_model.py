"""Predict from an application's first interviews whether it will meet the selection rule.

Features come from the earliest interviews of each application, picked by repeated
grouped minimums (no per-application sort); the label is the rule over all of its
interviews.  A logistic regression is trained with Spark ML on a hash split of the
applications and scored on all of them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.grades import fine_score, is_top_grade
from corpdesk.plans import selection
from corpdesk.session import checkpoint_dir
from corpdesk.sources.tables import as_database

FEATURES = ["early_interviews", "early_scored", "early_mean", "early_min", "early_max", "early_top", "early_span_days"]
LATEST = "9999-12-31 00:00:00"


def early_interviews(iv: DataFrame, k: int) -> DataFrame:
    """The first ``k`` interviews of each application by (date_time, interview_id), null times last."""
    order = F.struct(
        F.col("date_time").isNull().alias("no_time"),
        F.coalesce("date_time", F.lit(LATEST).cast("timestamp_ntz")).alias("t"),
        F.col("interview_id"),
    )
    rest = iv.withColumn("_o", order)
    picked = None
    for _ in range(k):
        first = rest.groupBy("application_id").agg(F.min("_o").alias("_o"))
        chosen = rest.join(first, ["application_id", "_o"], "left_semi")
        picked = chosen if picked is None else picked.unionByName(chosen)
        rest = rest.join(first, ["application_id", "_o"], "left_anti")
    return picked.drop("_o")


def application_features(spark: SparkSession, root, early: int = 2, min_avg=70, min_rounds: int = 5) -> DataFrame:
    db = as_database(spark, root)
    iv = (
        db.distinct("interview", "interview_id", "application_id", "grade", "date_time")
        .where(F.col("application_id").isNotNull())
    )
    scored = iv.withColumn("score", fine_score("grade")).withColumn("top", is_top_grade("grade").cast("int"))
    first = early_interviews(scored, early).groupBy("application_id").agg(
        F.count("*").alias("early_interviews"),
        F.count("score").alias("early_scored"),
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("early_mean"),
        F.coalesce(F.min("score"), F.lit(0)).cast("double").alias("early_min"),
        F.coalesce(F.max("score"), F.lit(0)).cast("double").alias("early_max"),
        F.coalesce(F.sum("top"), F.lit(0)).cast("double").alias("early_top"),
        F.coalesce(F.datediff(F.max("date_time"), F.min("date_time")), F.lit(-1)).cast("double").alias("early_span_days"),
    )
    label = selection.pool(scored, "application_id").select(
        "application_id", F.coalesce(selection.passes(min_avg, min_rounds), F.lit(False)).alias("selected")
    )
    return first.join(label, "application_id").select(
        "application_id", *[F.col(c).cast("double").alias(c) for c in FEATURES], "selected"
    )


def selection_outcome_model(spark: SparkSession, root, early: int = 2, test_share: int = 30) -> DataFrame:
    """Per application: its split, early features, predicted probability of selection, prediction and outcome."""
    checkpoint_dir(spark)
    # One row per application, used for fitting and for scoring: computed once.
    feats = application_features(spark, root, early).withColumn(
        "split", F.when(F.pmod(F.xxhash64("application_id"), F.lit(100)) < test_share, "test").otherwise("train")
    ).checkpoint(eager=True)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats).withColumn(
        "label", F.col("selected").cast("double")
    )
    model = LogisticRegression(maxIter=20, regParam=0.001).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "application_id", "split", "early_interviews", "early_mean",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") > 0.5).alias("predicted"), "selected",
    )
