"""Structured Streaming jobs over tables that arrive as files in a landing folder.

Every job keeps its progress and state in a checkpoint folder, so it can be stopped
at any point and restarted without losing or double-counting a row.  Aggregating jobs
write each micro-batch's changed keys into a folder of its own, and :func:`read_latest` reads the
newest row of every key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpdesk import schema
from corpdesk.functions.grades import fine_score
from corpdesk.plans.selection import passes
from corpdesk.plans.views import MONEY_SUM, mean_amount

BATCH = "batch_id"


def read_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """The newest row of every key of an output written by batches; None if nothing was written yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    values = [c for c in rows.columns if c not in (*key, BATCH)]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("_newest"))
    return newest.select(*key, "_newest.*")


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Writes a batch's changed rows into the folder of its number, over what a failed attempt may have left there.

    So a replayed batch counts once.  An output belongs to one checkpoint: a new one starts again at batch 0
    and is refused an output that holds later batches.
    """
    if batch_id == 0:
        try:
            used = not batch.sparkSession.read.parquet(path).where(F.col(BATCH) > 0).isEmpty()
        except AnalysisException:
            used = False
        if used:
            raise ValueError(f"{path} holds the output of another checkpoint; a new one needs a folder of its own")
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def _trigger(writer, every: str | None):
    """Run until the landed files are processed (``every`` None), or continuously at an interval."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def _source(spark: SparkSession, table: str, landing: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema.SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _keyed(agg: DataFrame, output: str, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, output)
    )
    return _trigger(writer, every).start()


def ingest_sale_lines(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      files_per_batch: int = 1, every: str | None = None) -> StreamingQuery:
    """Append distinct sale lines to a Parquet table, exactly once.

    Seen rows live in the de-duplication state of the checkpoint, so a repeat arriving
    in a later batch, or after a restart, is dropped; the file sink commits each batch
    atomically through its own log.
    """
    lines = _source(spark, "sale_product", landing, files_per_batch).dropDuplicates()
    writer = lines.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def sales_by_site_day(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      files_per_batch: int = 1, every: str | None = None) -> StreamingQuery:
    """Sales and revenue per site and sale day, kept up to date in a keyed table.

    The state holds one entry per (site, day), which the calendar and the site catalogue
    bound, so a sale counts however late it arrives.
    """
    sales = _source(spark, "sales_history", landing, files_per_batch).where(
        F.col("site_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    daily = sales.groupBy("site_id", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("sales"), F.sum("total_amount").alias("revenue")
    )
    return _keyed(daily, output, checkpoint, every)


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll the per-day table up to (site_id, month)."""
    return daily.groupBy("site_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )


def salary_means(spark: SparkSession, landing: str, employee: DataFrame, output: str, checkpoint: str,
                 files_per_batch: int = 1, every: str | None = None) -> StreamingQuery:
    """Running sum and count of payments per existing employee; each transaction counts once."""
    pay = (
        _source(spark, "employee_salary", landing, files_per_batch)
        .dropDuplicates(["transaction_number"])
        .where(F.col("employee_id").isNotNull())
        .join(employee.select("employee_id").distinct(), "employee_id", "left_semi")
    )
    agg = pay.groupBy("employee_id").agg(F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n"))
    return _keyed(agg, output, checkpoint, every)


def salary_means_result(table: DataFrame) -> DataFrame:
    """(employee_id, avg_monthly_salary) from the running sums, rounded half up once."""
    return table.select("employee_id", mean_amount(2, 14).alias("avg_monthly_salary"))


def interview_selection(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        files_per_batch: int = 1, every: str | None = None) -> StreamingQuery:
    """Running interview count and fine-scale score totals per application."""
    iv = (
        _source(spark, "interview", landing, files_per_batch)
        .dropDuplicates(["interview_id"])
        .where(F.col("application_id").isNotNull())
        .select("application_id", fine_score("grade").cast("decimal(20,0)").alias("score"))
    )
    agg = iv.groupBy("application_id").agg(
        F.count("*").alias("interviews"), F.sum("score").alias("score_sum"), F.count("score").alias("scored")
    )
    return _keyed(agg, output, checkpoint, every)


def selection_result(table: DataFrame, min_avg=70, min_rounds: int = 5) -> DataFrame:
    """(application_id, interviews, mean_score, selected) from the running totals."""
    return table.select(
        "application_id", "interviews",
        F.when(F.col("scored") > 0, F.col("score_sum").cast("double") / F.col("scored")).alias("mean_score"),
        F.coalesce(passes(min_avg, min_rounds), F.lit(False)).alias("selected"),
    )
