"""Demand forecast: units per product type group and month, projected a few months ahead.

Sale lines are reduced per (product, month), then per (type group, month).  Each type
gets an additive model fitted on all months since the first sale, missing months counting
as zero: a least-squares linear trend from five grouped sums, plus a calendar-month
seasonal index from the mean residual.  Everything runs as grouped aggregates and
joins; the month grid of a type is one exploded sequence per type, not a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdesk.functions.text import folded
from corpdesk.session import checkpoint_dir
from corpdesk.sources.tables import as_database


def monthly_units_by_type(spark: SparkSession, root) -> DataFrame:
    """(group, product_type, month, units) from distinct lines of known products and dated sales.

    ``group`` is a non-null integer id of the type group (the null type included), so
    later joins are plain integer equi-joins.
    """
    db = as_database(spark, root)
    lines = db.distinct("sale_product").select("sale_id", "product_id", "quantity")
    sales = db.table("sales_history").where(F.col("sale_date").isNotNull()).select(
        "sale_id", F.trunc("sale_date", "month").alias("month")
    )
    per_product = lines.join(sales, "sale_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    products = db.table("product").select("product_id", "product_type", folded("product_type").alias("type_key"))
    by_type = per_product.join(products, "product_id").groupBy("type_key", "month").agg(
        F.min("product_type").alias("label"), F.sum("units").cast("double").alias("units")
    )
    labelled = by_type.withColumn("product_type", F.min("label").over(Window.partitionBy("type_key")))
    return labelled.select(F.xxhash64("product_type").alias("group"), "product_type", "month", "units")


def _months(start, count: int, col: str):
    """``count`` consecutive month starts from ``start``, exploded into ``col`` with index ``t``."""
    return F.posexplode(F.sequence(start, F.add_months(start, count - 1), F.expr("interval 1 month"))).alias("t", col)


def demand_forecast(spark: SparkSession, root, horizon: int = 3) -> DataFrame:
    """Forecast units per product type group for the ``horizon`` months after the last sale month.

    The monthly table (types by months) is small and used several times, so it is
    checkpointed once to the shared checkpoint folder.
    """
    checkpoint_dir(spark)
    monthly = monthly_units_by_type(spark, root).checkpoint(eager=True)
    first, last, window = monthly.agg(
        F.min("month"), F.max("month"), (F.months_between(F.max("month"), F.min("month")) + 1).cast("int")
    ).first()
    if window is None:
        return spark.createDataFrame([], "product_type string, month date, forecast_units double, fitted_months int")
    first, last = F.lit(first), F.lit(last)
    types = monthly.select("group", "product_type").distinct()
    grid = types.select("group", _months(first, window, "month"))
    history = grid.join(monthly.select("group", "month", "units"), ["group", "month"], "left").select(
        "group", "month", F.col("t").cast("double").alias("t"), F.coalesce("units", F.lit(0.0)).alias("y")
    )
    sums = history.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.select("group", slope.alias("slope"), "n", "st", "sy").select(
        "group", "slope", ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept")
    )
    season = history.join(fit, "group").groupBy("group", F.month("month").alias("cal")).agg(
        F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("seasonal")
    )
    future = types.select("group", "product_type", _months(F.add_months(last, 1), horizon, "month")).select(
        "group", "product_type", "month", (F.col("t") + F.lit(window)).alias("t"), F.month("month").alias("cal")
    )
    pred = future.join(fit, "group").join(season, ["group", "cal"], "left")
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("seasonal", F.lit(0.0))
    return pred.select(
        "product_type", "month", F.greatest(value, F.lit(0.0)).alias("forecast_units"),
        F.lit(window).alias("fitted_months"),
    )
