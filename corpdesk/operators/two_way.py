"""Least-squares effects of two factors at once, such as the application and the interviewer behind a score.

Every value is explained as the sum of an effect of its row factor and one of its column factor.
Given the column effects, each row effect is a plain mean, so only the column effects are
searched for, by conjugate gradients.  A step is two joins and two partial aggregations over
the distinct factor pairs; the driver sees four sums per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.operators.components import connected_components
from corpdesk.session import work_dir


def _search(shared: DataFrame, folder: str, tolerance: float, rounds: int) -> DataFrame:
    """(column, effect) of the columns that meet others in a row, up to a constant per group.

    Each step's state is a written table, so a lost executor never repeats earlier steps.
    """
    spark = shared.sparkSession
    state = shared.groupBy("column").agg(
        F.sum("n").alias("weight"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest"),
        F.sum(F.col("n") * (1 - F.col("share"))).alias("scale"),
    ).select("column", "weight", "scale", F.lit(0.0).alias("effect"), "rest", (F.col("rest") / F.col("scale")).alias("way"))
    first = None
    for step in range(rounds):
        path = f"{folder}/step-{step}"
        moved = shared.join(state.select("column", "way"), "column").groupBy("row").agg(F.sum(F.col("share") * F.col("way")).alias("moved"))
        pulled = shared.join(moved, "row").groupBy("column").agg(F.sum(F.col("n") * F.col("moved")).alias("pulled"))
        state.join(pulled, "column").withColumn("bend", F.col("weight") * F.col("way") - F.col("pulled")).drop("pulled").write.parquet(path)
        saved = spark.read.parquet(path)
        along, left, cross, square = saved.agg(
            F.sum(F.col("way") * F.col("bend")), F.sum(F.col("rest") ** 2 / F.col("scale")),
            F.sum(F.col("rest") * F.col("bend") / F.col("scale")), F.sum(F.col("bend") ** 2 / F.col("scale")),
        ).first()
        first = left if first is None else first
        # The second bound is what double precision can reach for very large values.
        if not left or left <= max(tolerance**2, 1e-26 * first) or along <= 0:
            return saved.select("column", "effect")
        length = left / along
        turn = max(left - 2 * length * cross + length**2 * square, 0.0) / left
        rest = F.col("rest") - F.lit(length) * F.col("bend")
        state = saved.select("column", "weight", "scale", (F.col("effect") + F.lit(length) * F.col("way")).alias("effect"),
                             rest.alias("rest"), (rest / F.col("scale") + F.lit(turn) * F.col("way")).alias("way"))
    raise RuntimeError(f"effects did not settle within {rounds} steps")


def two_way_effects(values: DataFrame, row: str, column: str, value: str, tolerance: float = 1e-6, rounds: int = 1_000) -> DataFrame:
    """(row, mean, effect) per value of ``row``: the mean of its values, and its effect with those of ``column`` taken out.

    Rows and columns that are linked by values, directly or through others, form a group; the
    column effects of a group average 0.  Where a group has one column, mean and effect are
    equal.  Repeated values count each time, rows with a null in any of the three columns not at all.
    """
    spark = values.sparkSession
    folder = work_dir(spark, "two-way-effects")
    known = values.select(F.col(row).alias("row"), F.col(column).alias("column"), F.col(value).cast("double").alias("value")).dropna()
    known.groupBy("row", "column").agg(F.count("*").cast("double").alias("n"), F.sum("value").alias("total")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    # A row with a single column says nothing about how columns differ.
    wide = cells.groupBy("row").agg(
        F.sum("n").alias("size"), F.sum("total").alias("sum"), F.min("column").alias("least"), F.max("column").alias("most")
    ).where("least < most")
    cells.join(wide, "row").select("row", "column", "n", "total", (F.col("n") / F.col("size")).alias("share"),
                                   (F.col("sum") / F.col("size")).alias("mean"), "least").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    found = _search(shared, folder, tolerance, rounds)

    grouped = found.join(connected_components(shared, "column", "least"), F.col("column") == F.col("node"))
    middle = grouped.groupBy("component").agg(F.avg("effect").alias("middle"))
    centred = grouped.join(middle, "component").select("column", (F.col("effect") - F.col("middle")).alias("effect"))
    taken = F.sum(F.col("n") * F.coalesce("effect", F.lit(0.0)))
    return cells.join(centred, "column", "left").groupBy("row").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), ((F.sum("total") - taken) / F.sum("n")).alias("effect")
    ).select(F.col("row").alias(row), "mean", "effect")
