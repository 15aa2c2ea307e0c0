"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.session import work_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where("b > a").join(_smallest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    linked = edges.join(_smallest_neighbour(edges), "a")
    # Both links come out of one pass over the joined rows; the smallest neighbour's link to itself is dropped.
    links = F.explode(F.array(F.struct(F.col("a"), F.col("_m").alias("b")), F.struct(F.col("b").alias("a"), F.col("_m").alias("b"))))
    return linked.select(links.alias("e")).select("e.a", "e.b").where("a <> b").dropDuplicates()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge to another node; component is its smallest node.

    Alternates the large-star and small-star contractions, which end after a number of
    rounds that grows with the logarithm of the graph, not with its longest path.  Each
    round's edges are a written table in the shared work folder, so a lost executor
    never repeats earlier rounds.  Edges with a null end, and loops, are ignored.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def written(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        df.write.parquet(path)
        saved = spark.read.schema(df.schema).parquet(path)
        return saved, tuple(saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    named = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    pairs = named.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = written(pairs.dropDuplicates(), 0)
    step = 0
    while state[0]:
        step += 1
        current, new_state = written(_small_star(_large_star(current)), step)
        if new_state == state:
            break
        state = new_state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").dropDuplicates())
