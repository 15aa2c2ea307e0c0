"""Counting which items occur together, in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(members: DataFrame, group: str, item: str, most: int = 256) -> DataFrame:
    """(a, b, together): for each pair of items with a < b, the number of groups that hold both.

    Repeated members count once; null groups and items are left out.  A group of at most ``most``
    items lists its pairs from one sorted array.  A larger one is cut into blocks by a hash of
    the item, and each pair of blocks meets under a key of its own, so its pairs are
    found by as many tasks as it has pairs of blocks.
    """
    distinct = members.select(F.col(group).alias("_group"), F.col(item).alias("_item")).dropna().dropDuplicates()
    sizes = distinct.groupBy("_group").agg(F.count("*").alias("_size")).where("_size > 1")
    sized = distinct.join(sizes, "_group")

    small = sized.where(F.col("_size") <= most).groupBy("_group").agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    listed = small.select("_items", F.posexplode("_items").alias("_at", "a")).select(
        "a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("b")
    )

    blocks = F.ceil(F.col("_size") / most).cast("int")
    cut = sized.where(F.col("_size") > most).withColumn("_block", F.pmod(F.xxhash64("_item"), blocks).cast("int"))
    met = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "_group", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"), "_block", "_item"
    )
    # Rows of one block meet under the key of that block with itself, so each pair meets once.
    wanted = (F.col("x._item") < F.col("y._item")) & ((F.col("x._low") == F.col("x._high")) | (F.col("x._block") != F.col("y._block")))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("_group", "_low", "_high")]
    large = met.alias("x").join(met.alias("y"), [*same, wanted]).select(F.col("x._item").alias("a"), F.col("y._item").alias("b"))
    return listed.unionByName(large).groupBy("a", "b").agg(F.count("*").alias("together"))
