"""What customers buy together, and what to suggest to them because of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.operators.pairs import pair_counts
from corpdesk.operators.windows import top_k_per_group
from corpdesk.sources.tables import Database, as_database


def product_pairs(db: Database) -> DataFrame:
    """(product_a, product_b, sales, sales_a, sales_b): sales that hold both products, and each of them."""
    lines = db.table("sale_product").select("sale_id", "product_id")
    held = lines.dropna().dropDuplicates().groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = pair_counts(lines, "sale_id", "product_id")
    return pairs.join(held.select(F.col("product_id").alias("a"), F.col("n").alias("sales_a")), "a").join(
        held.select(F.col("product_id").alias("b"), F.col("n").alias("sales_b")), "b"
    ).select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("sales"), "sales_a", "sales_b")


def products_bought_together(spark: SparkSession, root) -> DataFrame:
    """Pairs of products of one sale: how many sales hold both, and how many times the number expected by chance that is."""
    db = as_database(spark, root)
    everything = db.table("sale_product").agg(F.count_distinct("sale_id")).scalar()
    lift = F.col("sales").cast("double") * everything / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return product_pairs(db).select("product_a", "product_b", "sales", lift.alias("lift"))


def best_products(bought: list[np.ndarray], alike: pd.DataFrame, k: int) -> pd.DataFrame:
    """(row, rank, product_id, score): for each set of products the ``k`` others that score highest, ties to the smaller id.

    ``alike`` lists (bought, product_id, likeness) sorted by ``bought``.
    """
    row, product = np.repeat(np.arange(len(bought)), [len(x) for x in bought]), np.concatenate(bought)
    known = alike["bought"].to_numpy()
    start = np.searchsorted(known, product, "left")
    count = np.searchsorted(known, product, "right") - start
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    ids, place = np.unique(alike["product_id"].to_numpy(), return_inverse=True)
    pairs, which = np.unique(np.repeat(row, count) * len(ids) + place[at], return_inverse=True)
    # Rounding keeps the order free of the sum's own order.
    score = np.round(np.bincount(which, alike["likeness"].to_numpy()[at], len(pairs)), 9)
    sold = np.isin(product, ids)
    fresh = ~np.isin(pairs, row[sold] * len(ids) + np.searchsorted(ids, product[sold]))
    pairs, score = pairs[fresh], score[fresh]
    order = np.lexsort((pairs, -score, pairs // max(len(ids), 1)))
    row, product, score = pairs[order] // max(len(ids), 1), ids[pairs[order] % max(len(ids), 1)], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row, "left") + 1
    return pd.DataFrame({"row": row, "rank": rank, "product_id": product, "score": score})[rank <= k]


def product_recommendations(spark: SparkSession, root, k: int = 10, neighbours: int = 30) -> DataFrame:
    """(customer_id, rank, product_id, score): up to ``k`` products for each customer that they have not bought.

    Two products are alike by how often they share a sale, set against how often each is sold (their cosine), and each
    product passes its likeness on to the ``neighbours`` most alike.  A product's score for a customer is the sum over what
    they bought.  Only products of the catalogue are suggested; ties go to the smaller id.
    Customers whose purchases were never sold with anything else get no suggestion.
    """
    db = as_database(spark, root)
    pairs = product_pairs(db).withColumn("likeness", F.col("sales") / F.sqrt(F.col("sales_a").cast("double") * F.col("sales_b")))
    both = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), "likeness").unionByName(
        pairs.select(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id"), "likeness")
    ).join(db.table("product").select("product_id"), "product_id", "left_semi")
    alike = top_k_per_group(both, "bought", "likeness", neighbours, salt_on="product_id", out="_rank").drop("_rank")

    # At most the catalogue's products with their neighbours, however many customers and sales there are.
    passed_on = alike.select("bought", "product_id", "likeness").toArrow().to_pandas().sort_values(["bought", "product_id"])

    def suggested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1_000):
                part = frame.iloc[start:start + 1_000]
                best = best_products(part["bought"].tolist(), passed_on, k)
                yield best.assign(customer_id=part["customer_id"].to_numpy()[best["row"]]).drop(columns="row")

    # Candidates are scored customer by customer and never stored: they are many times the purchases.
    sales = db.table("sales_history").select("sale_id", "customer_id").dropna()
    owned = db.table("sale_product").select("sale_id", "product_id").dropna().join(sales, "sale_id").groupBy("customer_id").agg(
        F.collect_set("product_id").alias("bought")
    )
    return owned.mapInPandas(suggested, "customer_id long, rank int, product_id long, score double")
