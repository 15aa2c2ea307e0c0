"""Products bought together against counting all pairs, and recommendations against held-out purchases."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from corpdesk.operators.pairs import pair_counts
from corpdesk.plans import baskets
from corpdesk.sources.tables import Database
from tests.helpers import data_dir


def test_pairs_of_large_and_small_groups(spark):
    groups = {1: range(700), 2: [5, 9, 2], 3: [5, 9], 4: [5], 5: range(300, 560)}
    rows = [(g, i) for g, items in groups.items() for i in items] + [(2, 5), (None, 1), (2, None)]
    expected = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    told = pair_counts(spark.createDataFrame(rows, "basket long, thing long"), "basket", "thing", most=100).collect()
    assert {(r.a, r.b): r.together for r in told} == expected and len(told) == len(expected)


def test_a_sale_of_five_thousand_products(spark):
    lines = spark.range(5_000).select(F.lit(1).alias("sale_id"), F.col("id").alias("product_id")).unionByName(
        spark.createDataFrame([(2, 0), (2, 1), (3, 1)], "sale_id long, product_id long"))
    pairs = baskets.products_bought_together(spark, Database(spark, "", {"sale_product": lines}))
    n, most = pairs.agg(F.count("*"), F.max("sales")).first()
    assert (n, most) == (5_000 * 4_999 // 2, 2)
    first = pairs.where("product_a = 0 and product_b = 1").first()
    assert first.sales == 2 and first.lift == 2 * 3 / (2 * 3)


def test_recommendations_beat_the_bestsellers(spark):
    db = Database(spark, data_dir("sf0.01"))
    sales = db.table("sales_history").where("customer_id > 1").select("sale_id", "customer_id")
    lines = db.distinct("sale_product")
    held_out = F.pmod(F.xxhash64("sale_id", "product_id"), F.lit(5)) == 0
    known = lines.where(~held_out).join(sales, "sale_id").select("customer_id", "product_id").distinct()
    wanted = lines.where(held_out).join(sales, "sale_id").select("customer_id", "product_id").distinct().join(
        known, ["customer_id", "product_id"], "left_anti").cache()
    told = baskets.product_recommendations(spark, db.with_table("sale_product", lines.where(~held_out))).cache()
    assert told.where("rank > 10").count() == 0 and told.join(known, ["customer_id", "product_id"]).count() == 0
    hits = told.join(wanted, ["customer_id", "product_id"]).count()
    best = known.groupBy("product_id").count().orderBy(F.desc("count")).limit(11).select("product_id")
    by_bestsellers = wanted.join(best, "product_id").count()  # up to 11 guesses each, as the first is mostly bought already
    assert hits > 2 * by_bestsellers, (hits, by_bestsellers, wanted.count())


def test_recommendations_against_scoring_every_product_without_shuffling_candidates(spark):
    rnd = random.Random(3)
    sales = [(s, rnd.randrange(40)) for s in range(150)] + [(150, None), (0, 1)]
    lines = [(s, p) for s in range(151) for p in rnd.sample(range(30), rnd.randrange(1, 5))] + [(0, None), (3, 7), (3, 7)]
    db = Database(spark, "", {
        "sales_history": spark.createDataFrame(sales, "sale_id long, customer_id long"),
        "sale_product": spark.createDataFrame(lines, "sale_id long, product_id long"),
        "product": spark.range(25).withColumnRenamed("id", "product_id"),
    })
    held, owned, expected = defaultdict(set), defaultdict(set), {}
    for sale, product in lines:
        if product is not None:
            held[product].add(sale)
            for _, customer in (x for x in sales if x[0] == sale and x[1] is not None):
                owned[customer].add(product)
    together = {(a, b): len(held[a] & held[b]) / (len(held[a]) * len(held[b])) ** 0.5 for a in held for b in held if a != b}
    for customer, bought in owned.items():
        scores = {p: round(sum(together.get((b, p), 0) for b in bought), 9) for p in range(25) if p in held and p not in bought}
        best = sorted((-score, p) for p, score in scores.items() if score)[:4]
        expected |= {(customer, rank): (p, -score) for rank, (score, p) in enumerate(best, 1)}
    told = baskets.product_recommendations(spark, db, k=4)
    plan = told._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "hashpartitioning(customer_id" in x and "product_id" in x.split("hashpartitioning(")[1].split(")")[0]]
    rows = {(r.customer_id, r.rank): (r.product_id, r.score) for r in told.collect()}
    assert rows.keys() == expected.keys()
    assert all(rows[x][0] == expected[x][0] and abs(rows[x][1] - expected[x][1]) < 2e-9 for x in expected)
