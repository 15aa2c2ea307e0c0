"""Approximate aggregates stay within their stated error of the exact answers."""

import math

import pytest

from corpdesk.operators import approx
from corpdesk.sources.tables import Database
from tests.helpers import data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers(spark, folder):
    root = data_dir(folder)
    got = {r.product_id: r.customers for r in approx.approx_distinct_customers_per_product(spark, Database(spark, root)).collect()}
    exact = dict(duck_rows(root, """
        SELECT sp.product_id, count(DISTINCT sh.customer_id) FROM sale_product sp
        JOIN sales_history sh ON sh.sale_id = sp.sale_id GROUP BY sp.product_id"""))
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= (2 if n < 40 else 0.05 * n), (p, n, got[p])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_percentiles(spark, folder):
    root = data_dir(folder)
    got = {r.department_id: r for r in approx.approx_salary_percentiles(spark, Database(spark, root)).collect()}
    rows = duck_rows(root, """
        WITH pay AS (SELECT DISTINCT * FROM employee_salary WHERE amount IS NOT NULL),
        held AS (SELECT DISTINCT employee_id, x.department_id AS department_id
                 FROM (SELECT employee_id, unnest(departments) AS x FROM employee) WHERE x.department_id IS NOT NULL)
        SELECT h.department_id, list(p.amount ORDER BY p.amount) FROM pay p JOIN held h USING (employee_id)
        GROUP BY h.department_id""")
    assert set(got) == {d for d, _ in rows}
    for dept, amounts in rows:
        n = len(amounts)
        assert got[dept].payments == n
        for q, value in ((0.5, got[dept].p50), (0.9, got[dept].p90)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - want) for r in ranks) <= 0.01 * n, (dept, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products(spark, folder):
    root = data_dir(folder)
    got = {r.product_id: r.lines for r in approx.approx_top_products(spark, Database(spark, root)).collect()}
    counts = dict(duck_rows(root, "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM sale_product) GROUP BY 1"))
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.011 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n
