"""Forecast, selection model and duplicate resolution: brute-force fits, held-out accuracy, known clusters."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from corpdesk import schema
from corpdesk.operators.entity_resolution import blocking_keys, contacts_of, described, person_duplicate_resolution
from corpdesk.plans.forecasting import demand_forecast
from corpdesk.plans.selection_model import selection_outcome_model
from corpdesk.sources.tables import Database
from tests.helpers import data_dir


def _month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 15)


def test_forecast_matches_least_squares_with_seasonal_index(spark, tmp_path):
    rng = np.random.default_rng(3)
    months = 40
    units = [int(20 + 0.5 * i + 6 * np.sin(i * np.pi / 6) + rng.integers(0, 3)) for i in range(months)]
    units[7] = 0
    products = spark.createDataFrame(
        [(1, "Cup", None, None, None, Decimal("1.00"), None), (2, "CUP", None, None, None, Decimal("1.00"), None)],
        schema.SCHEMAS["product"],
    )
    sales = spark.createDataFrame([(i, None, None, _month(i), None, None) for i in range(months)], schema.SCHEMAS["sales_history"])
    # Each month's units split over two spellings of one type, one month with no line at all.
    lines = spark.createDataFrame(
        [(i, 1 + i % 2, u, Decimal("1.00")) for i, u in enumerate(units) if u > 0], schema.SCHEMAS["sale_product"]
    )
    db = Database(spark, str(tmp_path), {"product": products, "sales_history": sales, "sale_product": lines})
    got = sorted((r.month, r.forecast_units, r.product_type) for r in demand_forecast(spark, db, horizon=3).collect())
    y = np.array(units, dtype=float)
    t = np.arange(float(months))
    slope, intercept = np.polyfit(t, y, 1)
    resid = y - (intercept + slope * t)
    cal = np.array([_month(i).month for i in range(months)])
    want = []
    for h in range(3):
        m = _month(months + h)
        want.append(max(0.0, intercept + slope * (months + h) + resid[cal == m.month].mean()))
    assert [g[2] for g in got] == ["CUP"] * 3
    assert [g[0] for g in got] == [dt.date(m.year, m.month, 1) for m in (_month(months + h) for h in range(3))]
    assert np.allclose([g[1] for g in got], want)


def test_selection_model_beats_majority_on_held_out_applications(spark):
    root = data_dir("sf0.01")
    out = selection_outcome_model(spark, Database(spark, root)).where(F.col("split") == "test").cache()
    stats = out.agg(
        F.avg((F.col("predicted") == F.col("selected")).cast("double")).alias("acc"),
        F.avg(F.col("selected").cast("double")).alias("pos"),
    ).first()
    assert stats.acc >= max(stats.pos, 1 - stats.pos)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        out.withColumn("label", F.col("selected").cast("double"))
    )
    assert auc > 0.75


def test_duplicate_resolution_links_variants(spark, tmp_path):
    # Person rows made up for the test: humans under several spellings, and strangers who share an email or a name.
    rows = [
        (1, "Ann Lee", None, None, None, None, "1 Elm St", None, None, None, "02134", "ann@x.test", ["555-0101"]),
        (2, "  ANN   lee ", None, None, None, None, " 1 ELM St", None, None, None, "02134-1111", None, None),
        (3, "ann lee", None, None, None, None, None, None, None, None, None, " ANN@X.test ", []),
        (4, "Bob Stone", None, None, None, None, None, None, None, None, "99999", "bob@x.test", ["(617) 555-0199"]),
        (5, "Bob Stone", None, None, None, None, None, None, None, None, "11111", None, ["617.555.0199"]),
        (6, "Cy Young", None, None, None, None, None, None, None, None, "N/A", "n/a", [""]),
        (7, None, None, None, None, None, None, None, None, None, None, None, None),
        (8, "José Díaz", None, None, None, None, None, None, None, None, None, None, ["+1 415 555 0142"]),
        (9, "Jose Diaz", None, None, None, None, None, None, None, None, None, None, ["4155550142"]),
        (10, "Jose Dias", None, None, None, None, None, None, None, None, None, None, ["415-555-0142"]),
        (11, "Jose Diaz", None, None, None, None, None, None, None, None, None, None, ["212-555-0142"]),
        (12, "Eve Moss", None, None, None, None, None, None, None, None, None, "ann@x.test", None),
    ]
    person = spark.createDataFrame(rows, schema.SCHEMAS["person"])
    db = Database(spark, str(tmp_path), {"person": person})
    got = {r.person_id: (r.cluster_id, r.cluster_size) for r in person_duplicate_resolution(spark, db).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1),
                   8: (8, 3), 9: (8, 3), 10: (8, 3), 11: (11, 1), 12: (12, 1)}


@pytest.mark.parametrize("one, other, together", [
    # (name, email, phone, postcode) of two persons made up for the test.
    (("Anna Miller", "anna@x.test", "555-0100", "10001"), ("Anna Schmidt", "anna@x.test", "555-0100", "10001"), True),
    (("Katherine Jones", "kj@x.test", None, None), ("Catherine Jones", "kj@x.test", None, None), True),
    (("Robert Brown", "rb@x.test", "555-0101", None), ("Robert J. Brown", "RB@x.test", "5550101", None), True),
    (("John Smith", "john@x.test", "555-0102", "10001"), ("John Smith", "js@y.test", "555-0103", "10001"), False),
    (("Miller, Anna", None, "555-0104", None), ("anna miller", None, "555 0104", None), True),
    (("Anna Miller", "office@x.test", None, "10001"), ("Karl Schmidt", "office@x.test", None, "10001"), False),
])
def test_two_strong_pieces_of_evidence_link_persons(spark, one, other, together):
    rows = [(i, name, *[None] * 8, postcode, email, [phone]) for i, (name, email, phone, postcode) in enumerate((one, other))]
    db = Database(spark, "", {"person": spark.createDataFrame(rows, schema.SCHEMAS["person"])})
    assert {r.cluster_size for r in person_duplicate_resolution(spark, db).collect()} == {2 if together else 1}


def test_crowded_contacts_give_the_same_clusters_as_pairs(spark):
    # Persons made up for the test: names one or two edits apart, turned round, missing or of one letter, at a few phones and emails.
    names = ["ann lee", "lee ann", "anne lee", "ann leo", "anna leo", "bob", "bo", "a", "b", "", None, "an lee", "nan lee", "J. R.", "lee an"]
    rows = [(i, names[i * 7 % 15], *[None] * 9, f"m{i % 11}@x.test" if i % 3 else None, [f"555-010{i % 8}", f"(555) 010{i % 5}"]) for i in range(60)]
    db = Database(spark, "", {"person": spark.createDataFrame(rows + rows[:9], schema.SCHEMAS["person"])})
    by_pairs, by_keys, mixed = (sorted(person_duplicate_resolution(spark, db, most).collect()) for most in (1_000, 1, 9))
    assert by_pairs == by_keys == mixed and len({r.cluster_id for r in by_pairs}) > 1


def test_strangers_at_one_phone_are_not_spelled_out(spark):
    # Persons made up for the test.
    rows = [(i, name, *[None] * 10, ["555-0100"]) for i, name in enumerate(("Anna Miller", "Karl Schmidt"))]
    people = described(spark.createDataFrame(rows, schema.SCHEMAS["person"]))
    assert blocking_keys(people, contacts_of(people), 64).count() == 0


def test_salary_outliers_flags_inflated_payments(spark, tmp_path):
    from corpdesk.plans.analytics import salary_outliers

    d = dt.date(2020, 1, 31)
    # Payments made up for the test: one amount keyed a hundred times too large, one reversal.
    rows = [(i, 1, d, Decimal("3000.00")) for i in range(1, 8)] + [(8, 1, d, Decimal("300000.00")),
                                                                   (9, 1, d, Decimal("-3000.00")),
                                                                   (10, 2, d, Decimal("100.00")), (11, 2, d, Decimal("10000.00"))]
    sal = spark.createDataFrame(rows, schema.SCHEMAS["employee_salary"])
    db = Database(spark, str(tmp_path), {"employee_salary": sal})
    got = sorted((r.transaction_number, r.employee_median) for r in salary_outliers(spark, db).collect())
    assert got == [(8, Decimal("3000.00")), (11, Decimal("100.00"))]
