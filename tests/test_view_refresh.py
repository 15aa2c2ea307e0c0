"""Views refreshed from changes equal views computed anew, after random edits of a small made-up company."""

import random
from decimal import Decimal

from corpdesk import schema
from corpdesk.plans.view_refresh import LEDGERS, read_views, refresh_views, write_views
from corpdesk.plans.views import VIEWS
from corpdesk.sources.tables import Database
from tests.helpers import assert_same_rows

TABLES = sorted({ledger.table for ledger in LEDGERS.values()})


def random_row(chance, table, key):
    few = [None, 1, 2, 3, 4]
    money = [None, Decimal("1.50"), Decimal("-2.00"), Decimal("9.99")]
    return {
        "employee_salary": lambda: (key, chance.choice(few), None, chance.choice(money)),
        "employee": lambda: (key, None, None, None, None, None),
        "interview": lambda: (key, chance.choice(few), chance.choice([None, "a", "Á+", "A", "B", "7"]), None, None),
        "job_application": lambda: (key, None, None, None),
        "sale_product": lambda: (key, chance.choice([1, 2, 3, 4]), chance.choice([None, 2, -1]), None),
        "product": lambda: (key, chance.choice([None, "Cup", "cup", "Hat"]), None, None, None, None,
                            chance.choice([None, [], [(chance.choice(few), chance.choice([None, 2])) for _ in range(3)]])),
        "component": lambda: (key, None, chance.choice(money), None, None),
    }[table]()


def computed_anew(spark, rows):
    db = Database(spark, "", {t: spark.createDataFrame(list(own.values()), schema.SCHEMAS[t]) for t, own in rows.items()})
    found = [(name, *r) for name, (_, view) in VIEWS.items() for r in view(spark, db).collect()]
    return db, [(name, None if item is None else str(item), value) for name, item, value in found]


def test_random_edits(spark, tmp_path):
    chance, out = random.Random(6), str(tmp_path / "views")
    rows = {t: {key: random_row(chance, t, key) for key in range(1, 5)} for t in TABLES}
    db, expected = computed_anew(spark, rows)
    assert_same_rows(write_views(spark, db, out).collect(), expected)
    for _ in range(3):
        changes = {}
        for table in TABLES:
            signed = []
            for key in chance.sample(range(1, 8), 3):
                if key in rows[table]:
                    signed.append((*rows[table].pop(key), -1))
                if chance.random() < 0.6:
                    rows[table][key] = random_row(chance, table, key)
                    signed.append((*rows[table][key], 1))
            chance.shuffle(signed)
            kinds = schema.SCHEMAS[table].simpleString()[:-1] + ",_sign:int>"
            changes[table] = spark.createDataFrame(signed, kinds)
        assert_same_rows(refresh_views(spark, changes, out).collect(), computed_anew(spark, rows)[1])
    before = read_views(spark, out).collect()
    assert_same_rows(refresh_views(spark, {}, out).collect(), [tuple(r) for r in before])
