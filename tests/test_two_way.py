"""Two-way effects against a dense least-squares solution, on scores made up for the tests."""

import numpy as np
import pytest

from corpdesk import schema
from corpdesk.operators.two_way import two_way_effects
from corpdesk.plans.hiring import panel_adjusted_scores
from corpdesk.sources.tables import Database


def solved(seen):
    """{row: (mean, effect)} by a dense solution whose column effects average 0 in every group."""
    rows, columns = sorted({a for a, _, _ in seen}), sorted({b for _, b, _ in seen})
    group = {("b", b): b for b in columns} | {("a", a): None for a in rows}
    for _ in range(len(rows) + len(columns)):
        for a, b, _ in seen:
            least = min(x for x in (group["a", a], group["b", b]) if x is not None)
            group["a", a] = group["b", b] = least
    design = np.zeros((len(seen), len(rows) + len(columns)))
    for i, (a, b, _) in enumerate(seen):
        design[i, rows.index(a)] = design[i, len(rows) + columns.index(b)] = 1
    effects = np.linalg.lstsq(design, np.array([v for _, _, v in seen], float), rcond=None)[0]
    own = dict(zip(columns, effects[len(rows):]))
    middle = {g: np.mean([own[b] for b in columns if group["b", b] == g]) for g in set(group.values())}
    return {a: (np.mean([v for x, _, v in seen if x == a]), effects[i] + middle[group["a", a]]) for i, a in enumerate(rows)}


def told(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def same(found, wanted):
    assert found.keys() == wanted.keys()
    for key, pair in wanted.items():
        assert found[key] == pytest.approx(pair, abs=1e-3), key


def test_effects_equal_a_dense_solution(spark):
    """A crowd around one busy column, a long chain, a column alone, and repeated values."""
    rng = np.random.default_rng(4)
    seen = [(a, 100 if rng.random() < 0.4 else int(rng.integers(101, 115)), int(rng.integers(0, 100))) for a in range(40) for _ in range(3)]
    seen += [(50 + i, 200 + i + step, int(rng.integers(0, 100))) for i in range(25) for step in (0, 1)]
    seen += [(90, 300, 70), (91, 300, 40), (91, 300, 40), (92, 301, -5)]
    values = spark.createDataFrame(seen + [(None, 100, 5), (93, None, 5), (94, 100, None)], "a long, b long, mean long").repartition(5)
    found = told(two_way_effects(values, "a", "b", "mean"))
    same(found, solved(seen))
    assert all(found[a][0] == found[a][1] for a in (90, 91, 92))
    assert told(two_way_effects(values.limit(0), "a", "b", "mean")) == {}


def test_a_strict_interviewer_costs_no_points(spark):
    """Interviewer 2 gives 20 points less than interviewer 1; application 3 met only the strict one."""
    rows = [(1, 1, "90", None, [1]), (2, 1, "70", None, [2]), (3, 2, "A", None, [1, 1, None]), (4, 2, "70", None, [2]), (4, 2, "70", None, [2]),
            (5, 3, "c", None, [2]), (6, 4, "88", None, [9]), (7, 5, None, None, [1]), (8, None, "A", None, [1]), (9, 6, "A", None, []), (10, 7, "A", None, None)]
    db = Database(spark, "", {"interview": spark.createDataFrame(rows, schema.SCHEMAS["interview"])})
    found = panel_adjusted_scores(spark, db)
    assert found.columns == ["application_id", "mean_score", "adjusted_score"]
    same(told(found), {1: (80, 80), 2: (80, 80), 3: (70, 80), 4: (88, 88)})
