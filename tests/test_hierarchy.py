"""Supervision chains and subtree sizes against a brute-force walk of small made-up hierarchies."""

import random

import pytest

from corpdesk.operators.hierarchy import _cut, _cycle_nodes, _descendants, _edges, _resolve_chains, chains_of, subtree_sizes_of

SCHEMA = "employee_id bigint, person_id bigint, start_date date, end_date date, supervised_by bigint, " \
         "departments array<struct<department_id:bigint,start_date:date,end_date:date>>"


def walk(sup: dict, e):
    seen, cur, chain = {e}, e, []
    while True:
        nxt = sup.get(cur)
        if nxt is None or nxt not in sup:
            return cur, len(chain), chain
        if nxt in seen:
            return None, None, chain + [nxt]
        chain.append(nxt)
        seen.add(nxt)
        cur = nxt


def brute(sup: dict):
    chains, reaches = {}, {e: set() for e in sup}
    for e in sup:
        top, depth, path = walk(sup, e)
        chains[e] = (top, depth)
        for v in path:
            if v != e:
                reaches[v].add(e)
    direct = {e: sum(1 for u, s in sup.items() if s == e and u != e) for e in sup}
    return chains, {e: (direct[e], len(reaches[e])) for e in sup}


def make(spark, sup: dict):
    return spark.createDataFrame([(e, None, None, None, s, None) for e, s in sup.items()], SCHEMA)


def cases():
    yield {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9}
    # A self-supervised employee with reports, a two-cycle with a tail, a dangling supervisor.
    yield {1: None, 2: 1, 3: 3, 4: 3, 5: 4, 6: 7, 7: 6, 8: 6, 9: 8, 10: 999, 11: 10, 12: None}
    rnd = random.Random(7)
    sup = {i: (rnd.randrange(1, i) if i > 1 and rnd.random() > 0.05 else None) for i in range(1, 200)}
    sup[150], sup[151], sup[152] = 152, 150, 151
    sup[60] = 60
    yield sup
    yield {i: i - 1 if i > 1 else None for i in range(1, 70)}


@pytest.mark.parametrize("sup", list(cases()))
def test_against_brute_force(spark, sup):
    emp = make(spark, sup)
    want_chain, want_size = brute(sup)
    got_chain = {r.employee_id: (r.top_id, r.depth) for r in chains_of(emp).collect()}
    assert got_chain == want_chain
    got_size = {r.employee_id: (r.direct_reports, r.all_reports) for r in subtree_sizes_of(emp).collect()}
    assert got_size == want_size


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [(chains_of, "supervision_chain"), (subtree_sizes_of, "supervision_subtree_size")])
def test_matches_recursive_sql(spark, folder, fn, sql):
    from corpdesk import sqltext
    from corpdesk.sources.tables import Database
    from tests.helpers import assert_same_rows, data_dir, duck_rows

    root = data_dir(folder)
    got = fn(Database(spark, root).table("employee")).collect()
    assert_same_rows(got, duck_rows(root, sqltext.load("corpdesk.operators", sql)), f"{sql} on {folder}")


def test_planning_does_not_slow_down_with_rounds(spark):
    edges = _edges(make(spark, {i: i % 300 + 1 for i in range(1, 301)}))  # a single ring, which takes nine rounds
    found = _cycle_nodes(edges, *_resolve_chains(edges))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40
    assert found.where("cycle_id = 1").count() == 300


def test_planning_of_descendant_counts_does_not_slow_down_with_depth(spark):
    found = _descendants(_cut(_edges(make(spark, {i: i - 1 if i > 1 else None for i in range(1, 301)}))))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 60
    assert {r.employee_id: r.below for r in found.collect()} == {i: 300 - i for i in range(1, 301)}
