"""Operators on pairs of rows against comparing all pairs, on rows made up for the tests."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpdesk.llm.lattice import STEPS, nearest_points
from corpdesk.llm.near_duplicates import Join, connected, near_duplicate_documents, word_hashes
from corpdesk.llm.nearest import nearest_neighbours
from corpdesk.llm.vector_dedup import Lattice, compare, meeting_cells, near_duplicate_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    """A crowd of near copies, equal vectors, a chain, strangers, and rows that take no part."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=16)
    rows = [base + rng.normal(0, 0.08, 16) for _ in range(60)] + [rng.normal(size=16) * 3 for _ in range(120)] + [base] * 5
    data = [(i, [float(x) for x in row]) for i, row in enumerate(rows)]
    data += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (None, [1.0] * 16), data[0], data[0]]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("id", F.lit(1)).repartition(3)


def usable(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id is not None and r.vec_id < 900}
    return np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)])


def components(n, pairs):
    label = list(range(n))
    for a, b in pairs:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("most", [2_048, 20])
def test_vector_links_equal_all_pairs(vectors, most):
    ids, rows = usable(vectors)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    told = {r.vec_id: r for r in near_duplicate_vectors(vectors, most=most).collect()}
    assert [told[i].n_links for i in ids] == near.sum(1).tolist()
    assert [told[i].component_id for i in ids] == [ids[x] for x in components(len(ids), np.argwhere(near))]
    assert all(told[i].n_links == 0 and told[i].kept for i in (900, 901, 902, 903, 904, None))
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_pairs_count_once_for_any_order_of_rows():
    rng = np.random.default_rng(5)
    lattice = Lattice()
    one = rng.normal(size=(400, 64))
    rows = np.concatenate([one, one + rng.normal(0, 0.3, one.shape)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    keys = lattice.keys(unit)
    assert (meeting_cells(keys[:400], keys[400:]) == meeting_cells(keys[400:], keys[:400])).all()

    placed = pd.DataFrame({"cell": keys.reshape(800, -1).tolist(), "id": range(800), "copies": 1, "vector": list(rows), "block": 0, "mixed": False})
    spread = placed.explode("cell").astype({"cell": "int64"}).sample(frac=1, random_state=3)
    frame = spread.assign(task=spread["cell"]).sort_values("task", kind="stable", ignore_index=True)
    links = pd.concat(compare(frame, 0.95, lattice)).groupby("id")["links"].sum().reindex(range(800), fill_value=0)
    met = np.zeros((800, 800), bool)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    met[a, b] = meeting_cells(keys[a], keys[b]) != 0
    assert met.sum() > 100 and links.tolist() == (met | met.T).sum(1).tolist()


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(3).normal(0, 2, (500, 8))
    own = nearest_points(points)
    assert len(STEPS) == 240
    assert (((points - own) ** 2).sum(1)[:, None] <= ((points[:, None] - own[:, None] - STEPS) ** 2).sum(2) + 1e-9).all()


def test_neighbours_by_inner_product(vectors):
    ids, rows = usable(vectors)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0"), k=10, data_block=50, query_block=20, at_once=7).toPandas()
    hits = 0
    for i, own in found.groupby("query_id"):
        products = rows @ rows[list(ids).index(i)]
        order = sorted((-p, j) for p, j in zip(products, ids) if j != i)[:10]
        hits += len({j for _, j in order} & set(own.id))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_decreasing
        assert np.allclose(own.score, [products[list(ids).index(j)] for j in own.id])
    assert hits >= 0.95 * len(found)
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    few = vectors.where("vec_id in (1, 70, 71)")
    assert nearest_neighbours(few, few).count() == 6


def test_token_filter_misses_no_more_than_the_trees():
    join = Join()
    least = math.ceil((join.similar - join.margin) * join.tokens)
    missed = sum(math.comb(join.tokens, k) * join.similar**k * (1 - join.similar) ** (join.tokens - k) for k in range(least))
    assert missed <= (1 - join.similar) ** join.trees


def test_a_crowd_of_copies_takes_one_comparison_each():
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 1 << 30, (500, 80), np.uint32)
    tokens[100:] = np.where(rng.random((400, 80)) < 0.9, tokens[100], tokens[100:])
    share = (tokens[:, None] == tokens[None]).mean(2)
    asked = []
    assert connected(tokens, 0.51, lambda i, j: not asked.append((i, j))).tolist() == components(500, np.argwhere(share >= 0.51))
    assert len(asked) == 399


def test_equal_words_have_equal_hashes():
    texts = ["The cat", "", " \n", "a\x0bthe\tCAT a\0 \0 " + "q" * 70, "\u00e9 \u00c9 " + "q" * 64 + " " + "Q" * 70]
    hashes, bounds = word_hashes(texts)
    assert np.diff(bounds).tolist() == [len(t.encode().split()) for t in texts]
    words = [w for t in texts for w in t.encode().lower().split()]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("leaf", [1_000, 10])
def test_document_links_equal_all_pairs(spark, leaf):
    chance = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    first = [chance.choice(words) for _ in range(80)]
    shared = [chance.choice(words) for _ in range(30)]
    texts = []
    for i in range(150):
        if i % 3 == 0:
            copy = list(first)
            for _ in range(chance.randrange(5)):
                copy[chance.randrange(80)] = "changed"
        else:
            copy = shared + [chance.choice(words) for _ in range(60)] if i % 3 == 1 else [chance.choice(words) for _ in range(50)]
        texts.append(" ".join(copy))
    texts += [None, "", "  \n", "one two", "One\tTWO", "one", texts[1].upper(), texts[4], "long " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, "one", "y")],
                                 "doc_id long, text string, id string").repartition(5)

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()

    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    told = near_duplicate_documents(docs, join=Join(leaf=leaf)).collect()
    assert len(told) == len(texts) + 2
    by_id = {r.doc_id: r for r in told}
    assert [by_id[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [by_id[i].component_id for i in range(len(sets))] == components(len(sets), pairs)
    assert by_id[None].kept and near_duplicate_documents(docs.limit(0)).count() == 0
