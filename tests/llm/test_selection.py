"""Filter audits, resampling and exact top scores against plain versions, on rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpdesk.llm import queries
from corpdesk.llm.filter_audit import positional_counts, survivors
from corpdesk.llm.resampling import NGrams, pieces, resample
from corpdesk.llm.top_scores import Shard, highest_scores


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up documents, labels and benchmark texts, odd ones included, and the same rows as lists."""
    chance = random.Random(11)
    words = ["river", "Stone", "GARDEN", "été", "x1", "a#b", "won't", "morning", "日本", "ÀB"]
    texts = [None, "", " \t\n", "one", "word " * 30_000, "\x1c\x85 a\xa0b"]
    for i in range(120):
        n = chance.choice([5, 19, 20, 150, 199, 200, 260])
        texts.append(chance.choice([" ", "\n", "  "]).join(f"{chance.choice(words)}{chance.randrange(1 + i % 4 * 100)}" for _ in range(n)))
    texts += [chance.choice(texts) for _ in range(60)]
    docs = [(i * 3, t, chance.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 500, 2)]
    target = ["river morning river", "GARDEN été's", None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, {i: (q, t) for i, q, t in labels}, target


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1_001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 1_001):
        assert positional_counts(words[:n]).tolist() == [int((words[:n] >> np.uint32(bit) & 1).sum()) for bit in range(32)]


def failed_filters(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    told = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
    told += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
    return told + "E" * (text in seen)


def test_filter_report_equals_applying_every_order(spark, corpus):
    folder, docs, labels, _ = corpus
    seen, fails = set(), []
    for i, text, lang in docs:
        fails.append((i, lang or "", failed_filters(text or "", seen)))
        seen.add(text or "")
    expected, shapley = {}, Counter()
    for part in {lang for _, lang, _ in fails}:
        own = [(i, f) for i, lang, f in fails if lang == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                before, left = left, [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == name for _, f in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    told = queries.filter_interactions(spark, folder).collect()
    assert len(told) == len(expected) == 3 * 600
    for r in told:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_survivors_of_odd_tables(spark):
    rows = spark.createDataFrame([(True, None), (None, None), (None, None)], "a boolean, lang string")
    told = survivors(rows, [F.col("a")], F.col("lang"), {}).orderBy("filters").collect()
    assert [tuple(r) for r in told] == [("", 0, 3), ("", 1, 2)]
    assert survivors(rows.limit(0), [F.col("a")], F.col("lang"), {}).count() == 0
    with pytest.raises(ValueError):
        survivors(rows, [F.col("a")] * 6, F.col("lang"), {})


def plain_features(text, shortest=1, longest=1):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(g.encode()) % 10_000 for g in grams]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, corpus, longest):
    folder, docs, _, target = corpus
    cut = {i: plain_features(text, 1, longest) for i, text, _ in docs}
    own, wanted = Counter(), Counter()
    for _, buckets in cut.values():
        own.update(buckets)
    for text in target:
        wanted.update(plain_features(text, 1, longest)[1])
    s_all, t_all = own.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((own[b] + 1) * (t_all + 10_000)))) for b in own}
    weights = {i: sum(gain[b] for b in buckets) for i, (_, buckets) in cut.items()}

    def noise(i):
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    scores = {i: weights[i] + noise(i) for i in cut}
    entered = sorted((-scores[i], i) for i, (words, _) in cut.items() if len(words) >= 20)
    ranks = {i: n for n, (_, i) in enumerate(entered[:10 * len(entered) // 100], 1)}
    table = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("x"))
    told = resample(table, spark.read.parquet(f"{folder}/benchmark.parquet"), grams=NGrams(1, longest)).collect()
    assert len(told) == len(docs) and len(ranks) > 5
    for r in told:
        assert (r.n_features, r.weight, r.score, r.rank) == (len(cut[r.doc_id][1]), weights[r.doc_id], scores[r.doc_id], ranks.get(r.doc_id))


def test_resampling_odd_rows(spark, corpus):
    target = spark.createDataFrame([], "text string")
    rows = spark.createDataFrame([(None, "a " * 30), (None, None), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resample(rows, target, percent=100).collect()) == [0, 1, 2, 3]
    assert resample(rows.limit(0), target).count() == 0


def test_pieces_split_no_word():
    text = "ab, cd efé " * 50
    assert "".join(pieces(text, 7)) == text
    assert [w for p in pieces(text, 7) for w in re.findall(r"\w+", p)] == re.findall(r"\w+", text)


@pytest.mark.parametrize("largest", [5, 40, 1_000_000, 300_000_000])
def test_shard_search_equals_sorting_all_scores(largest):
    rng = np.random.default_rng(largest)
    centres = rng.integers(-largest, largest + 1, (6, 24))
    rows = centres[rng.integers(0, 6, 900)] + rng.integers(-largest // 3 - 1, largest // 3 + 2, (900, 24))
    ids = rng.permutation(2_000)[:900]
    shard = Shard(ids, rows, span=100)
    for i in range(0, 900, 30):
        scores = rows @ rows[i]
        best = sorted((-s, j) for s, j in zip(scores.tolist(), ids.tolist()) if j != ids[i])[:20]
        found, told = shard.search(rows[i], ids[i], 20)
        assert list(zip((-told).tolist(), found.tolist())) == best


def test_highest_scores_of_all_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)]) for i in range(300)] + [(300, [0.0] * 8), (301, [1.0, -1.0]), (302, [])]
    odd = [(310, None), (311, [float("nan")] * 8), (312, [None] + [1.0] * 7), (313, [float("inf")] * 8), (None, [1.0] * 8), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit(1)).repartition(3)
    told = highest_scores(vectors, vectors.where("vec_id % 10 = 0"), k=7, shard=50, query_block=9).collect()
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (8 - len(v)) for i, v in rows}
    expected = set()
    for q in range(0, 301, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in told} == expected and len(told) == len(expected)
    assert highest_scores(vectors.limit(0), vectors).count() == 0
    few = vectors.where("vec_id in (1, 2)")
    assert highest_scores(few, few).count() == 2
