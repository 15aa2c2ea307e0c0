"""Stages of the corpus pipeline on odd rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, number int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by which insults are toxic and shouted texts are poor, with the documents they belong to."""
    path = str(tmp_path_factory.mktemp("tables"))
    chance = random.Random(1)
    calm = ["river", "stone", "garden", "window", "morning", "letter", "winter", "forest"]
    rows = []
    for i in range(600):
        words = chance.choices(calm, k=80)
        if i % 3 == 0:
            words[5] = "idiot"
        if i % 4 == 0:
            words[20:70] = ["BUY!!"] * 50
        rows.append((i, " ".join(words), "en", "s", 1, "a", "b", 2))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.range(600).selectExpr("id as doc_id", "cast(id % 4 > 0 as int) quality", "cast(id % 3 = 0 as int) toxic").write.parquet(f"{path}/labels.parquet")
    return path


def odd_rows(spark, *texts):
    return spark.createDataFrame([(i, t, None, "s", None, "a", "b", 2) for i, t in texts], COLUMNS).repartition(3)


@pytest.mark.parametrize("stage, label", [(corpus_pipeline.keep_good, "quality = 1"), (corpus_pipeline.drop_toxic, "toxic = 0")])
def test_filters_keep_clean_documents_and_their_columns(spark, folder, stage, label):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(label)
    right = kept.join(labels, "doc_id").count()
    assert right >= 0.97 * labels.count() and right >= 0.97 * kept.count()
    assert stage(spark, docs.limit(0), folder).count() == 0
    odd = odd_rows(spark, (None, None), (1, ""), (1, ""))
    assert stage(spark, odd, folder).count() in (0, 3)  # all three score like an empty text


def test_an_id_used_twice_costs_no_text(spark, folder):
    chance = random.Random(2)
    first, other = ([f"w{chance.randrange(500)}" for _ in range(60)] for _ in range(2))
    near = " ".join([*first[:-1], "changed"])
    docs = odd_rows(spark, (5, near), (3, " ".join(first)), (5, " ".join(other)), (None, " ".join(other)), (9, None), (9, ""), (3, " ".join(first)))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(3, " ".join(first)), (5, " ".join(other)), (9, ""), (9, "")])
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), folder).count() == 0


def test_documents_carry_their_text_once(spark):
    docs = odd_rows(spark, (1, "one"), (None, None))
    rows = corpus_pipeline.whole_rows(docs)
    assert "text" not in rows.schema["row"].dataType.names
    back = corpus_pipeline.unpacked(rows, docs.columns)
    assert back.columns == docs.columns and sorted(back.collect(), key=str) == sorted(docs.collect(), key=str)


def test_secrets_are_blacked_out(spark, folder):
    # This credential is made up for the test.
    docs = odd_rows(spark, (1, "é password = 'abcdefghijkl' end"), (1, None), (None, "plain"), (None, "plain"))
    told = corpus_pipeline.black_out_secrets(spark, docs, folder)
    assert told.columns == docs.columns
    assert sorted((r.text or "", r.n_chars or 0) for r in told.collect()) == sorted([("é [secret]' end", 15), ("", 0), ("plain", 5), ("plain", 5)])
    assert told.where("spans = 'b' and score = 'a' and number = 2").count() == 4


def test_every_document_gets_a_slot(spark, folder):
    docs = odd_rows(spark, (1, "one two"), (1, "one two"), (None, None), (2, ""))
    told = corpus_pipeline.pack_batches(spark, docs, folder)
    assert told.count() == told.select("batch_id", "slot").distinct().count() == 4
    assert corpus_pipeline.pack_batches(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_runs(spark, folder):
    told = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 3 > 0 and doc_id % 4 > 0")
    assert told.join(docs, "doc_id").count() >= 0.95 * docs.count() and told.where(F.col("n_tokens") < 1).count() == 0
