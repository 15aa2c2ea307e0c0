"""Ready-made runs of this subpackage's operators over a folder of tables.

Each function takes the session and the folder, applies one operator to the whole table it
is meant for and reports its decisions per row.  Where a model learns from labels, a fixed
part of the documents, told by the CRC-32 of their ids, is held out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.llm.byte_pairs import round_trips, tokenizer_file
from corpdesk.llm.common import hash_fold, table
from corpdesk.llm.filter_audit import filter_orders, survivors, text_failures, with_repeats
from corpdesk.llm.language import identify_language
from corpdesk.llm.near_duplicates import near_duplicate_documents
from corpdesk.llm.nearest import nearest_neighbours
from corpdesk.llm.packing import pack, token_lengths
from corpdesk.llm.quality import score_quality
from corpdesk.llm.resampling import resample
from corpdesk.llm.secrets import scan_versions
from corpdesk.llm.token_counts import count_tokens
from corpdesk.llm.top_scores import highest_scores
from corpdesk.llm.toxicity import score_toxicity
from corpdesk.llm.vector_dedup import near_duplicate_vectors
from corpdesk.session import work_dir


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, and predicted, which is 1 from a score of 0.7."""
    held_out = hash_fold("doc_id", 3) == 1
    labels = table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, and predicted, which is 1 from a score of 0.3."""
    held_out = hash_fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scored = score_quality(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, and whether the score passes the rejection threshold."""
    held_out = hash_fold("doc_id", 4) == 2
    docs = table(spark, folder, "documents")
    told = identify_language(docs.select("doc_id", "text"), docs.where(~held_out).select("doc_id", "lang"))
    return told.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"),
                       F.col("language_score").alias("score"), F.col("language_accepted").alias("accepted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and their places as kind:start:end in order."""
    found = scan_versions(table(spark, folder, "documents").select("doc_id", "text"))
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    told = found.select("doc_id", count("assign"), count("access"), count("hex"), places.alias("spans"))
    return told.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document's BPE encoding, and digests of its ids and of the bytes they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return round_trips(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 1024).alias("over_limit"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every document: doc_id, n_tokens, bucket_length, batch_id and slot."""
    return packed_documents(table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Counts the tokens of each document once and packs them into batches; texts are left behind."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-counts")
    token_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "n_tokens").write.parquet(path)
    return pack(spark.read.schema("doc_id long, n_tokens long").parquet(path))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth one, against all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a cosine of 0.95 and the component of every embedding; the smallest id of a component is kept."""
    return near_duplicate_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and near-duplicate component of every document; the smallest id of a component is kept."""
    return near_duplicate_documents(table(spark, folder, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per language, in every order: few words, repetition, capitals, symbols, copies of earlier texts."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checked = docs.select("doc_id", "lang", "text", text_failures(F.col("text")).alias("fails"))
    checked = with_repeats(checked, "doc_id", "text", "copied").drop("text").join(judged, "doc_id", "left")
    failures = [F.col(f"fails.{name}") for name in ("few_words", "repetitive", "shouting", "symbols")] + [F.col("copied")]
    counts = survivors(checked, failures, F.col("lang"), {"good": F.col("good"), "toxic": F.col("toxic")})
    return filter_orders(counts, "ABCDE", ["good", "toxic"])


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn by how much their words resemble those of the benchmark, with every document's score."""
    docs, target = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark").select("text")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def highest_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest whole-number inner product for every twentieth one, against all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = highest_scores(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
