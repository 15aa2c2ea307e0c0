"""From raw documents to padded training batches.

Five stages, each over all that the one before kept: poor documents go, toxic documents go, one
document of each near-duplicate group stays, secrets are blacked out, and the rest is packed
into batches.  Each stage's result is written as Parquet, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.llm.common import table
from corpdesk.llm.near_duplicates import near_duplicate_documents
from corpdesk.llm.quality import score_quality
from corpdesk.llm.queries import packed_documents
from corpdesk.llm.secrets import redact, scan_versions
from corpdesk.llm.toxicity import score_toxicity
from corpdesk.session import work_dir

LEAST_QUALITY, MOST_TOXICITY = 0.3, 0.7


def whole_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): documents with all columns but the text in one, out of the way of columns that operators add.

    The text is the bulk of a document, so it is there only once.
    """
    return docs.select("doc_id", "text", F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents that ``whole_rows`` put together, with their ``columns`` in order."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learned from the table ``labels``, is 0.3 or more.

    A null text is scored like an empty one, repeated rows fare alike, and an empty table stays empty.
    """
    scored = score_quality(whole_rows(docs), table(spark, sf_dir, "labels"), out="score")
    return unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the table ``labels``, is below 0.7.

    A null text is scored like an empty one, repeated rows fare alike, and an empty table stays empty.
    """
    scored = score_toxicity(whole_rows(docs), table(spark, sf_dir, "labels"), out="score")
    return unpacked(scored.where(F.col("score") < MOST_TOXICITY), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest id, those without an id last.

    Rows are told apart by a number of their own, so an id that several texts share costs none of them.
    Repeated rows are copies, of which one stays.  Null and empty texts are copies of nothing and all stay.
    """
    path = work_dir(spark, "numbered-documents")
    whole_rows(docs).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicate_documents(numbered.select("number", "text"), key="number").select("number", "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = numbered.select("number", "doc_id").join(groups, "number").groupBy("component_id").agg(F.min(first)["number"].alias("number"))
    return unpacked(numbered.join(kept.select("number"), "number", "left_semi"), docs.columns)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and ``n_chars`` counted anew.

    A null text stays null, repeated rows stay, and an empty table stays empty.
    """
    scanned = scan_versions(whole_rows(docs))
    clean = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    row = F.col("row").withField("n_chars", F.length("text").cast("long"))
    return unpacked(scanned.withColumn("text", clean).withColumn("row", row), docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training batch and slot of every document; null and empty texts take one token, repeated rows a slot each."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("secrets", black_out_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the batches."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
