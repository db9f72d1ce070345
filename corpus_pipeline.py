"""Prepares a document table for training: five stages, each stored before the next one reads it.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark items go, credentials are blacked out, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.decontaminate import without_benchmark
from trendrank.llm.jaccard_join import maybe_in, near_duplicate_groups
from trendrank.llm.pieces import encode_texts
from trendrank.llm.queries import labelled_documents, tokenizer_model
from trendrank.llm.secret_scan import infer_formats, redacted
from trendrank.llm.toxicity import fit_toxicity, toxicity
from trendrank.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a model of those with a label.  Null texts count as empty."""
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles agree to 80 %.

    Of rows with the same id and text one stays; documents without an id stay.
    """
    # An id may stand for several texts, so a document goes by both.
    key = F.xxhash64("text")
    groups = near_duplicate_groups(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"), words=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id.*").distinct().toDF("_copy_id", "_copy_key")
    # Most texts are neither copies nor in several rows, so they needn't be moved to find out.
    several = docs.groupBy("doc_id", key.alias("key")).count().where("count > 1").select("key")
    suspect = maybe_in(copies.select(F.col("_copy_key").alias("key")).union(several))(key)
    suspects = docs.where(suspect)
    left = suspects.join(copies, (F.col("doc_id") == F.col("_copy_id")) & (key == F.col("_copy_key")), "left_anti")
    return docs.where(~suspect).union(left.where("doc_id is not null").dropDuplicates(["doc_id", "text"])).union(left.where("doc_id is null"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; those without a text stay."""
    return without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def black_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials replaced in the text and n_chars counted anew; a null text stays null."""
    cleaned = docs.withColumn("text", redacted(F.col("text"), infer_formats(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


#: Segments that a worker remembers, fewer than for encoding alone, as it also holds what earlier stages left.
REMEMBERED = 100_000


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their token ids (little-endian unsigned 32-bit integers) and how many there are.

    Null texts count as empty, which has a begin and an end.
    """
    ids = docs.select(*[c for c in docs.columns if c not in ("ids", "n_tokens")], encode_texts(F.col("text"), tokenizer_model(), REMEMBERED).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", black_out_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
