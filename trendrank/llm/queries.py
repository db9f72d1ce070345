"""Jobs over the stored text tables: each reads them from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm import decontaminate, filter_audit, jaccard_join, language, lattice_score, pieces, quality_rules, secret_scan, subword_classifier, toxicity
from trendrank.operators.staging import stored


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def fold(doc_id: str, folds: int, which: int) -> Column:
    """Whether a document falls in one of so many folds, by the CRC-32 of its id as text; a null id falls in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == which, F.lit(False))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those with a fixed pattern, and all spans."""
    docs = _table(spark, base_dir, "documents")
    formats = secret_scan.infer_formats(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), formats).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("s", lambda s: s["kind"] == kind)

    fixed = F.filter("s", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, base_dir, "documents"))


#: Labelled documents that the toxicity model learns from, at most.
LEARNT_LABELS = 20_000


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and toxicity label of at most ``LEARNT_LABELS`` documents, stored, since training reads them more than once."""
    sample = subword_classifier.labelled_sample(docs, labels, "toxic", LEARNT_LABELS)
    return stored(sample.withColumnRenamed("label", "toxic"), "labelled")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    learnt, labels = (table.where(~fold("doc_id", 5, 0)) for table in (docs, _table(spark, base_dir, "labels")))
    model = toxicity.fit_toxicity(labelled_documents(learnt, labels))
    scored = docs.select("doc_id", fold("doc_id", 5, 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, by profiles of three quarters of them."""
    docs = _table(spark, base_dir, "documents")
    profiles = language.language_profiles(docs.where(~fold("doc_id", 4, 2)))
    return docs.select("doc_id", fold("doc_id", 4, 2).alias("held_out"), language.identify_language(F.col("text"), profiles).alias("l")).select("doc_id", "held_out", "l.*")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    model = tokenizer_model()
    docs = _table(spark, base_dir, "documents").select("doc_id", pieces.encode_texts(F.col("text"), model).alias("ids"))
    docs = docs.select("doc_id", "ids", pieces.decode_ids(F.col("ids"), model).alias("decoded"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept: short and repetitive ones go, the rest is put to the vote."""
    judged = quality_rules.judge_quality(_table(spark, base_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probabilities of every document by word counts and by subwords, learnt from six sevenths of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = fold("doc_id", 7, 2)
    scores = lattice_score.score_texts(docs, docs.where(~held_out), tokenizer_model())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from three quarters of the labelled ones."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = fold("doc_id", 4, 2)
    model = subword_classifier.fit_subwords(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), subword_classifier.label_probability(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes in every order of them, by language."""
    return filter_audit.audit_document_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
