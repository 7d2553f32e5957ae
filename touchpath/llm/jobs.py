"""Corpus jobs. Each takes a Spark session and a corpus directory, and reports on every row of its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from touchpath.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    recipes,
    substring_dedup,
    warc,
)
from touchpath.llm.language_model import LanguageModel
from touchpath.llm.tables import read_corpus
from touchpath.llm.text import normalize_whitespace
from touchpath.sources.scratch import scratch_location


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, to keep test data out of the training set.

    A document is contaminated if at least 5% of its words fall in 13-grams shared with a benchmark item.
    ``items_sha256`` is a digest of the matching item ids.
    """
    docs = read_corpus(spark, data_dir, "documents")
    items = read_corpus(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document contributes to a training mix that meets the per-source targets."""
    plan = recipes.default_mix_plan(read_corpus(spark, data_dir, "documents"), seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_corpus(spark, data_dir, "documents")
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose bags of five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_dedup.cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-grams shared with an earlier document, and hash the remaining text."""
    cleaned = substring_dedup.remove_duplicate_spans(
        read_corpus(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on the corpus, to distinguish natural text from noise.

    One seventh of the documents are ``held_out`` from training to measure the model's improvement
    over the unigram baseline, ``base_score``.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_grades(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Grade each document as 0 (toxic), 1 (junk) or 2 (clean), and mark those likely to be clean as kept."""
    docs = read_corpus(spark, data_dir, "documents")
    classifier = recipes.train_quality_classifier(
        docs, read_corpus(spark, data_dir, "labels")
    )
    return classifier.grade(docs, recipes.CLEAN, min_probability)


def page_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read the archives back and return their index.

    ``target`` must be a new directory. It defaults to a scratch location that lasts for the session.
    """
    output_dir = target or scratch_location(spark)
    warc.write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    return warc.archive_index(warc.read_archives(spark, output_dir))
