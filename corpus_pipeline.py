"""Build a training mix from raw documents: quality filtering, exact and near deduplication, decontamination, mixing.

Each stage consumes the full output of the previous one. Its result is written to shared storage and
read back, so losing an executor only reruns its active tasks and no stage is computed twice.

All stages treat null text as empty, process long text without truncation, drop rows with a null ID,
pass extra columns through, and return empty output for empty input. Ties are broken by smallest ID.
Identical rows are kept or dropped together, and the exact deduplication and mixing stages collapse
them into one. A null source is treated as a separate source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpath.llm import decontamination, exact_dedup, mixing, near_dedup, recipes
from touchpath.llm.tables import read_corpus
from touchpath.sources.scratch import scratch_location, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic."""
    training_docs = read_corpus(spark, sf_dir, "documents")
    labels = read_corpus(spark, sf_dir, "labels")
    return recipes.train_quality_classifier(training_docs, labels).select(
        docs, recipes.CLEAN
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. ``copy`` numbers the copies of a document."""
    return mixing.apply_mix(docs, recipes.default_mix_plan(docs))


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the training mix."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{scratch_location(spark)}-{name}"
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs
