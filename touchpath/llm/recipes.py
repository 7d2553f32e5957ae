"""Production defaults shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchpath.llm import mixing
from touchpath.llm.quality import QualityClassifier

# Document grades from worst to best: toxic, non-toxic but low quality, and clean.
TOXIC, JUNK, CLEAN = range(3)

# Weights are assigned to sources round-robin. MAX_EPOCHS caps the number of copies of any document.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine ``quality`` and ``toxic`` into a ``grade``. One bad label is decisive; clean requires both to be good."""
    is_clean = "quality = 1 and toxic = 0"
    grade_expr = f"case when toxic = 1 then {TOXIC} when quality = 0 then {JUNK} when {is_clean} then {CLEAN} end"
    return labels.selectExpr("doc_id", f"{grade_expr} as grade")


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier on the labelled documents."""
    return QualityClassifier.fit(docs, labels_to_grades(labels))


def default_mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Plan the copies of each document for a data mix with the same word count as the corpus."""
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return mixing.build_mix_plan(sizes, targets, seed)
