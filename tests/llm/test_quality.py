"""Test the ordinal quality classifier against known weights and held-out ratings."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from touchpath.llm import recipes
from touchpath.llm.ordinal import OrdinalModel, SparseRows
from touchpath.llm.quality import ClassifierConfig, QualityClassifier
from touchpath.llm.tables import read_corpus
from touchpath.sources.tables import create_literal_df


def make_ratings(spark, records):
    return with_conflicting_columns(
        create_literal_df(spark, records, "doc_id long, grade int")
    )


def test_fit_recovers_true_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((8000, 4)) < 0.4
    weights = np.array([2, -1, 0.5, 0])
    thresholds = np.array([-1, 0.5, 2.5])
    levels = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=8000))
    features = SparseRows(8000, *np.nonzero(dense), np.ones(dense.sum()))
    model = OrdinalModel.fit(features, 4, levels, penalty=1, slip_rate=0, steps=200)
    assert model.weights == pytest.approx(
        weights, abs=0.15
    ) and model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert (np.diff(model.tails(features)) < 0).all()


def test_middle_level_is_not_treated_as_label_noise_with_many_large_features():
    rng = np.random.default_rng(0)
    levels = rng.choice(3, 3000, p=[0.15, 0.1, 0.75])
    # Correlated noise features simulate the common words of a single language.
    noise = 4.0 * (rng.random((3000, 300)) < rng.choice([0.1, 0.9], (3000, 1)))
    dense = np.column_stack([levels == 0, levels == 1, noise])
    features = SparseRows(3000, *np.nonzero(dense), dense[dense > 0])
    model = OrdinalModel.fit(
        features, dense.shape[1], levels, penalty=3, slip_rate=0.05, steps=120
    )
    predicted_levels = (-np.diff(model.tails(features), append=0)).argmax(axis=1)
    assert (predicted_levels[levels == 1] == 1).mean() > 0.95


def test_drops_junk_and_toxic_and_keeps_clean_held_out_text(spark, data_root):
    docs, labels = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = recipes.train_quality_classifier(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = classifier.grade(docs, recipes.CLEAN).join(
        recipes.labels_to_grades(labels.where("doc_id % 3 = 0")), "doc_id"
    )
    means_by_grade = (
        held_out_df.toPandas().groupby("grade")[["kept", "expected_grade"]].mean()
    )
    assert means_by_grade.expected_grade.is_monotonic_increasing
    assert (
        means_by_grade.kept[recipes.JUNK] < 0.03
        and means_by_grade.kept[recipes.TOXIC] < 0.05
    )
    assert means_by_grade.kept[recipes.CLEAN] > 0.98


def test_flags_unseen_toxic_word_variants_but_not_single_use_in_long_text(spark):
    # A synthetic insult gets a different suffix on each use. Clean texts contain words of the same shape.
    def make_text(stem: str, seed: int, length: int = 60, occurrences: int = 3) -> str:
        return text(
            random_words(seed, length),
            [f"{stem}{seed}x{n}" for n in range(occurrences)],
        )

    ratings = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)]
    texts = [
        (doc_id, make_text(f"P{doc_id}met" if grade else "Grobbel", doc_id))
        for doc_id, grade in ratings
    ]
    classifier = QualityClassifier.fit(
        documents(spark, texts), make_ratings(spark, ratings)
    )
    unseen_texts = [
        (1, make_text("Grobbel", 901)),
        (2, make_text("Grobbel", 902, length=20_000, occurrences=1)),
    ]
    assert rows(
        classifier.grade(documents(spark, unseen_texts), 1).select("doc_id", "kept")
    ) == [(1, False), (2, True)]


def test_one_bad_label_determines_grade_but_clean_requires_both_labels(spark):
    labels = [
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, None),
        (4, 1, 1),
        (5, 0, 1),
        (6, None, 1),
        (7, 1, None),
        (8, None, 0),
    ]
    graded_df = recipes.labels_to_grades(
        create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    )
    expected = [recipes.CLEAN, *[recipes.JUNK] * 2, *[recipes.TOXIC] * 3, None, None]
    assert [grade for _, grade in rows(graded_df)] == expected


def test_duplicate_training_texts_do_not_affect_fit(spark):
    texts = [
        (doc_id, text(random_words(doc_id, 30, 20), ["poor"] * (doc_id % 2)))
        for doc_id in range(60)
    ]
    duplicates = [(doc_id, texts[0][1]) for doc_id in range(100, 200, 2)]
    ratings = make_ratings(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id, _ in texts + duplicates]
    )
    baseline, with_duplicates = (
        QualityClassifier.fit(documents(spark, docs), ratings)
        for docs in (texts, texts + duplicates)
    )
    assert baseline.model.weights.any() and np.array_equal(
        baseline.model.weights, with_duplicates.model.weights
    )


def test_edge_case_rows_are_graded_on_full_text_and_select_matches_grade(spark):
    # Synthetic texts in which each of two marker words lowers the grade.
    grades = {doc_id: Random(doc_id).choice([1, 3, 5]) for doc_id in range(300)}
    markers = {1: ["awful", "poor"], 3: ["poor"], 5: []}
    training_rows = [
        (doc_id, text(random_words(doc_id, 40, 20), markers[grade]))
        for doc_id, grade in grades.items()
    ]
    docs = documents(
        spark,
        [
            *training_rows,
            *edge_case_rows(),
            (500, text(random_words(0, 40_000, 20), markers[1])),
        ],
    )
    ratings = make_ratings(
        spark,
        [*grades.items(), (0, grades[0]), (1, None), (None, 5), (777, 1), (9000, 5)],
    )

    classifier = QualityClassifier.fit(
        docs, ratings, ClassifierConfig(max_examples=200)
    )
    graded_df = classifier.grade(docs, min_grade=3)
    graded_rows = rows(graded_df)
    assert [row[0] for row in graded_rows] == [
        doc_id for (doc_id,) in rows(docs.select("doc_id").dropna())
    ]
    assert all(
        1 <= grade <= 5 and is_kept == (tail_prob >= 0.5)
        for _, grade, tail_prob, is_kept in graded_rows
    )
    assert (
        np.mean([abs(row[1] - grades[row[0]]) < 1 for row in graded_rows[:300]]) > 0.95
        and graded_rows[300][1] < 2
    )
    assert rows(classifier.select(docs, 3)) == rows(
        docs.join(graded_df.where("kept"), "doc_id", "semi")
    )
    refitted_classifier = QualityClassifier.fit(
        docs.repartition(5), ratings.repartition(2), ClassifierConfig(max_examples=200)
    )
    assert_tables_equal(refitted_classifier.grade(docs, 3), graded_df)


@pytest.mark.parametrize(
    "given, verdict", [([], (None, 1.0, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_prediction_is_well_defined_with_too_few_training_grades(spark, given, verdict):
    docs = documents(spark, [(1, None)])
    assert rows(
        QualityClassifier.fit(docs, make_ratings(spark, given)).grade(docs, 1)
    ) == [(1, *verdict)]
