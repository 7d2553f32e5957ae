"""Test the hidden Markov language model against brute-force path sums, unigram counts and held-out text."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest

from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_words,
    text,
    words_of,
)
from touchpath.llm import jobs
from touchpath.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from touchpath.llm.language_model import LanguageModel, TrainingConfig
from touchpath.llm.vocabulary import WORD_CLASSES

TRAINING_ROWS = [
    *((n, text(random_words(n, 40, 300)).upper()) for n in range(50)),
    *edge_case_rows(),
]
SCORING_ROWS = [
    *((100 + n, text(random_words(n, 30, 9000))) for n in range(20)),
    (200, "unknown " * 500),
    *edge_case_rows(),
]


def test_forward_backward_matches_brute_force_path_sums():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [rng.integers(4, size=length) for length in (3, 1, 6, 3)]
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        transitions = model.moves[paths[:, :-1], paths[:, 1:]]
        emissions = model.emits[symbols, paths]
        path_probs = (
            model.start[paths[:, 0]] * transitions.prod(axis=1) * emissions.prod(axis=1)
        )
        log_likelihoods.append(log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                counts, ([0, *1 + path[:-1], *4 + symbols], [*path, *path]), posterior
            )
    packed = PackedSequences.of(
        np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    )
    assert model.log10_likelihoods(packed) == pytest.approx(log_likelihoods)
    assert model.expected_counts(packed) == pytest.approx(counts)


def test_single_state_matches_unigram_model_with_exact_rare_and_frequent_counts(
    cluster_spark,
):
    def tokenize_docs(docs: list[tuple]) -> list[tuple]:
        return [
            (doc_id, [*words_of(ascii_lower(value)), None])
            for doc_id, value in docs
            if doc_id is not None
        ]

    counts = Counter(
        token for _, tokens in tokenize_docs(TRAINING_ROWS) for token in tokens
    )
    model = LanguageModel.fit(
        documents(cluster_spark, TRAINING_ROWS),
        TrainingConfig(states=1, passes=1, broadcast_tokens=200),
    )
    assert 0 < len(model.vocabulary.frequent) <= 200
    assert (model.vocabulary.n_tokens, model.vocabulary.n_types) == (
        counts.total(),
        len(counts),
    )
    for row, (doc_id, tokens) in zip(
        rows(model.score(documents(cluster_spark, SCORING_ROWS))),
        tokenize_docs(SCORING_ROWS),
        strict=True,
    ):
        expected_scores = [
            sum(
                log10(
                    (counts[token] + 1) / (counts.total() + len(counts) + n_oov_classes)
                )
                for token in tokens
            )
            for n_oov_classes in (1, WORD_CLASSES)
        ]
        assert row == pytest.approx(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                *expected_scores,
            )
        )


def test_model_is_independent_of_partitioning(spark):
    docs = documents(spark, TRAINING_ROWS)
    config = TrainingConfig(states=3, passes=2)
    assert_tables_equal(
        *(
            LanguageModel.fit(partitioned_df, config).score(docs)
            for partitioned_df in (docs.coalesce(1), docs.repartition(5))
        )
    )


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = LanguageModel.fit(documents(spark, []), TrainingConfig(passes=1))
    ((_, *metrics),) = rows(model.score(documents(spark, [(1, "a")])))
    assert metrics == pytest.approx([2, 0, 0, -2 * log10(WORD_CLASSES)])


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out_pdf = (
        jobs.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() > 0.1 * held_out_pdf.n_tokens.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
