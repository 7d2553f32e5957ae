"""A hidden Markov language model for document scoring, trained on the full corpus with Baum-Welch.

States emit symbols. Each of the most frequent tokens has its own symbol. Any other token maps to
its word class, and its probability within that class is estimated with add-one smoothing:

    P(token | state) = P(symbol | state) * (count of token + 1) / mass of symbol

This bounds the size of the tables sent to each task while giving every word in the corpus its own
probability. The second factor is independent of the state, so rare words can look it up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from touchpath.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    iter_chunks,
)
from touchpath.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from touchpath.llm.text import select_texts
from touchpath.llm.vocabulary import WORD_CLASSES, Vocabulary, tokenize
from touchpath.operators.skew import salted_join
from touchpath.sources.scratch import materialize, scratch_scope

# Tokens below this count carry too little information about states to get their own symbol.
MIN_SYMBOL_COUNT = 4

# An initial state duration of about 20 tokens biases training towards topics, styles and languages.
INITIAL_SELF_TRANSITION_PROB = 0.95


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each of the ``passes`` is a full scan of the corpus.

    ``word_symbols`` limits the emission table size, and ``broadcast_tokens`` limits the number of token
    counts held by each task. For training only, texts are split into sequences of ``sequence_tokens``
    to bound the memory of the backward pass. See ``HiddenMarkovModel.from_counts`` for ``shrinkage``.
    """

    states: int = 8
    passes: int = 6
    word_symbols: int = 30_000
    broadcast_tokens: int = 500_000
    sequence_tokens: int = 1_024
    shrinkage: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SymbolEncoder:
    """Maps tokens to symbol ids. Word classes come first, then the top ``words`` tokens of ``frequent``."""

    frequent: pd.Index
    words: int

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol id and its index in ``frequent`` (-1 if absent)."""
        indices = self.frequent.get_indexer(tokens)
        return (
            np.where(
                (indices >= 0) & (indices < self.words),
                WORD_CLASSES + indices,
                tokens & (WORD_CLASSES - 1),
            ),
            indices,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``mass`` holds each symbol's total add-one count, including one unknown token per class."""

    vocabulary: Vocabulary
    alphabet: SymbolEncoder
    mass: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Train on all rows, including duplicates. Empty input gives a uniform distribution over symbols."""
        texts = select_texts(docs)
        vocabulary = Vocabulary.count(texts, config.broadcast_tokens)
        n_word_symbols = min(
            config.word_symbols, int((vocabulary.counts >= MIN_SYMBOL_COUNT).sum())
        )
        encoder = SymbolEncoder(pd.Index(vocabulary.frequent), n_word_symbols)
        observed_counts, pseudocounts = _symbol_counts(vocabulary, n_word_symbols)
        hmm = _initialise_hmm(observed_counts + pseudocounts, config)
        with scratch_scope(docs.sparkSession):
            sequences = materialize(
                _encode_sequences(texts, encoder, config.sequence_tokens)
            )
            for _ in range(config.passes):
                hmm = HiddenMarkovModel.from_counts(
                    _expected_counts(sequences, hmm), pseudocounts, config.shrinkage
                )
        return cls(vocabulary, encoder, observed_counts + pseudocounts, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 likelihoods of the full text for each row.

        ``score`` comes from the HMM and ``base_score`` from an add-one unigram baseline. A null or empty
        text contains only the end-of-text token. Scaling prevents underflow for texts of any length.
        Duplicate rows are scored separately, and rows with a null id are dropped.
        """
        partial_scores = materialize(
            self._scan(select_texts(docs)).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_tokens = salted_join(
            partial_scores.select("row", explode("rare").alias("token")),
            self.vocabulary.rare,
            ["token"],
        )
        rare_stats = rare_tokens.groupBy("row").agg(
            expr("count(*) as n_rare"), expr("sum(log10(count + 1)) as rare_counts")
        )
        log_counts = expr("frequent_counts + coalesce(rare_counts, 0)")
        log_total = log10(self.vocabulary.n_tokens + self.vocabulary.n_types + 1)
        return partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_frequent + coalesce(n_rare, 0) as n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("paths")).alias("score"),
        )

    def _scan(self, texts: DataFrame) -> DataFrame:
        """Compute all terms of each text's log likelihood except the counts of its ``rare`` tokens."""
        encoder = self.alphabet
        hmm = self.chain
        log_mass = np.log10(self.mass)
        log_counts = np.append(np.log10(self.vocabulary.counts + 1), 0)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, piece_bytes=4 * 2**20):
                tokens, lengths = tokenize(chunk["text"])
                (symbols, vocab_indices), row_indices = encoder.encode(
                    tokens
                ), segment_ids(lengths)
                n_rare = np.bincount(
                    row_indices[vocab_indices < 0], minlength=len(chunk)
                )
                path_scores = hmm.log10_likelihoods(
                    PackedSequences.of(symbols, lengths)
                ) - np.bincount(row_indices, log_mass[symbols])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "n_frequent": lengths - n_rare,
                        "frequent_counts": np.bincount(
                            row_indices, log_counts[vocab_indices]
                        ),
                        "paths": path_scores,
                        "rare": to_list_array(tokens[vocab_indices < 0], n_rare),
                    }
                )

        schema = "doc_id long, n_tokens long, n_frequent long, frequent_counts double, paths double, rare array<long>"
        return texts.mapInArrow(score_batches, schema)


def _symbol_counts(
    vocabulary: Vocabulary, n_word_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's observed count and its pseudocount from add-one smoothing of its tokens."""
    counts = vocabulary.counts[:n_word_symbols]
    word_class = vocabulary.frequent[:n_word_symbols] & (WORD_CLASSES - 1)
    class_tokens = vocabulary.class_tokens - np.bincount(
        word_class, counts, WORD_CLASSES
    )
    class_types = vocabulary.class_types - np.bincount(
        word_class, minlength=WORD_CLASSES
    )
    return np.concatenate([class_tokens, counts]), np.concatenate(
        [class_types + 1, np.ones(n_word_symbols)]
    )


def _initialise_hmm(mass: np.ndarray, config: TrainingConfig) -> HiddenMarkovModel:
    """Initialise a sticky HMM with emissions at corpus frequencies, using seeded noise to break symmetry."""
    n_states = config.states
    emissions = mass[:, None] * np.random.default_rng(config.seed).lognormal(
        size=(len(mass), n_states)
    )
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _encode_sequences(
    texts: DataFrame, encoder: SymbolEncoder, sequence_tokens: int
) -> DataFrame:
    """Encode texts as packed ``symbols`` to avoid repeating tokenisation and lookups on every training pass."""
    symbol_dtype = np.min_scalar_type(WORD_CLASSES + encoder.words)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, lengths = tokenize(chunk["text"])
            symbols, offsets = (
                encoder.encode(tokens)[0].astype(symbol_dtype),
                lengths_to_offsets(lengths).tolist(),
            )
            sequence_starts = [
                offset
                for start, end in zip(offsets, offsets[1:])
                for offset in range(start, end, sequence_tokens)
            ]
            yield pa.record_batch(
                {
                    "symbols": [
                        sequence.tobytes()
                        for sequence in np.split(symbols, sequence_starts[1:])
                    ]
                }
            )

    return texts.select("text").mapInArrow(encode_batches, "symbols binary")


def _expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Compute E-step counts per partition and sum them. Only one model-sized table is collected."""
    n_symbols, n_states = hmm.emits.shape
    shape = (1 + n_states + n_symbols, n_states)
    state_columns = [f"state_{state}" for state in range(n_states)]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in iter_chunks(batches, "symbols", piece_bytes=2**20):
            symbol_arrays = [
                np.frombuffer(packed, np.min_scalar_type(n_symbols))
                for packed in chunk["symbols"].to_pylist()
            ]
            lengths = np.fromiter(map(len, symbol_arrays), np.int64)
            counts += hmm.expected_counts(
                PackedSequences.of(
                    np.concatenate(symbol_arrays, dtype=np.intp), lengths
                )
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_columns]
        )

    partial_counts = sequences.mapInArrow(
        accumulate_counts,
        ", ".join(["line long", *(f"{name} double" for name in state_columns)]),
    )
    aggregated = (
        partial_counts.groupBy("line")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[aggregated["line"].to_numpy()] = np.column_stack(
        [aggregated[name].to_numpy() for name in state_columns]
    )
    return totals
