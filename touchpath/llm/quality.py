"""Document quality classifier using ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents, then scores every document in one scan
without a shuffle. Features are word presence, stem frequency, and the fraction of words that have each
shape, length or symbol count, or that repeat a word or trigram. All features are hashed into a single
weight vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from touchpath.llm.arrays import (
    SpanHashes,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    segment_ids,
    iter_chunks,
)
from touchpath.llm.ordinal import OrdinalModel, SparseRows
from touchpath.llm.steps import bounded_sample
from touchpath.llm.text import select_texts
from touchpath.sources.scratch import materialize

# Fraction features lie in [0, 1] but describe the whole text, so scale them up relative to word presence.
SHARE_SCALE = 8.0

# Clip fraction features here. Larger values add no signal and would push the worst junk out of its own grade.
MAX_SHARE = 0.4

# Stems are word prefixes of these byte lengths. They let the model generalize to word forms unseen in training.
STEM_BYTES = (4, 6)

# Long texts contain most stems by chance, so use a capped frequency per STEM_RATE_WORDS words instead of presence.
STEM_RATE_WORDS = 300
MAX_STEM_RATE = 4.0


def _build_shape_table() -> np.ndarray:
    """Map each byte to ``A``, ``a`` or ``0``, or to itself if it is a symbol. Non-ASCII bytes map to ``a``."""
    chars = [
        "a" if code > 127 or chr(code).islower() else chr(code) for code in range(256)
    ]
    return np.array(
        [
            ord("A" if char.isupper() else "0" if char.isdigit() else char)
            for char in chars
        ],
        np.uint64,
    )


_BYTE_SHAPES = _build_shape_table()
_IS_SYMBOL = ~np.isin(_BYTE_SHAPES, list(b"Aa0"))
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


@dataclass(frozen=True)
class ClassifierConfig:
    """Training parameters for the quality classifier.

    Up to ``max_examples`` rated documents are sampled by seeded hash and collected to the driver, each
    with at most ``2 ** hash_bits`` features. ``penalty`` is the L1 penalty, multiplied by the square root
    of the sample size because spurious correlations grow at that rate. ``slip_rate`` is the label noise
    rate: the fraction of ratings assumed to be random.
    """

    max_examples: int = 10_000
    hash_bits: int = 20
    penalty: float = 0.06
    slip_rate: float = 0.05
    steps: int = 120
    seed: int = 0


def hashed_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Extract sparse hashed features, sorted by text index. Odd columns are reserved for stems."""
    words = TokenizedTexts.of(texts)
    text_ids = segment_ids(words.counts).view(np.uint64)
    stripped_words = _strip_trailing_punctuation(words)
    word_hashes = stripped_words.fingerprints(lower=True)
    word_keys, _ = _count_feature_keys(_feature_keys(text_ids, word_hashes, hash_bits))
    stem_keys, stem_counts = _count_feature_keys(
        *_stem_feature_keys(stripped_words, text_ids, hash_bits)
    )
    repeat_keys = _repeated_trigram_text_ids(words, word_hashes, text_ids) << hash_bits
    shape_keys, shape_counts = _count_feature_keys(
        *_shape_feature_keys(words, word_hashes, text_ids, hash_bits), repeat_keys
    )
    # Smooth the denominators with pseudocounts so very short texts don't get extreme rates.
    stem_rates = np.minimum(
        STEM_RATE_WORDS * stem_counts / (words.counts[stem_keys >> hash_bits] + 10),
        MAX_STEM_RATE,
    )
    shape_rates = SHARE_SCALE * np.minimum(
        shape_counts / (words.counts[shape_keys >> hash_bits] + 2), MAX_SHARE
    )
    values = np.concatenate([np.ones(len(word_keys)), stem_rates, shape_rates])
    keys = np.concatenate([word_keys, stem_keys, shape_keys]).view(np.int64)
    order = np.argsort(keys, kind="stable")
    return SparseRows(
        len(texts),
        keys[order] >> hash_bits,
        keys[order] & (2**hash_bits - 1),
        values[order],
    )


def inflected_stems(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return the feature indices of stems shared by multiple distinct words within a single text."""
    words = _strip_trailing_punctuation(TokenizedTexts.of(texts))
    text_ids = segment_ids(words.counts).view(np.uint64)
    _, unique_indices = np.unique(
        mix64(text_ids) + words.fingerprints(lower=True), return_index=True
    )
    unique_words = replace(
        words, starts=words.starts[unique_indices], ends=words.ends[unique_indices]
    )
    stem_keys, counts = _count_feature_keys(
        *_stem_feature_keys(unique_words, text_ids[unique_indices], hash_bits)
    )
    return np.unique(stem_keys[counts > 1].view(np.int64) & (2**hash_bits - 1))


def _strip_trailing_punctuation(words: TokenizedTexts) -> TokenizedTexts:
    return replace(
        words, ends=words.ends - _IS_TRAILING_PUNCTUATION[words.data[words.ends - 1]]
    )


def _feature_keys(
    text_ids: np.ndarray, values: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Build keys with the text index in the high bits and an even, hashed column index in the low ``hash_bits``."""
    return text_ids << hash_bits | mix64(values) >> (65 - hash_bits) << 1


def _count_feature_keys(*key_arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(key_arrays), return_counts=True)


def _stem_feature_keys(
    words: TokenizedTexts, text_ids: np.ndarray, hash_bits: int
) -> Iterator[np.ndarray]:
    for length in STEM_BYTES:
        has_stem = words.ends - words.starts >= length
        stems = replace(
            words, starts=words.starts[has_stem], ends=words.starts[has_stem] + length
        )
        yield _feature_keys(
            text_ids[has_stem], stems.fingerprints(lower=True), hash_bits
        ) | 1


def _shape_feature_keys(
    words: TokenizedTexts, word_hashes: np.ndarray, text_ids: np.ndarray, hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield keys for word length, adjacent repeats, and the shape and symbol count of the first and last two bytes."""
    first, second_last, last = (
        words.data[offsets]
        for offsets in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    shape = (
        _BYTE_SHAPES[first] << 16 | _BYTE_SHAPES[second_last] << 8 | _BYTE_SHAPES[last]
    )
    symbol_counts = sum(_IS_SYMBOL[byte] for byte in (first, second_last, last))
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    for feature_type, values in enumerate(
        [np.minimum(words.ends - words.starts, 20), is_repeat, shape, symbol_counts],
        start=1,
    ):
        yield _feature_keys(
            text_ids, feature_type << 32 | values.astype(np.uint64), hash_bits
        )


def _repeated_trigram_text_ids(
    words: TokenizedTexts, word_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each text's index once per repeated occurrence of a word trigram in that text."""
    positions = np.arange(len(word_hashes))
    trigram_keys = SpanHashes(word_hashes).at(
        positions, np.minimum(words.firsts[1:][text_ids] - positions, 3)
    )
    trigram_keys = np.sort(text_ids << 40 | trigram_keys >> 24)
    return trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40


@dataclass(frozen=True)
class QualityClassifier:
    """An ordinal model with one level for each of the ``grades`` seen in training, in ascending order."""

    grades: np.ndarray
    model: OrdinalModel
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        config: ClassifierConfig = ClassifierConfig(),
    ) -> QualityClassifier:
        """Train on ``ratings``, which has ``doc_id`` and a numeric ``grade`` (higher is better).

        Ratings with no grade or no matching document are ignored. Examples are deduplicated by text and
        grade, so heavily duplicated documents cannot bias the fit, while conflicting ratings of a text are
        all kept. If only one grade occurs, every document gets it. If none does, the expected grade is null
        and nothing is rejected.
        """
        valid_ratings = (
            ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
        )
        valid_ratings = materialize(
            valid_ratings.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        )
        sample = broadcast(
            bounded_sample(valid_ratings, config.max_examples, config.seed)
        )
        examples = (
            select_texts(docs)
            .join(sample, "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
        )
        examples = examples.groupBy("text", "grade").agg(
            F.min("doc_id").alias("doc_id")
        )
        examples = materialize(examples.select("doc_id", "grade", "text"))
        features, labels = _collect_features(examples, config.hash_bits)
        # Arrow would otherwise retain the memory of the unsorted table throughout training.
        pa.default_memory_pool().release_unused()
        grades, levels = np.unique(labels, return_inverse=True)
        weights = np.zeros(2**config.hash_bits)
        if len(grades) < 2:
            return cls(grades, OrdinalModel(weights, np.zeros(0)), config.hash_bits)

        # Each example's gradient is bounded by its feature value, so prune features too rare to overcome the L1 penalty.
        penalty = config.penalty * np.sqrt(len(levels))
        feature_mask = (
            features.transposed_times(np.ones(len(levels)), len(weights)) > penalty
        )
        # A stem with only one word form is redundant with that word's presence feature, which isn't length-normalized.
        feature_mask &= _build_feature_mask(examples, config.hash_bits)
        entry_mask = feature_mask[features.column]
        reindexed_columns = (np.cumsum(feature_mask, dtype=np.int32) - 1)[
            features.column[entry_mask]
        ]
        features = SparseRows(
            features.count,
            features.row[entry_mask],
            reindexed_columns,
            features.value[entry_mask],
        )
        model = OrdinalModel.fit(
            features,
            int(feature_mask.sum()),
            levels,
            penalty,
            config.slip_rate,
            config.steps,
        )
        weights[feature_mask] = model.weights
        return cls(grades, replace(model, weights=weights), config.hash_bits)

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score each row, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

        ``tail_probability`` is the probability of ``min_grade`` or better, and ``kept`` is true when it is at
        least ``min_probability``. Null or empty text has no features, so its score depends only on the model's
        thresholds. Duplicate rows are each scored, and rows with a null id are dropped.
        """
        scored = select_texts(docs).select(
            "doc_id", self._verdict(min_grade).alias("verdict")
        )
        return scored.select("doc_id", "verdict.*").withColumn(
            "kept", col("tail_probability") >= min_probability
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as kept, preserving all input columns."""
        docs_with_id = docs.where(col("doc_id").isNotNull())
        return docs_with_id.where(
            self._verdict(min_grade)["tail_probability"] >= min_probability
        )

    def _verdict(self, min_grade: float) -> Column:
        grades = self.grades if len(self.grades) else np.array([np.nan])
        model = self.model
        hash_bits = self.hash_bits
        is_passing = ~(grades < min_grade)

        @arrow_udf("expected_grade double, tail_probability double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            tail_probs = np.vstack(
                [
                    model.tails(hashed_features(chunk["text"], hash_bits))
                    for chunk in chunks
                ]
            )
            grade_probs = -np.diff(tail_probs, append=0)
            columns = [
                pa.array(grade_probs @ grades, from_pandas=True),
                pa.array(grade_probs @ is_passing),
            ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return predict(coalesce("text", lit("")))


def _build_feature_mask(examples: DataFrame, hash_bits: int) -> np.ndarray:
    """Build a feature mask that excludes stems unless some example contains them in multiple word forms."""

    def find_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch({"stem": inflected_stems(chunk["text"], hash_bits)})

    mask = np.arange(2**hash_bits) % 2 == 0
    mask[
        examples.mapInArrow(find_stems, "stem long")
        .distinct()
        .toArrow()["stem"]
        .to_numpy()
    ] = True
    return mask


def _collect_features(
    examples: DataFrame, hash_bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and grades to the driver, in an order independent of partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = hashed_features(chunk["text"], hash_bits)
            offsets = lengths_to_offsets(
                np.bincount(features.row, minlength=len(chunk))
            ).astype(np.int32)
            columns = pa.ListArray.from_arrays(
                offsets, features.column.astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, features.value.astype(np.float32)
            )
            yield chunk.drop_columns("text").append_column(
                "columns", columns
            ).append_column("values", values)

    featurized = examples.mapInArrow(
        extract_features,
        "doc_id long, grade double, columns array<int>, values array<float>",
    )
    table = featurized.toArrow().sort_by(
        [("doc_id", "ascending"), ("grade", "ascending")]
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32), columns.value_lengths().to_numpy()
    )
    features = SparseRows(
        len(table), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return features, table["grade"].to_numpy()
