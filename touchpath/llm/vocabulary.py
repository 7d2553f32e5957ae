"""Corpus token counts that scale to any vocabulary size.

A token is an ASCII-lowercased word or the end-of-text marker. Each is identified by a 64-bit
fingerprint whose low bits encode its word class: a hash of its first byte and last two bytes.
The full counts stay in a table. Tasks receive a size-limited copy of the most frequent tokens,
which keeps those hot keys out of joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, pmod

from touchpath.llm.arrays import TokenizedTexts, mix64, iter_chunks
from touchpath.llm.steps import materialize_and_release_shuffle

WORD_CLASSES = 1024
END_TOKEN = 0

# Each task buffers about this many tokens before emitting partial counts.
TOKENS_PER_FLUSH = 4_000_000


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts as a flat array, along with the token count of each text."""
    words = TokenizedTexts.of(texts)
    first, second_last, last = (
        words.data[offsets].astype(np.uint64) | 0x20
        for offsets in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    word_class = mix64(first << 16 | second_last << 8 | last).view(np.int64) & (
        WORD_CLASSES - 1
    )
    tokens = words.fingerprints(lower=True).view(np.int64) & -WORD_CLASSES | word_class
    return np.insert(tokens, words.firsts[1:], END_TOKEN), words.counts + 1


@dataclass(frozen=True)
class Vocabulary:
    """The ``frequent`` tokens in descending order of their ``counts``, and a DataFrame of the ``rare`` ones.

    ``class_tokens`` and ``class_types`` hold the total and distinct token counts for each word class.
    """

    frequent: np.ndarray
    counts: np.ndarray
    rare: DataFrame
    class_tokens: np.ndarray
    class_types: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, max_frequent: int) -> Vocabulary:
        """Count all tokens, collecting at most ``max_frequent`` of the most frequent to the driver."""
        token_counts = materialize_and_release_shuffle(_token_counts(texts))
        tier = floor(16 * log2("count"))
        histogram = (
            token_counts.groupBy(tier.alias("tier"))
            .agg(F.count("*").alias("types"))
            .collect()
        )
        histogram.sort(reverse=True)
        cumulative_types = accumulate(row.types for row in histogram)
        max_rare_tier = next(
            (
                row.tier
                for row, total in zip(histogram, cumulative_types)
                if total > max_frequent
            ),
            -1,
        )
        frequent = (
            token_counts.where(tier > max_rare_tier)
            .toArrow()
            .sort_by([("count", "descending"), ("token", "ascending")])
        )
        class_counts = np.zeros((2, WORD_CLASSES), np.int64)
        class_stats = token_counts.groupBy(pmod("token", lit(WORD_CLASSES))).agg(
            F.sum("count"), F.count("*")
        )
        for word_class, *counts in class_stats.collect():
            class_counts[:, word_class] = counts
        return cls(
            frequent["token"].to_numpy(),
            frequent["count"].to_numpy(),
            token_counts.where(tier <= max_rare_tier),
            *class_counts,
        )

    @property
    def n_tokens(self) -> int:
        """The total number of tokens."""
        return int(self.class_tokens.sum())

    @property
    def n_types(self) -> int:
        """The number of distinct tokens."""
        return int(self.class_types.sum())


def _token_counts(texts: DataFrame) -> DataFrame:
    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["token", "count"],
        )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(tokenize(chunk["text"])[0])
            if sum(map(len, buffer)) >= TOKENS_PER_FLUSH:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
