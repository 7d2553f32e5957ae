"""Substring deduplication: remove long passages that already appear in an earlier document.

The compacted de Bruijn graph identifies candidate duplicate spans. Each unitig's text is then
reconstructed once from its source coordinates, and a span is removed only if its words match the
source, so a hash collision in the graph can never remove text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from touchpath.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    segment_ids,
    iter_chunks,
)
from touchpath.llm.de_bruijn import RepeatGraph
from touchpath.llm.steps import only, materialize_and_release_shuffle, without
from touchpath.llm.text import select_texts, word_count, words
from touchpath.operators.skew import salted_join

SPANS_TYPE = (
    "array<struct<start: int, length: int, source_doc: long, source_start: int>>"
)


def remove_duplicate_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``, ``n_removed``,
    and the removed ``spans`` with their sources, as zero-based word offsets. Spans may overlap. Windows
    are matched against the original input, and repeats within one id are kept, even across rows. Text
    shorter than a window is unchanged, and null text becomes empty. Rows with a null id are dropped.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    texts = select_texts(docs)
    candidates = materialize_and_release_shuffle(
        _candidate_spans(texts, RepeatGraph.of(texts, window_words), window_words)
    )
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}"
    )
    deduplicated = (
        only(texts, candidates)
        .join(candidates, "doc_id")
        .mapInArrow(_verify_and_remove_spans, schema)
    )
    unchanged = without(texts, candidates).select(
        "*", word_count("text"), lit(0), array().cast(SPANS_TYPE)
    )
    return deduplicated.union(unchanged)


def _candidate_spans(texts: DataFrame, graph: RepeatGraph, k: int) -> DataFrame:
    """Return the candidate duplicate spans per document, each with the SHA-256 digest of its source words."""
    source_unitigs = materialize_and_release_shuffle(
        graph.unitigs.groupBy(col("source_doc").alias("doc_id")).agg(
            collect_list(struct("*"))
        )
    )
    source_unitigs = source_unitigs.toDF("doc_id", "unitigs")
    sources = (
        only(texts, source_unitigs)
        .join(source_unitigs, "doc_id")
        .select("unitigs", words("text").alias("words"))
    )
    unitig_sql = (
        f"struct(u.source_doc, u.unitig, slice(words, u.unitig + 1, u.edges + {k - 1}))"
    )
    unitig_words = sources.selectExpr(
        f"inline(transform(unitigs, u -> {unitig_sql})) as (source_doc, unitig, words)"
    )
    walks = salted_join(graph.walks, unitig_words, ["source_doc", "unitig"]).withColumn(
        "length", col("edges") + k - 1
    )
    digest = expr(
        "unhex(sha2(array_join(slice(words, source_start - unitig + 1, length), ' '), 256)) as digest"
    )
    candidate = struct(
        struct("start", "length", "source_doc", "source_start").alias("span"), digest
    )
    return walks.groupBy("doc_id").agg(
        sort_array(collect_list(candidate)).alias("claims")
    )


def _verify_and_remove_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokenized = TokenizedTexts.of(chunk["text"])
        spans, digests = chunk["claims"].flatten().flatten()
        text_ids = chunk["claims"].value_parent_indices().to_numpy()
        span_starts = tokenized.firsts[text_ids] + spans.field("start").to_numpy()
        span_ends = span_starts + spans.field("length").to_numpy()
        is_valid = span_ends <= tokenized.firsts[text_ids + 1]
        for index, digest in zip(
            np.flatnonzero(is_valid), digests.filter(is_valid).to_pylist()
        ):
            span_bytes = tokenized.data[
                tokenized.starts[span_starts[index]] : tokenized.ends[
                    span_ends[index] - 1
                ]
            ].tobytes()
            is_valid[index] = sha256(b" ".join(span_bytes.split())).digest() == digest

        start_counts, end_counts = (
            np.bincount(bounds[is_valid], minlength=len(tokenized.starts) + 1)
            for bounds in (span_starts, span_ends)
        )
        remove_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
        list_offsets = lengths_to_offsets(
            np.bincount(text_ids[is_valid], minlength=len(chunk))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": _remove_words(tokenized, remove_mask),
                "n_words": tokenized.counts,
                "n_removed": np.diff(lengths_to_offsets(remove_mask)[tokenized.firsts]),
                "spans": pa.ListArray.from_arrays(list_offsets, spans.filter(is_valid)),
            }
        )


def _remove_words(tokenized: TokenizedTexts, remove_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace from each text."""
    text_ends = tokenized.text_starts[1:][segment_ids(tokenized.counts)]
    whitespace_ends = np.minimum(
        np.append(tokenized.starts, len(tokenized.data))[1:], text_ends
    )
    deltas = np.zeros(len(tokenized.data) + 1, np.int8)
    deltas[tokenized.starts[remove_mask]] += 1
    deltas[whitespace_ends[remove_mask]] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    bounds = zip(tokenized.text_starts, tokenized.text_starts[1:])
    return pa.array(
        [
            tokenized.data[start:end][keep_mask[start:end]].tobytes()
            for start, end in bounds
        ]
    ).view(pa.string())
