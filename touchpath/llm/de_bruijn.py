"""The repeated part of a corpus's de Bruijn graph, compacted into its nonbranching paths.

Every window of k words is an edge from the node of its first k - 1 words to that of its last k - 1. A
document is a walk. An edge is repeated if it occurs in several documents, and its source is its
occurrence in the document with the smallest id. A unitig is a maximal nonbranching path of repeated edges
with a single source. It is identified by ``source_doc`` and ``unitig``, its starting word offset there.

One row per edge would be several times the size of the corpus, so edges are first grouped into
runs that share a minimizer, as in Chikhi et al., "Compacting de Bruijn graphs from sequencing data
quickly and in low memory" (2016). Equal edges have equal minimizers, so a minimizer found in only one
document has no repeated edge, and one whose runs are all identical is a single arc. Only the remaining
runs are expanded into individual edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from touchpath.llm.arrays import (
    SpanHashes,
    TokenizedTexts,
    segment_ids,
    iter_chunks,
    concat_ranges,
)
from touchpath.llm.steps import only, materialize_and_release_shuffle
from touchpath.operators.skew import salted_join
from touchpath.sources.scratch import materialize


@dataclass(frozen=True)
class RepeatGraph:
    """The ``unitigs`` (``source_doc``, ``unitig``, ``edges``) and ``walks``, their occurrences in later documents.

    A walk covers ``edges`` consecutive edges of a unitig, starting at word ``start`` of ``doc_id`` and at word
    ``source_start`` of the source. Edges are matched by 64-bit hashes, so walks still need to be verified.
    """

    unitigs: DataFrame
    walks: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, k: int) -> RepeatGraph:
        """Build the graph from the full ``text`` of every ``doc_id``."""
        runs = _shared_runs(materialize(_minimizer_runs(texts, k)))
        arcs = materialize_and_release_shuffle(_build_arcs(texts, runs, k))
        unitig_arcs = materialize_and_release_shuffle(
            _compact_unitigs(materialize_and_release_shuffle(_find_repeated_arcs(arcs)))
        )
        unitigs = unitig_arcs.groupBy("source_doc", "unitig").agg(
            expr("max(source_start + edges - unitig) as edges")
        )
        return cls(
            unitigs,
            materialize_and_release_shuffle(_build_walks(runs, arcs, unitig_arcs)),
        )


def _minimizer_runs(texts: DataFrame, k: int) -> DataFrame:
    """Group each document's edges into runs by ``minimizer``, the minimum hash of the shorter windows in an edge."""
    minimizer_words = max(2 * k // 5, 1)
    windows_per_edge = k - minimizer_words + 1

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts.of(chunk["text"])
            span_hashes = SpanHashes(tokens.fingerprints())
            edge_counts = np.maximum(tokens.counts - k + 1, 0)
            doc_idx = segment_ids(edge_counts)
            position = concat_ranges(0, edge_counts)
            word_idx = tokens.firsts[doc_idx] + position
            minimizer = _sliding_minimum(
                span_hashes.at(
                    np.arange(len(tokens.starts) - minimizer_words + 1), minimizer_words
                ),
                windows_per_edge,
            )[word_idx]
            run_starts = np.flatnonzero(
                (position == 0) | (minimizer != np.roll(minimizer, 1))
            )
            run_lengths = np.diff(run_starts, append=len(word_idx))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx[run_starts]),
                    "start": position[run_starts].astype(np.int32),
                    "edges": run_lengths.astype(np.int32),
                    "minimizer": minimizer[run_starts].view(np.int64),
                    "run": span_hashes.at(
                        word_idx[run_starts], run_lengths + k - 1
                    ).view(np.int64),
                }
            )

    return texts.mapInArrow(
        extract_runs, "doc_id long, start int, edges int, minimizer long, run long"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _shared_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose minimizer occurs in several documents, with ``forks`` set if its runs differ."""
    minimizers = runs.groupBy("minimizer").agg(
        expr("min(doc_id) < max(doc_id) as is_shared"),
        expr("min(run) < max(run) as forks"),
    )
    shared_minimizers = materialize_and_release_shuffle(
        minimizers.where("is_shared").drop("is_shared")
    )
    return materialize_and_release_shuffle(
        salted_join(runs, shared_minimizers, ["minimizer"]).drop("minimizer")
    )


def _build_arcs(texts: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """Convert each distinct run to arcs from a ``tail`` to a ``head`` node: one arc, or one per edge if it forks."""
    distinct_runs = runs.groupBy("run").agg(
        F.min(struct("doc_id", "start", "edges", "forks")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    run_list = collect_list(
        struct("run", "first.start", "first.edges", "first.forks", "last_doc")
    )
    runs_by_doc = materialize_and_release_shuffle(
        distinct_runs.groupBy("first.doc_id").agg(run_list.alias("runs"))
    )

    def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts.of(chunk["text"])
            span_hashes = SpanHashes(tokens.fingerprints())
            doc_idx = chunk["runs"].value_parent_indices().to_numpy()
            run, start, edges, forks, last_doc = (
                np.asarray(field) for field in chunk["runs"].flatten().flatten()
            )
            # A run can be out of bounds for a text only if another row has the same id.
            arc_counts = np.where(forks, edges, 1) * (
                start + edges + k - 1 <= tokens.counts[doc_idx]
            )
            run_idx = segment_ids(arc_counts)
            offset = concat_ranges(0, arc_counts).astype(np.int32)
            doc_idx = doc_idx[run_idx]
            start = start[run_idx] + offset
            edges = np.where(forks, 1, edges)[run_idx]
            yield pa.record_batch(
                {
                    "run": run[run_idx],
                    "offset": offset,
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "last_doc": last_doc[run_idx],
                    "tail": span_hashes.at(tokens.firsts[doc_idx] + start, k - 1).view(
                        np.int64
                    ),
                    "head": span_hashes.at(
                        tokens.firsts[doc_idx] + start + edges, k - 1
                    ).view(np.int64),
                    "edges": edges,
                }
            )

    schema = "run long, offset int, doc_id long, start int, last_doc long, tail long, head long, edges int"
    return (
        only(texts, runs_by_doc)
        .join(runs_by_doc, "doc_id")
        .mapInArrow(expand_runs, schema)
    )


def _find_repeated_arcs(arcs: DataFrame) -> DataFrame:
    """Return the distinct arcs that occur in several documents, each with its source."""
    distinct_arcs = arcs.groupBy("tail", "head", "edges").agg(
        F.min("doc_id").alias("source_doc"),
        min_by("start", "doc_id").alias("source_start"),
        F.max("last_doc").alias("last_doc"),
    )
    return distinct_arcs.where("source_doc < last_doc").drop("last_doc")


def _compact_unitigs(repeated_arcs: DataFrame) -> DataFrame:
    """Add each arc's ``unitig``. A unitig is contiguous in its source, so one join with the junctions is enough."""
    endpoints = repeated_arcs.selectExpr(
        "source_doc",
        "stack(2, tail, 1, source_start, head, 0, source_start + edges) as (node, leaves, place)",
    )
    one_in_one_out = "count(*) = 2 and sum(leaves) = 1"
    same_source = "min(source_doc) = max(source_doc) and min(place) = max(place)"
    nodes = endpoints.groupBy("node").agg(
        expr(f"not ({one_in_one_out} and {same_source}) as is_junction")
    )
    junctions = materialize_and_release_shuffle(
        nodes.where("is_junction").withColumnRenamed("node", "tail")
    )
    source_window = Window.partitionBy("source_doc").orderBy("source_start")
    last_junction = F.max(when(col("is_junction"), col("source_start"))).over(
        source_window
    )
    return (
        salted_join(repeated_arcs, junctions, ["tail"], "left")
        .withColumn("unitig", last_junction)
        .drop("is_junction")
    )


def _build_walks(runs: DataFrame, arcs: DataFrame, unitig_arcs: DataFrame) -> DataFrame:
    """Propagate unitigs from arcs to distinct runs to documents, merging adjacent intervals."""
    arc_key = xxhash64("tail", "head", "edges").alias("arc")
    arc_sources = unitig_arcs.select(
        arc_key, "edges", "source_doc", "source_start", "unitig"
    )
    matched_arcs = salted_join(
        arcs.select(arc_key, "run", "offset"), arc_sources, ["arc"]
    ).selectExpr(
        "run",
        "source_doc",
        "unitig",
        "source_start - offset as origin",
        "offset as start",
        "offset + edges as end",
    )
    # Where a minimizer recurs, a run can diverge from a unitig at an edited word and rejoin it later.
    run_intervals = _merge_intervals(
        matched_arcs, ["run", "source_doc", "unitig", "origin"]
    )
    doc_intervals = salted_join(
        runs.selectExpr("run", "doc_id", "start as place"),
        materialize_and_release_shuffle(run_intervals),
        ["run"],
    ).selectExpr(
        "doc_id",
        "source_doc",
        "unitig",
        "origin - place as shift",
        "place + start as start",
        "place + end as end",
    )
    return _merge_intervals(
        doc_intervals.where("source_doc < doc_id"),
        ["doc_id", "source_doc", "unitig", "shift"],
    ).selectExpr(
        "doc_id",
        "start",
        "end - start as edges",
        "source_doc",
        "unitig",
        "start + shift as source_start",
    )


def _merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping ``start`` to ``end`` intervals that have the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        coalesce(previous_max_end < col("start"), lit(True)), col("start")
    )
    return (
        intervals.withColumn("opening", merged_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
