"""Near-duplicate clustering by weighted Jaccard similarity: BagMinHash, LSH banding and exact multiset overlap.

Documents that share a band are candidates. A skewed bucket may hold a third of the corpus, so its
pairs are never enumerated. Instead:

1. Compare each bucket's members with one representative. This resolves groups of duplicates in linear time.
2. Prune clusters that share too few shingles with other clusters to reach the threshold.
   This resolves buckets of boilerplate and of heavily edited copies.
3. Compare the remaining documents exactly in block pairs of bounded size, each emitting a spanning forest.
   A group's largest cluster is never compared with itself.

Every candidate pair is therefore verified, proven to be below the threshold, or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    size,
    struct,
)

from touchpath.llm.arrays import to_list_array, mix64, lengths_to_offsets, iter_chunks
from touchpath.llm.bag_minhash import Bags, band_keys
from touchpath.llm.steps import (
    can_broadcast_keys,
    only,
    materialize_and_release_shuffle,
    deduplicate_repeated_ids,
    without,
)
from touchpath.llm.text import select_texts
from touchpath.operators.components import connected_components
from touchpath.operators.skew import salted_join
from touchpath.sources.scratch import materialize

Amount = TypeVar("Amount", Column, np.ndarray)

# Blocks are compared in pairs. A document with up to this many shingles uses one block slot; longer ones use more.
SHINGLES_PER_PLACE = 1_000

# Groups with more blocks than this outside their largest cluster get a new representative before block comparison.
LARGE_GROUP_BLOCKS = 16

# Maximum number of shingles per dense matrix when accumulating the overlaps between two blocks.
MATRIX_COLUMNS = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    With the default bands, a pair exactly at ``threshold`` has a false negative rate of 3 in a million,
    and more similar pairs are missed far less often. ``block_places`` only affects task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    slots_per_band: int = 5
    block_places: int = 256

    def is_reached(self, overlap: Amount, combined_size: Amount) -> Amount:
        """Return whether two bags meet the threshold, with a rounding tolerance for pairs exactly on it."""
        return overlap >= combined_size * (
            self.threshold / (1 + self.threshold) * (1 - 1e-12)
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its connected component) and a ``kept`` flag.

    Texts shorter than one shingle match only if they have the same words, so all null and empty
    texts form one cluster. Rows are deduplicated by id, keeping the longest text. Long texts are
    not truncated, rows with a null id are dropped, and other columns are ignored.
    """
    texts = deduplicate_repeated_ids(select_texts(docs))
    clusters = _with_cluster_id(texts.select("doc_id"), _build_clusters(texts, config))
    return clusters.withColumn("kept", expr("doc_id = class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster, preserving all columns."""
    return without(
        docs, _build_clusters(deduplicate_repeated_ids(select_texts(docs)), config)
    )


def _build_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all documents except the one with the smallest id in each cluster."""
    sketches = materialize(_compute_sketches(texts, config))
    identical_bags = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("rows")
    )
    identical_bags = salted_join(
        sketches.select("bag", "doc_id"),
        materialize(identical_bags.where("rows > 1")),
        ["bag"],
    )
    clusters = materialize(
        identical_bags.where("doc_id != class_id").select("doc_id", "class_id")
    )
    members = materialize_and_release_shuffle(
        _candidate_groups(without(sketches, clusters))
    )
    bags = materialize_and_release_shuffle(
        _build_shingle_bags(
            only(texts, members.selectExpr("stack(2, group, doc_id) as doc_id")), config
        )
    )

    assignments = members.selectExpr(
        "group",
        "doc_id",
        "doc_id as class_id",
        "group as leader",
        "group as leader_class",
    )
    prev_unresolved_blocks = float("inf")
    while True:
        clusters = _merge_clusters(
            clusters, _link_to_representatives(assignments, bags, config)
        )
        members = _filter_unresolved_groups(
            _with_cluster_id(assignments.select("group", "doc_id"), clusters)
        )
        members = materialize(_prune_by_overlap_bound(members, bags, config))
        blocks = materialize(_plan_blocks(members, config))
        unresolved_blocks = blocks.agg(F.max("stray_blocks")).first()[0]
        if unresolved_blocks is None:
            return clusters
        # An outlier representative leaves many members unmatched; retrying with a more typical one may resolve them.
        if (
            unresolved_blocks <= LARGE_GROUP_BLOCKS
            or unresolved_blocks > 0.75 * prev_unresolved_blocks
        ):
            return _merge_clusters(
                clusters, _link_block_pairs(members, blocks, bags, config)
            )
        assignments = _assign_representatives(members)
        prev_unresolved_blocks = unresolved_blocks


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with a 128-bit digest of its shingles (``bag``) and its LSH band keys (``bands``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, piece_bytes=2**19):
            bags = Bags.of_shingles(chunk["text"], config.shingle_words)
            keys = band_keys(
                bags.signatures(config.bands * config.slots_per_band), config.bands
            )
            elements, start_offsets = bags.units(), lengths_to_offsets(bags.sizes)[:-1]
            digests = np.column_stack(
                [
                    np.add.reduceat(values, start_offsets)
                    for values in (elements, mix64(elements))
                ]
            )
            bands = to_list_array(keys.ravel(), np.full(len(chunk), config.bands))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "bag": list(map(bytes, digests)),
                    "bands": bands,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, bag binary, bands array<long>"
    )


def _build_shingle_bags(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with the elements of its shingle bag (``units``) and their count (``size``)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = Bags.of_shingles(chunk["text"], config.shingle_words)
            elements = to_list_array(bags.units(), bags.sizes)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "units": elements, "size": bags.sizes}
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, units array<long>, size long"
    )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Pair each LSH bucket's smallest id (``group``) with its other members, merging buckets that share that id."""
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("group"), count("*").alias("rows")
    )
    buckets = materialize_and_release_shuffle(buckets.where("rows > 1"))
    if can_broadcast_keys(buckets):
        entries = materialize(
            entries.join(broadcast(buckets.select("bucket")), "bucket", "semi")
        )
    members = salted_join(entries, buckets, ["bucket"])
    return members.where("doc_id != group").select("group", "doc_id").distinct()


def _link_to_representatives(
    assignments: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return an edge from each member's cluster to its representative's, if the two documents meet the threshold."""
    member_bags = only(bags, assignments).join(assignments, "doc_id")
    representative_bags = only(bags, assignments.selectExpr("leader as doc_id")).toDF(
        "leader", "leader_units", "leader_size"
    )
    pairs = salted_join(
        member_bags,
        representative_bags,
        ["leader"],
        skewed_like=assignments,
        spread_by=["doc_id"],
    )
    overlap = size(array_intersect("units", "leader_units"))
    is_similar = config.is_reached(overlap, col("size") + col("leader_size"))
    return materialize_and_release_shuffle(
        pairs.where(is_similar).select("class_id", "leader_class")
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return the updated cluster assignments."""
    components = connected_components(edges)
    with_roots = salted_join(
        clusters, components.toDF("class_id", "root"), ["class_id"], "left"
    )
    return materialize(
        with_roots.selectExpr("doc_id", "coalesce(root, class_id) as class_id").union(
            components
        )
    )


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups that still contain more than one cluster."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    )
    return materialize(
        salted_join(members, materialize(groups.where("is_mixed")), ["group"], "semi")
    )


def _prune_by_overlap_bound(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members that can still meet the threshold, adding ``size`` and the shared-to-size ratio ``typical``.

    A document's overlap with a match is bounded by ``shared``, the number of elements its cluster has in common
    with other clusters. A match is at least as large as both the overlap and the group's smallest remaining member.
    """
    docs = materialize(members.select("doc_id", "class_id").distinct())
    cluster_elements = (
        only(bags, docs)
        .join(docs, "doc_id")
        .select("class_id", explode("units").alias("unit"))
        .distinct()
    )
    element_counts = cluster_elements.groupBy("unit").agg(
        count("*").alias("classes"), F.min("class_id").alias("class_id")
    )
    exclusive_elements = element_counts.where("classes = 1").selectExpr(
        "class_id", "-1 as units"
    )
    shared_counts = (
        exclusive_elements.union(cluster_elements.selectExpr("class_id", "1"))
        .groupBy("class_id")
        .agg(F.sum("units").alias("shared"))
    )
    overlap_bounds = salted_join(
        docs, materialize_and_release_shuffle(shared_counts), ["class_id"]
    ).join(bags.select("doc_id", "size"), "doc_id")
    candidates = overlap_bounds.where(
        config.is_reached(col("shared"), expr("size + shared"))
    )
    candidates = materialize(members.join(candidates.drop("class_id"), "doc_id"))
    with_min_size = salted_join(
        candidates,
        materialize(candidates.groupBy("group").agg(F.min("size").alias("smallest"))),
        ["group"],
    )
    eligible = with_min_size.where(
        config.is_reached(col("shared"), expr("size + smallest"))
    )
    return eligible.selectExpr(
        "group", "doc_id", "class_id", "size", "shared / size as typical"
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    representatives = members.groupBy("group").agg(
        F.max(struct("typical", "doc_id", "class_id")).alias("best")
    )
    assignments = salted_join(
        members,
        representatives.selectExpr(
            "group", "best.doc_id leader", "best.class_id leader_class"
        ),
        ["group"],
    )
    return materialize(assignments.where("doc_id != leader").drop("size", "typical"))


def _plan_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each multi-cluster group's largest cluster, with block counts for that cluster and for the rest."""
    block_count = F.sum(ceil(col("size") / SHINGLES_PER_PLACE)) / config.block_places
    cluster_blocks = members.groupBy("group", "class_id").agg(
        block_count.alias("blocks")
    )
    groups = cluster_blocks.groupBy("group").agg(
        count("*").alias("classes"),
        max_by("class_id", struct("blocks", "class_id")).alias("main_class"),
        ceil(F.max("blocks")).alias("main_blocks"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("stray_blocks"),
    )
    return groups.where("classes > 1")


def _link_block_pairs(
    members: DataFrame, blocks: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing blocks pairwise.

    Each block outside the largest cluster is compared with every block in its group, including itself.
    """
    block_assignments = salted_join(members, blocks, ["group"]).selectExpr(
        "group",
        "doc_id",
        "class_id",
        "if(class_id = main_class, stray_blocks + pmod(xxhash64(doc_id), main_blocks),"
        " pmod(xxhash64(doc_id), stray_blocks)) as block",
        "stray_blocks + if(class_id = main_class, 0, main_blocks) as partners",
    )
    with_bags = block_assignments.join(only(bags, members), "doc_id")
    block_pairs = with_bags.withColumn(
        "partner", explode(expr("sequence(0, partners - 1)"))
    )
    block_pairs = block_pairs.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        left, right = (
            block_pair.filter(pc.equal(block_pair["block"], block_pair[side]))
            for side in ("low", "high")
        )
        combined_sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        is_similar = config.is_reached(
            _pairwise_overlaps(left["units"], right["units"]), combined_sizes
        )
        rows, columns = np.nonzero(is_similar)
        return _spanning_links(
            left["class_id"].to_numpy()[rows], right["class_id"].to_numpy()[columns]
        )

    return materialize_and_release_shuffle(
        block_pairs.groupBy("group", "low", "high").applyInArrow(
            compare_blocks, "one long, other long"
        )
    )


def _pairwise_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of every bag in ``left`` with every bag in ``right``."""
    sides = [side.combine_chunks() for side in (left, right)]
    common = pa.array(np.intersect1d(*(side.flatten().to_numpy() for side in sides)))
    entries = [
        (
            side.value_parent_indices().to_numpy(),
            pc.index_in(side.flatten(), common).fill_null(-1).to_numpy(),
        )
        for side in sides
    ]
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common), MATRIX_COLUMNS):
        width = min(MATRIX_COLUMNS, len(common) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, (rows, columns) in zip(matrices, entries):
            in_range = (columns >= start) & (columns < start + width)
            matrix[rows[in_range], columns[in_range] - start] = 1
        overlaps += matrices[0] @ matrices[1].T
    return overlaps


def _spanning_links(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the edges to a spanning forest with the same connectivity and at most one outgoing edge per cluster."""
    cluster_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(cluster_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_merged = root != np.arange(len(cluster_ids))
    return pa.table(
        {"one": cluster_ids[is_merged], "other": cluster_ids[root[is_merged]]}
    )
