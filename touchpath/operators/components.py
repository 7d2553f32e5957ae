"""Connected components for graphs with long paths, high-degree vertices and unbounded component sizes.

The graph is contracted into stars using the alternating algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the iteration count is
logarithmic in the longest path. The paper's small-star step is replaced by a union-find within each
partition, which makes at least as much progress and saves iterations.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from touchpath.operators.skew import HotKeys, shuffled_join
from touchpath.settings import ROWS_PER_TASK, get_setting
from touchpath.sources.scratch import IterationCheckpointer


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root vertex as ``node``, with its component's minimum vertex as ``root``.

    ``links`` has two columns of the same type. Ordering, duplicates, self-loops and edges with nulls are ignored.
    """
    valid_edges = links.toDF("a", "b").where("a != b")
    checkpointer = IterationCheckpointer(links.sparkSession)
    edges = checkpointer.advance(
        valid_edges.selectExpr(
            "greatest(a, b) as node", "least(a, b) as root"
        ).distinct()
    )
    edge_count, unconverged = edges.count(), True
    while edge_count and unconverged:
        edges = checkpointer.advance(_contract_edges(edges, edge_count))
        edge_count, unconverged = _convergence_counts(edges)
    return edges


def _contract_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, then run union-find within each partition."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lower"))
        .withColumnRenamed("node", "root")
    )
    redirected_edges = shuffled_join(
        edges, min_neighbours, ["root"], "left"
    ).selectExpr("node", "coalesce(lower, root) as root")
    num_partitions = ceil(edge_count / get_setting(edges.sparkSession, ROWS_PER_TASK))
    salt = HotKeys.find(edges, ["node"]).salt(["root"])
    return _union_find_per_partition(
        redirected_edges.repartition(num_partitions, "node", salt)
    )


def _convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged vertices, which point to a root and have at least one other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (vertex, roots)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("roots").alias("roots"), count("*").alias("edges")
    )
    return tuple(
        degrees.agg(F.sum("roots"), expr("count_if(roots > 0 and edges > 1)")).first()
    )


def _union_find_per_partition(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        vertices = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(table[column], vertices).to_numpy()
            for column in ("node", "root")
        )
        parent = np.arange(len(vertices))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(vertices)))
        yield pa.record_batch(
            [vertices.take(non_roots), vertices.take(parent[non_roots])],
            ["node", "root"],
        )

    return edges.mapInArrow(union_find, edges.schema)
