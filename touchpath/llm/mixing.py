"""Mix sources to target weights, meeting each source's budget with a subset sum over whole documents.

A source's target splits into full epochs and a remainder. The remainder is solved on the source's
histogram of exact document sizes, which has fewer than sqrt(2 * total size) + 1 rows. Most of it is
sampled proportionally across sizes to preserve the length distribution, and a bounded knapsack
fills the rest. A seeded hash then selects the documents of each size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from touchpath.llm.steps import deduplicate_by_id
from touchpath.llm.text import select_texts, word_count
from touchpath.operators.ranking import with_row_number
from touchpath.sources.scratch import materialize

# Portion of the remainder reserved for the knapsack solver, whose DP table is twice as long as its budget.
KNAPSACK_BUDGET = 50_000

# A (source, size) group can be very large, so its documents are ranked within 2**8 hash ranges.
RANGE_BITS = 8


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size``, an expression over ``text`` that defaults to its word count.

    Null and empty texts have size 0, and null is treated as a regular source. For duplicate ids, the
    row with the largest size supplies both size and source. Rows with a null id are dropped.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    row_sizes = select_texts(docs, "source").select(
        "doc_id", struct(size.alias("size"), "source").alias("row")
    )
    return materialize(
        row_sizes.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(
        sizes.selectExpr("source", "source is null as unnamed").distinct()
    )
    numbered = with_row_number(sources, "number", ["unnamed", "source"])
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
) -> DataFrame:
    """Allocate ``budget`` (default: total corpus size) by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed to the
    other sources until none exceeds its cap. Sources without a positive weight get a target of 0.
    """
    totals = (
        _with_null_safe_key(sizes)
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"))
    )
    weighted = totals.join(
        _with_null_safe_key(weights)
        .groupBy("key")
        .agg(F.max("weight").alias("weight")),
        "key",
        "left",
    )
    sources = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale, next_scale = -1.0, 0.0
    while next_scale > scale * (1 + 1e-12):
        scale = next_scale
        is_capped = weight * scale >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
    return sources.select(
        "key.source", "source_size", least(weight * scale, cap).alias("target")
    )


def build_mix_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` in the mix.

    Copy counts within a source differ by at most one, except that empty documents get none. Documents of
    equal size are selected by a hash of their id and ``seed``, so the result is independent of partitioning.
    """
    sample_hash = xxhash64("doc_id", lit(seed))
    docs = _with_null_safe_key(sizes).withColumn(
        "hash_range", shiftright(sample_hash, 64 - RANGE_BITS)
    )
    partition_keys = ["key", "size", "hash_range"]
    range_counts = materialize(
        docs.groupBy(*partition_keys).agg(F.count("*").alias("docs"))
    )
    histogram = (
        range_counts.groupBy("key", "size")
        .agg(F.sum("docs").alias("docs"))
        .join(_with_null_safe_key(targets), "key")
    )

    def allocate_remainder(source_histogram: pa.Table) -> pa.Table:
        source_histogram = source_histogram.sort_by("size")
        remainder = round(source_histogram["target"][0].as_py()) % max(
            source_histogram["source_size"][0].as_py(), 1
        )
        extra_counts = fit_budget(
            source_histogram["size"].to_numpy(),
            source_histogram["docs"].to_numpy(),
            remainder,
            seed,
        )
        return source_histogram.drop_columns("docs").append_column(
            "extra", pa.array(extra_counts)
        )

    schema = histogram.drop("docs").withColumn("extra", lit(None).cast("long")).schema
    quotas = range_counts.join(
        histogram.groupBy("key").applyInArrow(allocate_remainder, schema),
        ["key", "size"],
    )
    range_offset = F.sum("docs").over(
        Window.partitionBy("key", "size").orderBy("hash_range")
    ) - col("docs")
    docs_with_quotas = docs.join(
        quotas.withColumn("extra", col("extra") - range_offset), partition_keys
    )

    has_extra_copy = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(sample_hash, "doc_id")
    ) <= col("extra")
    full_epochs = expr("cast(bround(target) as long) div greatest(source_size, 1)")
    copies = when(col("size") > 0, full_epochs + has_extra_copy.cast("long")).otherwise(
        0
    )
    return docs_with_quotas.select(
        "doc_id", "key.source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to ``plan``, adding or replacing a 1-based ``copy`` column.

    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    copy_counts = plan.where("copies > 0").select("doc_id", "copies")
    unique_docs = (
        deduplicate_by_id(docs).drop("copy").select("doc_id", struct("*").alias("row"))
    )
    return unique_docs.join(copy_counts, "doc_id").select(
        "row.*", explode(sequence(lit(1), "copies")).alias("copy")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return df.withColumn("key", struct("source")).drop("source")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select to approximate ``budget``. ``sizes`` must be ascending."""
    selected_counts = np.zeros(len(sizes), np.int64)
    nonempty_indices = np.flatnonzero(sizes > 0)
    total_size = int(sizes @ counts)
    proportional_budget = max(budget - KNAPSACK_BUDGET, 0)
    cumulative_size = allocated = 0
    for index in nonempty_indices[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_size += size * count
        selected_counts[index] = min(
            (cumulative_size * proportional_budget // total_size - allocated) // size,
            count,
        )
        allocated += size * int(selected_counts[index])
    order = np.random.default_rng(seed).permutation(nonempty_indices)
    selected_counts[order] += nearest_subset_sum(
        sizes[order], (counts - selected_counts)[order], budget - allocated
    )
    return selected_counts


def nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Solve a bounded knapsack for the sum nearest to ``budget``, using at most ``counts`` items of each size.

    Ties go to the smaller sum.
    """
    max_sum = 2 * budget
    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    items = [
        (index, count)
        for index, count in _binary_split_counts(counts)
        if sizes[index] * count <= max_sum
    ]
    for item_index, (index, count) in enumerate(items):
        if reachable[budget]:
            break
        item_size = sizes[index] * count
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while remaining:
        index, count = items[backpointers[remaining]]
        selected_counts[index] += count
        remaining -= sizes[index] * count
    return selected_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into parts of 1, 2, 4, ... and a remainder, whose subsets sum to any value up to the count."""
    for index, remaining in enumerate(counts.tolist()):
        part_size = 1
        while remaining > 0:
            yield index, min(part_size, remaining)
            remaining = remaining - part_size
            part_size = 2 * part_size
