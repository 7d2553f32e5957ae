"""Range join on integer row positions."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from touchpath.operators.skew import HotKeys, salted_join_with_hot_keys
from touchpath.sources.sizes import is_small

MIN_BLOCK_ROWS = 128


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    position: str,
    low: str,
    high: str,
    longest: int = 0,
) -> DataFrame:
    """Join on ``keys`` where the right row's ``position`` is between the SQL expressions ``low`` and ``high``, inclusive.

    Positions must be non-negative and unique per key. They are binned into blocks and the block is added
    to the join key, so long ranges are spread across tasks and short ones are compared only with nearby
    rows. Hot blocks are salted. ``longest`` is an approximate upper bound on range length; its square
    root sets the block size (at least ``MIN_BLOCK_ROWS``) and bounds the blocks per left row.
    """
    block_size = max(MIN_BLOCK_ROWS, isqrt(longest))
    valid_ranges = left.selectExpr("*", f"{low} as _low", f"{high} as _high").where(
        "_low <= _high"
    )
    left_blocks = valid_ranges.selectExpr(
        "*",
        f"explode(sequence(_low div {block_size}, _high div {block_size})) as _block",
    )
    right_blocks = right.selectExpr("*", f"{position} div {block_size} as _block")
    join_keys = [*keys, "_block"]
    if is_small(left_blocks) and is_small(right_blocks):
        # Spark would coalesce inputs this small into one partition, regardless of the join's output size.
        num_partitions = left.sparkSession.sparkContext.defaultParallelism
        left_blocks = left_blocks.repartition(num_partitions, *join_keys)
        right_blocks = right_blocks.repartition(num_partitions, *join_keys)
    # Spark's size estimate ignores the exploded blocks, so hint a sort-merge join to avoid broadcasting them.
    candidate_pairs = salted_join_with_hot_keys(
        left_blocks.hint("merge"), right_blocks, HotKeys.find(left_blocks, join_keys)
    )
    return candidate_pairs.where(f"{position} between _low and _high").drop(
        "_low", "_high", "_block"
    )
