"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchpath.settings import ROWS_PER_TASK, get_setting
from touchpath.sources.scratch import stored
from touchpath.sources.sizes import fits_broadcast, input_bytes, is_small

# A key outside the largest 10,000 holds at most 1/10,000 of the rows, so it needs no splitting.
MAX_HOT_KEYS = 10_000

# If a table's hot keys would need more splits than this, the split size increases instead.
MAX_PARTS = 20_000

# Expected sample size for a key at the skew threshold, which estimates its row count to about 10%.
COUNTED_ROWS = 100

# Emitting a join match is cheaper than sorting a row, so the per-task limit is this many times higher.
MATCHES_PER_ROW = 10

# Broadcasting keys via the driver only pays off if it avoids shuffling a table this many times their size.
BROADCAST_GAIN = 10

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys. ``parts`` maps each key's hash to its number of splits. Falsy if there are none.

    This only affects partitioning. Results stay correct even if a key is missed, its size is
    misestimated, or a hash collision marks it as hot.
    """

    keys: Sequence[str]
    parts: dict[int, int]
    part_rows: float

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling the key columns in a single scan, with minimal shuffle."""
        threshold = get_setting(rows.sparkSession, ROWS_PER_TASK)
        if is_small(rows):
            return cls(keys, {}, threshold)
        fraction = min(1.0, COUNTED_ROWS / threshold)
        sample_df = rows.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
        oversized, split_size = _find_oversized_keys(
            sample_df.groupBy("key").agg((F.count("*") / fraction).alias("size")),
            threshold,
        )
        return cls(
            keys,
            {row.key: ceil(row.size / split_size) for row in oversized},
            split_size,
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def largest(self) -> int:
        """Approximate upper bound on the row count of the largest key."""
        return ceil(max(self.parts.values(), default=1) * self.part_rows)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._among(self.parts) if self else lit(False)

    def salt(self, spread_by: Sequence[str]) -> Column:
        """Return each row's salt, which is 0 for non-hot keys.

        The salt is a hash of the row rather than a random number, so task retries are deterministic.
        """
        return pmod(F.hash(*spread_by), self._salts())

    def every_salt(self) -> Column:
        """Return a generator expression that replicates a row for every salt value of its key."""
        return explode(sequence(lit(0), self._salts() - 1))

    def _among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"xxhash64({', '.join(self.keys)}) in ({', '.join(f'{value}L' for value in hashes)})"
        )

    def _salts(self) -> Column:
        # Rounding up to powers of two keeps the expression to a few set lookups, however many keys are hot.
        hashes_by_salt_count = defaultdict(list)
        for key_hash, num_splits in self.parts.items():
            hashes_by_salt_count[1 << (num_splits - 1).bit_length()].append(key_hash)
        return coalesce(
            *(
                when(self._among(hashes), count)
                for count, hashes in hashes_by_salt_count.items()
            ),
            lit(1),
        )


def _find_oversized_keys(
    sizes_df: DataFrame, threshold: int
) -> tuple[list[Row], float]:
    """Return the keys whose ``size`` exceeds the threshold, and the target split size."""
    oversized = (
        sizes_df.where(col("size") > threshold)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return oversized, max(threshold, sum(row.size for row in oversized) / MAX_PARTS)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join on same-named key columns, using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined_df.drop(*right_aliases.values())


def _plain_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return left.join(right, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    join: Join = _plain_join,
) -> DataFrame:
    """Inner, left, semi or anti join a skewed ``left`` to a ``right`` that has few rows per key.

    If ``right`` is within Spark's broadcast threshold, it is broadcast and skew doesn't matter. Otherwise
    left rows with a hot key are salted by a hash of ``spread_by`` (all columns by default), and only
    the right rows for those keys are replicated. Detecting hot keys takes an extra scan of ``left``,
    or of ``skewed_like``, an optional cheaper table with the same key distribution.
    """
    if fits_broadcast(right):
        return join(left, right, list(keys), how)
    hot = HotKeys.find(left if skewed_like is None else skewed_like, keys)
    return salted_join_with_hot_keys(left, right, hot, how, spread_by, join)


def shuffled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
    join: Join = _plain_join,
) -> DataFrame:
    """Like ``salted_join``, but force a sort-merge join, for inputs that grow together.

    Broadcasts go through the driver, and Spark applies its threshold to each join separately. A loop or
    a chain of joins would send the driver the same rows repeatedly.
    """
    hot = HotKeys.find(left if skewed_like is None else skewed_like, keys)
    return salted_join_with_hot_keys(left, right.hint("merge"), hot, how, join=join)


def matching_rows(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Null-safe semi join ``table`` on all columns of ``wanted``, whose rows must be distinct."""
    return _filter_by_keys(table, wanted, "left_semi")


def other_rows(table: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Null-safe anti join ``table`` on all columns of ``unwanted``; the complement of ``matching_rows``."""
    return _filter_by_keys(table, unwanted, "left_anti")


def _filter_by_keys(table: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join, allowing a broadcast only if the keys are small relative to the table."""
    can_broadcast = input_bytes(keys) * BROADCAST_GAIN <= input_bytes(table)
    join_fn = salted_join if can_broadcast else shuffled_join
    return join_fn(table, keys, keys.columns, how, join=null_safe_join)


def salted_join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    join: Join = _plain_join,
) -> DataFrame:
    """Like ``salted_join``, but with precomputed hot keys for ``left``."""
    if not hot:
        return join(left, right, list(hot.keys), how)
    salted_left = left.withColumn("_salt", hot.salt(spread_by or left.columns))
    return join(
        salted_left,
        right.withColumn("_salt", hot.every_salt()),
        [*hot.keys, "_salt"],
        how,
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sized_like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two tables of distinct rows, where either or both may be skewed.

    The cross product of each hot key is split into a grid of task-sized tiles, so parallelism scales
    with the output size. Both sides are materialized to count their keys, unless ``sized_like``
    provides two tables whose per-key row counts are upper bounds for them.
    """
    spark = left.sparkSession
    if sized_like is None:
        left, right = sized_like = stored(left), stored(right)
    key_hash = xxhash64(*keys).alias("key")
    keys_df = (
        sized_like[0]
        .select(key_hash, lit(True).alias("is_left"))
        .union(sized_like[1].select(key_hash, lit(False)))
    )
    counts_df = keys_df.groupBy("key").agg(
        expr("greatest(count_if(is_left), 1) as height"),
        expr("greatest(count_if(not is_left), 1) as width"),
    )
    sizes_df = counts_df.withColumn("size", col("height").cast("double") * col("width"))
    oversized, tile_size = _find_oversized_keys(
        sizes_df, MATCHES_PER_ROW * get_setting(spark, ROWS_PER_TASK)
    )
    if not oversized:
        return left.join(right, list(keys))

    tile_counts = {grid.key: ceil(grid.size / tile_size) for grid in oversized}
    row_splits = {
        grid.key: min(
            tile_counts[grid.key],
            ceil(sqrt(tile_counts[grid.key] * grid.height / grid.width)),
        )
        for grid in oversized
    }
    left_hot = HotKeys(keys, row_splits, tile_size)
    right_hot = HotKeys(
        keys,
        {key: ceil(tile_counts[key] / row_splits[key]) for key in tile_counts},
        tile_size,
    )
    left = left.withColumn("_row", left_hot.salt(left.columns)).withColumn(
        "_column", right_hot.every_salt()
    )
    right = right.withColumn("_column", right_hot.salt(right.columns)).withColumn(
        "_row", left_hot.every_salt()
    )
    # Tiles have small inputs but large outputs. An explicit partition count stops Spark from coalescing them.
    num_partitions = max(
        sum(tile_counts.values()), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    join_keys = [*keys, "_row", "_column"]
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_row", "_column")
