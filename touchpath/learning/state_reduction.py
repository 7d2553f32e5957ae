"""Distributed state reduction for Markov chains that are too large to solve on one machine.

Selected inversion computes the inverse of the chain's matrix only on the matrix's sparsity pattern
(Takahashi, Fagan and Chen, 1973). Each pass uses joins to eliminate, in parallel, the states with a
lower degree than any neighbour, which removes the long tail of rare mediums. The remaining dense core
is inverted one block at a time, followed by back substitution through the passes in reverse. The method
is exact; an iterative solver would converge slowly on cycles from bot traffic and need one run per medium.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from touchpath.operators.ranking import with_row_number
from touchpath.operators.skew import many_to_many_join, salted_join
from touchpath.sources.scratch import IterationCheckpointer, materialize

# A square block with this many states per side takes 8 MB, and each task holds four blocks.
BLOCK_SIZE = 1_000

# Switch to dense inversion once a pass would eliminate less than this fraction of the remaining states.
MIN_PROGRESS = 0.1

_BLOCK_SCHEMA = "down int, across int, cells binary"


def selected_inverse(entries: DataFrame, tile_states: int = BLOCK_SIZE) -> DataFrame:
    """Return ``row``, ``col`` and ``value`` of the inverse for at least every position in ``entries``, even zeros.

    ``entries`` has those three columns in that order; values at the same position are summed. The matrix
    must not require pivoting, which holds for diagonally dominant matrices.
    """
    matrix = materialize(_with_transpose(entries))
    passes = []
    while (num_states := matrix.where("row = col").count()) > tile_states:
        pivots = materialize(_select_pivots(matrix))
        if not MIN_PROGRESS * num_states <= pivots.count() < num_states:
            break
        pivot_paths = materialize(_paths_through_pivots(matrix, pivots))
        passes.append((pivots, pivot_paths))
        remaining = matrix
        for axis in ("row", "col"):
            remaining = salted_join(
                remaining,
                pivots.selectExpr(f"row as {axis}"),
                [axis],
                "left_anti",
                skewed_like=matrix,
            )
        schur_updates = pivot_paths.selectExpr(
            "row", "col", "-row_to_pivot * pivot_to_col * diagonal"
        )
        matrix = materialize(
            _with_transpose(
                remaining.select("row", "col", "value").union(schur_updates)
            )
        )
    inverse = materialize(
        _invert_dense_core(matrix, num_states, ceil(num_states / tile_states))
    )
    for pivots, pivot_paths in reversed(passes):
        inverse = materialize(
            inverse.union(_back_substitute(inverse, pivots, pivot_paths))
        )
    return inverse


def _with_transpose(entries: DataFrame) -> DataFrame:
    """Return one row per position in the matrix or its transpose, with ``value`` and the transposed ``mirrored``."""
    stack_expr = "stack(2, row, col, double(value), 0d, col, row, 0d, double(value)) as (row, col, value, mirrored)"
    by_position = (
        entries.toDF("row", "col", "value").selectExpr(stack_expr).groupBy("row", "col")
    )
    return by_position.agg(
        F.sum("value").alias("value"), F.sum("mirrored").alias("mirrored")
    )


def _select_pivots(matrix: DataFrame) -> DataFrame:
    """Return ``row`` and ``diagonal`` for an independent set of rows to eliminate."""
    degrees = matrix.groupBy(col("row").alias("col")).count()
    # The hash breaks ties pseudo-randomly, so each pass eliminates a third of the rows of a path graph.
    row_stats = (
        salted_join(matrix, degrees, ["col"])
        .groupBy("row")
        .agg(
            expr("min(struct(count, xxhash64(col), col)).col as sparsest"),
            expr("sum(if(row = col, value, 0)) as diagonal"),
        )
    )
    return row_stats.where("row = sparsest").drop("sparsest")


def _paths_through_pivots(matrix: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return each path from a ``row`` via a ``pivot`` to a ``col``, with entries divided by the pivot's diagonal."""
    pivot_edges = salted_join(matrix.where("row != col"), pivots, ["row"])

    def scale_edges(axis: str, *extra_cols: str) -> DataFrame:
        scaled_exprs = (
            f"mirrored / diagonal as {axis}_to_pivot",
            f"value / diagonal as pivot_to_{axis}",
        )
        return pivot_edges.selectExpr(
            "row as pivot", f"col as {axis}", *scaled_exprs, *extra_cols
        )

    return many_to_many_join(
        scale_edges("row", "diagonal"), scale_edges("col"), ["pivot"]
    )


def _back_substitute(
    inverse: DataFrame, pivots: DataFrame, pivot_paths: DataFrame
) -> DataFrame:
    """Compute the inverse's entries in the pivot rows and columns from the entries among their neighbours."""
    terms = salted_join(pivot_paths, inverse, ["row", "col"]).selectExpr("""stack(3,
            pivot, col, -pivot_to_row * value,
            row, pivot, -value * col_to_pivot,
            pivot, pivot, pivot_to_row * value * col_to_pivot
        ) as (row, col, value)""")
    return (
        terms.union(pivots.selectExpr("row", "row", "1 / diagonal"))
        .groupBy("row", "col")
        .sum("value")
    )


def _invert_dense_core(
    matrix: DataFrame, num_states: int, num_blocks: int
) -> DataFrame:
    """Run Gauss-Jordan elimination on a ``num_blocks`` by ``num_blocks`` grid of dense blocks, one task per block."""
    block_size = ceil(num_states / num_blocks)
    row_numbers = with_row_number(
        matrix.where("row = col").select("row"), "number", ["row"]
    )
    indexed = matrix.select("row", "col", "value")
    for axis, block_col, offset_col in (("row", "down", "i"), ("col", "across", "j")):
        index_exprs = (
            f"row as {axis}",
            f"int((number - 1) div {block_size}) as {block_col}",
            f"(number - 1) % {block_size} as {offset_col}",
        )
        indexed = salted_join(
            indexed, row_numbers.selectExpr(*index_exprs), [axis], skewed_like=matrix
        )
    indexed = materialize(indexed)

    def build_block(key: tuple, entries: pa.Table) -> pa.Table:
        cells = np.eye(block_size) * (key[0] == key[1])
        cells[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
            "value"
        ].to_numpy()
        return pa.table(
            {"down": [key[0]], "across": [key[1]], "cells": [cells.tobytes()]}
        )

    def extract_entries(entries: pa.Table, block: pa.Table) -> pa.Table:
        cells = np.frombuffer(block["cells"][0].as_py()).reshape(block_size, block_size)
        values = cells[entries["i"].to_numpy(), entries["j"].to_numpy()]
        return entries.select(["row", "col"]).append_column("value", pa.array(values))

    grid = indexed.groupBy("down", "across").applyInArrow(build_block, _BLOCK_SCHEMA)
    checkpointer = IterationCheckpointer(matrix.sparkSession)
    for pivot in range(num_blocks):
        grid = checkpointer.advance(
            _gauss_jordan_step(grid, pivot, num_blocks, block_size)
        )
    cogrouped = indexed.groupBy("down", "across").cogroup(
        grid.groupBy("down", "across")
    )
    return cogrouped.applyInArrow(
        extract_entries, indexed.select("row", "col", "value").schema
    )


def _gauss_jordan_step(
    grid: DataFrame, pivot: int, num_blocks: int, block_size: int
) -> DataFrame:
    """Update each block from the pivot block and the corresponding blocks in the pivot row and column."""

    def update_block(key: tuple, group: pa.Table) -> pa.Table:
        blocks = {
            (row["down"], row["across"]): np.frombuffer(row["cells"]).reshape(
                block_size, block_size
            )
            for row in group.to_pylist()
        }
        (block_row, block_col), zeros = (part.as_py() for part in key), np.zeros(
            (block_size, block_size)
        )
        pivot_row_block = (
            np.eye(block_size)
            if block_col == pivot
            else blocks.get((pivot, block_col), zeros)
        )
        scaled = np.linalg.solve(blocks[pivot, pivot], pivot_row_block)
        current = (
            zeros if block_col == pivot else blocks.get((block_row, block_col), zeros)
        )
        cells = (
            scaled
            if block_row == pivot
            else current - blocks.get((block_row, pivot), zeros) @ scaled
        )
        return pa.table(
            {"down": [key[0]], "across": [key[1]], "cells": [cells.tobytes()]}
        )

    for axis in ("down", "across"):
        grid = grid.selectExpr(
            "*",
            f"explode(if({axis} = {pivot}, sequence(0, {num_blocks - 1}), array({axis}))) to_{axis}",
        )
    return grid.groupBy("to_down", "to_across").applyInArrow(
        update_block, _BLOCK_SCHEMA
    )
