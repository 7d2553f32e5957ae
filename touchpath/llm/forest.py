"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class Forest:
    """Trees stored as nested SQL ``if`` over the feature columns. Leaves hold the fraction of positive examples."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        num_trees: int,
        max_depth: int,
        seed: int,
    ) -> Forest:
        """Train each tree on a bootstrap sample of the size-bounded ``examples``, with random features per split.

        With 0/1 labels, minimising variance minimises Gini impurity, and a leaf's mean is a probability.
        """
        # Bootstrap sampling depends on row order, so a fixed order makes training reproducible.
        training_df = examples.select(
            *feature_cols, col(label_col).cast("double")
        ).repartition(1)
        training_df = training_df.sortWithinPartitions(*feature_cols, label_col)
        regressor = RandomForestRegressor(
            labelCol=label_col,
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = regressor.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(training_df)
        )
        return cls(
            tuple(
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
                for tree in model.trees
            )
        )

    def probability(self) -> Column:
        """Return the mean prediction of the trees, as an expression over the feature columns."""
        return expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")


def _tree_to_sql(debug_lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the next subtree of Spark ML's ``toDebugString`` output to SQL.

    A subtree is either ``Predict: p``, or ``If (feature n <= x)``, a subtree, ``Else`` and another subtree.
    """
    tokens = next(debug_lines).rstrip(")").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _tree_to_sql(debug_lines, feature_cols)
    next(debug_lines)
    return f"if({feature_cols[int(tokens[2])]} <= {tokens[4]}D, {left_sql}, {_tree_to_sql(debug_lines, feature_cols)})"
