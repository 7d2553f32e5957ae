"""Estimate how exposure to a medium changes the odds that a session converts.

Mediums are free text with unbounded cardinality, so they are never collected, globally or per customer.
A session's log odds are a running sum of coefficients over the customer's first exposures, and a
coefficient's gradient is a sum over the sessions after that exposure. The coefficients stay in a DataFrame.
As in Chen et al., "Large-scale L-BFGS using MapReduce" (2014), the optimiser uses only inner products of its columns.
"""

from __future__ import annotations

from math import log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from touchpath.learning.mediums import medium_or_default
from touchpath.models.activity import IS_SESSION, distinct_activities
from touchpath.operators.skew import salted_join
from touchpath.operators.timeline import Timeline, running_count, earlier, later
from touchpath.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_if_expensive,
)

_EXPOSURE_COLUMNS = {"exposed_sessions": "sessions", "exposed_converted": "converted"}


def estimate_medium_lift(
    events: DataFrame, penalty: float, tolerance: float = 0.005, max_passes: int = 500
) -> DataFrame:
    """Return each medium's exposure counts and coefficient from a logistic regression of conversion on exposure.

    The fit minimises the mean log loss plus ``penalty`` times the squared coefficients, until they are
    within ``tolerance`` of the optimum. Raises ``RuntimeError`` if that takes more than ``max_passes``.
    """
    activities = materialize(
        distinct_activities(
            events.where("user_pseudo_id is not null"), through="medium"
        )
    )
    segments = materialize(_exposure_segments(activities))
    sessions, converted = segments.agg(F.sum("sessions"), F.sum("converted")).first()
    paths = Timeline.of(segments, ["path"], ["seen"])
    exposure = _sum_by_exposure(paths, **_EXPOSURE_COLUMNS)
    if converted in (0, sessions):
        return exposure.selectExpr(
            "*", "double(null) as coefficient", "double(null) as intercept"
        )
    loss = _LogisticLoss(
        paths, exposure, sessions, converted / sessions, penalty, max_passes
    )
    return loss.model(_minimise_lbfgs(loss, tolerance)).select(
        "medium", *_EXPOSURE_COLUMNS, "coefficient", "intercept"
    )


def _exposure_segments(activities: DataFrame) -> DataFrame:
    """Count ``sessions`` and ``converted`` sessions from a customer's ``seen``-th new ``medium`` up to the next.

    Customers exposed to the same mediums in the same order are aggregated into one ``path``, so the cost
    of an iteration doesn't grow with the number of customers on a path.
    """
    sessions = activities.where(IS_SESSION)
    first_exposures = sessions.groupBy(
        "customer", medium_or_default().alias("medium")
    ).agg(F.min("ts").alias("ts"))
    converting = (
        activities.where(f"not {IS_SESSION}")
        .selectExpr("session_uid", "true as converted")
        .distinct()
    )
    labelled = sessions.select("customer", "ts", "session_uid").join(
        converting, "session_uid", "left"
    )
    combined = first_exposures.unionByName(labelled, allowMissingColumns=True)
    # Exposure rows have a null session ID, so they sort before sessions with the same timestamp.
    timeline = Timeline.of(combined, ["customer"], ["ts", "session_uid", "medium"])
    by_segment = timeline.running(
        seen=running_count("medium is not null")
    ).rows.groupBy("customer", "seen")
    counts = count("session_uid").alias("sessions"), count("converted").alias(
        "converted"
    )
    segments = materialize_if_expensive(
        by_segment.agg(F.max("medium").alias("medium"), *counts)
    )
    path_hash = expr(
        "struct(bit_xor(xxhash64(seen, medium)), bit_xor(xxhash64(medium, seen))) as path"
    )
    paths = segments.groupBy("customer").agg(path_hash)
    by_path = salted_join(segments, paths, ["customer"]).groupBy(
        "path", "seen", "medium"
    )
    return by_path.agg(
        F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted")
    )


def _sum_by_exposure(paths: Timeline, *segment_cols: str, **metrics: str) -> DataFrame:
    """Per medium, sum ``metrics`` over all exposed segments and ``segment_cols`` over first-exposure segments."""
    timeline = paths.running(
        **{name: later("sum", column) for name, column in metrics.items()}
    )
    sums = [
        f"sum({column} + nvl({name}, 0)) as {name}" for name, column in metrics.items()
    ]
    return timeline.rows.groupBy("medium").agg(
        *map(expr, sums), *(F.sum(column).alias(column) for column in segment_cols)
    )


class _LogisticLoss:
    """L2-regularised logistic loss, with centred and scaled features.

    A point holds the intercept followed by one weight per entry of the mediums' ``basis``. The basis holds
    each medium's share of exposed sessions, followed by its gradient from every pass so far.
    """

    def __init__(
        self,
        paths: Timeline,
        exposure: DataFrame,
        sessions: int,
        rate: float,
        penalty: float,
        passes: int,
    ):
        self.paths = paths
        self.sessions = sessions
        self.penalty = penalty
        self.size = passes + 2
        self.used = 2
        self.base = log(rate / (1 - rate))
        self.variance = rate * (1 - rate)
        self.products = np.eye(self.size)
        self.iteration = IterationCheckpointer(exposure.sparkSession)
        share = col("exposed_sessions") / sessions
        scale = 1 / F.sqrt(self.variance * share * (1 - share) + 2 * penalty)
        self.mediums = self.iteration.advance(
            exposure.withColumns({"scale": scale, "basis": array(share * scale)})
        )

    def dot(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the inner product of two vectors given in basis coordinates."""
        return float(left @ self.products @ right)

    def error_bound(self, gradient: np.ndarray) -> float:
        """Bound the distance to the optimal coefficients, using the strong convexity provided by the penalty."""
        return sqrt(
            max(self.dot(gradient, gradient), 0) * (self.variance + 2 * self.penalty)
        ) / (2 * self.penalty)

    def model(self, point: np.ndarray) -> DataFrame:
        """Return the mediums with their ``coefficient`` and the ``intercept`` at ``point``."""
        weights = ", ".join(f"{weight!r}D" for weight in point[1 : self.used].tolist())
        terms = f"zip_with(basis, array({weights}), (entry, weight) -> entry * weight)"
        coefficient = expr(
            f"scale * aggregate({terms}, 0D, (total, term) -> total + term)"
        )
        intercept = (
            self.base + point[0] / sqrt(self.variance) - self.products[1] @ point
        )
        return self.mediums.withColumns(
            {"coefficient": coefficient, "intercept": lit(float(intercept))}
        )

    def evaluate(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient in one pass over the paths."""
        if self.used == self.size:
            raise RuntimeError(
                f"The lift model has not converged in {self.size - 2} passes."
            )
        model = self.model(point)
        weights = model.select("medium", "coefficient", "intercept")
        timeline = self.paths.map(lambda df: salted_join(df, weights, ["medium"]))
        timeline = timeline.running(odds=earlier("sum", "coefficient"))
        timeline = timeline.with_columns(
            odds="nvl(odds, 0) + coefficient + intercept"
        ).with_columns(
            excess="sessions / (1 + exp(-odds)) - converted",
            loss="sessions * (greatest(odds, 0) + log1p(exp(-abs(odds)))) - converted * odds",
        )
        sums = _sum_by_exposure(timeline, "loss", "excess", slope="excess")
        self.mediums = self.iteration.advance(
            model.drop("loss", "excess")
            .join(sums, "medium")
            .selectExpr(
                "medium",
                *_EXPOSURE_COLUMNS,
                "scale",
                f"array_append(basis, scale * (slope / {self.sessions} + {2 * self.penalty}D * coefficient)) as basis",
                f"loss / {self.sessions} + {self.penalty}D * coefficient * coefficient as loss",
                f"excess / {self.sessions} as excess",
            )
        )
        new_index, self.used = self.used, self.used + 1
        stats_expr = f"array(loss, excess, basis[0] * basis[0]) || transform(basis, entry -> entry * basis[{new_index - 1}])"
        totals = (
            self.mediums.selectExpr(f"posexplode({stats_expr})")
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        loss, residual, self.products[1, 1], *inner_products = (
            total for _, total in sorted(totals)
        )
        self.products[new_index, 1 : self.used] = self.products[
            1 : self.used, new_index
        ] = inner_products
        gradient = np.zeros(self.size)
        gradient[[0, 1, new_index]] = residual / sqrt(self.variance), -residual, 1
        return loss, gradient


def _minimise_lbfgs(loss: _LogisticLoss, tolerance: float) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    point, history = np.zeros(loss.size), []
    value, gradient = loss.evaluate(point)
    while loss.error_bound(gradient) > tolerance:
        step = -_lbfgs_direction(loss, gradient, history)
        while (trial := loss.evaluate(point + step))[0] > value:
            step /= 5
        if loss.dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _lbfgs_direction(
    loss: _LogisticLoss,
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(loss.dot(step, direction) / loss.dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= max(
        (
            loss.dot(step, grad_diff) / loss.dot(grad_diff, grad_diff)
            for step, grad_diff in history
        ),
        default=1,
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - loss.dot(grad_diff, direction) / loss.dot(step, grad_diff)
        ) * step
    return direction
