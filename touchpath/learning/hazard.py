"""Data-driven attribution with an additive hazard model.

Each touch contributes a hazard (``strength``) that depends on its medium and on its age relative to
the journey's last touch. A journey with total hazard s converts with probability 1 - exp(-s). The
hazards are fitted to converting and non-converting journeys by expectation maximisation (EM). A touch's
credit is its share of the total hazard: the probability that it caused the conversion.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from touchpath.functions.times import DAY, to_micros, micros_between
from touchpath.learning.mediums import medium_or_default
from touchpath.models import attribution
from touchpath.models.journeys import Journeys
from touchpath.operators.skew import salted_join
from touchpath.operators.timeline import overall
from touchpath.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_if_expensive,
)

# Bucket boundaries in days. A touch's age bucket is the number of boundaries its age exceeds.
AGE_BUCKET_DAYS = (0, 1, 7, 30)

# Smoothing pseudo-count: each hazard is shrunk towards the mean by this many average touches.
PRIOR_TOUCHES = 10.0

TOUCH_TYPE_KEY = ["medium", "band"]


def _age_bucket(timestamp_col: str) -> Column:
    age = micros_between(timestamp_col, "last_touch_at")
    return sum((age > days * to_micros(DAY)).cast("int") for days in AGE_BUCKET_DAYS)


@dataclass(frozen=True, eq=False)
class HazardModel:
    """One positive ``strength`` per ``medium`` and age ``band``. Unseen touch types default to ``average``."""

    strengths: DataFrame
    average: float

    @classmethod
    def fit(
        cls, journeys: Journeys, tolerance: float = 1e-3, max_passes: int = 200
    ) -> HazardModel:
        """Run EM until the relative log-likelihood gain is within ``tolerance``, or raise after ``max_passes``."""
        pattern_counts = materialize(_count_journey_patterns(journeys))
        total_exprs = (
            "sum(if(converted, journeys / pattern.kinds, 0))",
            "sum(journeys * touches)",
        )
        conversions, touches = (
            total or 0 for total in pattern_counts.selectExpr(*total_exprs).first()
        )
        average = (conversions + 1) / (touches + 2)
        exposure_aggs = expr(f"{total_exprs[1]} as exposure"), expr(
            "sum(if(converted, 0, journeys * touches)) as in_vain"
        )
        checkpointer = IterationCheckpointer(pattern_counts.sparkSession)
        likelihood = None
        touch_types = checkpointer.advance(
            pattern_counts.groupBy(*TOUCH_TYPE_KEY).agg(
                *exposure_aggs, lit(average).alias("strength")
            )
        )
        for _ in range(max_passes):
            touch_types = checkpointer.advance(
                _update_strengths(
                    touch_types, pattern_counts.where("converted"), average
                )
            )
            previous = likelihood
            likelihood = touch_types.agg(F.sum("likelihood")).first()[0] or 0.0
            if previous is not None and likelihood - previous <= tolerance * abs(
                likelihood
            ):
                return cls(touch_types.select(*TOUCH_TYPE_KEY, "strength"), average)
        raise RuntimeError(
            f"The hazard model has not converged in {max_passes} passes."
        )

    def credit(self, journeys: Journeys) -> DataFrame:
        """Split each conversion's credit across its touches by strength, including those before a prior conversion."""
        by_band = map_from_entries(collect_list(struct("band", "strength"))).alias(
            "by_band"
        )
        strength_lookup = materialize(
            self.strengths.groupBy(col("medium").alias("named")).agg(by_band)
        )
        paths = journeys.paths()
        keyed_sessions = paths.sessions.withColumn("named", medium_or_default())
        sessions = materialize_if_expensive(
            salted_join(keyed_sessions, strength_lookup, ["named"], "left")
        )
        strength = coalesce(
            try_element_at("by_band", _age_bucket("activity_at")), lit(self.average)
        )
        return attribution.weighted_credit(replace(paths, sessions=sessions), strength)


def _count_journey_patterns(journeys: Journeys) -> DataFrame:
    """Count the ``journeys`` and per-type ``touches`` of each ``pattern``. A conversion ends a journey."""
    sessions = (
        journeys.identified()
        .timeline.where("is_session")
        .with_columns(converted="conversions_ahead > 0")
    )
    touches = sessions.running(["leg"], last_touch_at=overall("max", "ts")).rows
    journey_key = ["customer", "leg", "converted"]
    touch_type = [medium_or_default().alias("medium"), _age_bucket("ts").alias("band")]
    counts = materialize_if_expensive(
        touches.groupBy(*journey_key, *touch_type).agg(count("*").alias("touches"))
    )
    hash_exprs = "bit_xor(xxhash64(medium, band, touches)), bit_xor(xxhash64(touches, band, medium))"
    patterns = counts.groupBy(*journey_key).agg(
        expr(f"struct({hash_exprs}, count(*) as kinds) as pattern")
    )
    by_pattern = salted_join(counts, patterns, journey_key).groupBy(
        "pattern", "converted", *TOUCH_TYPE_KEY, "touches"
    )
    return by_pattern.agg(count("*").alias("journeys"))


def _update_strengths(
    touch_types: DataFrame, converted_patterns: DataFrame, average: float
) -> DataFrame:
    """Run one EM iteration, returning each touch type's new strength and pre-update log ``likelihood`` term."""
    by_pattern = salted_join(
        converted_patterns,
        touch_types.select(*TOUCH_TYPE_KEY, "strength"),
        TOUCH_TYPE_KEY,
    ).groupBy("pattern")
    probabilities = by_pattern.agg(expr("-expm1(-sum(touches * strength)) as chance"))
    expectations = (
        salted_join(converted_patterns, probabilities, ["pattern"])
        .groupBy(*TOUCH_TYPE_KEY)
        .agg(
            expr("sum(journeys * touches / chance) as causes"),
            expr("sum(journeys * ln(chance) / pattern.kinds) as fit"),
        )
    )
    return touch_types.join(expectations, TOUCH_TYPE_KEY, "left").selectExpr(
        *TOUCH_TYPE_KEY,
        "exposure",
        "in_vain",
        "nvl(fit, 0) - strength * in_vain as likelihood",
        f"(strength * nvl(causes, 0) + {PRIOR_TOUCHES * average}D) / (exposure + {PRIOR_TOUCHES}D) as strength",
    )
