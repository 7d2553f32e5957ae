"""Jobs that fit models to the journeys in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchpath import example_dates
from touchpath.functions.times import instant
from touchpath.learning import (
    bootstrap,
    lift,
    markov,
    matching,
    propensity,
    segments,
    shapley,
)
from touchpath.learning.hazard import HazardModel
from touchpath.models.inputs import (
    read_raw_events,
    read_journeys,
    staged_events,
    stitched_identities,
)
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.scratch import materialize


def attribution_confidence_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 400, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each medium's share of linear credit, resampling by customer.

    The intervals help distinguish real differences between mediums from noise. Sampling is hash-based, so
    the results are deterministic.
    """
    return bootstrap.bootstrap_share_intervals(
        read_journeys(spark, data_dir, "medium"), resamples, confidence
    )


def attribution_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each medium by its removal effect: the drop in conversion probability without it.

    Unlike the rule-based models, this also uses non-converting journeys. Returns one row per medium.
    A new journey starts after each session that closed a conversion.
    """
    return markov.removal_effects(read_journeys(spark, data_dir, "medium"))


def attribution_shapley(
    spark: SparkSession, data_dir: str, leaders: int = 8
) -> DataFrame:
    """Credit each top medium with its average marginal contribution to the conversion rate.

    This is its Shapley value, which may be negative. The top ``leaders`` mediums by session count are scored
    individually, and the rest are grouped as '(other)'. The values sum to the overall conversion rate.
    """
    return shapley.shapley_values(read_journeys(spark, data_dir, "medium"), leaders)


def attribution_data_driven(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-3, max_passes: int = 200
) -> DataFrame:
    """Fit a hazard model to converting and non-converting journeys, and use it to allocate credit.

    A touch's weight depends on its medium and age. The output has the same shape as the rule-based models: one
    row per conversion and touch, with weights that sum to 1. The job fails if the fit is still improving
    by more than ``tolerance`` after ``max_passes`` iterations.
    """
    journeys = read_journeys(spark, data_dir).identified().stored()
    return HazardModel.fit(journeys, tolerance, max_passes).credit(journeys)


def channel_lift_model(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Estimate how exposure to each medium changes the log odds that a session converts.

    A joint fit separates the effects of mediums that often co-occur. Returns one row per medium. The L2
    ``penalty`` shrinks the coefficients of rare mediums towards zero.
    """
    return lift.estimate_medium_lift(staged_events(spark, data_dir), penalty)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: datetime = example_dates.CUTOFF,
) -> DataFrame:
    """Train a conversion propensity model on earlier sessions, save it, and score the later sessions.

    Scores use only features available at session start, so the site could act on them. Sessions at or after
    ``training_end`` are held out and returned with their actual outcome.
    """
    sessions = materialize(propensity.session_features(staged_events(spark, data_dir)))
    warehouse = Warehouse(spark, target)
    propensity.save(propensity.train(sessions, training_end), warehouse)
    return propensity.score(
        propensity.load(warehouse), sessions.where(col("ts") >= instant(training_end))
    )


def visitor_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster visitors by their sessions, conversions, downloads and days of activity.

    Segments let campaigns target occasional and frequent visitors differently. Returns one row per known
    visitor. Segment IDs are arbitrary.
    """
    return segments.assign_segments(
        segments.compute_engagement(staged_events(spark, data_dir)), count
    )


def identity_probabilistic_match(
    spark: SparkSession, data_dir: str, min_probability: float = 0.1
) -> DataFrame:
    """Fit a record linkage model to linked cookies, and propose new pairs likely to be the same person.

    This covers users who never signed in. Each cookie gets at most one proposal: its best earlier match, with
    the shared attributes and a probability. Common attribute values are weak evidence, so few pairs merit manual
    review: by default, those with a match probability of at least 10%.
    """
    profiles = matching.build_cookie_profiles(
        read_raw_events(spark, data_dir), stitched_identities(spark, data_dir)
    )
    return matching.propose_links(profiles, min_probability)
