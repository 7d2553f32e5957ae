"""Segment visitors by engagement."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, log1p, stddev_pop, struct

from touchpath.functions.times import DAY, to_micros
from touchpath.plans.parallel import run_in_parallel
from touchpath.sources.scratch import materialize

ENGAGEMENT_METRICS = ("num_sessions", "total_conversions", "downloads", "active_days")


def compute_engagement(events: DataFrame) -> DataFrame:
    """Compute each visitor's ``ENGAGEMENT_METRICS`` in one pass over the staged events."""
    # Deduplicate to one row per session, conversion or download, and one row for each other event type.
    grouped_events = events.where("user_pseudo_id is not null").groupBy(
        col("user_pseudo_id").alias("anon_id"),
        "event_name",
        expr("if(event_name in ('session_start', 'form_submit'), ga_session_id, null)"),
        expr(
            "if(event_name in ('form_submit', 'file_download'), event_timestamp, null)"
        ),
    )
    time_ranges = grouped_events.agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )
    return time_ranges.groupBy("anon_id").agg(
        expr("count_if(event_name = 'session_start') as num_sessions"),
        expr("count_if(event_name = 'form_submit') as total_conversions"),
        expr("count_if(event_name = 'file_download') as downloads"),
        expr(
            f"(unix_micros(max(last)) - unix_micros(min(first))) div {to_micros(DAY)} as active_days"
        ),
    )


def assign_segments(
    engagement: DataFrame, num_segments: int, restarts: int = 6
) -> DataFrame:
    """Assign each visitor a ``segment`` using k-means on standardised, log-transformed engagement metrics.

    Many visitors have identical metrics, so the fit runs on distinct points weighted by count.
    k-means only finds local optima, so the lowest-cost model from several seeded fits is used.
    """
    visitors = materialize(engagement)
    log_metrics = [log1p(name) for name in ENGAGEMENT_METRICS]
    moments = visitors.agg(
        *(struct(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    features = array_to_vector(
        array(
            *(
                (metric - mean) / (stddev or 1.0)
                for metric, (mean, stddev) in zip(log_metrics, moments)
            )
        )
    )
    points = materialize(
        visitors.groupBy(*ENGAGEMENT_METRICS)
        .count()
        .orderBy(*ENGAGEMENT_METRICS)
        .withColumn("features", features)
    )
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return visitors.withColumn("segment", lit(0))
    estimators = [
        KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=300,
            tol=1e-9,
            seed=seed,
        )
        for seed in range(restarts)
    ]
    models = run_in_parallel(
        engagement.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(visitors.withColumn("features", features)).drop(
        "features"
    )
