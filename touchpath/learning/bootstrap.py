"""Confidence intervals for each medium's share of attribution credit, using a Poisson bootstrap over customers.

Sampling n of n customers with replacement gives each a Poisson(1) weight for large n. Deriving the weight
from a hash of the customer and resample ID needs no coordination between tasks, weights all of a
customer's mediums equally, and makes the intervals deterministic.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    min_by,
    percentile,
    try_divide,
    when,
)

from touchpath.models.journeys import Journeys
from touchpath.reports.breakdown import credited_touches
from touchpath.sources.scratch import materialize

_HASH_RANGE = 2**32
_POISSON_THRESHOLDS = [
    int(p * _HASH_RANGE) for p in accumulate(exp(-1) / factorial(k) for k in range(12))
]
_OBSERVED_SAMPLE_ID = 0


def _poisson_weight(hash_column: str) -> Column:
    cases = " ".join(
        f"when {hash_column} < {threshold} then {weight}"
        for weight, threshold in enumerate(_POISSON_THRESHOLDS)
    )
    return expr(
        f"case when resample = {_OBSERVED_SAMPLE_ID} then 1 {cases} else {len(_POISSON_THRESHOLDS)} end"
    )


def bootstrap_share_intervals(
    journeys: Journeys, num_resamples: int, confidence: float
) -> DataFrame:
    """Return each medium's converter count and share of linear credit, with a percentile interval for the share."""
    customer_credit = (
        credited_touches(journeys)
        .groupBy("customer", "medium")
        .agg(F.sum("linear").alias("credit"))
    )
    replicated = customer_credit.selectExpr(
        "medium", "credit", "xxhash64(customer) as seed"
    ).selectExpr(
        "*", f"explode(sequence({_OBSERVED_SAMPLE_ID}, {num_resamples})) as resample"
    )
    draws = replicated.withColumn(
        "draw", expr("shiftrightunsigned(xxhash64(seed, resample), 32)")
    )
    medium_credit = materialize(
        draws.groupBy("resample", "medium").agg(
            F.sum(col("credit") * _poisson_weight("draw")).alias("credit"),
            count("*").alias("converters"),
        )
    )
    # One row per resample, so the totals are small enough to broadcast.
    totals = broadcast(
        medium_credit.groupBy("resample").agg(F.sum("credit").alias("total"))
    )
    shares = medium_credit.join(totals, "resample").withColumn(
        "share", try_divide("credit", "total")
    )
    resampled_share = when(col("resample") != _OBSERVED_SAMPLE_ID, col("share"))
    tail_probability = (1 - confidence) / 2
    return shares.groupBy("medium").agg(
        F.max("converters").alias("converters"),
        min_by("share", "resample").alias("share"),
        percentile(resampled_share, tail_probability).alias("share_low"),
        percentile(resampled_share, 1 - tail_probability).alias("share_high"),
    )
