"""Shapley value attribution, with the top mediums as players."""

from __future__ import annotations

from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from touchpath.learning.mediums import OTHER_MEDIUMS, top_mediums, medium_index
from touchpath.models.journeys import Journeys
from touchpath.sources.tables import create_literal_df

# There are 2 ** (top_n + 1) coalitions, so at most that many rows are collected to the driver.
MAX_TOP_MEDIUMS = 16


def shapley_values(journeys: Journeys, top_n: int) -> DataFrame:
    """Return each top medium's exposed visitor count and exact Shapley value, grouping the rest as one player.

    A coalition's value is the conversion rate of the customers exposed only to its players before their
    first conversion.
    """
    if top_n > MAX_TOP_MEDIUMS:
        raise ValueError(
            f"An exact game takes at most {MAX_TOP_MEDIUMS} leading mediums."
        )
    ranked = top_mediums(journeys, top_n + 1)
    vocabulary = [medium for medium in ranked[:top_n] if medium != OTHER_MEDIUMS]
    players = vocabulary + [OTHER_MEDIUMS] * (len(ranked) > len(vocabulary))
    counts = np.zeros((2 ** len(players), 2), dtype=np.int64)
    for coalition, customers, converters in _count_by_coalition(
        journeys, vocabulary
    ).collect():
        counts[coalition] = customers, converters
    rows = zip(players, *_solve_shapley(counts, len(players)))
    return create_literal_df(
        journeys.sessions.sparkSession,
        rows,
        "medium string, visitors long, shapley_value double",
    )


def _count_by_coalition(journeys: Journeys, vocabulary: list[str]) -> DataFrame:
    """Count customers and converters per coalition, encoded as a bitmask of the players they were exposed to."""
    bits = range(len(vocabulary) + 1)
    activities = journeys.identified().timeline.rows.withColumn(
        "player", when(col("is_session"), medium_index(vocabulary))
    )
    customers = activities.groupBy("customer").agg(
        expr("min(if(is_session, null, ts)) as converted_at"),
        *(expr(f"min(if(player = {bit}, ts, null)) as seen_{bit}") for bit in bits),
    )
    mask_expr = " + ".join(
        f"if(nvl(seen_{b} < converted_at, seen_{b} is not null), {1 << b}, 0)"
        for b in bits
    )
    counts = customers.groupBy(expr(f"{mask_expr} as exposure")).agg(
        count("*"), count("converted_at")
    )
    return counts.where("exposure > 0")


def _solve_shapley(
    counts: np.ndarray, num_players: int
) -> tuple[list[int], list[float]]:
    coalitions = np.arange(len(counts))
    masks_by_player = [
        coalitions[coalitions >> player & 1 == 1] for player in range(num_players)
    ]
    subset_sums = counts.copy()
    for player, masks in enumerate(masks_by_player):
        subset_sums[masks] += subset_sums[masks ^ 1 << player]
    conversion_rates = subset_sums[:, 1] / np.maximum(subset_sums[:, 0], 1)
    values = []
    for player, masks in enumerate(masks_by_player):
        inverse_weights = [
            num_players * comb(num_players - 1, int(coalition).bit_count() - 1)
            for coalition in masks
        ]
        values.append(
            float(
                (
                    (conversion_rates[masks] - conversion_rates[masks ^ 1 << player])
                    / inverse_weights
                ).sum()
            )
        )
    return [int(counts[masks, 0].sum()) for masks in masks_by_player], values
