"""Attribution by removal effect in a first-order Markov chain over mediums.

Spark aggregates the journeys into transition counts. Conversion probability depends only on the current
medium, so removing a medium loses (journeys that reach it) * (probability of converting from it).
Both come from the inverse G of a single matrix: each medium's session count on the diagonal, minus the
transition counts. The first is 1 / G[medium, medium] and the second is G[medium, converted], so the chain
is solved once rather than once per medium.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, try_divide, zeroifnull

from touchpath.learning.state_reduction import BLOCK_SIZE, selected_inverse
from touchpath.models.journeys import Journeys
from touchpath.operators.timeline import earlier
from touchpath.sources.scratch import materialize, materialize_if_expensive
from touchpath.sources.tables import create_literal_df

# A session's state is the hash of its medium, which gives the null medium a key as well.
CONVERTED = 0


def count_transitions(journeys: Journeys) -> DataFrame:
    """Count ``moves`` per ``origin`` and ``target`` state, with the target's ``medium``. A null origin is the start."""
    timeline = journeys.identified().timeline.with_columns(
        target=f"if(is_session, xxhash64(medium), {CONVERTED})"
    )
    timeline = timeline.running(
        previous=earlier("max", "struct(ts, is_session, session_uid, target)")
    )
    transitions = timeline.rows.selectExpr(
        f"nullif(previous.target, {CONVERTED}) as origin",
        "target",
        "if(is_session, medium, null) as medium",
    )
    valid_transitions = transitions.where(
        f"origin is not null or target != {CONVERTED}"
    )
    return valid_transitions.groupBy("origin", "target", "medium").agg(
        count("*").alias("moves")
    )


def removal_effects(journeys: Journeys, tile_states: int = BLOCK_SIZE) -> DataFrame:
    """Compute each medium's removal effect on conversion probability and its share of the total effect."""
    transitions = materialize(count_transitions(journeys))
    total_exprs = (
        "sum(if(origin is null, moves, 0))",
        f"sum(if(target = {CONVERTED}, moves, 0))",
    )
    started, converted = transitions.selectExpr(*total_exprs).first()
    inbound = transitions.where(f"target != {CONVERTED}").groupBy(
        col("target").alias("state"), "medium"
    )
    states = inbound.agg(F.sum("moves").alias("sessions"))

    base_probability = lit(converted / started if started else 0.0)
    removal_effect = (
        least(lit(1.0), F.abs("loss") / converted) if converted else lit(0.0)
    )
    effects = materialize_if_expensive(
        states.join(_removal_losses(transitions, states, tile_states), "state")
    ).select(
        "medium",
        "sessions",
        base_probability.alias("base_probability"),
        (base_probability * (1 - removal_effect)).alias("probability_without"),
        F.round(removal_effect, 9).alias("removal_effect"),
    )
    total_effect = effects.select(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", zeroifnull(try_divide("removal_effect", total_effect))
    )


def _removal_losses(
    transitions: DataFrame, states: DataFrame, tile_states: int
) -> DataFrame:
    """Compute the ``loss`` in conversions from removing each ``state``."""
    absorbing_entry = create_literal_df(
        transitions.sparkSession,
        [(CONVERTED, CONVERTED, 1)],
        "row long, col long, value long",
    )
    # The explicit zero ensures a state's conversion probability is computed even if it never converts directly.
    state_entries = states.selectExpr(
        f"stack(2, state, state, sessions, state, {CONVERTED}L, 0L)"
    )
    transition_entries = transitions.where("origin is not null").selectExpr(
        "origin", "target", "-moves"
    )
    inverse = selected_inverse(
        absorbing_entry.union(state_entries).union(transition_entries), tile_states
    )
    loss = expr(
        f"sum(if(col = {CONVERTED}, value, 0)) / sum(if(col = row, value, 0)) as loss"
    )
    return inverse.groupBy(col("row").alias("state")).agg(loss)
