"""Helpers for aggregating attribution credit by any session dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from touchpath.models.attribution import STANDARD_MODELS, session_credit
from touchpath.models.journeys import Journeys

CREDIT_COLUMNS = tuple(f"{model}_conversions" for model in STANDARD_MODELS)


def credited_sessions(journeys: Journeys, worth: str | None = None) -> DataFrame:
    """Return one row per session, with its credit under each standard attribution model."""
    return session_credit(journeys, worth).rows.where("is_session")


def credited_touches(journeys: Journeys, worth: str | None = None) -> DataFrame:
    """Return only the credited sessions that precede a conversion, which reduces the data to sort."""
    return credited_sessions(journeys.converting(), worth)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({column}) as {column}") for column in columns]


def aggregate_by_customer(
    sessions: DataFrame, dimensions: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sessions and credit by customer and ``dimensions``, so converters can be counted as rows."""
    credit_aggs = [
        expr(f"sum({model}) as {name}")
        for model, name in zip(STANDARD_MODELS, CREDIT_COLUMNS)
    ]
    return sessions.groupBy("customer", *dimensions).agg(
        count("*").alias("sessions"), *credit_aggs, *extra_aggs
    )


def converters() -> Column:
    """Return an expression that counts ``aggregate_by_customer`` rows with positive credit."""
    return expr("count_if(linear_conversions > 0) as converters")
