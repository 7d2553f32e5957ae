"""A bounded vocabulary of mediums for models whose size must not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, desc, lit, pmod

from touchpath.models.attribution import NO_MEDIUM
from touchpath.models.journeys import Journeys

OTHER_MEDIUMS = "(other)"


def medium_or_default() -> Column:
    """Return the session's medium, or ``NO_MEDIUM`` if it is null."""
    return coalesce("medium", lit(NO_MEDIUM))


def top_mediums(journeys: Journeys, count: int) -> list[str]:
    """Return the top mediums by session count among identified customers, breaking ties by ascending name."""
    session_counts = (
        journeys.identified()
        .sessions.groupBy(medium_or_default().alias("medium"))
        .count()
    )
    return [
        row.medium
        for row in session_counts.orderBy(desc("count"), "medium").take(count)
    ]


def medium_index(vocabulary: list[str]) -> Column:
    """Return the zero-based index of the session's medium in ``vocabulary``, or ``len(vocabulary)`` if absent."""
    position = array_position(
        lit(vocabulary).cast("array<string>"), medium_or_default()
    )
    return pmod(position - 1, lit(len(vocabulary) + 1)).cast("int")
