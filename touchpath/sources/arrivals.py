"""Change detection for incremental ingestion of a growing table.

An arrival-time watermark isn't enough: a row may become visible after others with the same or a later
timestamp, and a shard may be rewritten. Instead, rows are grouped by UTC arrival day, and each day has
a version that changes whenever any of its rows or files does.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from touchpath.functions.times import DAY, instant, to_micros, time_bucket

# Maps each arrival day (days since the epoch) to its version. Both are strings for JSON serialization.
Versions = dict[str, str]


def changed_days(applied: Versions, current: Versions) -> list[int]:
    """Return the arrival days that were added, modified or removed."""
    return sorted(
        int(day) for day in applied | current if applied.get(day) != current.get(day)
    )


@dataclass(frozen=True, eq=False)
class ArrivalSource:
    """A file-based source with its arrival time in ``column``. Filters on that time are pushed down to the scan."""

    rows: DataFrame
    column: str = "loaded_at"

    @property
    def day(self) -> Column:
        """The row's UTC arrival day, in days since the epoch."""
        return time_bucket(self.column, DAY)

    def versions(self) -> Versions:
        """Compute each day's version from only the arrival column and file names, sizes and modification times."""
        file_hash = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)"
        fingerprints = self.rows.select(
            self.day.alias("day"), expr(f"cast({file_hash} as decimal(38)) as file")
        )
        return {
            str(day): str(version)
            for day, version in fingerprints.groupBy("day").sum("file").collect()
        }

    def before(self, cutoff: datetime | None) -> ArrivalSource:
        """Filter to rows that arrived before ``cutoff``, or keep all rows if it is None."""
        return (
            self if cutoff is None else self._where(col(self.column) < instant(cutoff))
        )

    def on(self, days: Collection[int]) -> ArrivalSource:
        """Filter to rows that arrived on the given days."""
        lower_bound = timestamp_micros(lit(min(days, default=0) * to_micros(DAY)))
        return self._where(
            (col(self.column) >= lower_bound) & self.day.isin(list(days))
        )

    def _where(self, condition: Column) -> ArrivalSource:
        return replace(self, rows=self.rows.where(condition))
