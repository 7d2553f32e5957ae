"""Track which source deliveries have been merged into a target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.arrivals import ArrivalSource, changed_days


@dataclass(frozen=True, eq=False)
class IncrementalLoads:
    """Incremental loader that keeps a warehouse ``table`` up to date with its ``sources``."""

    warehouse: Warehouse
    table: str
    sources: Sequence[ArrivalSource]

    @property
    def applied(self) -> int:
        """The ID of the last merged batch, or 0 if there is none."""
        return self.warehouse.applied_batch(self.table)

    def apply_next(
        self,
        merge_fn: Callable[..., None],
        before: datetime | None = None,
        batch_id: int | None = None,
    ) -> bool:
        """Merge new or changed deliveries, optionally limited to rows that arrived ``before`` a cutoff.

        ``merge_fn`` receives a transaction and each source's pending rows. Changed deliveries are reprocessed
        in full, so it must be idempotent. Its writes are committed atomically with the checkpoint, so an
        interrupted batch is safe to retry. Returns False if there was nothing to merge.
        """
        checkpoint_key = f"{self.table}.deliveries"
        applied_versions = self.warehouse.notes.get(
            checkpoint_key, [{}] * len(self.sources)
        )
        sources = [source.before(before) for source in self.sources]
        current_versions = [
            versions | source.versions()
            for versions, source in zip(applied_versions, sources)
        ]
        if self.table in self.warehouse and current_versions == applied_versions:
            return False

        def merge_pending(txn: Transaction) -> None:
            pending_days = map(changed_days, applied_versions, current_versions)
            merge_fn(
                txn,
                *(source.on(days).rows for source, days in zip(sources, pending_days)),
            )
            txn.notes[checkpoint_key] = current_versions

        return self.warehouse.apply_once(
            self.table, batch_id or self.applied + 1, merge_pending
        )
