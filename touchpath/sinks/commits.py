"""Crash-safe commit protocol that replaces files without data loss or duplication.

Spark writes new files to a draft directory. Before anything is renamed, a small commit record stores
the planned moves and job progress. If a process crashes during the renames, the next process to open
the warehouse completes them.

Only files written by the current run are ever deleted. Replaced tables and incomplete drafts from
earlier runs are moved to a backup directory next to the root, for the owner to retain or expire.
"""

from __future__ import annotations

import json
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from touchpath.sources.files import Folder

COMMITS, DRAFTS = "_commits", "_drafts"
BACKUP_SUFFIX = "-replaced"


class CommitLog:
    """Commit log under a root directory. Only the latest record is used. Not safe for concurrent processes."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self.set_aside = Folder(spark, root + BACKUP_SUFFIX)
        self.version = 0
        self._written: set[str] = set()

    def draft_location(self, draft_id: str) -> str:
        """Return the directory where a draft's files are staged."""
        return f"{self.root.location}/{DRAFTS}/{draft_id}"

    def catch_up(self) -> dict | None:
        """Finish the latest commit's pending renames and return its state, or None if already up to date."""
        latest = max(
            (
                int(name.removesuffix(".json"))
                for name in self.root.names(f"{COMMITS}/*.json")
            ),
            default=0,
        )
        if latest == self.version:
            return None
        self.version, record = latest, json.loads(
            self.root.read_text(_record_name(latest))
        )
        if self.root.has(f"{DRAFTS}/{record['draft']}"):
            self._swap(record["draft"], record["paths"])
            self._put_aside(f"{DRAFTS}/{record['draft']}")
        return record["state"]

    def commit(self, state: dict, draft_id: str, paths: dict[str, bool]) -> None:
        """Record ``state``, then replace ``paths`` mapped to True from the draft and remove those mapped to False."""
        previous = _record_name(self.version)
        current = _record_name(self.version + 1)
        self.root.create_text(
            current, json.dumps({"state": state, "draft": draft_id, "paths": paths})
        )
        self._swap(draft_id, paths)
        self.discard(draft_id)
        if previous in self._written:
            self.root.remove(previous)
        self._written = (
            self._written - {previous}
            | {current}
            | {path for path in paths if not self._is_own(path)}
        )
        self.version += 1

    def discard(self, draft_id: str) -> None:
        """Delete a draft created by the current run."""
        self.root.remove(f"{DRAFTS}/{draft_id}")

    def clear_stopped_drafts(self) -> None:
        """Move incomplete drafts from interrupted runs to the backup directory."""
        for draft_id in self.root.names(f"{DRAFTS}/*"):
            self._put_aside(f"{DRAFTS}/{draft_id}")

    def _swap(self, draft_id: str, paths: dict[str, bool]) -> None:
        """Apply a commit's renames idempotently, skipping paths already moved out of the draft."""
        for path, has_replacement in paths.items():
            draft_path = f"{DRAFTS}/{draft_id}/{path}"
            if has_replacement and not self.root.has(draft_path):
                continue
            if self.root.has(path) and self._is_own(path):
                self.root.rename(path, f"{DRAFTS}/{draft_id}/_outdated/{path}")
            elif self.root.has(path):
                self.root.rename(path, f"{draft_id}/{path}", into=self.set_aside)
            if has_replacement:
                self.root.rename(draft_path, path)

    def _put_aside(self, path: str) -> None:
        self.root.rename(path, path, into=self.set_aside)

    def _is_own(self, path: str) -> bool:
        return not self._written.isdisjoint(
            map(str, [path, *PurePosixPath(path).parents])
        )


def _record_name(version: int) -> str:
    return f"{COMMITS}/{version:010d}.json"
