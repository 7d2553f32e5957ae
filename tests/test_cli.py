"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from tests.comparison import rows
from tests.made_up import at, start, submit
from touchpath import cli
from touchpath.functions.times import utc
from touchpath.plans import catalog
from touchpath.registry import all_jobs


def test_loads_each_jsonl_file_once(spark, tmp_path):
    # Each file contains two copies of a synthetic event and a deliberately truncated line.
    line = '{"event_date": "20240101", "event_timestamp": "5", "event_name": "click"}\n'
    input_dir = tmp_path / "files"
    target = str(tmp_path / "target")
    input_dir.mkdir()
    for file_count in (1, 2):
        (input_dir / f"{file_count}.jsonl").write_text(line + line + line[:20])
        assert rows(cli.load(spark, str(input_dir), target)) == [
            ("loaded", 2 * file_count),
            ("unreadable", file_count),
        ]
