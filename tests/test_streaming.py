"""Tests for how streaming jobs handle stops, restarts and late-arriving events."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparison import assert_tables_equal, list_data_files, expected_result, rows
from tests.made_up import at, event, start, submit
from touchpath import cli
from touchpath.registry import discover_jobs
from touchpath.sinks.warehouse import Warehouse
from touchpath.streaming import staging
from touchpath.streaming.state import STATE_STORE_SETTINGS

JOBS = discover_jobs("streaming")


def test_second_replay_ingests_new_source_rows(spark, hostile_dir, tmp_path):
    events = made_up.generate_adversarial_tables(seed=1)["web_events"]
    for snapshot in (events[::2], events):
        data_dir = made_up.write_tables(tmp_path / "data", web_events=snapshot)
        profiles = JOBS["stream_visitor_profiles"](
            spark, data_dir, str(tmp_path / "target"), batches=1
        )
    assert_tables_equal(
        profiles, expected_result(hostile_dir, "stream_visitor_profiles")
    )


def test_each_line_is_staged_or_quarantined_exactly_once_across_restarts(
    spark, tmp_path
):
    # A synthetic event. One copy is deliberately truncated below to produce a malformed line.
    line = '{"event_date": "20240101", "event_timestamp": "5", "event_name": "session_start"}\n'
    landing_dir = tmp_path / "landing"
    target = str(tmp_path / "target")
    landing_dir.mkdir()
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for name, text in (
        ("a.jsonl", line * 4 + line[:20] + "\n" + line * 5),
        ("b.json", line * 2),
    ):
        (landing_dir / name).write_text(text)
        cli.follow(small_split_spark, "export_staging", str(landing_dir), target)

    def read_line_keys(table: str) -> list[tuple]:
        return rows(
            Warehouse(spark, target)
            .read(table)
            .selectExpr("substring_index(file_name, '/', -1)", "line_id")
        )

    assert read_line_keys(staging.QUARANTINE_TABLE) == [("a.jsonl", 5)]
    expected_staged = [
        *(("a.jsonl", line_id) for line_id in range(1, 11) if line_id != 5),
        ("b.json", 1),
        ("b.json", 2),
    ]
    assert read_line_keys(staging.STAGED_EVENTS_TABLE) == expected_staged


@pytest.fixture
def deliver(spark, tmp_path: Path):
    """Write events to the landing directory, process all available data, and return the stream's output table."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(stream: str, *events):
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(made_up.arrow_table("web_events", list(events)), path)
        return cli.follow(spark, stream, str(landing_dir), str(tmp_path / "target"))

    return run_stream


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, deliver, tmp_path
):
    deliver("channel_hourly", start("v", 0))
    assert list(tmp_path.glob("target/streams/*/checkpoint/state/**/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_batch_does_not_rewrite_earlier_partitions(deliver, tmp_path):
    deliver("last_touch", start("v", 0), submit("v", 1))
    files_before = list_data_files(tmp_path / "target/live")
    assert (
        deliver("last_touch", start("v", 99_000, 2), submit("v", 99_001, 2)).count()
        == 2
    )
    assert files_before < list_data_files(tmp_path / "target/live")


def test_late_sessions_update_last_touch_attribution(deliver):
    def run_last_touch(*events):
        return rows(deliver("last_touch", *events).select("session_uid", "activity_at"))

    assert run_last_touch(submit("v", 9000)) == []
    assert run_last_touch(start("v", 50, 1)) == [("v-1", at(50))]
    assert run_last_touch(start("v", 5000, 2), start("v", 9000, 3)) == [
        ("v-2", at(5000))
    ]
    assert run_last_touch(start("v", 10, 2)) == [("v-1", at(50))]


def test_late_event_merges_two_sessions(deliver):
    def sessionize(*minutes):
        return rows(
            deliver(
                "gap_sessions", *(event("page_view", "v", minute) for minute in minutes)
            )
        )

    assert sessionize(0, 60) == [
        ("v", at(0), at(0), 1, False),
        ("v", at(60), at(60), 1, False),
    ]
    assert sessionize(60) == [
        ("v", at(0), at(0), 1, False),
        ("v", at(60), at(60), 1, False),
    ]
    assert sessionize(30, 30) == [("v", at(0), at(60), 3, False)]


def test_late_submit_retracts_matching_abandonment_flags(deliver):
    def detect_abandonment(*events):
        return [
            started_at
            for _, _, started_at in rows(deliver("form_abandonment", *events))
        ]

    assert detect_abandonment(
        *(event("form_start", "v", minute) for minute in (9, 10, 41))
    ) == [at(9), at(10), at(41)]
    assert detect_abandonment(
        submit("v", 40, session=2), submit("v", 42, form_id="another")
    ) == [at(9), at(41)]
    assert detect_abandonment(
        event("form_start", "v", 40), event("form_start", "v", 9)
    ) == [at(9), at(41)]
