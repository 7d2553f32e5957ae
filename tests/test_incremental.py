"""Tests for incremental loading with replayed, out-of-order and small batches."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from tests import made_up
from tests.comparison import (
    assert_tables_equal,
    list_data_files,
    expected_result,
    read_raw_parquet,
    rows,
)
from touchpath.functions.times import DAY, utc
from touchpath.incremental import history, jobs, merges, shards
from touchpath.models.inputs import read_raw_events
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.export import is_intraday
from touchpath.sources.tables import read_table, create_literal_df

DELIVERY_BOUNDARIES = (
    utc(2023, 1, 1),
    utc(2024, 1, 20),
    utc(2024, 3, 1),
    utc(2024, 4, 3),
    utc(2025, 1, 1),
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.load_export_files,
        jobs.backfill_date_range,
        jobs.supersede_intraday,
        jobs.identity_anon_upsert,
    ],
)
def test_job_is_idempotent(spark, hostile_dir, tmp_path, job):
    job(spark, hostile_dir, str(tmp_path))
    assert_tables_equal(
        job(spark, hostile_dir, str(tmp_path)),
        expected_result(hostile_dir, job.__name__),
    )


def test_overlapping_batches_load_each_line_once(spark, hostile_dir):
    warehouse = Warehouse(spark)
    lines_df = read_table(spark, hostile_dir, "export_lines")
    for batch_df in (lines_df.where("line_id < 120"), lines_df.where("line_id > 80")):
        shards.load_lines(warehouse, batch_df)
    report_df = shards.load_report(warehouse)
    assert_tables_equal(report_df, expected_result(hostile_dir, "load_export_files"))
    rejected_df = lines_df.join(
        report_df.where("status != 'loaded'").select("line_id", "status"), "line_id"
    )
    assert_tables_equal(warehouse.read(shards.QUARANTINED_LINES), rejected_df)


def test_backfill_preserves_other_partitions_and_clears_days_without_rows(
    spark, hostile_dir
):
    warehouse = Warehouse(spark)
    raw_df = read_raw_events(spark, hostile_dir)
    shards.write_staging(warehouse, raw_df)
    files_before = set(warehouse.read(shards.DAILY_STAGING).inputFiles())
    shards.backfill(
        warehouse, raw_df.where("shard not like '%0102'"), "20240101", "20240102"
    )
    files_after = set(warehouse.read(shards.DAILY_STAGING).inputFiles())
    assert {file.split("/")[-2] for file in files_before - files_after} == {
        "shard_day=20240101",
        "shard_day=20240102",
    }
    assert {file.split("/")[-2] for file in files_after - files_before} == {
        "shard_day=20240101"
    }


def test_intraday_shard_never_overwrites_daily_shard(spark, hostile_dir):
    warehouse = Warehouse(spark)
    raw_df = read_raw_events(spark, hostile_dir)
    for batch_df in (raw_df.where(~is_intraday()), raw_df.where(is_intraday()), raw_df):
        shards.merge_shards(warehouse, batch_df)
    assert_tables_equal(
        shards.store_report(warehouse),
        expected_result(hostile_dir, "supersede_intraday"),
    )
    stored_df = warehouse.read(shards.EVENT_STORE).drop("shard_day")
    assert raw_df.where(~is_intraday()).exceptAll(stored_df).isEmpty()


def test_external_reader_sees_one_version_per_day_after_rerun(
    spark, hostile_dir, tmp_path
):
    for _ in range(2):
        report_df = jobs.supersede_intraday(spark, hostile_dir, str(tmp_path))
    stored_table = read_raw_parquet(
        Warehouse(spark, str(tmp_path)).location(shards.EVENT_STORE), ["shard"]
    )
    rows_per_day = Counter(
        shard.removeprefix("intraday_") for shard in stored_table["shard"].to_pylist()
    )
    assert rows_per_day == dict(rows(report_df.select("shard_day", "rows_kept")))


@pytest.fixture
def run_as_tables_grow(spark, tmp_path):
    """Return a helper that runs a job on one target after each batch, repeats the last run and returns all results."""
    tables = made_up.generate_adversarial_tables(seed=1)

    def run(job) -> list[pa.Table]:
        results = []
        for cutoff in (*DELIVERY_BOUNDARIES, DELIVERY_BOUNDARIES[-1]):
            data_dir = made_up.write_tables(
                tmp_path / "data",
                web_events=[
                    row for row in tables["web_events"] if row["loaded_at"] < cutoff
                ],
                cookie_links=[
                    row
                    for row in tables["cookie_links"]
                    if row["linked_at"] < cutoff - 30 * DAY
                ],
            )
            results.append(job(spark, data_dir, str(tmp_path / "target")).toArrow())
        return results

    return run


def test_incremental_visitor_upsert_matches_full_build(run_as_tables_grow, hostile_dir):
    *_, final_result, rerun_result = run_as_tables_grow(jobs.identity_anon_upsert)
    assert_tables_equal(
        final_result.drop(["inserted_in", "changed_in"]),
        expected_result(hostile_dir, "identity_anon").drop("user_pseudo_id"),
    )
    assert_tables_equal(rerun_result, final_result)


def test_incremental_activity_upsert_matches_full_build(
    spark, run_as_tables_grow, hostile_dir, tmp_path
):
    *_, final_result, rerun_result = run_as_tables_grow(jobs.activity_stream_upsert)
    assert set(final_result["change"].to_pylist()) == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert set(rerun_result["change"].to_pylist()) == {"unchanged"}

    warehouse = Warehouse(spark, str(tmp_path / "target"))
    assert_tables_equal(
        warehouse.read(merges.ACTIVITIES),
        expected_result(hostile_dir, "activity_stream"),
    )
    files_before = list_data_files(warehouse.root)
    with warehouse.change() as transaction:
        merges.merge_activities(transaction, read_raw_events(spark, hostile_dir))
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    "job, visitor",
    [
        (jobs.identity_anon_upsert, "anon_id"),
        (jobs.activity_stream_upsert, "customer"),
        (jobs.identity_stitch_upsert, "anon_id"),
    ],
)
def test_upsert_includes_new_rows_with_equal_or_earlier_load_time(
    spark, tmp_path, job, visitor
):
    initial_events = [made_up.start("a", 0, loaded_at=utc(2024, 4, 9))]
    late_events = [
        made_up.start("b", 0, loaded_at=utc(2024, 4, 9)),
        made_up.start("c", 0, loaded_at=utc(2024, 1, 2)),
    ]
    for events in (initial_events, initial_events + late_events):
        merged_df = job(
            spark,
            made_up.write_tables(tmp_path / "data", web_events=events),
            str(tmp_path / "target"),
        )
    assert rows(merged_df.select(visitor)) == [("a",), ("b",), ("c",)]


def test_scd2_merge_applies_once_despite_interrupted_or_repeated_runs(spark):
    warehouse = Warehouse(spark)

    def apply_snapshot(run_id: int, *records: tuple, interrupt: bool = False) -> None:
        def merge(transaction):
            snapshot_df = create_literal_df(
                spark, records, "id string, tracked string, ignored int"
            )
            history.merge_snapshot(
                transaction, "history.things", snapshot_df, "id", ["tracked"], run_id
            )
            if interrupt:
                raise InterruptedError

        Warehouse(spark, warehouse.root).apply_once("history.things", run_id, merge)

    apply_snapshot(1, ("a", "x", 1), ("b", None, 1), ("gone", "x", 1), (None, "x", 1))
    with pytest.raises(InterruptedError):
        apply_snapshot(2, ("a", "never committed", 2), interrupt=True)
    apply_snapshot(2, ("a", None, 2), ("b", None, 2))
    for run_id in (3, 3, 4):
        apply_snapshot(run_id, ("a", "x", 3), ("b", None, 3), ("c", None, 3))
    assert rows(Warehouse(spark, warehouse.root).read("history.things")) == [
        ("a", 1, 2, "x"),
        ("a", 2, 3, None),
        ("a", 3, None, "x"),
        ("b", 1, None, None),
        ("c", 3, None, None),
        ("gone", 1, None, "x"),
    ]


def test_incremental_stitching_handles_late_arriving_links(
    run_as_tables_grow, hostile_dir
):
    *_, final_result, rerun_result = run_as_tables_grow(jobs.identity_stitch_upsert)
    id_columns = ["user_pseudo_id", "anon_id"]
    assert_tables_equal(
        final_result.select(id_columns),
        expected_result(hostile_dir, "identity_stitch").select(id_columns),
    )
    assert set(rerun_result["change"].to_pylist()) == {"unchanged"}


def test_stitches_large_batch_without_collecting_to_driver(
    small_driver_spark, tmp_path
):
    cookies = [
        (f"v{n * 37 % 200}", utc(2024, 3 if n % 4 < 2 else 5, 1)) for n in range(200)
    ]
    events = [
        made_up.start(cookie, 0, loaded_at=load_time) for cookie, load_time in cookies
    ]
    links = [
        {"user_pseudo_id": src, "linked_pseudo_id": dst, "linked_at": load_time}
        for (src, _), (dst, load_time) in zip(cookies[:150], cookies[1:])
    ]
    data_dir = made_up.write_tables(tmp_path, web_events=events, cookie_links=links)
    merged = jobs.identity_stitch_upsert(small_driver_spark, data_dir).toArrow()
    assert_tables_equal(merged, expected_result(data_dir, "identity_stitch_upsert"))
    assert set(merged["change"].to_pylist()) == {"new", "relabelled", "unchanged"}


def test_interrupted_batch_is_fully_applied_on_retry(
    spark, hostile_dir, tmp_path, monkeypatch
):
    original_merge = merges.merge_visitors

    def fail_on_second_batch(transaction, raw_df, batch):
        original_merge(transaction, raw_df, batch)
        if batch == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merges, "merge_visitors", fail_on_second_batch)
        jobs.identity_anon_upsert(spark, hostile_dir, str(tmp_path))
    visitors_df = jobs.identity_anon_upsert(spark, hostile_dir, str(tmp_path))
    assert_tables_equal(
        visitors_df, expected_result(hostile_dir, "identity_anon_upsert")
    )
