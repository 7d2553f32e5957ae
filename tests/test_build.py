"""Tests for the batch build: reruns, data test failures, recovery and incremental updates."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests import made_up
from tests.comparison import (
    assert_tables_equal,
    list_data_files,
    expected_result,
    read_raw_parquet,
    rows,
)
from tests.made_up import at, start, submit
from touchpath.functions.times import utc
from touchpath.incremental.erasure import erase
from touchpath.incremental.update import apply_new_loads
from touchpath.models import attribution, identity
from touchpath.operators.skew import HotKeys
from touchpath.plans import build, catalog, jobs
from touchpath.quality.assertions import (
    accepted_values,
    count_failures,
    not_null,
    unique,
)
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.tables import create_literal_df, table_location


def assert_models_match(
    warehouse: Warehouse, data_dir: str, with_crm: bool = False
) -> None:
    for model in catalog.MODELS:
        actual = warehouse.read(model.table)
        expected = expected_result(data_dir, model.name)
        if model in build.CRM_RESOLVERS:
            actual = actual.drop("matched_at")
            expected = expected.drop("matched_at").slice(0, None if with_crm else 0)
        elif model != catalog.STREAM and len(expected):
            assert_tables_equal(
                read_raw_parquet(
                    warehouse.location(model.table), expected.column_names
                ),
                expected,
            )
        assert_tables_equal(actual, expected)


def test_second_build_overwrites_all_tables(spark, hostile_dir, tmp_path):
    target = str(tmp_path / "target")
    jobs.full_build(
        spark,
        made_up.write_tables(
            tmp_path / "old", web_events=[start("v", 0), submit("v", 1)]
        ),
        target,
    )
    assert_tables_equal(
        jobs.full_build(spark, hostile_dir, target),
        expected_result(hostile_dir, "full_build"),
    )
    warehouse = Warehouse(spark, target)
    assert_models_match(warehouse, hostile_dir)
    assert warehouse.read(catalog.PERSON.table).schema == identity.PERSON_SCHEMA
    assert {layer_dir.name for layer_dir in Path(target).glob("[a-z]*")} == set(
        catalog.LAYERS
    )


def test_build_detects_hot_customer_keys_once(
    splitting_spark, hostile_dir, tmp_path, monkeypatch
):
    searched_keys, original_find = [], HotKeys.find

    def spy_find(df, keys):
        searched_keys.append(list(keys))
        return original_find(df, keys)

    monkeypatch.setattr(HotKeys, "find", spy_find)
    jobs.full_build(splitting_spark, hostile_dir, str(tmp_path))
    assert [
        keys for keys in searched_keys if set(keys) <= {"customer", "activity"}
    ] == [["customer"]]
    assert_models_match(Warehouse(splitting_spark, str(tmp_path)), hostile_dir)


def test_build_can_skip_models_downstream_of_failed_test(spark, tmp_path):
    duplicate_id_dir = made_up.write_tables(
        tmp_path, web_events=[start("v", 0), submit("v", 0)]
    )
    report = jobs.full_build(
        spark, duplicate_id_dir, skip_downstream_of_failures=True
    ).collect()
    assert {row.model for row in report if row.failed_tests} == {"activity_stream"}
    assert all(
        (row.row_count is None) == (row.layer in ("attribution", "analytics"))
        for row in report
    )


def test_build_resumes_from_saved_state_after_write_failure(
    spark, hostile_dir, tmp_path, monkeypatch
):
    tables = made_up.generate_adversarial_tables(seed=1)
    data_dir = made_up.write_tables(tmp_path / "data", **tables)
    target = str(tmp_path / "target")

    def fail_during_write(journeys):
        error_expr = when(
            col("customer") == made_up.BOT_ID, raise_error("executor lost")
        )
        return attribution.linear(journeys).withColumn(
            "customer", error_expr.otherwise(col("customer"))
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setitem(build.ATTRIBUTION_RULES, catalog.LINEAR, fail_during_write)
        jobs.full_build(spark, data_dir, target)
    made_up.write_tables(
        tmp_path / "data",
        web_events=[*tables["web_events"], start("landed since", 10**6)],
    )

    warehouse = Warehouse(spark, target)
    files_before = list_data_files(target)
    assert catalog.LINEAR.table not in warehouse
    rebuilt_models = {
        row.model for row in build.resume(warehouse).collect() if not row.reused
    }
    assert rebuilt_models == {
        "attribution_linear",
        "analytics_user",
        "analytics_marketing",
    }
    assert files_before < list_data_files(target)
    assert_models_match(warehouse, hostile_dir)


def test_incremental_loads_match_full_build_after_interrupted_update(
    spark, tmp_path, monkeypatch
):
    tables = made_up.generate_adversarial_tables(seed=2)
    target = str(tmp_path / "target")

    def write_events_before(cutoff) -> str:
        loaded_events = [
            event for event in tables["web_events"] if event["loaded_at"] < cutoff
        ]
        return made_up.write_tables(
            tmp_path / "data", **tables | {"web_events": loaded_events}
        )

    def interrupt(*args):
        raise InterruptedError

    data_dir = write_events_before(utc(2024, 2, 1))
    jobs.full_build(spark, data_dir, target, crm_dir=data_dir)
    write_events_before(utc(2024, 3, 15))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "replace_rows", interrupt)
        apply_new_loads(Warehouse(spark, target))
    assert apply_new_loads(Warehouse(spark, target))
    write_events_before(utc(2025, 1, 1))
    assert [apply_new_loads(Warehouse(spark, target)) for _ in range(2)] == [
        True,
        False,
    ]
    assert_models_match(Warehouse(spark, target), data_dir, with_crm=True)


def test_update_rewrites_only_affected_visitors_and_removes_empty_channels(
    spark, tmp_path
):
    history = [
        start("quiet", -99_999),
        submit("quiet", -99_998),
        start("v", 5, source="displaced"),
        submit("v", 9),
    ]
    data_dir = made_up.write_tables(
        tmp_path, web_events=[*history, start("v", 2, source="late", loaded_at=at(999))]
    )
    warehouse = Warehouse(spark)
    build.begin_build(
        warehouse,
        table_location(data_dir, "web_events"),
        loaded_before=at(999),
        incremental=True,
    )
    with pytest.raises(RuntimeError, match="must be finished"):
        apply_new_loads(warehouse)
    build.finish_build(warehouse)
    files_before = list_data_files(warehouse.root)
    apply_new_loads(warehouse)
    assert_models_match(warehouse, data_dir)
    for model in (
        catalog.STAGED_EVENTS,
        catalog.ANON,
        catalog.SESSIONS,
        catalog.LINEAR,
        catalog.USER_MART,
    ):
        table_prefix = f"{model.layer}/{model.name}/"
        files = [
            file
            for file in list_data_files(warehouse.root)
            if file.startswith(table_prefix)
        ]
        assert sorted(file in files_before for file in files) == [False, True]


def test_update_includes_new_rows_with_equal_or_earlier_load_time(spark, tmp_path):
    events = [start("a", 0, loaded_at=at(5000))]
    target = str(tmp_path / "target")
    data_dir = made_up.write_tables(tmp_path / "data", web_events=events)
    jobs.full_build(spark, data_dir, target, incremental=True)
    events += [start("b", 0, loaded_at=at(5000)), submit("a", 1, loaded_at=at(10))]
    made_up.write_tables(tmp_path / "data", web_events=events)
    assert apply_new_loads(Warehouse(spark, target))
    assert_models_match(Warehouse(spark, target), data_dir)


def test_update_with_touched_added_and_rewritten_shards_matches_full_build(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    target = str(tmp_path / "target")
    shards = {}

    def write_shard(day: int, mtime_days: int, *events: dict) -> None:
        shards[day], file = events, export_dir / f"events_2024010{day}" / "part.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(made_up.arrow_table("web_events", list(events)), file)
        os.utime(file, (mtime_days * 86_400, mtime_days * 86_400))

    write_shard(1, 100, start("a", 0, source="x"), submit("a", 5))
    write_shard(
        2,
        101,
        start("c", 1440, source="withdrawn"),
        start("c", 1445, source="y"),
        submit("c", 1450),
        start("d", 1441),
    )
    jobs.full_build(spark, str(export_dir), target, incremental=True)
    write_shard(1, 105, *shards[1])
    write_shard(3, 100, start("b", 2900))
    write_shard(2, 101, start("c", 1445, source="y"), submit("c", 1460))
    assert [apply_new_loads(Warehouse(spark, target)) for _ in range(2)] == [
        True,
        False,
    ]
    all_events_dir = made_up.write_tables(
        tmp_path / "all", web_events=[row for shard in shards.values() for row in shard]
    )
    assert_models_match(Warehouse(spark, target), all_events_dir)


def test_stitched_build_has_one_mart_row_per_person_and_rejects_updates(
    spark, hostile_dir, tmp_path
):
    jobs.full_build(spark, hostile_dir, str(tmp_path), links_dir=hostile_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    assert_tables_equal(
        warehouse.read(catalog.STREAM.table),
        expected_result(hostile_dir, "activity_stream_stitched"),
    )
    assert_tables_equal(
        warehouse.read(catalog.CHANNEL_MART.table),
        expected_result(hostile_dir, "analytics_marketing_stitched"),
    )
    expected_users = expected_result(hostile_dir, "analytics_user_stitched").drop(
        "cookies"
    )
    assert_tables_equal(
        warehouse.read(catalog.USER_MART.table)
        .dropna(subset="anon_id")
        .select(expected_users.column_names),
        expected_users,
    )
    assert catalog.USER_MART.failures(warehouse)[unique("anon_id")] == 0
    with pytest.raises(RuntimeError, match="made anew"):
        apply_new_loads(warehouse)


def test_selective_rebuild_uses_published_inputs_and_preserves_other_models(
    spark, hostile_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    source = table_location(hostile_dir, "web_events")
    with pytest.raises(LookupError, match="attribution_linear needs activity_stream"):
        build.rebuild(warehouse, ["attribution_linear"], source=source)
    build.rebuild(
        warehouse,
        [model.name for model in catalog.ATTRIBUTION],
        with_inputs=True,
        source=source,
    )
    assert catalog.PERSON.table not in warehouse
    files_before = list_data_files(tmp_path)
    test_results_df = build.rebuild(
        warehouse,
        ["analytics_marketing", "analytics_user"],
        source="an export that is gone",
    )
    assert {row.model for row in test_results_df.collect()} == {"analytics_user"}
    assert files_before < list_data_files(tmp_path)
    for mart in (catalog.USER_MART, catalog.CHANNEL_MART):
        assert_tables_equal(
            warehouse.read(mart.table), expected_result(hostile_dir, mart.name)
        )


def test_erasure_matches_build_without_erased_visitors_after_interruption(
    spark, hostile_dir, tmp_path, monkeypatch
):
    tables = made_up.generate_adversarial_tables(seed=1)
    target = str(tmp_path / "target")
    cookies_to_erase = [
        made_up.BOT_ID,
        "",
        None,
        "unknown",
        *(f"v{n}" for n in range(60)),
        "v1",
    ]
    cookies_df = create_literal_df(
        spark, [(cookie,) for cookie in cookies_to_erase], "user_pseudo_id string"
    )
    jobs.full_build(spark, hostile_dir, target, crm_dir=hostile_dir, incremental=True)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(build, "published_totals", None)
        erase(Warehouse(spark, target), cookies_df)
    erase(Warehouse(spark, target), cookies_df)
    files = list_data_files(target)
    erase(Warehouse(spark, target), cookies_df)
    assert list_data_files(target) == files and not any(
        file.startswith("_") for file in files
    )

    remaining_events = [
        event
        for event in tables["web_events"]
        if event["user_pseudo_id"] not in set(cookies_to_erase) - {None}
    ]
    filtered_dir = made_up.write_tables(
        tmp_path / "without", **tables | {"web_events": remaining_events}
    )
    assert_models_match(Warehouse(spark, target), filtered_dir, with_crm=True)


def test_each_data_test_type_reports_failure_count_and_failing_rows(any_spark):
    values = [None, None, "ok", "ok", "ok", "bad", "bad", "", "odd"]
    df = create_literal_df(any_spark, enumerate(values), "id int, v string")
    tests = [
        unique("v"),
        not_null("v"),
        accepted_values("v", "ok"),
        unique("id"),
        not_null("id"),
    ]
    assert count_failures(df, tests) == [2, 2, 3, 0, 0]
    failing_ids = [[row[0] for row in rows(test.offending_rows(df))] for test in tests]
    assert failing_ids == [[2, 3, 4, 5, 6], [0, 1], [5, 6, 7, 8], [], []]


def test_models_are_built_after_their_upstream_dependencies():
    stage_by_model = {
        model: index for index, stage in enumerate(catalog.STAGES) for model in stage
    }
    assert all(
        stage_by_model[upstream] < stage_by_model[model]
        for model in catalog.MODELS
        for upstream in model.upstream
    )
    assert (len(catalog.MODELS), sum(len(model.tests) for model in catalog.MODELS)) == (
        13,
        23,
    )
