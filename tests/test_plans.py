"""Test physical plan properties that don't affect results but matter for performance at scale."""

from __future__ import annotations

import re

import pytest

from touchpath.datasets import jobs as datasets
from touchpath.models import activity, attribution, identity, marts, stitching
from touchpath.models.inputs import (
    read_raw_events,
    read_journeys,
    read_spine,
    staged_events,
)
from touchpath.operators.skew import matching_rows, other_rows
from touchpath.reports import channels
from touchpath.sources.export import in_shard_days
from touchpath.sources.tables import create_literal_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def plan_detail(plan: str, name: str) -> str:
    return re.search(f"^{name}: (.*)", plan, re.MULTILINE)[1]


def test_staging_pushes_down_filters_and_prunes_columns_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(staged_events(spark, sample_dir))
    assert "Exchange" not in plan_operators(plan) and "lambdafunction" not in plan
    assert "In(event_name" in plan_detail(plan, "PushedFilters")
    assert not re.search(
        "double_value|operating_system|user_id", plan_detail(plan, "ReadSchema")
    )


def test_visitor_spine_prunes_event_params(spark, sample_dir, plan_of):
    plan = plan_of(identity.visitor_spine(staged_events(spark, sample_dir)))
    assert (
        plan_detail(plan, "ReadSchema")
        == "struct<event_timestamp:bigint,event_name:string,user_pseudo_id:string>"
    )


def test_date_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        read_raw_events(spark, sample_dir).where(in_shard_days("20240301", "20240302"))
    )
    assert "GreaterThanOrEqual(shard,intraday_20240301)" in plan_detail(
        plan, "PushedFilters"
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    operators = plan_operators(
        plan_of(activity.distinct_activities(staged_events(spark, sample_dir)))
    )
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "model",
    [
        attribution.first_touch,
        attribution.last_touch,
        attribution.last_non_direct,
        attribution.since_previous_conversion,
        marts.channel_totals,
    ],
)
def test_models_with_small_output_scan_once_without_joins(
    spark, sample_dir, plan_of, model
):
    operators = plan_operators(plan_of(model(read_journeys(spark, sample_dir))))
    assert operators.count("Scan") == 1 and operators.count("Exchange") <= 3
    assert not any(re.search("Join|Python|Arrow", op) for op in operators)


@pytest.mark.parametrize(
    "job", [datasets.temporal_aggregate_after, datasets.temporal_dataset]
)
def test_temporal_joins_use_only_linear_time_window_frames(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not any("Join" in op for op in plan_operators(plan))
    assert set(re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)) == {
        "unboundedpreceding$()"
    }


@pytest.mark.parametrize("lookup", [matching_rows, other_rows])
@pytest.mark.parametrize(
    "keys, join", [(10, "BroadcastHashJoin"), (3_000, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_when_small_relative_to_table(
    spark, plan_of, lookup, keys, join
):
    assert join in plan_operators(
        plan_of(lookup(spark.range(10_000), spark.range(keys)))
    )


@pytest.mark.parametrize("label", [stitching.label_cookies, stitching.resolve_spine])
def test_cookie_component_lookup_uses_sort_merge_join(spark, plan_of, label):
    spine = create_literal_df(
        spark, [("b", "b")], "anon_id string, user_pseudo_id string"
    )
    components = create_literal_df(spark, [("cb", "ca")], "node string, root string")
    assert "SortMergeJoin" in plan_operators(plan_of(label(spine, components)))


def test_hot_customer_touches_are_joined_on_block_and_salt(
    splitting_spark, hostile_dir, plan_of
):
    plan = plan_of(attribution.linear(read_journeys(splitting_spark, hostile_dir)))
    assert [
        op for op in plan_operators(plan) if re.search("Join|Product|Broadcast", op)
    ] == ["SortMergeJoin"]
    assert re.search(r"Left keys \[3\]: \[customer#\d+, _block#\d+L, _salt", plan)


@pytest.mark.parametrize(
    "mart, scans, exchanges",
    [
        (lambda spine, journeys: marts.channel_totals(journeys), 3, 6),
        (lambda spine, journeys: channels.channel_roles(journeys), 3, 6),
        (marts.user_mart, 4, 6),
    ],
    ids=["channel mart", "channel roles", "user mart"],
)
def test_chained_aggregates_keep_plan_size_bounded_for_hot_customers(
    splitting_spark, hostile_dir, plan_of, mart, scans, exchanges
):
    journeys = read_journeys(splitting_spark, hostile_dir, "medium")
    operators = plan_operators(
        plan_of(mart(read_spine(splitting_spark, hostile_dir), journeys))
    )
    assert journeys.timeline.hot and operators.count("BroadcastExchange") == 1
    assert operators.count("Scan") <= scans and operators.count("Exchange") <= exchanges
