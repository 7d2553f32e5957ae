"""Tests that compare sketch estimates with exact results."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparison import rows, query_rows
from touchpath.sinks.warehouse import Warehouse
from touchpath.sketches import audiences, distributions, jobs


def near(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_reach_approximates_distinct_count(case):
    spark, data_dir = case
    sql = """
        select source, medium, list(struct_pack(day := event_timestamp::date, event_name, user_pseudo_id)) as events
        from {stage_events}
        where event_name in ('session_start', 'form_submit') and user_pseudo_id is not null
        group by all
    """
    channel_events = {
        (row["source"], row["medium"]): row["events"]
        for row in query_rows(data_dir, sql)
    }
    actual = rows(jobs.approx_channel_reach(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (e["day"], *key) for key in channel_events for e in channel_events[key]
    }
    for day, source, medium, *estimates in actual:
        in_window = [
            event
            for event in channel_events[source, medium]
            if day - timedelta(27) <= event["day"] <= day
        ]
        for event_name, estimate in zip(("session_start", "form_submit"), estimates):
            exact = len(
                {
                    event["user_pseudo_id"]
                    for event in in_window
                    if event["event_name"] == event_name
                }
            )
            assert near(estimate, exact, exact) and (estimate == 0) == (exact == 0)


def test_high_cardinality_sketches_stay_small_and_accurate(spark, tmp_path):
    events = spark.range(600_000).selectExpr(
        "timestamp_seconds(id % 3 * 86400) as event_timestamp",
        "'session_start' as event_name",
        "string(id div 2) as user_pseudo_id",
        "'search' as source",
        "'cpc' as medium",
    )
    sketches = Warehouse(spark, str(tmp_path)).publish(
        jobs.REACH_SKETCHES_TABLE, audiences.daily_sketches(events)
    )
    assert sketches.agg(F.max(length("visitors"))).first()[0] < 20_000
    reach = [row[3] for row in rows(audiences.rolling_reach(sketches, 28))]
    assert all(
        near(estimate, exact, exact)
        for estimate, exact in zip(reach, [200_000, 300_000, 300_000], strict=True)
    )


def test_overlap_approximates_exact_union_and_intersection(case):
    spark, data_dir = case
    sql = "select medium, list(customer) c from {sessions} where customer is not null and medium is not null group by 1"
    customers = {row["medium"]: set(row["c"]) for row in query_rows(data_dir, sql)}
    actual = rows(jobs.approx_medium_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(customers), 2))
    for left, right, approx_union, approx_overlap in actual:
        union = len(customers[left] | customers[right])
        assert near(approx_union, union, union) and near(
            approx_overlap, len(customers[left] & customers[right]), union
        )
        assert 0 <= approx_overlap <= approx_union


def test_conversion_lag_percentiles_are_within_rank_tolerance(case):
    spark, data_dir = case
    sql = """
        select source, medium, list((epoch_us(conversion_at) - epoch_us(activity_at)) / 1e6) as lags
        from {attribution_first_touch}
        group by all
    """
    channel_lags = {
        (row["source"], row["medium"]): row["lags"] for row in query_rows(data_dir, sql)
    }
    actual = rows(jobs.approx_time_to_conversion(spark, data_dir))
    assert len(actual) == len(channel_lags)
    for source, medium, conversions, *percentiles, max_lag in actual:
        lags = channel_lags[source, medium]
        assert (conversions, max_lag) == (len(lags), max(lags))
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in lags
            assert sum(lag < value for lag in lags) <= (quantile + 0.005) * len(lags)
            assert sum(lag <= value for lag in lags) >= (quantile - 0.005) * len(lags)


def test_heavy_hitters_returns_values_above_frequency_threshold(case):
    spark, data_dir = case
    sql = """
        with events as (select user_pseudo_id, page_location, page_referrer from {stage_events})
        select dimension, item, count(*) as held, (select count(*) from events) as total
        from (unpivot events on columns(*) into name dimension value item)
        group by dimension, item
        having count(*) > 0.01 * (select count(*) from events)
    """
    expected = sorted(tuple(row.values()) for row in query_rows(data_dir, sql))
    assert rows(jobs.approx_heavy_hitters(spark, data_dir)) == expected


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "case when n < 11 then 'over' when n < 20 then 'under' when n > 99 then string(id) end as page"
    views = spark.range(10**6).selectExpr("id % 1000 as n", page_expr)
    ((_, item, event_count, total),) = rows(
        distributions.heavy_hitters(views, ["page"], 0.01)
    )
    assert (item, total) == ("over", 10**6) and 11_000 <= event_count <= 11_500


def test_heavy_hitters_final_merge_gets_one_sketch_per_group_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(distributions, "SKETCH_GROUPS", 2)
    result = distributions.heavy_hitters(
        spark.range(0, 400, 1, 40).selectExpr("string(id % 2) page"), ["page"], 0.01
    )
    assert rows(result) == [("page", "0", 200, 400), ("page", "1", 200, 400)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_group" in plan and "SPARK_PARTITION_ID() % 2" in plan
