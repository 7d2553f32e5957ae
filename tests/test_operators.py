"""Test the generic operators against plain Python references on heavily skewed keys."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.comparison import assert_tables_equal, rows
from touchpath.learning.state_reduction import selected_inverse
from touchpath.operators import skew
from touchpath.operators.components import connected_components
from touchpath.operators.dedupe import first_per_key
from touchpath.operators.ranges import range_join
from touchpath.operators.ranking import with_rank
from touchpath.operators.skew import (
    HotKeys,
    many_to_many_join,
    matching_rows,
    null_safe_join,
    other_rows,
    salted_join,
)
from touchpath.operators.timeline import (
    SLICE,
    Timeline,
    running_count,
    earlier,
    next_value,
    later,
    overall,
)
from touchpath.settings import ROWS_PER_TASK, SMALL_INPUT_BYTES, lent_settings
from touchpath.sources.tables import create_literal_df


def skewed_rows(count: int = 400, seed: int = 0) -> list[tuple]:
    """Generate (key, position, value) rows. One hot key and the null key each hold about a third of them."""
    rng = Random(seed)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)]
    return [
        (key, position, rng.choice([None, *range(-9, 10)]))
        for position, key in enumerate(keys)
    ]


def skewed_table(spark, count: int = 400, seed: int = 0):
    return create_literal_df(
        spark, skewed_rows(count, seed), "key string, position long, value long"
    )


@pytest.mark.parametrize("run_length", [None, 1, 150])
def test_running_aggregates_match_python_reference(any_spark, run_length):
    agg_funcs = {"sum": sum, "min": min, "max": max}
    aggs = [
        frame(func_name, "value")
        for func_name in agg_funcs
        for frame in (earlier, later, overall)
    ]
    named_aggs = {
        f"total_{index}": agg
        for index, agg in enumerate([running_count(), *aggs, next_value("position")])
    }
    df = skewed_table(any_spark).withColumn(
        "run", expr(f"position div {run_length or 1}")
    )
    timeline = Timeline.of(df, ["key"], ["position"]).running(
        ["run"] if run_length else [], **named_aggs
    )

    def partition_key(row):
        return str(row[0]), row[1] // run_length if run_length else 0

    expected = []
    for _, partition in groupby(
        sorted(skewed_rows(), key=partition_key), partition_key
    ):
        partition = list(partition)
        for index, row in enumerate(partition):
            frames = partition[:index], partition[index + 1 :], partition
            frame_values = [
                [value for _, _, value in frame if value is not None]
                for frame in frames
            ]
            agg_values = [
                func(values) if values else None
                for func in agg_funcs.values()
                for values in frame_values
            ]
            expected.append(
                (*row, index + 1, *agg_values, frames[1][0][1] if frames[1] else None)
            )
    assert Counter(rows(timeline.rows.drop("run"))) == Counter(expected)


def test_hot_key_is_sliced_evenly_with_tied_timestamps(splitting_spark):
    df = skewed_table(splitting_spark, 3000).withColumn("ts", lit(0))
    timeline = Timeline.of(df, ["key"], ["ts", "position"])
    sliced = timeline.slices.unionByName(timeline.ordinary, allowMissingColumns=True)
    assert sliced.count() == 3000
    assert sliced.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 60


def test_hot_key_sizes_are_estimated_from_a_sample(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "50000")
    session.conf.set(SMALL_INPUT_BYTES, "0")
    df = session.range(3_000_000).selectExpr(
        "id", "if(id < 1000000, -1, id div 5) as key"
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.parts) == 1
    assert hot_keys.largest == pytest.approx(1_000_000, rel=0.15)
    assert (
        df.groupBy("key", hot_keys.salt(["id"])).count().agg(F.max("count")).first()[0]
        <= 50_000
    )


def test_results_are_unchanged_when_hot_key_and_split_limits_are_exceeded(
    spark, splitting_spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_PARTS", 2)
    plain, sliced = (
        Timeline.of(skewed_table(session), ["key"], ["position"])
        for session in (spark, splitting_spark)
    )
    assert list(sliced.hot.parts.values()) == [2]
    assert_tables_equal(
        *(timeline.running(place=running_count()).rows for timeline in (sliced, plain))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(splitting_spark, how):
    left = skewed_table(splitting_spark)
    right = create_literal_df(
        splitting_spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4)],
        "key string, other int",
    )
    assert_tables_equal(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )
    assert_tables_equal(
        salted_join(left, right, ["key"], how, join=null_safe_join),
        null_safe_join(left, right, ["key"], how),
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(splitting_spark):
    left = skewed_table(splitting_spark)
    right = skewed_table(splitting_spark, 200, seed=1).toDF("key", "a", "b")
    joined = many_to_many_join(left, right, ["key"])
    assert_tables_equal(joined, left.join(right, "key"))
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_semi_and_anti_joins_split_rows_by_key(any_spark):
    df = skewed_table(any_spark)
    keys = [None, "hot", "absent", *(f"k{n}" for n in range(0, 400, 3))]
    keys_df = create_literal_df(any_spark, [(key,) for key in keys], "key string")
    assert Counter(rows(matching_rows(df, keys_df))) == Counter(
        r for r in skewed_rows() if r[0] in keys
    )
    assert Counter(rows(other_rows(df, keys_df))) == Counter(
        r for r in skewed_rows() if r[0] not in keys
    )


def test_range_join_matches_filtered_join(any_spark):
    rng = Random(2)
    points = [
        (key, position)
        for key, size in (("long", 700), ("short", 3))
        for position in range(size)
    ]
    probes = [
        (rng.choice(["long", "short", "absent"]), n, *rng.choices(range(750), k=2))
        for n in range(200)
    ]
    probes += [("long", -1, 128, 128), ("long", -2, 127, 256), ("short", -3, 0, 0)]
    joined = range_join(
        create_literal_df(
            any_spark, probes, "key string, probe int, low long, high long"
        ),
        create_literal_df(any_spark, points, "key string, position long"),
        keys=["key"],
        position="position",
        low="low",
        high="high",
    )
    pairs = [
        (*probe, pos)
        for probe in probes
        for key, pos in points
        if key == probe[0] and probe[2] <= pos <= probe[3]
    ]
    assert rows(joined) == sorted(pairs)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rank_matches_window_function(any_spark, within):
    df = skewed_table(any_spark).dropna(subset="value")
    window_rank = expr(
        f"bigint(rank() over ({'partition by key' if within else ''} order by value desc))"
    )
    assert_tables_equal(
        with_rank(df, "rank", "value", ["position"], within),
        df.withColumn("rank", window_rank),
    )


def test_first_per_key_sorts_nulls_last_and_keeps_rows_intact(spark):
    candidates = [
        (None, None, "a"),
        (None, "z", None),
        (None, "z", "y"),
        ("k", None, None),
    ]
    df = create_literal_df(spark, candidates, "key string, one string, other string")
    assert rows(first_per_key(df, ["key"], ["one", "other"])) == [
        (None, "z", "y"),
        ("k", None, None),
    ]


def test_selected_inverse_matches_dense_inverse(any_spark):
    rng, matrix = Random(6), np.zeros((150, 150))
    for row in range(150):
        for col in (rng.randrange(4), rng.randrange(150)):
            matrix[row, col] -= rng.random()
        matrix[rng.randrange(4), row] -= rng.random()
    matrix += np.diag(0.1 - matrix.sum(axis=1))
    entries = [
        (int(row), int(col), matrix[row, col]) for row, col in zip(*matrix.nonzero())
    ] + [(77, 99, 0.0)]
    actual = rows(
        selected_inverse(
            create_literal_df(any_spark, entries, "a int, b int, c double"),
            tile_states=50,
        )
    )
    assert {entry[:2] for entry in entries} <= {entry[:2] for entry in actual}
    assert [value for _, _, value in actual] == pytest.approx(
        np.linalg.pinv(matrix)[tuple(zip(*actual))[:2]]
    )


def shuffled_chain(length: int) -> list[tuple]:
    vertices = Random(length).sample(range(length), length)
    return list(zip(vertices, vertices[1:]))


GRAPHS = {
    "nothing": [(1, 1), (None, 2)],
    "rising chain": [(n, n + 1) for n in range(300)],
    "shuffled chain": shuffled_chain(300),
    "hubs": [(hub, n) for hub in (0, 150, 999) for n in range(hub % 7, 300, 3)],
    "sparse": [tuple(Random(n).choices(range(500), k=2)) for n in range(260)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_disjoint_set_reference(any_spark, graph):
    components: dict[int, set] = {}
    for src, dst in (edge for edge in GRAPHS[graph] if None not in edge):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        create_literal_df(any_spark, GRAPHS[graph], "one long, other long")
    )
    assert rows(actual) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_connected_components_never_collects_edges_to_driver(small_driver_spark):
    edges = create_literal_df(
        small_driver_spark, shuffled_chain(300), "one long, other long"
    )
    with lent_settings(small_driver_spark, {ROWS_PER_TASK: "100"}):
        assert rows(connected_components(edges)) == [
            (node, 0) for node in range(1, 300)
        ]
