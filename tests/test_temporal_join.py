"""Tests that compare all twelve temporal relationships with a nested-loop reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random
from typing import NamedTuple

import pytest

from tests.comparison import rows
from touchpath.functions.times import EPOCH, HOUR
from touchpath.operators.temporal import (
    AppendSpec,
    TemporalRelation,
    count,
    first,
    largest,
    last,
    smallest,
    temporal_join,
    total,
)
from touchpath.sources.tables import create_literal_df

SCHEMA = (
    "activity_id string, customer string, ts timestamp, activity string, amount long"
)


class Activity(NamedTuple):
    activity_id: str
    customer: str | None
    ts: object
    activity: str
    amount: int | None


def activities() -> list[Activity]:
    """Generate activities at whole hours before and after the epoch, so ties and boundary cases are common."""
    rng = Random(5)
    return [
        Activity(
            str(i),
            rng.choice(["robot", "robot", None, *map(str, range(3))]),
            None if i % 50 == 0 else EPOCH + rng.randint(-9, 9) * HOUR,
            rng.choice(["demo", "invoice", "other"]),
            rng.choice([None, *range(-5, 20)]),
        )
        for i in range(500)
    ]


def is_in_span(
    other: Activity, primary: Activity, next_primary: Activity | None, spec: AppendSpec
) -> bool:
    if spec.within is not None and abs(other.ts - primary.ts) > spec.within:
        return False
    return {
        TemporalRelation.EVER: True,
        TemporalRelation.BEFORE: other.ts < primary.ts,
        TemporalRelation.AFTER: other.ts > primary.ts,
        TemporalRelation.IN_BETWEEN: other.ts > primary.ts
        and (next_primary is None or other.ts <= next_primary.ts),
    }[spec.span]


@pytest.mark.parametrize("appended", ["invoice", "demo"])
def test_all_relationships_match_nested_loop_reference(any_spark, appended):
    measures = [
        first("activity_id"),
        last("amount"),
        count(),
        total("amount"),
        smallest("amount"),
        largest("amount"),
    ]
    spans = [
        *((span, None) for span in TemporalRelation),
        (TemporalRelation.BEFORE, 4 * HOUR),
        (TemporalRelation.AFTER, 4 * HOUR),
        (TemporalRelation.AFTER, HOUR),
    ]
    specs = [
        AppendSpec(
            appended,
            span,
            {f"measure_{i}_{j}": measure for j, measure in enumerate(measures)},
            within,
        )
        for i, (span, within) in enumerate(spans)
    ]
    valid = sorted(
        (row for row in activities() if row.customer and row.ts),
        key=lambda row: (row.ts, row.activity_id),
    )
    expected = []
    for index, primary in enumerate(valid):
        if primary.activity != "demo":
            continue
        next_primary = next(
            (
                row
                for row in valid[index + 1 :]
                if (row.customer, row.activity) == primary[1::2]
            ),
            None,
        )
        candidates = [
            row
            for row in valid
            if row.customer == primary.customer and row.activity == appended
        ]
        measure_values = []
        for spec in specs:
            matches = [
                other
                for other in candidates
                if is_in_span(other, primary, next_primary, spec)
            ]
            amounts = [other.amount for other in matches if other.amount is not None]
            measure_values += (
                [matches[0].activity_id, matches[-1].amount]
                if matches
                else [None, None]
            )
            measure_values += [
                len(matches),
                sum(amounts),
                min(amounts, default=None),
                max(amounts, default=None),
            ]
        expected.append((*primary[:3], *measure_values))
    joined = temporal_join(
        create_literal_df(any_spark, activities(), SCHEMA), "demo", specs
    )
    assert Counter(rows(joined)) == Counter(expected)


def test_filters_appended_activities_and_keeps_primary_columns(spark):
    records = [
        ("d", "c", EPOCH, "demo", 7),
        ("1", "c", EPOCH, "invoice", 5),
        ("2", "c", EPOCH, "invoice", 50),
    ]
    large_invoices = AppendSpec(
        "invoice",
        TemporalRelation.EVER,
        {"large_invoices": count()},
        where="amount > 10",
    )
    joined = temporal_join(
        create_literal_df(spark, records, SCHEMA),
        "demo",
        [large_invoices],
        keep=["amount"],
    )
    assert rows(joined) == [("d", "c", EPOCH, 7, 1)]


def test_rejects_invalid_append_specs(spark):
    with pytest.raises(ValueError, match="limit"):
        AppendSpec("invoice", TemporalRelation.EVER, {"n": count()}, within=HOUR)
    with pytest.raises(ValueError, match="name of its own"):
        temporal_join(
            create_literal_df(spark, [], SCHEMA),
            "demo",
            [AppendSpec("invoice", TemporalRelation.EVER, {"ts": count()})],
        )
