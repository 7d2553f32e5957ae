"""Tests for duplicate detection in raw events."""

from __future__ import annotations

from tests import made_up
from tests.comparison import rows
from tests.made_up import at, entry, start
from touchpath.functions.times import HOUR
from touchpath.quality.export_audits import audit_shards


def test_rows_differing_only_in_nulls_or_param_order_are_not_duplicates(spark):
    param_lists = [
        None,
        [],
        [None],
        [None, None],
        [{}],
        [{"value": {}}],
        [entry("a", None)],
        [entry(None, "a")],
    ]
    param_lists += [
        [{"value": {value_field: 1.0}}]
        for value_field in ("float_value", "double_value")
    ]
    param_lists += [
        [entry("a", 1), entry("b", 2)],
        [entry("b", 2), entry("a", 1)],
        [entry("ab", "c")],
        [entry("a", "bc")],
    ]
    devices = [None, {}, {"category": ""}, {"category": "a"}, {"operating_system": "a"}]
    events = [start("v", 0, event_params=params) for params in param_lists] + [
        start("v", 0, device=d) for d in devices
    ]
    late_duplicates = [event | {"loaded_at": at(999)} for event in events]
    audit_df = audit_shards(
        made_up.table(spark, "web_events", events + late_duplicates), late_after=HOUR
    )
    assert rows(audit_df.select("row_count", "repeated_rows", "late_rows")) == [
        (38, 19, 19)
    ]
