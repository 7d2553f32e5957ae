"""Measure the impact of late-arriving events on previously reported attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from touchpath.functions.times import to_micros
from touchpath.models.journeys import Journeys
from touchpath.models.staging import stage_events
from touchpath.plans.parallel import run_in_parallel
from touchpath.sources.export import arrival_delay

_TOUCH_COLUMNS = ("session_uid", "source", "medium")


def find_last_touch_changes(raw: DataFrame, grace_period: timedelta) -> DataFrame:
    """Return conversions whose last touch is added or changed by rows arriving more than ``grace_period`` late."""

    def attribute_last_touch(events: DataFrame, alias: str) -> DataFrame:
        conversions = Journeys.from_events(
            stage_events(events), through="medium"
        ).attributed
        last_touch = struct(*(col(f"last.{field}") for field in _TOUCH_COLUMNS))
        return conversions.select(
            "conversion_id", "customer", "conversion_at", last_touch.alias(alias)
        )

    on_time_events = raw.where(arrival_delay() <= to_micros(grace_period))
    early, final = run_in_parallel(
        raw.sparkSession,
        [
            lambda: attribute_last_touch(on_time_events, "early"),
            lambda: attribute_last_touch(raw, "final"),
        ],
    )
    restated = final.join(
        early.select("conversion_id", "early"), "conversion_id", "left"
    ).where("not early <=> final")
    return restated.selectExpr(
        "conversion_id",
        "customer",
        "conversion_at",
        "if(early is null, 'added', 'moved') as change",
        *(
            f"{version}.{field} as {version}_{field}"
            for version in ("early", "final")
            for field in _TOUCH_COLUMNS
        ),
    )
