"""The build's thirteen models, with their target tables, dependencies and data tests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchpath.models.activity import CORE_ACTIVITIES
from touchpath.quality.assertions import (
    Assertion,
    accepted_values,
    count_failures,
    not_null,
    primary_key,
)
from touchpath.sinks.layout import Partitioning, by_key, by_period
from touchpath.sinks.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# In incremental builds, staging has one partition per daily delivery.
BY_DELIVERY = Partitioning("delivery", "delivery", "delivery")


@dataclass(frozen=True)
class Model:
    """A published table. Incremental updates locate its rows by the ``updated_by`` column."""

    layer: str
    name: str
    upstream: tuple[Model, ...] = ()
    tests: tuple[Assertion, ...] = ()
    updated_by: str | None = None
    partitioning: Partitioning | None = None

    @property
    def table(self) -> str:
        """The qualified table name, as used in the warehouse and in SQL."""
        return f"{self.layer}.{self.name}"

    def partitioning_for_updates(self, spark: SparkSession) -> Partitioning | None:
        """Return the table's partitioning for incremental builds."""
        if self.updated_by in (None, BY_DELIVERY.column):
            return self.updated_by and BY_DELIVERY
        return (by_period if self.updated_by == "conversion_at" else by_key)(
            spark, self.updated_by
        )

    def publish(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the table outside of a build, committing the data and its test results in one transaction."""
        with warehouse.change() as txn:
            txn.replace(self.table, df, self.partitioning)
            self.test(txn, build_id=txn.id)
        return warehouse.read(self.table)

    def test(self, txn: Transaction, build_id: str | None = None) -> None:
        """Run the data tests within a transaction and record the results there, updating the build id if given."""
        failures = (
            count_failures(txn.read(self.table), self.tests) if self.tests else []
        )
        txn.notes[self.table] = {
            "build_id": build_id or self.built_by(txn.warehouse),
            "failures": failures,
        }
        for test, count in zip(self.tests, failures):
            if count:
                log.warning(
                    "%s: test %s of %s has %d failures",
                    self.table,
                    test.kind,
                    test.column,
                    count,
                )

    def built_by(self, warehouse: Warehouse) -> str | None:
        """Return the id of the build that last published the model."""
        return warehouse.notes.get(self.table, {}).get("build_id")

    def failures(self, warehouse: Warehouse) -> dict[Assertion, int]:
        """Return each test's failure count from its latest run."""
        return dict(
            zip(self.tests, warehouse.notes.get(self.table, {}).get("failures", ()))
        )

    def offending_rows(self, warehouse: Warehouse) -> dict[Assertion, DataFrame]:
        """Return the rows that violate each failed test."""
        df = warehouse.read(self.table)
        return {
            test: test.offending_rows(df)
            for test, count in self.failures(warehouse).items()
            if count
        }


_ACTIVITY_TESTS = (*primary_key("activity_id"), not_null("ts"))
_ACTIVITY_NAME_TESTS = (
    not_null("activity"),
    accepted_values("activity", *CORE_ACTIVITIES),
)
_VISITOR_TESTS = (*primary_key("anon_id"), *primary_key("user_pseudo_id"))
_ONE_TOUCH_TESTS = primary_key("conversion_id")
_MANY_TOUCH_TESTS = (not_null("conversion_id"),)

# Partitioned by event name, since each activity model reads only one.
STAGED_EVENTS = Model(
    "staging",
    "stage_events",
    (),
    (),
    BY_DELIVERY.column,
    Partitioning("event_name", few_values=True),
)

ANON = Model("identity", "identity_anon", (STAGED_EVENTS,), _VISITOR_TESTS, "anon_id")
PERSON = Model("identity", "identity_person")
ACCOUNT = Model("identity", "identity_account")

SESSIONS = Model(
    "activity",
    "activity_session_started",
    (STAGED_EVENTS, ANON),
    _ACTIVITY_TESTS,
    "customer",
)
CONVERSIONS = Model(
    "activity",
    "activity_form_submitted",
    (STAGED_EVENTS, ANON),
    _ACTIVITY_TESTS,
    "customer",
)
STREAM = Model(
    "activity",
    "activity_stream",
    (SESSIONS, CONVERSIONS),
    (*_ACTIVITY_TESTS, *_ACTIVITY_NAME_TESTS),
)

FIRST_TOUCH = Model(
    "attribution",
    "attribution_first_touch",
    (STREAM,),
    _ONE_TOUCH_TESTS,
    "conversion_at",
)
LAST_TOUCH = Model(
    "attribution",
    "attribution_last_touch",
    (STREAM,),
    _ONE_TOUCH_TESTS,
    "conversion_at",
)
LINEAR = Model(
    "attribution", "attribution_linear", (STREAM,), _MANY_TOUCH_TESTS, "conversion_at"
)
POSITION_BASED = Model(
    "attribution",
    "attribution_position_based",
    (STREAM,),
    _MANY_TOUCH_TESTS,
    "conversion_at",
)
ATTRIBUTION = (FIRST_TOUCH, LAST_TOUCH, LINEAR, POSITION_BASED)

# The marts report the same metrics as the attribution tables, so a failure there blocks them too.
USER_MART = Model(
    "analytics",
    "analytics_user",
    (ANON, STREAM, FIRST_TOUCH, LAST_TOUCH),
    primary_key("anon_id"),
    "anon_id",
)
CHANNEL_MART = Model("analytics", "analytics_marketing", (STREAM, *ATTRIBUTION))

# The channel mart before channels without sessions are filtered out. Incremental updates add to it.
CHANNEL_TOTALS_TABLE = "analytics.channel_totals"

# Models within a stage depend only on earlier stages and are built in parallel.
STAGES = (
    (STAGED_EVENTS,),
    (ANON,),
    (PERSON, ACCOUNT),
    (SESSIONS, CONVERSIONS),
    (STREAM,),
    ATTRIBUTION,
    (USER_MART, CHANNEL_MART),
)
MODELS = tuple(model for stage in STAGES for model in stage)
LAYERS = tuple(dict.fromkeys(model.layer for model in MODELS))


def model_named(name: str) -> Model:
    """Look up a model by name, raising ``LookupError`` if it does not exist."""
    for model in MODELS:
        if model.name == name:
            return model
    raise LookupError(
        f"There is no model {name}. There are: {', '.join(model.name for model in MODELS)}."
    )
